"""Content-addressed archive of web pages as WARC records.

The archive is two tables.  ``payloads`` holds the bytes of each distinct
payload once, under their SHA-256; ``headers`` holds the exact header block of
every record and the digest of its payload.  A join gives back the records;
payload bytes that no longer fit their digest stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored

END = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes every row of ``pages (page_id, url, html)`` as a record to a new archive in ``folder``.

    Of records whose payloads are equal and have at least ``least_bytes``
    bytes, the one with the largest page_id is a ``response`` and the others
    ``revisit`` it; all other records are responses.  A null html is an empty
    payload.  Rows without a page_id come before all others and write ``-`` for
    it; of rows that repeat the largest page_id one is the response.  A null url
    has no ``WARC-Target-URI`` line, and line breaks in a url are written as
    spaces.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    # whole payloads are compared: copies fall together before they are exchanged
    rows.select("sha256", "payload").distinct().write.parquet(f"{folder}/payloads")
    records = stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url", "sha256", base32(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("n_bytes"),
    ), "archive-records")
    place = F.struct(F.coalesce("page_id", F.lit(-(2**63))).alias("id"), "row")
    shared = records.where(F.col("n_bytes") >= least_bytes)
    last = shared.groupBy("sha256").agg(F.max(place).alias("last"), F.max("page_id").alias("last_id"))
    found = records.join(last, "sha256", "left")
    revisits = (F.col("n_bytes") >= least_bytes) & (F.col("last.row") != F.col("row"))
    found.select(header(F.coalesce(revisits, F.lit(False))).alias("header"), "sha256").write.parquet(f"{folder}/headers")


def header(revisits: Column) -> Column:
    """The header block of a record; one that revisits ``last_id`` has no content of its own."""
    url = F.regexp_replace("url", r"[\r\n]", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("last_id")))),
        F.concat(F.lit("Content-Length: "), F.when(revisits, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END))  # null lines are left out


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("-")), F.lit(">"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``header`` and the whole ``payload``, also of revisits."""
    payloads = spark.read.schema("sha256 string, payload binary").parquet(f"{folder}/payloads")
    headers = spark.read.schema("header string, sha256 string").parquet(f"{folder}/headers")
    return headers.join(payloads.select("sha256", verified("payload")), "sha256").select("header", "payload")


def verified(payload: str) -> Column:
    """The payload, if its bytes still have the digest ``sha256``."""
    fits = F.sha2(payload, 256) == F.col("sha256")
    return F.when(fits, F.col(payload)).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))).alias(payload)


def header_value(name: str) -> Column:
    """The value of a line of ``header``, or null."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_of(name: str) -> Column:
    """The page_id that a line of ``header`` names, or null."""
    return F.regexp_extract(F.coalesce(header_value(name), F.lit("")), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Writes records as text files that WARC readers take; the content of revisits is left out."""
    content = F.when(header_value("WARC-Type") == "revisit", F.lit("")).otherwise(F.decode("payload", "utf-8"))
    records.select(F.concat("header", content)).write.option("lineSep", END + END).text(folder)


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: five digits at a time give four characters."""
    quads = [F.conv(F.substring(digest, at, 5), 16, 10).cast("int") for at in range(1, 41, 5)]
    fives = [F.shiftright(quad, by).bitwiseAND(31) + 1 for quad in quads for by in (15, 10, 5, 0)]
    return F.concat(*(F.substring(F.lit(_BASE32), five, F.lit(1)) for five in fives))
