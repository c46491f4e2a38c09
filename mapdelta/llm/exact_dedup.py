"""Exact duplicates of documents, white space aside, by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents whose texts are equal without ASCII white space.

    Returns, for every row of ``docs (doc_id, text)``: ``doc_id, keep_id,
    group_size, kept, text_sha256``.  The row with most characters in its whole
    text stays, of those the smallest doc_id.  A null text counts as empty.
    Repeated rows count in ``group_size`` and share ``kept``; a row without a
    doc_id is kept only where no row of its group has one.

    Groups are found by 128-bit hash and split by SHA-256, so texts that only
    share the first stay apart.  Equal texts are counted before they are
    exchanged, whatever their number.
    """
    bare = F.regexp_replace("text", r"[ \t-\r]", "")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.length("text").alias("chars"), bare.alias("bare"))
    texts = texts.withColumns({"hash": F.unhex(F.md5("bare")), "sha": F.unhex(F.sha2("bare", 256))})
    rows = stored(texts.drop("bare"), "text-hashes")
    # the text is a grouping key, so copies fall together before the exchange
    equal = texts.groupBy("hash", "bare", "chars").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    groups = (
        equal.select("hash", F.unhex(F.sha2("bare", 256)).alias("sha"), "chars", "n", "first_id")
        .groupBy("hash", "sha")
        .agg(F.sum("n").alias("group_size"), F.max_by("first_id", F.when(F.col("first_id").isNotNull(), F.col("chars"))).alias("keep_id"))
    )
    return rows.join(groups, ["hash", "sha"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
