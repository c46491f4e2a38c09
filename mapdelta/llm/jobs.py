"""One job per corpus operator: reads the tables of a folder and returns what it found.

Every job takes ``(spark, folder)`` and works on the whole ``documents`` (or
``pages``) table of the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    manifest,
    ngram_join,
    packing,
    secrets,
    sharding,
    token_alignment,
    toxicity,
    url_filter,
    web_archive,
)
from mapdelta.llm.tables import documents, table
from mapdelta.session import run_folder


def held_out() -> Column:
    """Marks the third of all documents that models never learn from."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3 == 1, F.lit(False))


def text_digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the third held out from training marked."""
    docs = documents(spark, folder)
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.similar_groups(documents(spark, folder), shingle_words=3, percent=90)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document, with counts and a digest of those known patterns found."""
    found = secrets.find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, text_digest(secrets.span_text(known)).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans")
    )


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as copies, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", text_digest(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = packing.pack(documents(spark, folder), default_tokenizer(), end_id=1)
    return pieces.drop("ids")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the third held out from training marked."""
    labelled = table(spark, folder, "labels").where(~held_out())
    scored = toxicity.score_toxicity(documents(spark, folder).select("doc_id", "text"), labelled)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address alone."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.RULES, url_filter.decided_urls(pages, url_filter.RULES))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and which items."""
    found = decontamination.benchmark_hits(documents(spark, folder), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        text_digest(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common those pairs of ids are."""
    files = (tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(documents(spark, folder), *files)
    scores = token_alignment.score_links(aligned, token_alignment.link_counts(aligned))
    digest = F.when(F.col("n_groups") > 0, text_digest(F.col("groups"))).otherwise("")
    rows = aligned.where("groups IS NOT NULL").select("row", "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"))
    sums = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return rows.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree over all documents, and whether a copy that lost line breaks in half of them still fits it."""
    lost = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 2 == 0
    copied = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    before = ("doc_id", "source", "lang", "n_chars")
    leaves = documents(spark, folder).select(
        "doc_id", F.col("source").alias("grp"), F.col("doc_id").alias("key"),
        manifest.row_hash(*before, "text").alias("leaf"), manifest.row_hash(*before, copied).alias("copied_leaf"),
    )
    found = manifest.with_proofs(leaves).withColumn("folded_root", manifest.folded(F.col("copied_leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", text_digest(manifest.proof_text(F.col("proof"))).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to an archive that keeps equal payloads once, and describes the records read back."""
    archive = run_folder(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive).select(
        web_archive.page_of("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        web_archive.base32(F.sha1("payload")).alias("payload_digest"), web_archive.header_value("WARC-Type").alias("record_type"),
        web_archive.page_of("WARC-Refers-To").alias("refers_to"),
    )


def default_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
