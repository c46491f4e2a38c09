"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.llm.decontamination import drop_contaminated
from mapdelta.llm.jobs import default_tokenizer, held_out
from mapdelta.llm.line_dedup import drop_repeated_lines
from mapdelta.llm.ngram_join import keep_first
from mapdelta.llm.packing import pack
from mapdelta.llm.tables import documents, stored, table
from mapdelta.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity models reject."""
    return drop_toxic(docs, table(spark, folder, "labels").where(~held_out()))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that repeat across documents; every document stays."""
    own = ["doc_id", "text", "lang", "source", "n_chars"]
    kept = drop_repeated_lines(docs.select(own))
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", chars.cast("long")).select(own)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles."""
    return keep_first(docs, shingle_words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences; returns their pieces with the ids."""
    return pack(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
