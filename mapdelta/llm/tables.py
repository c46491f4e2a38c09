"""Tables written to the shared folder, and bounded filters built from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.session import run_folder


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Writes a table to a fresh shared folder and reads it back: lineage ends there."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


class Marks:
    """A bitmap over hashed 64-bit keys: ``maybe`` has no false negatives.

    It takes ``2**bits / 8`` bytes whatever the number of keys, so it can be
    sent to every task; with many keys it only filters less.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 24):
        self.bits = bits
        slot = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # bitmap buckets count from 1
        parts = (
            keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
            .groupBy("bucket")
            .agg(F.bitmap_construct_agg("bit").alias("marks"))
            .collect()
        )
        self.marks = np.zeros(max(2**bits // 8, 4096), np.uint8)
        for part in parts:
            at = (part["bucket"] - 1) * 4096
            self.marks[at : at + 4096] = np.frombuffer(part["marks"], np.uint8)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys.view(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
