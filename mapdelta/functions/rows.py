"""Row de-duplication for tables that hold tag maps.

Spark refuses ``distinct`` on map columns.  A map is made comparable by its
key-sorted entry array, so two maps with the same entries in another order
(and NULL values in the same places) count as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapdelta.functions.tags import sorted_entries


def comparable(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds a sorted-entries column per map column; returns the frame and the
    names of the columns that together identify an identical row."""
    keys: list[str] = []
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.MapType):
            name = f"__entries_{field.name}"
            out = out.withColumn(name, sorted_entries(field.name))
            keys.append(name)
        else:
            keys.append(field.name)
    return out, keys


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per set of identical rows (all columns compared)."""
    out, keys = comparable(df)
    return out.dropDuplicates(keys).select(*df.columns)


def distinct_on(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows equal on ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def present(df: DataFrame, *names: str) -> list[str]:
    """The given column names that ``df`` has, in the given order."""
    return [n for n in names if n in df.columns]


def row_hash(df: DataFrame) -> F.Column:
    """A 64-bit hash of a whole row, equal for identical rows."""
    out_cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.MapType):
            out_cols.append(sorted_entries(field.name))
        else:
            out_cols.append(F.col(field.name))
    return F.xxhash64(*out_cols)
