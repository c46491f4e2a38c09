"""Helpers that compare Spark rows with DuckDB rows as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import Row

from mapdelta.model import SNAPSHOTS, TABLES


def canon(value, digits: int = 7):
    if isinstance(value, Row):
        return canon(value.asDict(recursive=False), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    return value


def spark_rows(df, digits: int = 7) -> Counter:
    return Counter(canon(tuple(r), digits) for r in df.collect())


def duckdb_rows(folder: str, sql: str, digits: int = 7) -> Counter:
    con = duckdb.connect()
    for snap in SNAPSHOTS:
        for table in TABLES:
            name = f"{snap}_{table}"
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(canon(tuple(r), digits) for r in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 3) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only spark ({sum((left - right).values())}): {only_l}\nonly sql ({sum((right - left).values())}): {only_r}"
