"""Reads snapshot tables stored as Parquet, one folder of ``<snapshot>_<table>.parquet``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from mapdelta.model import SCHEMAS, TABLES, Snapshot
from mapdelta.session import run_folder


def table_path(folder: str, snapshot: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{snapshot}_{table}.parquet"


def read_table(spark: SparkSession, folder: str, snapshot: str, table: str) -> DataFrame:
    """One raw table with its declared schema (no inference, no copies removed)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, snapshot, table))


def read_snapshot(spark: SparkSession, folder: str, snapshot: str) -> Snapshot:
    """The six raw tables of ``snapshot`` ('old' or 'new') found in ``folder``.

    Copies are removed by each operator after its own filters, so that filters
    and column pruning still reach the Parquet scan.
    """
    return Snapshot(snapshot, *(read_table(spark, folder, snapshot, t) for t in TABLES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a fresh shared folder and reads it back: lineage ends there."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_all(frames: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
    """``stored`` for independent tables, up to ``parallel`` at once, so that small ones don't queue."""
    folders = {name: run_folder(df.sparkSession, name) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for written in [pool.submit(df.write.parquet, folders[name]) for name, df in frames.items()]:
            written.result()
    return {name: df.sparkSession.read.schema(df.schema).parquet(folders[name]) for name, df in frames.items()}
