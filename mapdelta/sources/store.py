"""A store holding the OLD and NEW snapshots side by side on shared storage.

Data is written once per load into ``data/<load-id>/<table>/snapshot=<name>/``
(Parquet, partitioned by snapshot).  Which folder currently serves as OLD and
which as NEW is recorded in a manifest committed atomically as a numbered
marker (see ``sources.commit``), so readers always see a complete pair.

Rolling the store (the stored NEW becomes OLD, a freshly loaded extract
becomes NEW) writes only the incoming extract and commits a manifest that
points OLD at the former NEW folders: no data is copied, no partition is ever
half replaced, and superseded folders are left for a retention job.  Reading
one snapshot lists only its own folders, so the other's files are never read.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_rows, row_hash
from mapdelta.model import NEW, OLD, SCHEMAS, SNAPSHOTS, TABLES, Snapshot
from mapdelta.sources import commit

MANIFEST = "manifest"


def _manifest(spark: SparkSession, root: str) -> dict | None:
    return _latest(spark, root)[1]


def _latest(spark: SparkSession, root: str) -> tuple[int, dict | None]:
    """The highest marker number taken (0 if none) and the newest complete manifest."""
    markers = commit._markers(spark, f"{root.rstrip('/')}/{MANIFEST}")
    for _, marker in reversed(markers):
        text = commit._read_marker(spark, marker)
        if text:
            return markers[-1][0], json.loads(text)
    return (markers[-1][0] if markers else 0), None


def _commit_manifest(spark: SparkSession, root: str, manifest: dict, after: int) -> None:
    """Commits the successor of marker ``after``; fails if another writer has done so."""
    path = f"{root.rstrip('/')}/{MANIFEST}/_v{after + 1:06d}"
    fs, marker = commit._fs(spark, path)
    if fs.exists(marker):
        raise RuntimeError(f"the snapshot store at {root} was changed by another writer; run again")
    commit.write_file(spark, path, json.dumps(manifest, sort_keys=True))  # fails if the marker exists by now


def _write_load(root: str, parts: dict[str, Snapshot], parallel: int = 4) -> tuple[dict[str, dict[str, str]], dict[str, dict[str, list]]]:
    """Writes the given snapshots, de-duplicated, as one load; returns the folder and
    the fingerprint of each table.  Up to ``parallel`` tables are written at once."""
    load = f"data/{uuid.uuid4().hex[:16]}"
    folders = {name: {table: f"{load}/{table}/snapshot={name}" for table in TABLES} for name in parts}

    def write(name: str, table: str) -> list:
        path = f"{root}/{folders[name][table]}"
        # written on its own, as a table without rows would get no partition folder
        distinct_rows(parts[name].table(table)).write.mode("errorifexists").parquet(path)
        return _fingerprint(parts[name].nodes.sparkSession, path, table)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        prints = {name: {table: pool.submit(write, name, table) for table in TABLES} for name in parts}
    return folders, {name: {table: done.result() for table, done in own.items()} for name, own in prints.items()}


def _fingerprint(spark: SparkSession, path: str, table: str) -> list:
    """Row count and XOR of row hashes of a table: equal for equal (distinct) contents."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row_hash(df)).alias("x")).first()
    return [int(row["n"]), int(row["x"] or 0)]


def store_pair(old: Snapshot, new: Snapshot, root: str) -> dict:
    """Stores both snapshots (copies removed) and commits the first manifest."""
    spark = old.nodes.sparkSession
    before, _ = _latest(spark, root)
    folders, prints = _write_load(root, {OLD: old, NEW: new})
    manifest = {"tables": folders, "fingerprint": prints}
    _commit_manifest(spark, root, manifest, before)
    return manifest


def read_stored(spark: SparkSession, root: str, snapshot: str) -> Snapshot:
    """One stored snapshot, each table read with its declared schema."""
    manifest = _manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no snapshot store at {root}")
    tables = manifest["tables"][snapshot]
    return Snapshot(
        snapshot,
        *(spark.read.schema(SCHEMAS[t]).parquet(f"{root}/{tables[t]}") for t in TABLES),
    )


def read_stored_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Both snapshots of one table with a ``snapshot`` column."""
    parts = [read_stored(spark, root, s).table(table).withColumn("snapshot", F.lit(s)) for s in SNAPSHOTS]
    return parts[0].unionByName(parts[1])


def roll(root: str, incoming: Snapshot) -> bool:
    """Makes the stored NEW snapshot OLD and stores ``incoming`` as NEW.

    Returns False, leaving the store unchanged, when ``incoming`` holds the
    same rows as the stored NEW snapshot (a rerun of the same roll).
    """
    spark = incoming.nodes.sparkSession
    before, manifest = _latest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no snapshot store at {root}")
    folders, prints = (of[NEW] for of in _write_load(root, {NEW: incoming}))
    if prints == manifest["fingerprint"][NEW]:
        # this run's own load is not needed: remove the folder it just wrote
        load = next(iter(folders.values())).split("/")[:2]
        fs, path = commit._fs(spark, f"{root}/{'/'.join(load)}")
        fs.delete(path, True)
        return False
    rolled = {
        "tables": {OLD: manifest["tables"][NEW], NEW: folders},
        "fingerprint": {OLD: manifest["fingerprint"][NEW], NEW: prints},
    }
    _commit_manifest(spark, root, rolled, before)
    return True


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(snapshot, table, rows)`` of every stored table."""
    parts = []
    for snap in SNAPSHOTS:
        stored = read_stored(spark, root, snap)
        for table in TABLES:
            parts.append(stored.table(table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(snap).alias("snapshot"), F.lit(table).alias("table"), "rows"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
