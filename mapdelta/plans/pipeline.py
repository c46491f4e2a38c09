"""The comparison as a restartable batch pipeline on shared storage.

Layout under one output root:

- ``old_roads``, ``new_roads``, ``signposts``: the shared inputs of all reports,
  written once and read back by every report (lineage cut, reused by all);
- one table per report, each committed atomically (see ``sources.commit``).

A run skips every table already committed under the root and made from the same
input files, so a run stopped at any point is finished by running it again on
the same root: committed reports are neither recomputed nor doubled, and a
half-written report folder without a commit marker is ignored.  Tables made
from other inputs are replaced by newer versions.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.functions.rows import row_hash
from mapdelta.model import TABLES, Snapshot
from mapdelta.plans.compare import REPORTS, Comparison, report_keys
from mapdelta.sources import commit

SHARED_TABLES = ("old_roads", "new_roads", "signposts")


def inputs_of(snap: Snapshot) -> str:
    """Identifies a snapshot by path, size and time of its files; tables without files by their rows."""
    spark, files, parts = snap.nodes.sparkSession, [], []
    for name in TABLES:
        own = snap.table(name).inputFiles()
        files += own
        if not own:
            parts.append(snap.table(name).select(row_hash(snap.table(name)).alias("row")))
    if files:
        paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(f)) for f in sorted(set(files))]
        found = spark.read.format("binaryFile").load(paths)  # lists the files, reads none
        parts.append(found.select(F.xxhash64("path", "length", "modificationTime").alias("row")))
    total = F.sum(F.col("row").cast("decimal(38,0)"))
    return " ".join(str(tuple(part.agg(F.count("*"), total).first())) for part in parts)


def _ensure(c: Comparison, root: str, name: str, build, inputs: str, refresh: bool) -> DataFrame:
    spark = c.old.nodes.sparkSession
    if refresh or not commit.made_from(spark, root, name, inputs):
        commit.publish(build(), root, name, inputs=inputs)
    return commit.read(spark, root, name)


def _inputs(c: Comparison) -> str:
    return f"old: {inputs_of(c.old)}, new: {inputs_of(c.new)}"


def prepare_roads(
    c: Comparison, root: str, refresh: bool = False, old_lines: bool = True, inputs: str | None = None
) -> Comparison:
    """Writes the shared tables (unless committed and not ``refresh``) and makes
    ``c`` read them back.

    With ``old_lines=False`` the OLD road table is written without lines: no
    report needs every OLD line (missing roads, restriction members and
    signposts get theirs for their own few ids), so the comparison skips the
    full OLD way-node and node shuffle.
    """
    inputs = inputs or _inputs(c)
    old_roads = _ensure(c, root, "old_roads", lambda: c.old_roads if old_lines else c.old_road_rows, inputs, refresh)
    new_roads = _ensure(c, root, "new_roads", lambda: c.new_roads, inputs, refresh)
    c.use(old_roads=old_roads, new_roads=new_roads)
    signs = _ensure(c, root, "signposts", lambda: c.signposts, inputs, refresh)
    return c.use(signposts=signs)


def prepared_rows(c: Comparison, root: str) -> DataFrame:
    """``(table, id, fc)`` of the three shared tables as stored."""
    spark = c.old.nodes.sparkSession
    parts = [
        commit.read(spark, root, name).select(
            F.lit(name).alias("table"), "id",
            (F.col("fc") if name != "signposts" else F.lit(None).cast("string")).alias("fc"),
        )
        for name in SHARED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def compare(c: Comparison, root: str, reports: tuple[str, ...] = REPORTS, parallel: int = 3) -> DataFrame:
    """Commits each missing report under ``root`` and returns ``(report, id,
    member_id)`` for all requested reports, read from the committed tables.

    The reports are independent, so up to ``parallel`` of them are submitted
    at once; their stages then share the executors instead of queueing.  A
    failed report fails the run; the reports committed before it stay
    committed for the rerun.
    """
    spark = c.old.nodes.sparkSession
    inputs = _inputs(c)
    prepare_roads(c, root, old_lines=False, inputs=inputs)
    missing = [name for name in reports if not commit.made_from(spark, root, name, inputs)]
    publish_all({name: c.report(name) for name in missing}, root, inputs, parallel)
    return stored_keys(spark, root, reports)


def publish_all(plans: dict[str, DataFrame], root: str, inputs: str | None = None, parallel: int = 3) -> None:
    """Commits tables under ``root``, up to ``parallel`` at once; their plans are built already,
    as plan building is not thread-safe."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(commit.publish, plan, root, name, inputs=inputs) for name, plan in plans.items()]:
            future.result()


def stored_keys(spark: SparkSession, root: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """``(report, id, member_id)`` for each row of the reports committed under ``root``."""
    keys = [report_keys(name, commit.read(spark, root, name)) for name in reports]
    if not keys:
        return spark.createDataFrame([], "report string, id bigint, member_id bigint")
    return reduce(DataFrame.unionByName, keys)
