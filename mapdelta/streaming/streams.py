"""Reports computed as NEW rows arrive as a stream, against static OLD tables.

Each stream joins arriving NEW rows with a static table that is written once
to shared storage at start (so each micro-batch scans it instead of
recomputing it), keeps the rows that form report rows, and removes repeats
with a stateful ``dropDuplicates`` on the report key.  The state holds only
report keys, not every arriving row.  Output goes to a file sink whose
metadata log, together with the checkpoint, makes a restart neither lose nor
repeat rows: a copy arriving later finds its key in the state and is dropped.

Each micro-batch joins against the whole static table, so on a large map
the batches should be large (``maxFilesPerTrigger`` or the trigger interval)
to spread that scan over many arriving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mapdelta.functions.tags import has_key, tag
from mapdelta.model import NAVIGABLE, SCHEMAS, Snapshot
from mapdelta.operators import moves
from mapdelta.operators.lines import way_lines
from mapdelta.operators.restrictions import RESTRICTION_COLUMNS, turn_restrictions
from mapdelta.operators.roads import functional_class, name_exempt, navigable_ways
from mapdelta.sources import commit


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream of one snapshot table (its declared schema).

    ``path`` is a folder that receives new files, or a glob naming the files
    (for example ``<folder>/new_nodes.parquet*``).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _static(df: DataFrame, root: str, name: str) -> DataFrame:
    spark = df.sparkSession
    if commit.current(spark, root, name) is None:
        commit.publish(df, root, name)
    return commit.read(spark, root, name)


def start(result: DataFrame, root: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Starts writing ``result`` to ``<root>/<name>`` with its checkpoint beside it."""
    writer = (
        result.writeStream.format("parquet")
        .option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def modified_roads_stream(old: Snapshot, new_roads: DataFrame, new_nodes: DataFrame, root: str) -> DataFrame:
    """The modified_roads report rows for arriving NEW node rows.

    Static side: every candidate node's OLD position with each OLD parent way
    and its raw class (candidates by OLD membership, as in the batch report).
    """
    wn = old.way_nodes.select("way_id", "node_id")
    new_ids = new_roads.select(F.col("id").alias("way_id"))
    old_ids = navigable_ways(old.ways).select(F.col("id").alias("way_id"))
    on_new = wn.join(new_ids, "way_id", "left_semi").select("node_id")
    on_old = wn.join(old_ids, "way_id", "left_semi").select("node_id")
    candidates = on_old.join(on_new, "node_id", "left_semi").distinct()
    old_pos = old.nodes.select(
        F.col("id").alias("node_id"), F.col("geom.x").alias("st_x"), F.col("geom.y").alias("st_y")
    )
    static = moves.with_parent_class(
        moves.parent_ways(old.way_nodes).join(candidates, "node_id"), old.ways
    ).join(old_pos, "node_id").dropDuplicates(["node_id", "way_id"])
    static = _static(static, root, "static_candidates")

    arriving = new_nodes.select(
        F.col("id").alias("node_id"), F.col("geom.x").alias("st_x_2"), F.col("geom.y").alias("st_y_2")
    )
    joined = arriving.join(static, "node_id").filter(
        (F.col("st_x") != F.col("st_x_2")) | (F.col("st_y") != F.col("st_y_2"))
    )
    measured = moves.with_line(moves.with_displacement(joined))
    return moves.over_limit(measured).select(*moves.REPORT_COLUMNS).dropDuplicates(["node_id", "way_id"])


def changed_restrictions_stream(old: Snapshot, new_relations: DataFrame, root: str) -> DataFrame:
    """Re-versioned turn restrictions for arriving NEW relation rows (NEW values)."""
    static = _static(
        turn_restrictions(old.relations).select("id", F.col("version").alias("old_version")),
        root, "static_restrictions",
    )
    arriving = new_relations.filter(tag("tags", "type") == "restriction").select(*RESTRICTION_COLUMNS)
    changed = arriving.join(static, "id").filter(F.col("version") != F.col("old_version"))
    return changed.select(*RESTRICTION_COLUMNS).dropDuplicates(["id"])


def deleted_names_stream(old: Snapshot, new_way_nodes: DataFrame, new_nodes: DataFrame,
                         new_ways: DataFrame, root: str) -> DataFrame:
    """The deleted_names report rows for arriving NEW way rows.

    Static side: the ids of OLD roads that carried a name, with their NEW line.
    """
    named = navigable_ways(old.ways).filter(has_key("tags", "name")).select("id")
    static = _static(
        named.join(way_lines(new_way_nodes, new_nodes, named), "id", "left"), root, "static_named_roads"
    )
    roads = new_ways.filter(tag("tags", "highway").isin(*NAVIGABLE)).select(
        "id", "tags", tag("tags", "highway").alias("highway")
    )
    unnamed = roads.filter(tag("tags", "name").isNull() & ~name_exempt(roads))
    rows = unnamed.join(static, "id").select(
        "id", "tags", functional_class(F.col("highway"), F.col("tags")).alias("fc"), "linestring"
    )
    return rows.dropDuplicates(["id"])

