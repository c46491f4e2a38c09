"""Way lines: each way's polyline built from its ordered node positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.geometry import line_or_null
from mapdelta.functions.rows import distinct_on


def way_lines(way_nodes: DataFrame, nodes: DataFrame, ways: DataFrame | None = None) -> DataFrame:
    """``(id, linestring)`` for every way that has at least one located node.

    Positions follow ascending ``sequence_id``; nodes missing from ``nodes`` are
    skipped and a line with fewer than two points is NULL.  A closed way keeps
    its repeated node.  Copies are removed from both inputs before they meet, so
    a row repeated in both does not multiply.  When ``ways`` is given only those way ids
    are built (the semi-join turns into a broadcast when the id set is small).

    Shuffles: way_nodes and nodes by node id, then the joined points by way id.
    A way's node list is bounded (2000 nodes in the editing API), so the
    per-way array is as large as the way row itself.
    """
    wn = way_nodes.select("way_id", "node_id", "sequence_id")
    if ways is not None:
        wn = wn.join(ways.select(F.col("id").alias("way_id")), "way_id", "left_semi")
    # positions as plain numbers, so that copies are removed by hashing; one exchange serves that and the join
    located = nodes.select(F.col("id").alias("node_id"), F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    located = located.repartition("node_id").distinct()
    point = F.when(F.col("x").isNotNull() | F.col("y").isNotNull(), F.struct("x", "y"))
    pts = wn.repartition("node_id").distinct().join(located, "node_id").select("way_id", "sequence_id", point.alias("geom"))
    grouped = pts.groupBy("way_id").agg(
        F.array_sort(F.collect_set(F.struct("sequence_id", "geom"))).alias("pts")
    )
    return grouped.select(
        F.col("way_id").alias("id"),
        line_or_null(F.transform("pts", lambda p: p["geom"])).alias("linestring"),
    )


def way_geometries(ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, linestring)`` for every way of ``ways``; NULL line when under two points."""
    ids = distinct_on(ways.select("id"), "id")
    return ids.join(way_lines(way_nodes, nodes), "id", "left")
