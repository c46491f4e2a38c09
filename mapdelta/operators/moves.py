"""Moved road nodes (report modified_roads).

Candidate nodes are nodes of OLD roads that, by OLD way membership, also lie
on a NEW road id, and exist in both node tables.  Each candidate that moved is
reported once per OLD way holding it (fences included), with the parent's raw
OLD class, when the geodesic move exceeds that class's limit.

Two plans give the same rows.  The step-by-step operators (road_node_ids ...
node_parent_ways) follow the definition and keep unmoved nodes.  The report
plan (``node_moves``) joins the two node tables on id first and keeps only
nodes whose position changed, so everything after that join works on the small
moved set instead of every road node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.functions.geodesic import with_geodesic_distance
from mapdelta.functions.geometry import point
from mapdelta.functions.rows import distinct_on
from mapdelta.functions.tags import tag
from mapdelta.model import DEFAULT_MOVE_LIMIT, MOVE_LIMITS, NAVIGABLE, NEW, OLD

PAIR_COLUMNS = ("node_id", "st_x", "st_y", "st_x_2", "st_y_2")
DISPLACEMENT_COLUMNS = PAIR_COLUMNS + ("way_id", "diff_x", "diff_y", "dist")
REPORT_COLUMNS = PAIR_COLUMNS + ("diff_x", "diff_y", "way_id", "dist", "line", "fc")


def _way_ids(roads: DataFrame) -> DataFrame:
    return roads.select(F.col("id").alias("way_id"))


def road_node_ids(old_way_nodes: DataFrame, old_roads: DataFrame, new_roads: DataFrame) -> DataFrame:
    """``(snapshot, node_id)``: distinct nodes of OLD roads and of NEW road ids,
    both by OLD way membership."""
    wn = old_way_nodes.select("way_id", "node_id")
    sides = []
    for name, roads in ((OLD, old_roads), (NEW, new_roads)):
        ids = wn.join(_way_ids(roads), "way_id", "left_semi").select("node_id").distinct()
        sides.append(ids.select(F.lit(name).alias("snapshot"), "node_id"))
    return sides[0].unionByName(sides[1])


def node_coordinates(node_ids: DataFrame, old_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """``(snapshot, node_id, st_x, st_y)``: each road node's position in its snapshot."""
    sides = []
    for name, nodes in ((OLD, old_nodes), (NEW, new_nodes)):
        pos = distinct_on(nodes.select(F.col("id").alias("node_id"), "geom"), "node_id")
        ids = node_ids.filter(F.col("snapshot") == name).select("node_id")
        sides.append(
            ids.join(pos, "node_id").select(
                F.lit(name).alias("snapshot"), "node_id",
                F.col("geom.x").alias("st_x"), F.col("geom.y").alias("st_y"),
            )
        )
    return sides[0].unionByName(sides[1])


def paired_nodes(coords: DataFrame) -> DataFrame:
    """``(node_id, st_x, st_y, st_x_2, st_y_2)`` for nodes located in both snapshots."""
    old = coords.filter(F.col("snapshot") == OLD).select("node_id", "st_x", "st_y")
    new = coords.filter(F.col("snapshot") == NEW).select(
        "node_id", F.col("st_x").alias("st_x_2"), F.col("st_y").alias("st_y_2")
    )
    return old.join(new, "node_id").select(*PAIR_COLUMNS)


def parent_ways(old_way_nodes: DataFrame) -> DataFrame:
    """Distinct ``(node_id, way_id)`` memberships; a closed way counts once."""
    return old_way_nodes.select("node_id", "way_id").distinct()


def node_parent_ways(pairs: DataFrame, old_way_nodes: DataFrame) -> DataFrame:
    """Each paired node once per distinct OLD way holding it (any way)."""
    return pairs.join(parent_ways(old_way_nodes), "node_id").select(*PAIR_COLUMNS, "way_id")


def with_displacement(df: DataFrame) -> DataFrame:
    """Adds degree deltas and the geodesic distance; drops rows with ``dist = 0``."""
    out = df.withColumns({
        "diff_x": F.col("st_x") - F.col("st_x_2"),
        "diff_y": F.col("st_y") - F.col("st_y_2"),
    })
    out = with_geodesic_distance(out, "st_x", "st_y", "st_x_2", "st_y_2", "dist")
    return out.filter(~F.coalesce(F.col("dist") == 0, F.lit(False)))


def with_line(df: DataFrame) -> DataFrame:
    """Adds the two-point line from the OLD to the NEW position."""
    return df.withColumn(
        "line",
        F.array(point(F.col("st_x"), F.col("st_y")), point(F.col("st_x_2"), F.col("st_y_2"))),
    )


def move_limit(fc: F.Column) -> F.Column:
    """Metres a node of a way of raw class ``fc`` may move unreported."""
    expr = None
    for limit in sorted(set(MOVE_LIMITS.values()), reverse=True):
        classes = [c for c, v in MOVE_LIMITS.items() if v == limit]
        cond = fc.isin(*classes)
        expr = F.when(cond, F.lit(limit)) if expr is None else expr.when(cond, F.lit(limit))
    return expr.otherwise(F.lit(DEFAULT_MOVE_LIMIT))


def with_parent_class(moves: DataFrame, old_ways: DataFrame) -> DataFrame:
    """Keeps moves whose parent is an OLD way and adds its raw class as ``fc``."""
    classes = distinct_on(
        old_ways.select(F.col("id").alias("way_id"), tag("tags", "highway").alias("fc")), "way_id"
    )
    return moves.join(classes, "way_id")


def over_limit(classified: DataFrame) -> DataFrame:
    """Moves strictly longer than their class limit; a NULL distance is kept."""
    within = F.col("dist") <= move_limit(F.col("fc"))
    return classified.filter(~F.coalesce(within, F.lit(False)))


def order_by_distance(df: DataFrame) -> DataFrame:
    """Largest move first (NULL first), then node id, then way id."""
    return df.orderBy(F.desc_nulls_first("dist"), F.asc("node_id"), F.asc("way_id"))


# --- the report plan: moved nodes first ------------------------------------


def moved_nodes(old_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """``(node_id, st_x, st_y, st_x_2, st_y_2)`` of nodes whose position changed.

    Copies are removed from both node tables before they meet, so a row
    repeated in both does not multiply.
    """
    old = old_nodes.select(F.col("id").alias("node_id"), F.col("geom.x").alias("st_x"),
                           F.col("geom.y").alias("st_y"))
    new = new_nodes.select(F.col("id").alias("node_id"), F.col("geom.x").alias("st_x_2"),
                           F.col("geom.y").alias("st_y_2"))
    # one exchange by id serves the removal of copies and the join
    old, new = (side.repartition("node_id").distinct() for side in (old, new))
    return old.join(new, "node_id").filter(
        (F.col("st_x") != F.col("st_x_2")) | (F.col("st_y") != F.col("st_y_2"))
    )


def node_moves(old_ways: DataFrame, old_way_nodes: DataFrame, old_nodes: DataFrame,
               new_roads: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Measured moves of candidate nodes, once per distinct OLD parent way.

    Columns: the displacement columns plus ``fc`` (raw OLD class of the parent,
    NULL when the parent is not in ``old_ways`` or has no class) and
    ``in_old_ways``.  Unmoved nodes never reach the membership joins.
    """
    moved = moved_nodes(old_nodes, new_nodes)
    memberships = old_way_nodes.select("way_id", "node_id").join(
        moved.select("node_id"), "node_id", "left_semi"
    )
    way_class = distinct_on(
        old_ways.select(F.col("id").alias("way_id"), tag("tags", "highway").alias("fc")), "way_id"
    ).withColumn("in_old_ways", F.lit(True))
    new_ids = _way_ids(new_roads).withColumn("is_new_road", F.lit(True))
    flagged = (
        memberships.join(way_class, "way_id", "left")
        .join(new_ids, "way_id", "left")
        .select(
            "node_id", "way_id", "fc",
            F.coalesce("in_old_ways", F.lit(False)).alias("in_old_ways"),
            F.coalesce(F.col("fc").isin(*NAVIGABLE), F.lit(False)).alias("is_old_road"),
            F.coalesce("is_new_road", F.lit(False)).alias("is_new_road"),
        )
        .dropDuplicates(["node_id", "way_id"])
    )
    per_node = Window.partitionBy("node_id")
    candidates = (
        flagged.withColumn("on_old_road", F.max("is_old_road").over(per_node))
        .withColumn("on_new_road", F.max("is_new_road").over(per_node))
        .filter(F.col("on_old_road") & F.col("on_new_road"))
        .select("node_id", "way_id", "fc", "in_old_ways")
    )
    return with_displacement(candidates.join(moved, "node_id"))


def modified_roads(moves: DataFrame) -> DataFrame:
    """The modified_roads report from ``node_moves``: moves over the parent class limit."""
    classified = with_line(moves.filter("in_old_ways"))
    return over_limit(classified).select(*REPORT_COLUMNS)


def moved_road_nodes(moves: DataFrame) -> DataFrame:
    """Each moved candidate node once, with its geodesic move; no class limit."""
    cols = PAIR_COLUMNS + ("diff_x", "diff_y", "dist")
    return distinct_on(moves.select(*cols), "node_id")
