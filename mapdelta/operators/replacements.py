"""The NEW road that took the place of each missing one, to tell redrawn roads from real deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.functions.geometry import line_segments, point_segment_distance
from mapdelta.model import DEFAULT_MOVE_LIMIT, MOVE_LIMITS
from mapdelta.operators.moves import move_limit
from mapdelta.operators.spatial import SEGMENT_FIELDS, near_segments

METRES_PER_DEGREE = 111_320.0
#: gaps closer than this are equal, in metres
SAME_GAP = 0.001


def _east(latitude: Column) -> Column:
    """Metres per degree of longitude."""
    return METRES_PER_DEGREE * F.cos(F.radians(latitude))


def _in_metres(line: str, latitude: Column) -> Column:
    return F.transform(line, lambda p: F.struct((p["x"] * _east(latitude)).alias("x"), (p["y"] * METRES_PER_DEGREE).alias("y")))


def _farthest(points: str, line: str) -> Column:
    """The greatest distance of a point to the nearest place on a line."""
    segments = line_segments(F.col(line))
    return F.array_max(F.transform(points, lambda p: F.array_min(F.transform(
        segments, lambda s: point_segment_distance(p["x"], p["y"], *(s[f] for f in SEGMENT_FIELDS))))))


def replaced_roads(missing: DataFrame, added: DataFrame) -> DataFrame:
    """``(id, highway, new_id, new_highway, gap_m)``: each missing road with a line and its replacement, if any.

    Candidates are the ``added`` roads with a line: NEW ones whose id is no OLD road's.  The gap
    between two lines is the greatest distance from a listed point of either to
    the other, on a plane scaled at the OLD line's first point.  The candidate
    with the least gap replaces the road if the gap is within the distance that
    nodes of its class may move; of equal gaps, the smallest id counts.

    A replacement passes close to the OLD line's first point, so only that point
    is looked up among the NEW segments, by grid cell; whole lines are compared
    only for the pairs found.  Within 6 km of a pole, where a degree of longitude
    has almost no length, some may be missed.
    """
    missing = missing.filter(F.col("linestring").isNotNull()).select("id", "highway", "linestring")
    drawn = added.filter(F.col("linestring").isNotNull())
    widest = max(DEFAULT_MOVE_LIMIT, *MOVE_LIMITS.values())
    reach = widest / METRES_PER_DEGREE / F.greatest(F.cos(F.radians("ay")), F.lit(0.001))
    firsts = missing.select("id", F.array(F.col("linestring")[0], F.col("linestring")[0]).alias("linestring"))
    old, new, near = near_segments(firsts, drawn, reach)
    x, y = _east(F.col("o.ay")), METRES_PER_DEGREE
    away = point_segment_distance(*(F.col(c) * k for c, k in (
        ("o.ax", x), ("o.ay", y), ("n.nax", x), ("n.nay", y), ("n.nbx", x), ("n.nby", y))))
    pairs = old.join(new, near & (away <= widest + SAME_GAP)).select("id", "new_id").distinct()

    first = F.col("linestring")[0]["y"]
    gaps = (
        pairs.join(missing, "id")
        .join(drawn.select(F.col("id").alias("new_id"), F.col("highway").alias("new_highway"), F.col("linestring").alias("new_line")), "new_id")
        .select("id", "highway", "new_id", "new_highway", _in_metres("linestring", first).alias("a"), _in_metres("new_line", first).alias("b"))
        .withColumn("gap_m", F.greatest(_farthest("a", "b"), _farthest("b", "a")))
        .withColumn("least", F.min("gap_m").over(Window.partitionBy("id")))
        .filter((F.col("least") <= move_limit(F.col("highway"))) & (F.col("gap_m") <= F.col("least") + SAME_GAP))
    )
    gap = F.when(F.col("gap_m") < SAME_GAP, 0.0).otherwise(F.col("gap_m"))
    found = gaps.groupBy("id").agg(F.min(F.struct("new_id", "new_highway", gap.alias("gap_m"))).alias("found"))
    return missing.join(found, "id", "left").select("id", "highway", "found.new_id", "found.new_highway", "found.gap_m")
