"""How much of each road missing from NEW is really gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.functions.geodesic import with_geodesic_distance
from mapdelta.functions.geometry import covered_span, line_segments
from mapdelta.model import TOLERANCE
from mapdelta.operators.spatial import SEGMENT_FIELDS, near_segments


def lost_road_stretches(missing: DataFrame, new_roads: DataFrame, new_points: DataFrame | None = None,
                        tolerance: float = TOLERANCE) -> DataFrame:
    """``(id, highway, length_m, lost_m, linestring)`` for every missing road with a line.

    A point of the line is lost if no NEW road's line lies within ``tolerance``.
    Each NEW segment nearby covers one stretch of a segment; their union is
    taken along the segment, so stretches covered twice count once.  Lengths
    are geodesic; a lost share of a segment counts as that share of its length.

    ``new_points`` (NEW nodes with ``geom``) only serve to find hot cells.
    """
    lined = missing.filter(F.col("linestring").isNotNull())
    old, new, together = near_segments(lined, new_roads, tolerance, new_points=new_points)
    ends = [F.col(f"o.{f}") for f in SEGMENT_FIELDS], [F.col(f"n.n{f}") for f in SEGMENT_FIELDS]
    spans = old.join(new, together).select("o.id", *ends[0], covered_span(*ends[0], *ends[1], tolerance).alias("span"))
    spans = spans.filter(F.col("span").isNotNull()).select("id", *SEGMENT_FIELDS, "span.low", "span.high").distinct()
    along = Window.partitionBy("id", *SEGMENT_FIELDS).orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("low", F.coalesce(F.max("high").over(along), F.lit(0.0)))
    covered = spans.withColumn("more", F.greatest(F.col("high") - reached, F.lit(0.0))).groupBy("id", *SEGMENT_FIELDS).agg(
        F.least(F.sum("more"), F.lit(1.0)).alias("covered"))
    segments = lined.select("id", F.inline(line_segments(F.col("linestring"))))
    measured = with_geodesic_distance(segments, *SEGMENT_FIELDS, "metres").join(covered, ["id", *SEGMENT_FIELDS], "left")
    lost = F.col("metres") * (1 - F.coalesce("covered", F.lit(0.0)))
    lengths = measured.groupBy("id").agg(F.sum("metres").alias("length_m"), F.sum(lost).alias("lost_m"))
    return lined.join(lengths, "id").select("id", "highway", "length_m", "lost_m", "linestring")
