"""Deleted roads (report deleted_roads): missing OLD roads with no NEW road nearby.

A spatial theta join would plan as a nested loop, so both sides are cut into
segments and each segment is tagged with the grid cells its bounding box
touches.  The missing-road side (small) grows its boxes by the tolerance, so a
pair of segments within the tolerance always shares a cell.  The join is then
an equi-join on the cell with the exact segment distance as its condition.
Long segments are split into pieces no longer than a cell before the cells are
listed, so a long diagonal covers a number of cells linear in its length.

A cell can be hot (a dense city centre, or bad data piled up at one spot).
The load of each cell is counted first, for missing roads by their segments and
for NEW roads by the NEW node positions when they are given (one scan with
map-side aggregation, no joins) or else by their segments.  A side that holds
more than ``CELL_TARGET`` in a cell is split there into salted shards of about
that size, and the other side is copied to every shard.  The table of hot cells
has at most ``rows / CELL_TARGET`` rows, a bound that holds by construction, so
it is broadcast.  The estimate only decides how finely a cell is split, never
which rows match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.geometry import line_segments, point_segment_distance, segment_distance, segments_cross
from mapdelta.model import TOLERANCE

CELL = 0.001
# NEW segments one join task should meet per cell before the cell is split.
CELL_TARGET = 200_000
# Slack added to every box so rounding in piece end points never loses a cell.
_SLACK = 1e-9

SEGMENT_FIELDS = ("ax", "ay", "bx", "by")


def segment_cells(df: DataFrame, keys: list[str], grow: float | Column, cell: float = CELL) -> DataFrame:
    """One row per (key..., segment, cell): ``keys + ax, ay, bx, by, cx, cy``.

    ``df`` holds ``keys`` and a non-NULL ``linestring``.  Each segment keeps its
    exact end points; only the cell listing uses the split pieces.  Boxes grow by
    ``grow`` degrees, a number or an expression over the end points.  The cells
    come from three generators (piece, column, row), which stay in generated
    code; a cell shared by two adjacent pieces of one long segment is listed
    twice, which neither join minds.
    """
    segs = df.select(*keys, F.explode(line_segments(F.col("linestring"))).alias("s")).select(
        *keys, *(F.col(f"s.{f}").alias(f) for f in SEGMENT_FIELDS)
    )
    ax, ay, bx, by = (F.col(f) for f in SEGMENT_FIELDS)
    pieces = F.greatest(F.lit(1), F.ceil(F.hypot(bx - ax, by - ay) / cell).cast("int"))
    margin = grow + _SLACK
    j = F.col("__piece")
    n = F.col("__pieces")
    x0, x1 = ax + (bx - ax) * (j / n), ax + (bx - ax) * ((j + 1) / n)
    y0, y1 = ay + (by - ay) * (j / n), ay + (by - ay) * ((j + 1) / n)
    out = (
        segs.withColumn("__pieces", pieces)
        .withColumn("__piece", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("cx", F.explode(F.sequence(
            F.floor((F.least(x0, x1) - margin) / cell), F.floor((F.greatest(x0, x1) + margin) / cell))))
        .withColumn("cy", F.explode(F.sequence(
            F.floor((F.least(y0, y1) - margin) / cell), F.floor((F.greatest(y0, y1) + margin) / cell))))
    )
    return out.select(*keys, *SEGMENT_FIELDS, "cx", "cy")


def hot_cells(points: DataFrame, cell: float, target: int) -> DataFrame:
    """``(cx, cy, shards)`` of cells holding more than ``target`` points."""
    return _crowded(points.select(F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy")), target)


def _crowded(cells: DataFrame, target: int) -> DataFrame:
    return (
        cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > target)
        .select("cx", "cy", F.ceil(F.col("n") / target).cast("int").alias("shards"))
    )


def near_segments(missing: DataFrame, new_roads: DataFrame, tolerance: float | Column = TOLERANCE, cell: float = CELL,
                  target: int = CELL_TARGET, new_points: DataFrame | None = None) -> tuple:
    """Segments of missing roads (``o``), of NEW roads (``n``) and the condition under which two may be near.

    NEW segments outside the cells of missing roads are dropped first.  Where
    either side crowds a cell, it is split into shards there and the other side
    is copied to each, so no task holds all segments of a cell.
    """
    old = segment_cells(
        missing.filter(F.col("linestring").isNotNull()).select("id", "linestring"), ["id"], tolerance, cell
    )
    new = segment_cells(
        new_roads.filter(F.col("linestring").isNotNull()).select(F.col("id").alias("new_id"), "linestring"),
        ["new_id"], 0.0, cell,
    ).select("new_id", *(F.col(f).alias(f"n{f}") for f in SEGMENT_FIELDS), "cx", "cy")
    new = new.join(old.select("cx", "cy").distinct(), ["cx", "cy"], "left_semi")
    hot = hot_cells(new_points.select("geom.x", "geom.y"), cell, target) if new_points is not None else _crowded(new, target)
    hot = hot.withColumnRenamed("shards", "new_shards").join(
        _crowded(old, target).withColumnRenamed("shards", "old_shards"), ["cx", "cy"], "full_outer")
    sides = []
    for side, own, other in ((old, "old", "new"), (new, "new", "old")):
        rows = [c for c in side.columns if c not in ("cx", "cy")]
        shards = {name: F.coalesce(F.col(f"{name}_shards"), F.lit(1)) for name in ("old", "new")}
        sides.append(
            side.join(F.broadcast(hot), ["cx", "cy"], "left")
            .withColumn(f"{own}_salt", F.pmod(F.xxhash64(*rows), shards[own]).cast("int"))
            .withColumn(f"{other}_salt", F.explode(F.sequence(F.lit(0), shards[other] - 1)))
            .drop("old_shards", "new_shards")
        )
    o, n = sides[0].alias("o"), sides[1].alias("n")
    keys = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in ("cx", "cy", "old_salt", "new_salt")]
    return o, n, keys[0] & keys[1] & keys[2] & keys[3]


def _near_pairs(missing: DataFrame, new_roads: DataFrame, tolerance: float, cell: float,
                target: int = CELL_TARGET, new_points: DataFrame | None = None) -> tuple:
    """``near_segments`` with the exact distance of two segments."""
    o, n, cond = near_segments(missing, new_roads, tolerance, cell, target, new_points)
    dist = segment_distance(*(F.col(f"o.{f}") for f in SEGMENT_FIELDS), *(F.col(f"n.n{f}") for f in SEGMENT_FIELDS))
    return o, n, cond, dist


def deleted_roads(missing: DataFrame, new_roads: DataFrame, tolerance: float = TOLERANCE,
                  cell: float = CELL, target: int = CELL_TARGET, new_points: DataFrame | None = None) -> DataFrame:
    """The deleted_roads report: missing roads with a line and no NEW road line within ``tolerance``.

    ``new_points`` (NEW nodes with ``geom``) only serve to find hot cells.
    """
    return (
        missing.filter(F.col("linestring").isNotNull())
        .join(hidden_roads(missing, new_roads, tolerance, cell, target, new_points), "id", "left_anti")
        .select("id", "highway", "linestring")
    )


def hidden_roads(missing: DataFrame, new_roads: DataFrame, tolerance: float = TOLERANCE,
                 cell: float = CELL, target: int = CELL_TARGET, new_points: DataFrame | None = None) -> DataFrame:
    """``id`` of the missing roads with a NEW road line within ``tolerance``."""
    old, new, cond, dist = _near_pairs(missing, new_roads, tolerance, cell, target, new_points)
    return old.join(new, cond & (dist <= tolerance), "left_semi").select("id").distinct()


def deleted_road_neighbours(missing: DataFrame, new_roads: DataFrame, tolerance: float = TOLERANCE,
                            cell: float = CELL, target: int = CELL_TARGET,
                            new_points: DataFrame | None = None) -> DataFrame:
    """Each (missing road, NEW road) pair within ``tolerance``, with the least distance."""
    old, new, cond, dist = _near_pairs(missing, new_roads, tolerance, cell, target, new_points)
    pairs = (
        old.join(new, cond & (dist <= tolerance))
        .select(F.col("o.id").alias("id"), F.col("n.new_id").alias("new_id"), dist.alias("d"))
        .groupBy("id", "new_id")
        .agg(F.min("d").alias("distance"))
    )
    old_info = missing.select("id", "highway")
    new_info = new_roads.select(F.col("id").alias("new_id"), F.col("highway").alias("new_highway"))
    return pairs.join(old_info, "id").join(new_info, "new_id").select(
        "id", "highway", "new_id", "new_highway", "distance"
    )


# --- polygon buffer -----------------------------------------------------------

QUAD_SEGMENTS = 8
_STEP = math.pi / (2 * QUAD_SEGMENTS)


def _in_capsule(px, py, ax, ay, bx, by, radius: float) -> Column:
    """Whether p lies in the buffer polygon of segment ab.

    The polygon's sides run at exactly ``radius`` from the segment; its round
    ends are arcs of a regular polygon with ``QUAD_SEGMENTS`` edges per quarter
    circle whose vertices sit at the segment's perpendicular and every
    ``pi / (2 * QUAD_SEGMENTS)`` from there, so its radius in a direction at
    angle psi past a vertex is ``radius * cos(step/2) / cos(psi - step/2)``.
    """
    dx, dy = bx - ax, by - ay
    len_sq = dx * dx + dy * dy
    t = F.when(len_sq == 0, F.lit(0.0)).otherwise(((px - ax) * dx + (py - ay) * dy) / len_sq)
    side = (t > 0) & (t < 1)
    ex = F.when(t <= 0, ax).otherwise(bx)
    ey = F.when(t <= 0, ay).otherwise(by)
    vx, vy = px - ex, py - ey
    heading = F.when(len_sq == 0, F.lit(0.0)).otherwise(F.atan2(dy, dx))
    psi = F.pmod(F.atan2(vy, vx) - heading, F.lit(_STEP))
    reach = radius * math.cos(_STEP / 2) / F.cos(psi - _STEP / 2)
    cap = F.hypot(vx, vy) <= reach
    return F.when(side, point_segment_distance(px, py, ax, ay, bx, by) <= radius).otherwise(cap)


def _closest_on(px, py, ax, ay, bx, by) -> tuple[Column, Column]:
    dx, dy = bx - ax, by - ay
    len_sq = dx * dx + dy * dy
    t = F.when(len_sq == 0, F.lit(0.0)).otherwise(((px - ax) * dx + (py - ay) * dy) / len_sq)
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return ax + t * dx, ay + t * dy


def deleted_roads_polygon_buffer(missing: DataFrame, new_roads: DataFrame, tolerance: float = TOLERANCE,
                                 cell: float = CELL, new_points: DataFrame | None = None) -> DataFrame:
    """deleted_roads with the buffer drawn as a polygon of 8 segments per quarter circle.

    The polygon lies between ``tolerance * cos(pi/32)`` and ``tolerance`` from
    the line, so the result differs from ``deleted_roads`` only for roads whose
    nearest NEW road lies in that thin outer band.
    """
    old, new, cond, dist = _near_pairs(missing, new_roads, tolerance, cell, CELL_TARGET, new_points)
    a = tuple(F.col(f"o.{f}") for f in SEGMENT_FIELDS)
    c = tuple(F.col(f"n.n{f}") for f in SEGMENT_FIELDS)
    qa = _closest_on(a[0], a[1], *c)
    qb = _closest_on(a[2], a[3], *c)
    hides = (
        segments_cross(*a, *c)
        | (dist <= tolerance * math.cos(_STEP / 2))
        | _in_capsule(c[0], c[1], *a, tolerance)
        | _in_capsule(c[2], c[3], *a, tolerance)
        | _in_capsule(qa[0], qa[1], *a, tolerance)
        | _in_capsule(qb[0], qb[1], *a, tolerance)
    )
    hidden = old.join(new, cond & (dist <= tolerance) & hides, "left_semi").select("id").distinct()
    return (
        missing.filter(F.col("linestring").isNotNull())
        .join(hidden, "id", "left_anti")
        .select("id", "highway", "linestring")
    )
