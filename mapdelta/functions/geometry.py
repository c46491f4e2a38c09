"""Planar geometry on points and lines as built-in column expressions.

Distances here are in the units of the coordinates (degrees), as the
tolerance test of deleted roads is.  Every division is guarded because ANSI
mode raises on a zero divisor even for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                           bx: Column, by: Column) -> Column:
    """Distance from point p to segment ab (ab may have zero length)."""
    dx, dy = bx - ax, by - ay
    len_sq = dx * dx + dy * dy
    t = F.when(len_sq == 0, F.lit(0.0)).otherwise(((px - ax) * dx + (py - ay) * dy) / len_sq)
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_cross(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when segments ab and cd cross at a point interior to both."""
    return (
        (_orient(ax, ay, bx, by, cx, cy) * _orient(ax, ay, bx, by, dx, dy) < 0)
        & (_orient(cx, cy, dx, dy, ax, ay) * _orient(cx, cy, dx, dy, bx, by) < 0)
    )


def _on_segment(px, py, ax, ay, bx, by) -> Column:
    """True when p lies exactly on segment ab (collinear and inside its box)."""
    return (
        (_orient(ax, ay, bx, by, px, py) == 0)
        & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Least distance between segments ab and cd; exactly 0 when they touch or cross.

    Without a proper crossing the least distance is reached at an end point of
    one of the two segments, so four point-to-segment distances suffice.
    """
    ends = F.least(
        point_segment_distance(ax, ay, cx, cy, dx, dy),
        point_segment_distance(bx, by, cx, cy, dx, dy),
        point_segment_distance(cx, cy, ax, ay, bx, by),
        point_segment_distance(dx, dy, ax, ay, bx, by),
    )
    touch = (
        segments_cross(ax, ay, bx, by, cx, cy, dx, dy)
        | _on_segment(cx, cy, ax, ay, bx, by) | _on_segment(dx, dy, ax, ay, bx, by)
        | _on_segment(ax, ay, cx, cy, dx, dy) | _on_segment(bx, by, cx, cy, dx, dy)
    )
    return F.when(touch, F.lit(0.0)).otherwise(ends)


def _between(start: Column, slope: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Where ``start + slope * t`` lies between two values: first and last t (first > last: nowhere)."""
    at_low, at_high = F.try_divide(low - start, slope), F.try_divide(high - start, slope)
    inside = (start >= low) & (start <= high)
    first = F.when(slope != 0, F.least(at_low, at_high)).when(inside, F.lit(0.0)).otherwise(F.lit(2.0))
    last = F.when(slope != 0, F.greatest(at_low, at_high)).when(inside, F.lit(1.0)).otherwise(F.lit(-1.0))
    return first, last


def covered_span(ax, ay, bx, by, cx, cy, dx, dy, radius: float) -> Column:
    """The part of segment ab within ``radius`` of segment cd: ``struct(low, high)`` as shares of ab, NULL if none.

    The points within the radius form two discs at the ends of cd and a strip
    between them.  Together they are convex, so what they cover of ab is one
    stretch, from the first to the last point that any of them covers.
    """
    ux, uy, vx, vy = bx - ax, by - ay, dx - cx, dy - cy
    length_sq, other_sq = ux * ux + uy * uy, vx * vx + vy * vy
    spans = []
    for px, py in ((cx, cy), (dx, dy)):
        wx, wy = ax - px, ay - py
        across = wx * uy - wy * ux
        half = F.sqrt(F.greatest(length_sq * radius * radius - across * across, F.lit(0.0)))
        hit = length_sq * radius * radius >= across * across
        middle = -(wx * ux + wy * uy)
        spans.append((hit, F.try_divide(middle - half, length_sq), F.try_divide(middle + half, length_sq)))
    wx, wy = ax - cx, ay - cy
    along = _between(wx * vx + wy * vy, ux * vx + uy * vy, F.lit(0.0), other_sq)
    reach = F.sqrt(other_sq) * radius
    aside = _between(wx * vy - wy * vx, ux * vy - uy * vx, -reach, reach)
    spans.append((other_sq > 0, F.greatest(along[0], aside[0]), F.least(along[1], aside[1])))
    # each stretch is cut to ab before they are joined; an empty one counts for neither end
    cut = [(hit & (low <= high) & (low <= 1) & (high >= 0), F.greatest(low, F.lit(0.0)), F.least(high, F.lit(1.0))) for hit, low, high in spans]
    low = F.least(*(F.when(hit, low) for hit, low, _ in cut))
    high = F.greatest(*(F.when(hit, high) for hit, _, high in cut))
    return F.when(low.isNotNull(), F.struct(low.alias("low"), high.alias("high")))


def line_or_null(points: Column) -> Column:
    """The line when it has at least two points, else NULL."""
    return F.when(F.size(points) >= 2, points)


def line_segments(line: Column) -> Column:
    """Array of struct(seq, ax, ay, bx, by), one per consecutive point pair."""
    return F.transform(
        F.sequence(F.lit(0), F.size(line) - 2),
        lambda i: F.struct(
            i.alias("seq"),
            line[i]["x"].alias("ax"), line[i]["y"].alias("ay"),
            line[i + 1]["x"].alias("bx"), line[i + 1]["y"].alias("by"),
        ),
    )


def _num(c: Column) -> Column:
    return c.cast("string")


def line_wkt(line: Column) -> Column:
    """WKT text ``LINESTRING(x y, x y, ...)``; NULL for a NULL line."""
    body = F.array_join(F.transform(line, lambda p: F.concat_ws(" ", _num(p["x"]), _num(p["y"]))), ", ")
    return F.when(line.isNotNull(), F.concat(F.lit("LINESTRING("), body, F.lit(")")))
