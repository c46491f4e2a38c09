"""Road length by map cell, to show where the network grew or shrank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.geodesic import with_geodesic_distance
from mapdelta.functions.geometry import line_segments

#: cells in a degree, each way; a power of two, so that borders are exact numbers
CELLS = 16


def length_by_area(old_roads: DataFrame, new_roads: DataFrame, cells: int = CELLS) -> DataFrame:
    """``(cell_x, cell_y, fc, old_m, new_m)``: metres of road per cell and functional class in both snapshots.

    Segments are cut at the cell borders; each piece gets its share of the
    segment's geodesic length.  A piece along a border belongs to the cell with
    the higher number.  Sums are built on the map side, so a crowded cell is no
    burden.
    """
    none = F.lit(0.0)
    old = _pieces(old_roads, cells).select("cell_x", "cell_y", "fc", F.col("m").alias("old_m"), none.alias("new_m"))
    new = _pieces(new_roads, cells).select("cell_x", "cell_y", "fc", none.alias("old_m"), F.col("m").alias("new_m"))
    sums = old.unionByName(new).groupBy("cell_x", "cell_y", "fc").agg(F.sum("old_m").alias("old_m"), F.sum("new_m").alias("new_m"))
    return sums.filter("old_m > 0 OR new_m > 0")


def _crossings(start: Column, end: Column, cells: int) -> Column:
    """Where a segment crosses cell borders along one axis, as shares of the segment."""
    first, last = F.ceil(F.least(start, end) * cells), F.floor(F.greatest(start, end) * cells)
    at = F.transform(F.sequence(first, last), lambda k: F.try_divide(k / F.lit(float(cells)) - start, end - start))
    return F.when((first <= last) & (start != end), at).otherwise(F.array().cast("array<double>"))


def _pieces(roads: DataFrame, cells: int) -> DataFrame:
    lined = roads.filter(F.col("linestring").isNotNull())
    segments = lined.select("fc", F.inline(line_segments(F.col("linestring")))).drop("seq")
    cuts = F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings(F.col("ax"), F.col("bx"), cells), _crossings(F.col("ay"), F.col("by"), cells))
    measured = with_geodesic_distance(segments, "ax", "ay", "bx", "by", "metres")
    cut = measured.withColumn("cuts", F.array_sort(F.transform(cuts, lambda t: F.greatest(F.least(t, F.lit(1.0)), F.lit(0.0)))))
    both = F.arrays_zip(F.slice("cuts", F.lit(1), F.size("cuts") - 1).alias("low"), F.slice("cuts", F.lit(2), F.size("cuts") - 1).alias("high"))
    pieces = cut.select("fc", "ax", "ay", "bx", "by", "metres", F.inline(both)).filter("high > low")
    middle = (F.col("low") + F.col("high")) / 2
    return pieces.select(
        *(F.floor((F.col(f"a{axis}") + (F.col(f"b{axis}") - F.col(f"a{axis}")) * middle) * cells).cast("int").alias(f"cell_{axis}") for axis in "xy"),
        "fc", (F.col("metres") * (F.col("high") - F.col("low"))).alias("m"),
    )
