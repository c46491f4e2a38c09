"""Road tables and the road-level reports: lost names and missing roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on, present
from mapdelta.functions.tags import has_key, tag
from mapdelta.model import FUNCTIONAL_CLASS, MAJOR_LINKS, NAME_EXEMPT, NAVIGABLE
from mapdelta.operators.lines import way_lines


def highway(tags: str | Column = "tags") -> Column:
    return tag(tags, "highway")


def navigable_ways(ways: DataFrame) -> DataFrame:
    """``(id, tags, highway)`` of ways whose class is exactly a navigable one."""
    roads = ways.filter(highway().isin(*NAVIGABLE)).select("id", "tags", highway().alias("highway"))
    return distinct_on(roads, "id")


def functional_class(highway_col: Column, tags: Column) -> Column:
    """Functional class level '1' to '5'; ferries are '5' whatever their class,
    and construction or proposed keep their text."""
    expr = F.when(tag(tags, "route") == "ferry", F.lit("5"))
    by_level: dict[str, list[str]] = {}
    for cls, level in FUNCTIONAL_CLASS.items():
        by_level.setdefault(level, []).append(cls)
    for level, classes in sorted(by_level.items()):
        expr = expr.when(highway_col.isin(*classes), F.lit(level))
    return expr.otherwise(highway_col)


def road_rows(ways: DataFrame) -> DataFrame:
    """The roads of one snapshot without lines: ``(id, tags, highway, fc)``."""
    return navigable_ways(ways).select(
        "id", "tags", "highway", functional_class(F.col("highway"), F.col("tags")).alias("fc")
    )


def road_table(ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """The roads of one snapshot: ``(id, tags, highway, fc, linestring)``.

    ``highway`` is the raw class, ``fc`` the functional class and
    ``linestring`` the road's line in the same snapshot (NULL under two points).
    """
    roads = road_rows(ways)
    lines = way_lines(way_nodes, nodes, roads)
    return roads.join(lines, "id", "left").select("id", "tags", "highway", "fc", "linestring")


def name_exempt(roads: DataFrame) -> Column:
    """Classes that need no name, and roundabouts; a missing junction key is not exempt."""
    exempt = F.col("highway").isin(*NAME_EXEMPT) | (tag("tags", "junction") == "roundabout")
    return F.coalesce(exempt, F.lit(False))


def unnamed_roads(new_roads: DataFrame) -> DataFrame:
    """NEW roads with a NULL name value that are not exempt: ``(id, tags, fc, linestring)``."""
    return new_roads.filter(tag("tags", "name").isNull() & ~name_exempt(new_roads)).select(
        *present(new_roads, "id", "tags", "fc", "linestring")
    )


def deleted_names(new_roads: DataFrame, old_roads: DataFrame) -> DataFrame:
    """Unnamed NEW roads whose OLD road carried a ``name`` key (any value)."""
    named_before = old_roads.filter(has_key("tags", "name")).select("id")
    return unnamed_roads(new_roads).join(named_before, "id", "left_semi")


def missing_roads(old_roads: DataFrame, new_roads: DataFrame) -> DataFrame:
    """OLD roads whose id is no NEW road: ``(id, fc, highway, linestring)``."""
    return old_roads.join(new_roads.select("id"), "id", "left_anti").select(
        *present(old_roads, "id", "fc", "highway", "linestring")
    )


def ramp_ways(old_roads: DataFrame) -> DataFrame:
    """OLD roads whose class ends in 'link', with ``major`` for motorway and trunk links."""
    return old_roads.filter(F.col("highway").endswith("link")).select(
        *present(old_roads, "id", "tags", "linestring"), F.col("highway").isin(*MAJOR_LINKS).alias("major")
    )


def class_changes(old_roads: DataFrame, new_roads: DataFrame) -> DataFrame:
    """Roads in both snapshots whose functional class changed:
    ``(id, old_fc, new_fc, old_highway, new_highway)``.

    A class change that keeps the road navigable (a tertiary road downgraded
    to residential, a link reclassified) is not a deletion, so no other report
    shows it.  The join is on road id; both sides hold one row per id.
    """
    old = old_roads.select("id", F.col("fc").alias("old_fc"), F.col("highway").alias("old_highway"))
    new = new_roads.select("id", F.col("fc").alias("new_fc"), F.col("highway").alias("new_highway"))
    return old.join(new, "id").filter(F.col("old_fc") != F.col("new_fc")).select(
        "id", "old_fc", "new_fc", "old_highway", "new_highway"
    )
