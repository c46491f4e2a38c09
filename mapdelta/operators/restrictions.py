"""Turn restrictions: deleted ones (report deleted_restrictions) and re-versioned ones (report modified_restrictions).

Members join roads on ``member_id`` with no member-type check, so a via node
whose id equals a road's id picks up that road, as the comparison rules say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on, present
from mapdelta.functions.tags import tag
from mapdelta.model import NAVIGABLE, Snapshot

RESTRICTION_COLUMNS = ("id", "version", "user_id", "tags")
MEMBER_COLUMNS = RESTRICTION_COLUMNS + ("member_id", "member_role")
LINE_COLUMNS = MEMBER_COLUMNS + ("linestring",)


def turn_restrictions(relations: DataFrame) -> DataFrame:
    """Relations whose ``type`` is exactly 'restriction': ``(id, version, user_id, tags)``."""
    trs = relations.filter(tag("tags", "type") == "restriction").select(*RESTRICTION_COLUMNS)
    return distinct_on(trs, "id")


def missing_restrictions(old_trs: DataFrame, new_trs: DataFrame) -> DataFrame:
    """OLD turn restrictions whose id is not a NEW turn restriction."""
    return old_trs.join(new_trs.select("id"), "id", "left_anti")


def changed_restrictions(old_trs: DataFrame, new_trs: DataFrame) -> DataFrame:
    """Turn restrictions in both snapshots with another version, as NEW values.

    A NULL version on either side is not a change; tags are not compared.
    """
    old_versions = old_trs.select("id", F.col("version").alias("old_version"))
    return (
        new_trs.join(old_versions, "id")
        .filter(F.col("version") != F.col("old_version"))
        .select(*RESTRICTION_COLUMNS)
    )


def restriction_members(restrictions: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member row of each restriction, any member type or role."""
    rows = distinct_on(
        members.select("relation_id", "sequence_id", "member_id", "member_role"),
        "relation_id", "sequence_id",
    )
    return restrictions.join(rows, restrictions["id"] == rows["relation_id"]).select(*MEMBER_COLUMNS)


def member_lines(member_rows: DataFrame, old_roads: DataFrame) -> DataFrame:
    """Keeps members whose id is an OLD road id, with the road's line when
    ``old_roads`` carries lines."""
    roads = old_roads.select(F.col("id").alias("member_id"), *present(old_roads, "linestring"))
    out = member_rows.join(roads, "member_id")
    return out.select(*present(out, *LINE_COLUMNS))


def deleted_restrictions(old_trs, new_trs, old_members, old_roads) -> DataFrame:
    """The deleted_restrictions report: road members of OLD turn restrictions gone from NEW."""
    rows = restriction_members(missing_restrictions(old_trs, new_trs), old_members)
    return member_lines(rows, old_roads)


def changed_restriction_lines(old_trs, new_trs, old_members, old_roads) -> DataFrame:
    """Road members of every re-versioned restriction, NEW values and OLD lines."""
    rows = restriction_members(changed_restrictions(old_trs, new_trs), old_members)
    return member_lines(rows, old_roads)


def unchanged_members(changed_lines: DataFrame, new_roads: DataFrame) -> DataFrame:
    """Member rows whose OLD line equals, point for point, the line of some NEW road.

    The equi-join hashes the whole point array, so only rows with an identical
    line meet; NULL lines never match.  One row per matching NEW road.
    """
    new_lines = new_roads.filter(F.col("linestring").isNotNull()).select(
        F.col("linestring").alias("new_line")
    )
    return changed_lines.join(new_lines, changed_lines["linestring"] == new_lines["new_line"]).select(
        *LINE_COLUMNS
    )


def modified_restrictions(changed_lines: DataFrame, new_roads: DataFrame) -> DataFrame:
    """The modified_restrictions report: drops every restriction with at least one member line unchanged in NEW.

    Existence is enough here, so the line match is a semi-join: a shape shared
    by many NEW roads never multiplies rows.
    """
    new_lines = new_roads.filter(F.col("linestring").isNotNull()).select(F.col("linestring").alias("new_line"))
    survivors = changed_lines.join(
        new_lines, changed_lines["linestring"] == new_lines["new_line"], "left_semi"
    ).select("id").distinct()
    return changed_lines.join(survivors, "id", "left_anti")


def restriction_faults(relations: DataFrame, members: DataFrame, ways: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """``(id, version, user_id, tags, fault)`` of the turn restrictions that no router can apply.

    Only members in the roles from, via and to count.  ``fault`` is the first
    that applies: ``missing_member`` (a role has none), ``not_a_road`` (a from
    or to member is no road) or ``not_joined`` (a from or to way shares no node
    with the via members; a via node stands for itself, a via way for its
    nodes).  Nodes missing from the snapshot still join ways.

    Way nodes are first reduced to the ways that restrictions name.
    """
    trs = turn_restrictions(relations)
    parts = distinct_on(members, "relation_id", "sequence_id").filter(F.col("member_role").isin("from", "via", "to"))
    parts = parts.join(trs.select(F.col("id").alias("relation_id")), "relation_id", "left_semi").select(
        "relation_id", "member_role", "member_type", "member_id").distinct()
    is_way = F.col("member_type") == "W"
    named = parts.filter(is_way).select(F.col("member_id").alias("way_id"))
    points = way_nodes.select("way_id", "node_id").join(named, "way_id", "left_semi").distinct()
    on_ways = parts.filter(is_way).join(points, F.col("member_id") == F.col("way_id")).select(
        "relation_id", "member_role", "member_id", "node_id")
    via = on_ways.filter("member_role = 'via'").select("relation_id", "node_id").union(
        parts.filter("member_role = 'via' AND member_type = 'N'").select("relation_id", "member_id"))
    joined = on_ways.filter("member_role <> 'via'").join(via, ["relation_id", "node_id"], "left_semi").select(
        "relation_id", "member_role", "member_id").distinct().withColumn("joined", F.lit(True))
    roads = distinct_on(ways.filter(tag("tags", "highway").isin(*NAVIGABLE)).select(F.col("id").alias("member_id")), "member_id")
    checked = (
        parts.join(roads.withColumn("road", F.lit(True)), "member_id", "left")
        .join(joined, ["relation_id", "member_role", "member_id"], "left")
    )
    is_end = F.col("member_role") != "via"
    is_road = is_way & F.col("road").isNotNull()
    found = checked.groupBy("relation_id").agg(
        *(F.max(F.col("member_role") == role).alias(f"has_{role}") for role in ("from", "via", "to")),
        F.max(is_end & ~is_road).alias("off_road"),
        F.max(is_end & F.col("joined").isNull()).alias("apart"),
    )
    fault = (
        F.when(~F.coalesce(F.col("has_from") & F.col("has_via") & F.col("has_to"), F.lit(False)), "missing_member")
        .when(F.col("off_road"), "not_a_road")
        .when(F.col("apart"), "not_joined")
    )
    return trs.join(found, trs["id"] == found["relation_id"], "left").select(*RESTRICTION_COLUMNS, fault.alias("fault")).filter(
        F.col("fault").isNotNull())


def broken_restrictions(old: Snapshot, new: Snapshot) -> DataFrame:
    """NEW turn restrictions with a fault, and whether the same one had any in OLD:
    ``(id, version, user_id, tags, fault, was_broken)``."""
    before, now = (restriction_faults(s.relations, s.relation_members, s.ways, s.way_nodes) for s in (old, new))
    before = before.select("id", F.lit(True).alias("was_broken"))
    return now.join(before, "id", "left").withColumn("was_broken", F.coalesce("was_broken", F.lit(False)))
