"""Signposted ramps and the ones that lost destination tags (report modified_signposts).

On-ramps are OLD motorway or trunk links whose first node lies on a surface
street; off-ramps are OLD links whose first node is a motorway junction in the
NEW node table.  A ramp is signposted when it carries a destination key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on, present
from mapdelta.functions.tags import has_any_key, like, lost_any, tag
from mapdelta.model import DEST_KEYS, EXIT_KEYS, LOSS_KEYS, MAJOR_LINKS, SURFACE
from mapdelta.operators.lines import way_lines

SIGNPOST_COLUMNS = ("id", "tags", "linestring")


def first_nodes(way_nodes: DataFrame) -> DataFrame:
    """``(way_id, node_id)`` of each way's position 0."""
    return distinct_on(
        way_nodes.filter(F.col("sequence_id") == 0).select("way_id", "node_id"), "way_id"
    )


def surface_road_nodes(old_ways: DataFrame, old_way_nodes: DataFrame) -> DataFrame:
    """``node_id`` per distinct position of a node in an OLD surface street."""
    streets = old_ways.filter(tag("tags", "highway").isin(*SURFACE)).select(F.col("id").alias("way_id"))
    positions = old_way_nodes.select("way_id", "sequence_id", "node_id").join(
        streets, "way_id", "left_semi"
    )
    return distinct_on(positions, "way_id", "sequence_id").select("node_id")


def on_ramps(old_roads: DataFrame, old_ways: DataFrame, old_way_nodes: DataFrame) -> DataFrame:
    """OLD motorway and trunk links whose first node lies on a surface street."""
    ramps = old_roads.filter(F.col("highway").isin(*MAJOR_LINKS))
    starts = first_nodes(old_way_nodes).join(
        ramps.select(F.col("id").alias("way_id")), "way_id", "left_semi"
    )
    # only which nodes lie on a surface street matters here, not their positions
    streets = old_ways.filter(tag("tags", "highway").isin(*SURFACE)).select(F.col("id").alias("way_id"))
    street_nodes = old_way_nodes.select("way_id", "node_id").join(streets, "way_id", "left_semi").select(
        "node_id"
    ).distinct()
    on_street = starts.join(street_nodes, "node_id", "left_semi")
    return ramps.join(on_street.select(F.col("way_id").alias("id")), "id", "left_semi").select(
        *present(ramps, *SIGNPOST_COLUMNS)
    )


def junction_nodes(new_nodes: DataFrame) -> DataFrame:
    """NEW nodes tagged ``highway=motorway_junction``: ``(id, tags)``."""
    return distinct_on(
        new_nodes.filter(tag("tags", "highway") == "motorway_junction").select("id", "tags"), "id"
    )


def off_ramps(old_roads: DataFrame, old_way_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """OLD links whose first node is a NEW motorway junction, with both tag maps."""
    links = old_roads.filter(F.col("highway").endswith("link")).select(
        F.col("id").alias("way_id"), F.col("tags").alias("way_tags"), *present(old_roads, "linestring")
    )
    junctions = junction_nodes(new_nodes).select(
        F.col("id").alias("node_id"), F.col("tags").alias("node_tags")
    )
    return (
        first_nodes(old_way_nodes)
        .join(junctions, "node_id")
        .join(links, "way_id")
        .select("way_id", "way_tags", "node_tags", *present(links, "linestring"))
    )


def signed_off_ramps(off: DataFrame) -> DataFrame:
    """Off-ramps with a destination key on the way and an exit key on the junction."""
    return off.filter(has_any_key("way_tags", DEST_KEYS) & has_any_key("node_tags", EXIT_KEYS)).select(
        F.col("way_id").alias("id"), F.col("way_tags").alias("tags"), *present(off, "linestring")
    )


def signposts(on: DataFrame, signed_off: DataFrame) -> DataFrame:
    """Distinct union of on-ramps and signed off-ramps that carry a destination key."""
    cols = present(on, *SIGNPOST_COLUMNS)
    both = on.select(*cols).unionByName(signed_off.select(*cols))
    return distinct_on(both.filter(has_any_key("tags", DEST_KEYS)), "id")


def lossy_signposts(signs: DataFrame, new_ways: DataFrame) -> DataFrame:
    """``lost_destinations`` without the NEW line, and without the OLD one if ``signs`` has none."""
    old = signs.select(*(F.col(c).alias(f"{c}_verify") for c in present(signs, *SIGNPOST_COLUMNS)))
    new = new_ways.select(F.col("id").alias("id_public"), F.col("tags").alias("tags_public"))
    return distinct_on(
        old.join(new, old["id_verify"] == new["id_public"])
        .filter(lost_any("tags_verify", "tags_public", LOSS_KEYS)),
        "id_verify",
    )


def lost_destinations(signs: DataFrame, new_ways: DataFrame, new_way_nodes: DataFrame,
                      new_nodes: DataFrame) -> DataFrame:
    """Signposts whose NEW way (road or not) has a NULL value for a lost key.

    The NEW line is built only for the ways that pass, so the cost of the line
    builder follows the number of findings, not the size of the NEW map.
    """
    pairs = lossy_signposts(signs, new_ways)
    lines = way_lines(new_way_nodes, new_nodes, pairs.select(F.col("id_public").alias("id"))).select(
        F.col("id").alias("id_public"), F.col("linestring").alias("linestring_public")
    )
    return pairs.join(lines, "id_public", "left").select(
        "id_public", "linestring_public", "tags_public", "id_verify", "tags_verify", "linestring_verify"
    )


def modified_signposts(lost: DataFrame) -> DataFrame:
    """The modified_signposts report: lost destinations where OLD destination is NOT LIKE NEW
    destination:street and OLD destination:street is NOT LIKE NEW destination.

    The NEW value is the pattern; a NULL on either side drops the row.
    """
    keep = (
        ~like(tag("tags_verify", "destination"), tag("tags_public", "destination:street"))
        & ~like(tag("tags_verify", "destination:street"), tag("tags_public", "destination"))
    )
    return lost.filter(keep)
