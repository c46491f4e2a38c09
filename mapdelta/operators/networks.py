"""The road network as connected parts, and roads that edits cut off from theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on
from mapdelta.operators.roads import highway, navigable_ways
from mapdelta.sources.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``(id, part)`` for every id of ``links (a, b)``; part is the smallest id it is linked with, directly or not.

    In every turn each id moves to the neighbour (or itself) that comes first in
    an order drawn anew, and links are kept between the places reached.  About
    half of all ids are left each time, even of a long chain, so all turns
    together cost little more than the first.  A turn only takes a least value
    for each id, so an id with very many links is no burden.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    turns: list[DataFrame] = []
    while not links.isEmpty():
        rank = F.xxhash64("b", F.lit(len(turns)))
        both = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b")
        # an id is its own neighbour, so that the first of all stays where it is
        near = both.union(both.select("a", "a")).groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b"))["b"].alias("to"))
        turn = stored(near, "moves")
        turns.append(turn)
        moved = links.join(turn.toDF("a", "to_a"), "a").join(turn.toDF("b", "to_b"), "b")
        links = stored(
            moved.filter("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not turns:
        return links.select(F.col("a").alias("id"), F.col("b").alias("part"))
    place = turns[-1].toDF("id", "place")
    for turn in reversed(turns[:-1]):
        later = place.toDF("to", "place")
        place = turn.join(later, "to", "left").select(F.col("a").alias("id"), F.coalesce("place", "to").alias("place"))
    place = stored(place, "places")
    return place.join(place.groupBy("place").agg(F.min("id").alias("part")), "place").select("id", "part")


def road_parts(ways: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """``(id, highway, part)`` of every road: part is the smallest id of all roads it is connected with.

    Roads are connected where they share a node, directly or through further
    roads.  Each road at a node is linked with the node's first road only, so
    links never outnumber way nodes.
    """
    roads = navigable_ways(ways).select("id", "highway")
    at = way_nodes.select("way_id", "node_id").join(roads.select(F.col("id").alias("way_id")), "way_id", "left_semi")
    first = at.groupBy("node_id").agg(F.min("way_id").alias("first"), F.max("way_id").alias("last")).filter("first < last")
    links = at.join(first, "node_id").select(F.col("way_id").alias("a"), F.col("first").alias("b"))
    return roads.join(connected(links), "id", "left").withColumn("part", F.coalesce("part", "id"))


def severed_roads(old_parts: DataFrame, new_parts: DataFrame) -> DataFrame:
    """Surviving roads cut off from the network they were connected to: ``(id, highway, old_part, new_part, roads)``.

    Both arguments are ``road_parts``.  The surviving roads of an OLD part are
    grouped by their NEW part.  The group with most roads stays, on a tie the
    one with the smallest road id; all others are cut off.  ``roads`` is the
    size of the road's group, ``highway`` its NEW class.
    """
    both = old_parts.select("id", F.col("part").alias("old_part")).join(new_parts.withColumnRenamed("part", "new_part"), "id")
    both = stored(both, "surviving-roads")
    groups = both.groupBy("old_part", "new_part").agg(F.count("*").alias("roads"), F.min("id").alias("first"))
    stays = groups.groupBy("old_part").agg(F.max(F.struct("roads", (-F.col("first")).alias("first"), "new_part"))["new_part"].alias("stays"))
    cut = groups.join(stays, "old_part").filter("new_part <> stays").select("old_part", "new_part", "roads")
    return both.join(cut, ["old_part", "new_part"]).select("id", "highway", "old_part", "new_part", "roads")
