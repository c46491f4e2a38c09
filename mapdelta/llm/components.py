"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Both keep
    components as they are and need a number of turns that grows with the
    logarithm of a component's size.  Each turn is written, so no lineage grows.
    """
    links = _oriented(links)
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    if larger:
        links = links.union(links.select("b", "a"))
    around = links.toDF("node", "next")
    smallest = around.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    moved = around.join(smallest, "node")
    if larger:
        moved = moved.where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("next").alias("a"), F.col("least").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return _oriented(moved)
