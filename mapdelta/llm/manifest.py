"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are the leaves of one tree for each group; the groups' top hashes are the
leaves of a last tree, whose top is the root.  Every node carries the interval
of leaf ranks it covers.  Levels are handled in buckets of ``LEVELS``: a node
finds its ancestor at the top of its bucket as the node whose interval
contains its own, and inside a bucket the siblings of a node are the nodes in
the difference of its parent's interval and its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.tables import stored

FANOUT = 3
#: levels that one exchange climbs
LEVELS = 5
BLOCK = FANOUT**LEVELS

PROOF = "array<struct<before: string, after: string>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 over the columns: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*(F.encode(p, "utf-8") for p in parts)), 256)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot, root, proof`` to every row of ``leaves (grp, key, leaf)``.

    ``grp`` is the group's name, ``key`` orders the rows of a group and ``leaf``
    is a row's hash.  Up to three neighbours at a time become the hash of their
    hashes in a row, until one is left.  ``proof`` lists the hashes before and
    after a node among those neighbours, from the leaf up to the root.  Nulls
    come first in both orders; rows with the same key are ordered by their hash.
    Other columns are kept, but those named like the added ones are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    kept = leaves.columns
    # each group's name as a string that sorts like it and is never null
    tree = F.coalesce(F.concat(F.lit("="), F.col("grp").cast("string")), F.lit(""))
    nodes = _ranked(leaves.withColumns({"__tree": tree, "__hash": F.col("leaf")}), "key", "leaf")
    levels = _climb(nodes)
    groups = _ranked(levels[-1].select(F.lit("").alias("__tree"), F.col("__tree").alias("__name"), "__hash"), "__name")
    top_levels = _climb(groups)
    root = top_levels[-1].select("__hash").first()
    none = F.array().cast(PROOF)
    subroots = _descend(top_levels, top_levels[-1].select("__tree", "__rank", none.alias("__up"), F.lit("").alias("subroot")))
    upper = subroots.select(F.col("__name").alias("__tree"), F.lit(0).cast("long").alias("__rank"), F.col("__up"), F.col("__hash").alias("subroot"))
    found = _descend(levels, upper)
    return found.select(*kept, "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), F.col("__up").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash leads to with a proof."""
    return F.aggregate(proof, leaf, lambda h, p: F.sha2(F.concat(p["before"], h, p["after"]).cast("binary"), 256))


def proof_text(proof: Column) -> Column:
    """All hashes of a proof in a row."""
    return F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), "")


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``__rank``, the place of each row in its tree (from 0), and ``__size``, the tree's number of rows.

    Rows are sorted over the whole cluster and numbered by partition, so a tree
    may hold most of all rows.
    """
    rows = stored(rows.withColumn("__row", F.monotonically_increasing_id()), "manifest-rows")
    by = ["__tree", *(F.col(c).asc_nulls_first() for c in order), "__row"]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("__row").withColumn("__at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("__part", F.shiftright("__at", 33)), "manifest-order")
    counts = placed.groupBy("__tree", "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    # one row for each partition that holds a part of the tree
    tree = Window.partitionBy("__tree")
    before = F.coalesce(F.sum("__n").over(tree.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumns({"__before": before, "__size": F.sum("__n").over(tree)}).drop("__n")
    return placed.join(counts, ["__tree", "__part"]).withColumn("__rank", F.col("__at") - F.col("__first") + F.col("__before")).drop(
        "__part", "__at", "__first", "__before"
    )


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the bottom of each bucket of levels, up to one node for each tree."""
    levels = [stored(nodes, "manifest-nodes")]
    while (levels[-1].agg(F.max("__size")).first()[0] or 0) > 1:
        blocks = levels[-1].select("__tree", "__rank", "__size", "__hash").groupBy("__tree", F.floor(F.col("__rank") / BLOCK).alias("__block"))
        tops = blocks.applyInArrow(_top, "__tree string, __rank long, __size long, __hash string")
        levels.append(stored(tops, "manifest-nodes"))
    return levels


def _descend(levels: list[DataFrame], upper: DataFrame) -> DataFrame:
    """Hands proofs down: ``upper (__tree, __rank, __up, subroot)`` are those of the highest nodes."""
    found = levels[-1].join(upper, ["__tree", "__rank"])
    for nodes in reversed(levels[:-1]):
        above = found.select("__tree", F.col("__rank").alias("__block"), "__up", "subroot").groupBy("__tree", "__block")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", __up {PROOF}, subroot string"
        # nodes meet the one above whose interval of ranks contains theirs
        inside = nodes.groupBy("__tree", F.floor(F.col("__rank") / BLOCK).alias("__block"))
        found = inside.cogroup(above).applyInArrow(_extend, schema)
    return found


class _Levels:
    """All nodes of one block, level by level: first leaf rank of each, and its hash."""

    def __init__(self, table: pa.Table):
        rank = table.column("__rank").to_numpy()
        self.order = np.argsort(rank)
        hashes = [h.as_py() for h in table.column("__hash").take(pa.array(self.order))]
        lows, width = rank[self.order], 1
        self.levels = [(lows, hashes)]
        # a tree that fits in one block ends at its top, a larger one at the block's
        whole = table.column("__size")[0].as_py() <= BLOCK
        while len(hashes) > 1 if whole else len(self.levels) <= LEVELS:
            width *= FANOUT
            parents = np.unique(lows // width * width)
            at = np.append(np.searchsorted(lows, parents), len(lows)).tolist()
            hashes = [hashlib.sha256("".join(hashes[i:j]).encode()).hexdigest() for i, j in zip(at[:-1], at[1:], strict=True)]
            lows = parents
            self.levels.append((lows, hashes))

    def proofs(self) -> list[list[dict[str, str]]]:
        """The siblings of each leaf of the block and of its ancestors, in order of rank."""
        above: list[list[dict[str, str]]] = [[]]
        for (lows, hashes), (parents, _) in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            # a parent's interval holds its children; without the child's own they are the siblings
            parent = np.searchsorted(parents, lows, "right") - 1
            first = np.searchsorted(lows, parents)
            last = np.append(first[1:], len(lows))
            above = [
                [{"before": "".join(hashes[i:n]), "after": "".join(hashes[n + 1 : j])}, *above[p]]
                for n, (p, i, j) in enumerate(zip(parent.tolist(), first[parent].tolist(), last[parent].tolist(), strict=True))
            ]
        return above


def _top(table: pa.Table) -> pa.Table:
    size = table.column("__size")[0].as_py()
    return pa.table({
        "__tree": table.column("__tree")[:1], "__rank": pa.array([table.column("__rank")[0].as_py() // BLOCK]),
        "__size": pa.array([-(-size // BLOCK)]), "__hash": pa.array([_Levels(table).levels[-1][1][0]]),
    })


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Puts the proofs inside a block before that of the block's top."""
    block = _Levels(nodes)
    top, subroot = above.column("__up")[0].as_py(), above.column("subroot")[0].as_py()
    proofs = pa.array([own + top for own in block.proofs()], above.schema.field("__up").type)
    return nodes.take(pa.array(block.order)).append_column("__up", proofs).append_column("subroot", pa.array([subroot] * len(nodes)))
