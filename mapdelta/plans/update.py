"""Brings a stored comparison up to date after edits to NEW, from the edits alone.

The comparison's folder holds the six reports and the shared tables they were
made from.  For each table the edits give a set of ids whose rows may differ;
only these rows are computed again, by the operators of the full comparison,
and all others are taken over as stored.  OLD never changes, so:

- a NEW line changes with its way or one of its nodes;
- ``deleted_roads`` changes for edited ways and for missing roads near a NEW
  line as it was or as it is;
- ``modified_roads`` changes for edited nodes and for the nodes of OLD ways that
  became a NEW road or ceased to be one;
- ``modified_restrictions`` changes for edited relations and where a member's OLD
  line equals a NEW line as it was or as it is;
- ``modified_signposts`` changes with the NEW way and with the junction at the
  start of the OLD one.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.model import TABLES, Snapshot
from mapdelta.operators import moves, restrictions, roads, signposts, spatial
from mapdelta.operators.changes import Edits
from mapdelta.plans import pipeline
from mapdelta.plans.compare import Comparison
from mapdelta.sources import commit
from mapdelta.sources.tables import stored, stored_all


def _ids(*frames: DataFrame) -> DataFrame:
    """The distinct ids in the first columns of all frames."""
    return reduce(DataFrame.union, (f.select(F.col(f.columns[0]).alias("id")) for f in frames)).distinct()


def _having(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    return df.join(ids.select(F.col("id").alias(key)), key, "left_semi").select(*df.columns)


def _without(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    return df.join(ids.select(F.col("id").alias(key)), key, "left_anti").select(*df.columns)


def update_comparison(old: Snapshot, before: Snapshot, edits: Edits, earlier: str, root: str) -> DataFrame:
    """Updates the comparison of ``old`` with ``before`` stored under ``earlier`` (by
    ``pipeline.compare``) for the edits to ``before``, and commits it under ``root``.

    ``root`` then holds all that the next update needs.  ``earlier`` is only
    read, so a stopped run is simply run again.  Returns each distinct finding
    of either comparison: ``(report, id, member_id, status)``, where ``status``
    is ``new``, ``gone`` or ``kept``.
    """
    spark = old.nodes.sparkSession
    used = [t for t in TABLES if t not in ("relation_members", "users")]  # no report reads these two of NEW
    own = stored_all({f"edited-{t}": edits.ids[t] for t in used} | {f"rows-{t}": edits.rows.table(t) for t in used})
    edits = Edits(edits.ids | {t: own[f"edited-{t}"] for t in used}, replace(edits.rows, **{t: own[f"rows-{t}"] for t in used}))
    after = edits.apply(before)
    nodes, relations = edits.ids["nodes"], edits.ids["relations"]
    edited_ways = _ids(edits.ids["ways"], edits.ids["way_nodes"])
    redrawn = stored(_ids(edited_ways, _having(before.way_nodes, nodes, "node_id").select("way_id")), "redrawn-ways")

    # the shared tables
    old_roads, new_roads, signs = (commit.read(spark, earlier, name) for name in pipeline.SHARED_TABLES)
    own_nodes = _having(after.way_nodes, redrawn, "way_id")
    rebuilt = roads.road_table(
        _having(after.ways, redrawn), own_nodes, _having(after.nodes, _ids(own_nodes.select("node_id"))))
    rebuilt = stored(rebuilt, "redrawn-roads")
    redrawn_lines = _having(new_roads, redrawn).unionByName(rebuilt)  # as they were and as they are
    starts = _having(signposts.first_nodes(old.way_nodes), nodes, "node_id").select("way_id")
    resigned = stored(_ids(redrawn, starts), "edited-signposts")
    c = Comparison(old, after).use(old_roads=_having(old_roads, resigned))
    pipeline.publish_all({
        "old_roads": old_roads,
        "new_roads": _without(new_roads, redrawn).unionByName(rebuilt),
        "signposts": _without(signs, resigned).unionByName(c.signposts),
    }, root)
    shared = {name: commit.read(spark, root, name) for name in pipeline.SHARED_TABLES}

    def comparison(old_side: Snapshot = old, **narrowed: DataFrame) -> Comparison:
        return Comparison(old_side, after).use(**(shared | narrowed))

    # which findings of each report to redo: their key, the ids affected, and their rows as they are now
    full = comparison()
    reclassed = _having(old.way_nodes, edits.ids["ways"], "way_id").select("node_id")
    missing, displaced, changed = stored_all({
        "missing-roads": full.missing_roads,
        "edited-positions": _ids(nodes, reclassed),
        "changed-restriction-lines": full.changed_restriction_lines,
    }).values()
    same_line = changed.join(redrawn_lines.select("linestring"), "linestring", "left_semi").select("id")
    beside, reshaped = stored_all({
        "edited-surroundings": _ids(edited_ways, spatial.hidden_roads(missing, redrawn_lines)),
        "edited-restrictions": _ids(relations, same_line),
    }).values()
    redone = {
        "deleted_roads": ("id", beside, spatial.deleted_roads(_having(missing, beside), shared["new_roads"])),
        "deleted_restrictions": ("id", relations, comparison(
            old_restrictions=_having(full.old_restrictions, relations)).deleted_restrictions()),
        "deleted_names": ("id", redrawn, comparison(new_roads=rebuilt).deleted_names()),
        "modified_roads": ("node_id", displaced, moves.modified_roads(
            comparison(replace(old, nodes=_having(old.nodes, displaced))).node_moves)),
        "modified_restrictions": ("id", reshaped, restrictions.modified_restrictions(
            _having(changed, reshaped), shared["new_roads"])),
        "modified_signposts": ("id_verify", resigned, comparison(
            signposts=_having(shared["signposts"], resigned)).modified_signposts()),
    }
    updated = {
        name: _without(commit.read(spark, earlier, name), ids, key).unionByName(rows)
        for name, (key, ids, rows) in redone.items()
    }
    updated["modified_roads"] = moves.order_by_distance(updated["modified_roads"])
    pipeline.publish_all(updated, root)
    return finding_status(pipeline.stored_keys(spark, earlier), pipeline.stored_keys(spark, root))


def finding_status(earlier: DataFrame, updated: DataFrame) -> DataFrame:
    """Each distinct finding of two lists of ``(report, id, member_id)`` with its ``status``."""
    sides = earlier.withColumn("side", F.lit(1)).unionByName(updated.withColumn("side", F.lit(2)))
    status = F.element_at(F.array(F.lit("gone"), F.lit("new"), F.lit("kept")), F.bit_or("side"))
    return sides.groupBy("report", "id", "member_id").agg(status.alias("status"))
