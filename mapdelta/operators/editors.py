"""Editor activity between the snapshots: who created and who modified what.

The tool exists to verify edits, so a per-editor summary says whose edits the
reports are about.  Attribution uses the NEW metadata (the last editor); a
deletion leaves no editor in a snapshot and is not attributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on
from mapdelta.functions.tags import sorted_entries
from mapdelta.model import Snapshot
from mapdelta.operators.changes import entities
from mapdelta.operators.lines import way_geometries

KINDS = (("node", "nodes"), ("way", "ways"), ("relation", "relations"))


def editor_activity(old: Snapshot, new: Snapshot) -> DataFrame:
    """``(user_id, name, kind, created, modified)`` per NEW editor and entity kind.

    created: NEW entities in their first version whose id is absent from OLD;
    modified: entities in both whose version changed, and those absent from OLD
    that someone edited after their first version (a NULL version is no change).
    One editor can hold a large share of all rows (an import account); the
    counts are summed map-side before the shuffle on editor, so that editor
    never lands whole in one task.
    """
    parts = []
    for kind, table in KINDS:
        before = distinct_on(old.table(table).select("id", F.col("version").alias("old_version")), "id")
        before = before.withColumn("in_old", F.lit(True))
        after = distinct_on(new.table(table).select("id", "version", "user_id"), "id")
        joined = after.join(before, "id", "left")
        parts.append(joined.select(
            "user_id", F.lit(kind).alias("kind"),
            F.coalesce(F.col("in_old").isNull() & (F.col("version") == 1), F.lit(False)).cast("long").alias("created"),
            F.coalesce(F.when(F.col("in_old"), F.col("version") != F.col("old_version")).otherwise(F.col("version") > 1), F.lit(False))
            .cast("long").alias("modified"),
        ))
    edits = reduce(DataFrame.unionByName, parts)
    counts = (
        edits.groupBy("user_id", "kind")
        .agg(F.sum("created").alias("created"), F.sum("modified").alias("modified"))
        .filter((F.col("created") + F.col("modified")) > 0)
    )
    names = distinct_on(new.users.select(F.col("id").cast("int").alias("user_id"), "name"), "user_id")
    return counts.join(names, "user_id", "left").select("user_id", "name", "kind", "created", "modified")


#: the kind of entity that each report is about
FOUND_KINDS = {
    "deleted_roads": "way", "deleted_names": "way", "modified_signposts": "way",
    "deleted_restrictions": "relation", "modified_restrictions": "relation", "modified_roads": "node",
}


def findings_by_changeset(findings: DataFrame, new: Snapshot) -> DataFrame:
    """``(changeset_id, user_id, user_name, report, findings)``: whose edits last touched what the reports list.

    ``findings (report, id)`` may repeat an entity, which counts once for each
    report.  Changeset and editor are those that the entity carries in NEW;
    both are NULL if NEW lacks it.  The few entities found pick their rows from
    the NEW tables, so the large tables are only filtered.
    """
    found = findings.select("report", "id").distinct()
    parts = []
    for kind, table in KINDS:
        own = found.filter(F.col("report").isin([r for r, k in FOUND_KINDS.items() if k == kind]))
        edits = new.table(table).select("id", "changeset_id", "user_id").join(own.select("id"), "id", "left_semi")
        parts.append(own.join(distinct_on(edits, "id"), "id", "left"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("changeset_id", "user_id", "report").agg(F.count("*").alias("findings"))
    names = distinct_on(new.users.select(F.col("id").cast("int").alias("user_id"), F.col("name").alias("user_name")), "user_id")
    return counts.join(names, "user_id", "left").select("changeset_id", "user_id", "user_name", "report", "findings")


def edit_survival(old: Snapshot, new: Snapshot) -> DataFrame:
    """``(user_id, user_name, kind, kept, changed, deleted)``: what became of the entities each editor last edited in OLD.

    An entity is kept when its content is the same in NEW: its tags and its
    position (nodes), line (ways) or members (relations), so a moved node
    changes its ways.  Metadata doesn't count.  NULL editors form one group.
    """
    before, after = _contents(old), _contents(new)
    parts = []
    for kind, rows in before.items():
        now = after[kind].select("id", F.col("content").alias("now"), F.lit(True).alias("there"))
        fate = F.when(F.col("there").isNull(), "deleted").when(F.col("content").eqNullSafe(F.col("now")), "kept").otherwise("changed")
        parts.append(rows.join(now, "id", "left").select("user_id", F.lit(kind).alias("kind"), fate.alias("fate")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("user_id", "kind").agg(
        *(F.count(F.when(F.col("fate") == fate, 1)).alias(fate) for fate in ("kept", "changed", "deleted")))
    names = distinct_on(old.users.select(F.col("id").cast("int").alias("user_id"), F.col("name").alias("user_name")), "user_id")
    return counts.join(names, "user_id", "left").select("user_id", "user_name", "kind", "kept", "changed", "deleted")


def _contents(snap: Snapshot) -> dict[str, DataFrame]:
    """``(id, user_id, content)`` of every entity by kind; contents are comparable."""
    rows = entities(snap)
    lines = way_geometries(snap.ways, snap.way_nodes, snap.nodes)
    rows["way"] = rows["way"].join(lines, "id", "left")
    own = {"node": "geom", "way": "linestring", "relation": "members"}
    return {kind: df.select("id", "user_id", F.struct(sorted_entries("tags").alias("tags"), own[kind]).alias("content")) for kind, df in rows.items()}
