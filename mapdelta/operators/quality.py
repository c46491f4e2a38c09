"""Snapshot quality: copies, dangling references and the rules the comparison relies on.

Extracts arrive raw: overlapping extracts repeat rows, metadata can be
missing, references can point at entities cut off by the extract boundary.
These operators measure and isolate such rows; the comparison itself stays
correct on raw input because every operator removes copies after its filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import comparable, distinct_on
from mapdelta.model import NEW, OLD, TABLE_KEYS, TABLES, Snapshot

# Cut times of the two extracts; an edit stamped at or after its cut is late.
DEFAULT_CUTS = {OLD: datetime(2026, 4, 1), NEW: datetime(2026, 10, 1)}

DANGLING_COLUMNS = ("snapshot", "source", "owner_id", "sequence_id", "target_type", "target_id")


def identical_groups(df: DataFrame) -> DataFrame:
    """Each set of identical rows as one row, with its size ``copies``."""
    keyed, keys = comparable(df)
    grouped = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select(*(
        F.col(name) if name in keys else F.map_from_entries(f"__entries_{name}").alias(name) for name in df.columns
    ), "copies")


def dangling_references(snap: Snapshot) -> DataFrame:
    """References of one snapshot whose target is absent from that snapshot."""
    nodes = snap.nodes.select(F.col("id").alias("target_id"))
    wn = distinct_on(snap.way_nodes.select("way_id", "sequence_id", "node_id"), "way_id", "sequence_id")
    way_refs = wn.select(
        F.lit(snap.name).alias("snapshot"), F.lit("way_node").alias("source"),
        F.col("way_id").alias("owner_id"), "sequence_id",
        F.lit("N").alias("target_type"), F.col("node_id").alias("target_id"),
    ).join(nodes, "target_id", "left_anti")

    entities = (
        snap.nodes.select(F.lit("N").alias("target_type"), F.col("id").alias("target_id"))
        .unionByName(snap.ways.select(F.lit("W").alias("target_type"), F.col("id").alias("target_id")))
        .unionByName(snap.relations.select(F.lit("R").alias("target_type"), F.col("id").alias("target_id")))
    )
    members = distinct_on(
        snap.relation_members.select("relation_id", "sequence_id", "member_type", "member_id"),
        "relation_id", "sequence_id",
    )
    member_refs = members.select(
        F.lit(snap.name).alias("snapshot"), F.lit("member").alias("source"),
        F.col("relation_id").alias("owner_id"), "sequence_id",
        F.col("member_type").alias("target_type"), F.col("member_id").alias("target_id"),
    ).join(entities, ["target_type", "target_id"], "left_anti")
    return way_refs.select(*DANGLING_COLUMNS).unionByName(member_refs.select(*DANGLING_COLUMNS))


def _flagged(snap: Snapshot, table: str, cut: datetime, old: Snapshot | None,
             dangling: DataFrame) -> DataFrame:
    """The distinct rows of one table with ``copies`` and a ``rules`` array naming each rule they break."""
    df = snap.table(table)
    keys = list(TABLE_KEYS[table])
    rows = identical_groups(df)
    # Rows sharing a key but differing elsewhere: more than one distinct row per key.
    variants = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__variants"))
        .filter(F.col("__variants") > 1).select(*keys, F.lit(True).alias("__conflict"))
    )
    out = rows.join(variants, keys, "left")
    rules = [F.when(F.col("copies") > 1, F.lit("repeated_row")), F.when(F.col("__conflict"), F.lit("conflicting_key"))]
    if "version" in df.columns:
        rules.append(F.when(F.col("version").isNull(), F.lit("no_metadata")))
        rules.append(F.when(F.col("tstamp") >= F.lit(cut), F.lit("after_cut")))
    if table == "nodes":
        bad = (F.abs(F.col("geom.x")) > 180) | (F.abs(F.col("geom.y")) > 90)
        rules.append(F.when(bad, F.lit("bad_position")))
    if table in ("way_nodes", "relation_members"):
        source = "way_node" if table == "way_nodes" else "member"
        refs = dangling.filter(F.col("source") == source).select(
            F.col("owner_id").alias(keys[0]), "sequence_id", F.lit(True).alias("__dangling")
        )
        out = out.join(refs, keys, "left")
        rules.append(F.when(F.col("__dangling"), F.lit("dangling_reference")))
    if old is not None and table in ("nodes", "ways", "relations"):
        before = distinct_on(old.table(table).select("id", F.col("version").alias("__old_version")), "id")
        out = out.join(before, "id", "left")
        rules.append(F.when(F.col("version") < F.col("__old_version"), F.lit("version_regress")))
    flagged = out.withColumn("rules", F.filter(F.array(*rules), lambda r: r.isNotNull()))
    return flagged.select(*df.columns, "copies", "rules")


def rule_breaches(old: Snapshot, new: Snapshot, cuts: dict | None = None,
                  keep=None) -> tuple[DataFrame, dict]:
    """Counts of rule breaches per (snapshot, table, rule) and the offending rows.

    Returns the counts and, per ``(snapshot, table)``, the offending rows, each
    once with its number of ``copies`` and the ``rules`` it breaks.  ``keep(snapshot, name, rows)``, when given, stores the
    offending rows (and each snapshot's dangling references) and returns the
    stored copy; the counts are then taken from that copy, so each table's
    rules are evaluated once.  Rules: repeated_row
    (each extra identical copy), conflicting_key, no_metadata, after_cut,
    bad_position, dangling_reference (distinct references, counted in the
    referring table) and version_regress (NEW below OLD).
    """
    cuts = cuts or DEFAULT_CUTS
    counts = []
    offending = {}
    for snap, before in ((old, None), (new, old)):
        dangling = dangling_references(snap)
        if keep is not None:
            dangling = keep(snap.name, "dangling_references", dangling)
        for table in TABLES:
            if table == "users":
                continue
            flagged = _flagged(snap, table, cuts[snap.name], before, dangling)
            rows = flagged.filter(F.size("rules") > 0)
            if keep is not None:
                rows = keep(snap.name, table, rows)
            offending[(snap.name, table)] = rows
            broken = F.when(F.col("rule") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
            per_rule = rows.select("copies", F.explode("rules").alias("rule")).groupBy("rule").agg(
                F.sum(broken).alias("rows")
            )
            if table in ("way_nodes", "relation_members"):
                # dangling references count once per distinct reference
                per_rule = per_rule.filter(F.col("rule") != "dangling_reference")
                source = "way_node" if table == "way_nodes" else "member"
                per_rule = per_rule.unionByName(
                    dangling.filter(F.col("source") == source)
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit("dangling_reference").alias("rule"), "rows")
                )
            counts.append(
                per_rule.select(
                    F.lit(snap.name).alias("snapshot"), F.lit(table).alias("table"), "rule",
                    F.col("rows").cast("bigint").alias("rows"),
                )
            )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.filter(F.col("rows") > 0), offending
