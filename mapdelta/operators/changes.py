"""Changes between two snapshots, entity by entity, and how to apply them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapdelta.functions.rows import comparable, distinct_on
from mapdelta.functions.tags import sorted_entries
from mapdelta.model import POINT, SCHEMAS, TABLE_KEYS, TABLES, Snapshot
from mapdelta.sources.tables import stored_all

MEMBERS = T.ArrayType(T.StructType([
    T.StructField("type", T.StringType()), T.StructField("id", T.LongType()), T.StructField("role", T.StringType()),
]))
#: what an entity's row says about it, for all kinds
STATE = {
    **{f.name: f.dataType for f in SCHEMAS["nodes"].fields if f.name not in ("id", "geom")},
    "geom": POINT, "nodes": T.ArrayType(T.LongType()), "members": MEMBERS,
}


def member_lists(relation_members: DataFrame) -> DataFrame:
    """``(id, members)``: each relation's members in ascending position."""
    rows = distinct_on(relation_members, "relation_id", "sequence_id")
    member = F.struct("sequence_id", F.col("member_type").alias("type"), F.col("member_id").alias("id"), F.col("member_role").alias("role"))
    listed = rows.groupBy(F.col("relation_id").alias("id")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    return listed.select("id", F.transform("members", lambda m: F.struct(m["type"], m["id"], m["role"])).cast(MEMBERS).alias("members"))


def entities(snap: Snapshot) -> dict[str, DataFrame]:
    """The nodes, ways and relations of a snapshot, one row each, by kind; relations hold their members."""
    relations = distinct_on(snap.relations, "id").join(member_lists(snap.relation_members), "id", "left")
    relations = relations.withColumn("members", F.coalesce("members", F.array().cast(MEMBERS)))
    return {"node": distinct_on(snap.nodes, "id"), "way": distinct_on(snap.ways, "id"), "relation": relations}


def change_set(old: Snapshot, new: Snapshot) -> DataFrame:
    """Every entity created, modified or deleted between two snapshots, with its NEW state:
    ``(kind, action, id)`` and the columns of ``STATE``.

    An entity is modified when any value of its row differs, metadata included.
    The order of tags doesn't matter; NULL equals NULL, but a NULL tag value is
    neither an empty one nor an absent key.  Deleted entities have no state, and
    ``geom``, ``nodes`` and ``members`` are NULL for other kinds.

    Both sides are dealt by id once, which serves the removal of copies and the
    comparison.
    """
    before, after = entities(old), entities(new)
    return reduce(DataFrame.unionByName, (_changes(kind, before[kind], after[kind]) for kind in before))


def _changes(kind: str, old: DataFrame, new: DataFrame) -> DataFrame:
    o, n = old.alias("o"), new.alias("n")
    own = [c for c in new.columns if c != "id"]
    same = reduce(Column.__and__, (_comparable("o", c).eqNullSafe(_comparable("n", c)) for c in own))
    action = F.when(F.col("o.id").isNull(), "create").when(F.col("n.id").isNull(), "delete").when(~same, "modify")
    state = [(F.col(f"n.{c}") if c in own else F.lit(None)).cast(t).alias(c) for c, t in STATE.items()]
    return o.join(n, F.col("o.id") == F.col("n.id"), "full_outer").select(
        F.lit(kind).alias("kind"), action.alias("action"), F.coalesce("o.id", "n.id").alias("id"), *state
    ).filter(F.col("action").isNotNull())


def _comparable(side: str, column: str) -> Column:
    return sorted_entries(F.col(f"{side}.tags")) if column == "tags" else F.col(f"{side}.{column}")


def apply_changes(current: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The ``entities`` of a snapshot after a change set: changed and deleted rows go, new states come."""
    out = {}
    for kind, rows in current.items():
        own = changes.filter(F.col("kind") == kind)
        kept = rows.join(own.select("id"), "id", "left_anti")
        out[kind] = kept.unionByName(own.filter("action <> 'delete'").select(*rows.columns))
    return out


# --- edits to the raw tables ----------------------------------------------------


@dataclass(frozen=True)
class Edits:
    """Edits to the six tables of a snapshot, entity by entity.

    ``ids`` holds, per table, the ``id`` of each entity whose rows are replaced
    (the way of way nodes, the relation of members); ``rows`` holds all rows that
    these entities have afterwards, none for deleted ones.
    """

    ids: dict[str, DataFrame]
    rows: Snapshot

    def apply(self, snap: Snapshot) -> Snapshot:
        """``snap`` after the edits; applying them again changes nothing.

        The edited ids are few, so Spark broadcasts them and no table is shuffled.
        """
        return Snapshot(snap.name, *(
            snap.table(t).join(self.ids[t].withColumnRenamed("id", owner(t)), owner(t), "left_anti")
            .select(*snap.table(t).columns).unionByName(self.rows.table(t))
            for t in TABLES
        ))


def owner(table: str) -> str:
    """The column that names the entity a row of ``table`` belongs to."""
    return TABLE_KEYS[table][0]


def edits_between(before: Snapshot, after: Snapshot) -> Edits:
    """The edits that turn ``before`` into ``after``, repeated rows apart: every
    entity with a row that only one of them has.

    The ids are written once, so the tables are compared a single time.
    """
    found = {}
    for t in TABLES:
        sides = [before.table(t).withColumn("__side", F.lit(1)), after.table(t).withColumn("__side", F.lit(2))]
        both, keys = comparable(sides[0].unionByName(sides[1]))
        keys.remove("__side")
        seen = both.groupBy(*keys).agg(F.bit_or("__side").alias("__sides"))
        found[f"edits-{t}"] = seen.filter("__sides <> 3").select(F.col(owner(t)).alias("id")).distinct()
    ids = dict(zip(TABLES, stored_all(found).values()))
    return Edits(ids, Snapshot(after.name, *(
        after.table(t).join(ids[t].withColumnRenamed("id", owner(t)), owner(t), "left_semi").select(*after.table(t).columns)
        for t in TABLES
    )))
