"""Edits that give back to NEW what it lost since OLD.

Each edit is a row ``(kind, action, id, version, tags, nodes, members)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on
from mapdelta.model import LOSS_KEYS, TAGS, Snapshot
from mapdelta.operators.changes import STATE, member_lists
from mapdelta.operators.restrictions import turn_restrictions

# The entity table that each member type refers to.
MEMBER_TABLES = {"N": "nodes", "W": "ways", "R": "relations"}


def _edit(kind: str, action: str, **state) -> list:
    own = {name: state.get(name, F.lit(None)).cast(STATE[name]).alias(name) for name in ("version", "tags", "nodes", "members")}
    return [F.lit(kind).alias("kind"), F.lit(action).alias("action"), "id", *own.values()]


def restored_tags(old_ways: DataFrame, new_ways: DataFrame, unnamed: DataFrame, unsigned: DataFrame) -> DataFrame:
    """Edits that set lost tags of NEW ways to their OLD values.

    ``unnamed`` (``id``) lost their name; ``unsigned`` (``id_verify``) get back each
    destination tag whose NEW value is NULL.  NULL and empty OLD values are not
    worth restoring, and a way with nothing else gives no edit.
    """
    keys = unnamed.select("id", F.array(F.lit("name")).alias("lost")).unionByName(
        unsigned.select(F.col("id_verify").alias("id"), F.array(*map(F.lit, LOSS_KEYS)).alias("lost")))
    lost = keys.groupBy("id").agg(F.flatten(F.collect_list("lost")).alias("lost"))
    old = distinct_on(old_ways.select("id", F.col("tags").alias("old_tags")), "id")
    new = distinct_on(new_ways.select("id", "version", "tags", "nodes"), "id")
    restored = F.map_filter("old_tags", lambda k, v: F.array_contains("lost", k) & (v != "") & F.col("tags")[k].isNull())
    rows = lost.join(new, "id").join(old, "id").withColumn("restored", restored).filter(F.size("restored") > 0)
    others = F.map_filter("tags", lambda k, v: ~F.map_contains_key("restored", k))
    tags = F.map_concat(others, "restored").cast(TAGS)
    return rows.select(*_edit("way", "modify", version=F.col("version"), tags=tags, nodes=F.col("nodes")))


def restored_restrictions(old: Snapshot, new: Snapshot) -> DataFrame:
    """Edits that create OLD turn restrictions anew whose relation is gone from NEW, if NEW still has all members."""
    gone = turn_restrictions(old.relations).join(new.relations.select("id"), "id", "left_anti")
    members = old.relation_members.join(gone.select(F.col("id").alias("relation_id")), "relation_id", "left_semi")
    found = [
        members.filter(F.col("member_type") == kind)
        .join(new.table(table).select(F.col("id").alias("member_id")), "member_id", "left_semi")
        for kind, table in MEMBER_TABLES.items()
    ]
    place = ["relation_id", "sequence_id"]
    lacking = members.join(reduce(DataFrame.unionByName, found).select(*place), place, "left_anti")
    whole = gone.join(lacking.select(F.col("relation_id").alias("id")), "id", "left_anti")
    return whole.join(member_lists(members), "id").select(
        *_edit("relation", "create", tags=F.col("tags"), members=F.col("members")))
