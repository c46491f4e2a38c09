"""Rule breaches counted on a hand-built pair of snapshots."""

from datetime import datetime

from mapdelta.model import SCHEMAS, Snapshot
from mapdelta.operators import quality


def _snap(spark, name, nodes, ways=(), way_nodes=(), relations=(), members=()):
    frames = [spark.createDataFrame(list(rows), SCHEMAS[t]) for rows, t in (
        (nodes, "nodes"), (ways, "ways"), (way_nodes, "way_nodes"), (relations, "relations"),
        (members, "relation_members"), ([(1, "someone")], "users"))]
    return Snapshot(name, *frames)


def _node(i, version=1, ts=datetime(2020, 1, 1), x=10.0, y=45.0, tags=None):
    return (i, version, 1 if version else None, ts, 5 if version else None, tags or {}, {"x": x, "y": y})


def test_rule_counts(spark):
    old = _snap(
        spark, "old",
        nodes=[_node(1), _node(1), _node(2, version=None, ts=None), _node(3, ts=datetime(2026, 4, 2)),
               _node(4, x=200.0), _node(5, version=3)],
        ways=[(10, 1, 1, datetime(2020, 1, 1), 5, {"highway": "primary"}, [1, 9])],
        way_nodes=[(10, 1, 0), (10, 9, 1), (10, 9, 1)],
        relations=[(20, 1, 1, datetime(2020, 1, 1), 5, {"type": "restriction"})],
        members=[(20, 10, "W", "from", 0), (20, 10, "N", "via", 1), (20, 99, "R", "to", 2)],
    )
    new = _snap(
        spark, "new",
        nodes=[_node(5, version=2), _node(6, tags={"a": "1"}), _node(6, tags={"a": "2"})],
    )
    counts, offending = quality.rule_breaches(old, new)
    got = {(r.snapshot, r.table, r.rule): r.rows for r in counts.collect()}
    assert got == {
        ("old", "nodes", "repeated_row"): 1,
        ("old", "nodes", "no_metadata"): 1,
        ("old", "nodes", "after_cut"): 1,
        ("old", "nodes", "bad_position"): 1,
        ("old", "way_nodes", "repeated_row"): 1,
        ("old", "way_nodes", "dangling_reference"): 1,
        ("old", "relation_members", "dangling_reference"): 2,
        ("new", "nodes", "conflicting_key"): 2,
        ("new", "nodes", "version_regress"): 1,
    }
    kept = {(r.id, r.copies): r.rules for r in offending[("old", "nodes")].collect()}
    assert kept == {(1, 2): ["repeated_row"], (2, 1): ["no_metadata"], (3, 1): ["after_cut"], (4, 1): ["bad_position"]}


def test_dangling_references_check_member_types(spark):
    snap = _snap(
        spark, "old", nodes=[_node(1)],
        ways=[(1, 1, 1, datetime(2020, 1, 1), 5, {}, [1])],
        members=[(20, 1, "W", "from", 0), (20, 1, "N", "via", 1), (20, 1, "R", "to", 2)],
    )
    rows = quality.dangling_references(snap).collect()
    assert [(r.source, r.target_type, r.target_id) for r in rows] == [("member", "R", 1)]
