"""A comparison updated from edits equals one made from scratch."""

from functools import reduce

from pyspark.sql import DataFrame

from mapdelta.functions.rows import comparable
from mapdelta.model import NEW, OLD, TABLES, Snapshot
from mapdelta.operators.changes import edits_between, owner
from mapdelta.plans import pipeline
from mapdelta.plans.compare import REPORTS, Comparison
from mapdelta.plans.update import update_comparison
from mapdelta.sources import commit
from mapdelta.sources.tables import read_snapshot
from tiny_map import MapBuilder


def report_rows(spark, root):
    found = {}
    for name in (*REPORTS, *pipeline.SHARED_TABLES):
        rows, keys = comparable(commit.read(spark, root, name))
        found[name] = sorted(map(repr, rows.select(*sorted(keys)).collect()))
    return found


def statuses(result):
    return {(r.report, r.id, r.member_id): r.status for r in result.collect()}


def assert_updated(spark, tmp_path, old, before, after):
    """Updates a comparison with ``before`` to ``after`` and checks it against a full one; returns the statuses."""
    earlier, updated, again, full = (str(tmp_path / n) for n in ("earlier", "updated", "again", "full"))
    pipeline.compare(Comparison(old, before), earlier)
    edits = edits_between(before, after)
    found = statuses(update_comparison(old, before, edits, earlier, updated))
    pipeline.compare(Comparison(old, after), full)
    want = report_rows(spark, full)
    assert report_rows(spark, updated) == want
    was, now = ({tuple(r) for r in pipeline.stored_keys(spark, root).collect()} for root in (earlier, full))
    assert found == {k: "kept" if k in was and k in now else "new" if k in now else "gone" for k in was | now}
    repeated = update_comparison(old, edits.apply(before), edits, updated, again)
    assert set(statuses(repeated).values()) <= {"kept"}
    assert report_rows(spark, again) == want
    return found


def mixed(old: Snapshot, new: Snapshot) -> Snapshot:
    """NEW rows of the entities whose id is divisible by 3, OLD rows of the others."""
    return Snapshot("mixed", *(
        reduce(DataFrame.unionByName, (new.table(t).filter(f"{owner(t)} % 3 = 0"), old.table(t).filter(f"{owner(t)} % 3 <> 0")))
        for t in TABLES
    ))


def test_updated_comparison_equals_a_full_one(spark, data_dir, tmp_path):
    old, new = (read_snapshot(spark, f"{data_dir}/sf0.001", name) for name in (OLD, NEW))
    found = assert_updated(spark, tmp_path, old, mixed(old, new), new)
    assert {"new", "gone", "kept"} >= set(found.values()) >= {"new", "kept"}


def test_edits_near_unedited_findings(spark, tmp_path):
    """Findings change although their own way or relation wasn't edited."""
    old, before, after = MapBuilder(), MapBuilder(), MapBuilder()
    for new in (before, after):
        del new.ways[26]  # missing road; a road drawn beside it hides it
        version, tags, members = new.relations[31]
        new.relations[31] = (version + 1, tags, members)
    after.nodes[50], after.nodes[51] = after.nodes[8], after.nodes[9]
    after.ways[60] = ({"highway": "service"}, [50, 51])
    after.move(1, 9, 9).move(2, 29, 0).move(3, 20, 29)  # both member lines change, so the restriction counts as modified
    after.node_tags[5] = {}  # no junction any more: its off-ramp is no signpost
    after.ways[25] = ({"highway": "motorway_link"}, after.ways[25][1])
    snaps = (m.build(spark, n) for m, n in ((old, OLD), (before, NEW), (after, NEW)))
    found = assert_updated(spark, tmp_path, *snaps)
    assert found["deleted_roads", 26, None] == "gone"
    assert found["modified_restrictions", 31, 21] == "new"
    assert any(report == "modified_roads" and status == "new" for (report, _, _), status in found.items())
