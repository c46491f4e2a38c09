"""Plan shape of the reports: no nested loops, pruned scans, Python only where chosen."""

import pytest

from mapdelta.model import NEW, OLD
from mapdelta.operators.changes import edits_between
from mapdelta.operators.lines import way_lines
from mapdelta.operators.moves import moved_nodes
from mapdelta.plans.compare import REPORTS, Comparison
from mapdelta.sources.tables import read_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_plan_without_nested_loops(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    c = Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))
    plan = _plan(c.report(name))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "modified_roads":
        assert "ArrowEvalPython" not in plan


def test_way_scans_read_only_needed_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    c = Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))
    plan = _plan(c.deleted_names())
    assert "nodes:array" not in plan
    assert "changeset_id" not in plan


def test_way_nodes_and_nodes_are_exchanged_once(spark, data_dir):
    snap = read_snapshot(spark, f"{data_dir}/sf0.001", OLD)
    plan = _plan(way_lines(snap.way_nodes, snap.nodes))
    assert plan.count("Exchange hashpartitioning(") == 3  # way nodes and nodes by node, points by way
    assert _plan(moved_nodes(snap.nodes, snap.nodes.limit(9))).count("Exchange hashpartitioning(node_id") == 2


def test_rows_of_edited_entities_do_not_compare_the_tables_again(spark, data_dir):
    edits = edits_between(*(read_snapshot(spark, f"{data_dir}/sf0.001", name) for name in (OLD, NEW)))
    for plan in (_plan(edits.rows.nodes), _plan(edits.rows.ways)):
        assert "Aggregate" not in plan and "Union" not in plan
