"""Editor activity on hand-built rows; export manifests match the reports."""

import json
import os
from datetime import datetime

from mapdelta.model import NEW, OLD, SCHEMAS, Snapshot
from mapdelta.operators.editors import editor_activity
from mapdelta.plans import export
from mapdelta.plans.compare import REPORTS, Comparison
from mapdelta.session import run_folder
from mapdelta.sources import commit
from mapdelta.sources.tables import read_snapshot


def _snap(spark, name, nodes, users):
    # made-up editors and edits for the test
    tables = {
        "nodes": [(i, v, u, datetime(2026, 1, 1), 1, {}, {"x": 1.0, "y": 2.0}) for i, v, u in nodes],
        "ways": [], "way_nodes": [], "relations": [], "relation_members": [], "users": users,
    }
    return Snapshot(name, *(spark.createDataFrame(tables[t], SCHEMAS[t]) for t in
                            ("nodes", "ways", "way_nodes", "relations", "relation_members", "users")))


def test_editor_activity_counts(spark):
    old = _snap(spark, OLD, [(1, 1, 5), (2, 1, 5), (3, None, None)], [(5, "ann")])
    # editor 7 creates many nodes (an import), editor 5 edits one, node 3 keeps NULL metadata
    created = [(100 + i, 1, 7) for i in range(500)]
    new = _snap(spark, NEW, [(1, 2, 5), (2, 1, 5), (3, None, None)] + created + created[:10],
                [(5, "ann"), (7, "importer")])
    rows = {(r.user_id, r.kind): (r.name, r.created, r.modified) for r in editor_activity(old, new).collect()}
    assert rows == {(7, "node"): ("importer", 500, 0), (5, "node"): ("ann", 0, 1)}


def test_export_manifest_matches_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    c = Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))
    root = run_folder(spark, "export-test")
    manifest = {(r.report, r.format): r.rows for r in export.export_reports(c, root, f"{root}/out").collect()}
    again = export.export_reports(c, root, f"{root}/out").collect()
    assert {(r.report, r.format): r.rows for r in again} == manifest
    fresh = Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))
    for name in REPORTS:
        expected = fresh.report(name).count()
        assert manifest[(name, "shapefile")] == expected
        assert manifest[(name, "geojson")] == expected
        folder = f"{commit.current(spark, f'{root}/out', name)}/geojson"
        texts = [p for p in os.listdir(folder) if p.startswith("part-")]
        lines = [line for p in texts for line in open(f"{folder}/{p}", encoding="utf-8")]
        assert len(lines) == expected
        for line in lines:
            assert json.loads(line)["type"] == "Feature"
