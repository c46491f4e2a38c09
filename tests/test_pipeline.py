"""Restartable comparison, atomic commits and the snapshot store."""

import dataclasses
import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from mapdelta.model import NEW, OLD
from mapdelta.plans import pipeline
from mapdelta.plans.compare import REPORTS, Comparison
from mapdelta.session import run_folder
from mapdelta.sources import commit, store
from mapdelta.sources.tables import read_snapshot


def _comparison(spark, folder):
    return Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_commit_publishes_versions_and_ignores_uncommitted_folders(spark):
    root = run_folder(spark, "commit-test")
    assert commit.current(spark, root, "t") is None
    commit.publish(spark.range(3), root, "t")
    spark.range(10).write.parquet(f"{root}/t/data-halfwritten")  # no marker: never read
    assert commit.read(spark, root, "t").count() == 3
    commit.publish(spark.range(5), root, "t")
    assert commit.read(spark, root, "t").count() == 5


def test_restart_finishes_missing_reports_without_doubling(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    full = _rows(pipeline.compare(_comparison(spark, folder), run_folder(spark, "full")))
    for done in (0, 3, 6):
        root = run_folder(spark, "stopped")
        c = _comparison(spark, folder)
        pipeline.compare(c, root, REPORTS[:done])
        if done < len(REPORTS):
            c.report(REPORTS[done]).write.parquet(f"{root}/{REPORTS[done]}/data-{uuid.uuid4().hex}")
        before = {n: commit.current(spark, root, n) for n in REPORTS[:done]}
        resumed = _rows(pipeline.compare(_comparison(spark, folder), root))
        assert resumed == full
        assert {n: commit.current(spark, root, n) for n in REPORTS[:done]} == before


def test_other_inputs_replace_the_reports_of_a_root(spark, data_dir):
    folder, root = f"{data_dir}/sf0.001", run_folder(spark, "other-inputs")
    c = _comparison(spark, folder)
    assert pipeline.compare(c, root, ("deleted_roads",)).count() > 0
    same = Comparison(c.old, dataclasses.replace(c.old, name=NEW))
    assert pipeline.compare(same, root, ("deleted_roads",)).count() == 0


def test_comparing_a_snapshot_with_itself_gives_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old = read_snapshot(spark, folder, OLD)
    # the law holds for tag maps without NULL values
    def clean(df):
        return df.withColumn("tags", F.map_filter("tags", lambda k, v: v.isNotNull()))
    old = dataclasses.replace(old, nodes=clean(old.nodes), ways=clean(old.ways), relations=clean(old.relations))
    same = Comparison(old, dataclasses.replace(old, name=NEW))
    for name in REPORTS:
        assert same.report(name).count() == 0, name


def test_store_roll_and_refused_rerun(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old, new = read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW)
    root = run_folder(spark, "store-test")
    store.store_pair(new, old, root)  # earlier rows as OLD, the old extract as NEW
    assert store.roll(root, new) is True
    counts = {(r.snapshot, r.table): r.rows for r in store.stored_counts(spark, root).collect()}
    assert counts[(OLD, "nodes")] == old.nodes.select("id").distinct().count()
    assert counts[(NEW, "nodes")] == new.nodes.select("id").distinct().count()
    loads_before = len(os.listdir(f"{root}/data"))
    assert store.roll(root, new) is False
    assert len(os.listdir(f"{root}/data")) == loads_before
    assert {(r.snapshot, r.table): r.rows for r in store.stored_counts(spark, root).collect()} == counts
    stored_old = store.read_stored(spark, root, OLD).nodes
    assert "snapshot=new" in stored_old.inputFiles()[0]
    assert all("snapshot=old" not in f for f in stored_old.inputFiles())


def test_only_one_of_two_competing_manifests_is_committed(spark):
    root = run_folder(spark, "store-race")
    before, _ = store._latest(spark, root)
    store._commit_manifest(spark, root, {"writer": 1}, before)
    with pytest.raises(RuntimeError):
        store._commit_manifest(spark, root, {"writer": 2}, before)
    assert store._latest(spark, root) == (1, {"writer": 1})


def test_tables_of_a_load_are_written_side_by_side(spark, data_dir, tmp_path, monkeypatch):
    pairs = threading.Barrier(2, timeout=60)  # breaks if one table waits for another
    monkeypatch.setattr(store, "distinct_rows", lambda df, of=store.distinct_rows: pairs.wait() < 2 and of(df))
    old, new = (read_snapshot(spark, f"{data_dir}/sf0.001", name) for name in ("old", "new"))
    manifest = store.store_pair(old, new, str(tmp_path))
    for name in ("old", "new"):
        stored = store.read_stored(spark, str(tmp_path), name)
        assert {t: n for t, (n, _) in manifest["fingerprint"][name].items()} == {t: stored.table(t).count() for t in manifest["tables"][name]}
