"""Streams emit each report row once, across batches, copies and restarts."""

import random


from mapdelta.model import NEW, OLD
from mapdelta.plans.compare import Comparison
from mapdelta.session import run_folder
from mapdelta.sources.tables import read_snapshot
from mapdelta.streaming import streams


def _keys(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _drop_files(spark, rows_df, folder, pieces, seed):
    """Writes the rows as several files in random order (copies included)."""
    parts = rows_df.randomSplit([1.0] * pieces, seed)
    random.Random(seed).shuffle(parts)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/batch-{seed}-{i}")


def test_modified_roads_stream_matches_batch_across_restart(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old, new = read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW)
    c = Comparison(old, new)
    expected = _keys(c.modified_roads(), ["node_id", "way_id"])
    root = run_folder(spark, "stream-test")
    incoming = f"{root}/incoming"
    _drop_files(spark, new.nodes, incoming, 4, 1)

    def run():
        arriving = streams.read_stream(spark, "nodes", f"{incoming}/*", files_per_batch=1)
        q = streams.start(streams.modified_roads_stream(old, c.new_roads, arriving, root), root, "out")
        q.awaitTermination()
        return spark.read.parquet(f"{root}/out")

    first = run()
    assert _keys(first, ["node_id", "way_id"]) == expected
    # copies of already seen rows arrive later, and the stream restarts
    _drop_files(spark, new.nodes.limit(200), incoming, 2, 2)
    second = run()
    assert _keys(second, ["node_id", "way_id"]) == expected


def test_changed_restrictions_stream_dedupes_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old, new = read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW)
    c = Comparison(old, new)
    root = run_folder(spark, "stream-test")
    incoming = f"{root}/incoming"
    _drop_files(spark, new.relations.unionByName(new.relations), incoming, 3, 3)
    arriving = streams.read_stream(spark, "relations", f"{incoming}/*", files_per_batch=1)
    streams.start(streams.changed_restrictions_stream(old, arriving, root), root, "out").awaitTermination()
    from mapdelta.operators.restrictions import changed_restrictions
    assert _keys(spark.read.parquet(f"{root}/out"), ["id", "version"]) == _keys(
        changed_restrictions(c.old_restrictions, c.new_restrictions), ["id", "version"])
