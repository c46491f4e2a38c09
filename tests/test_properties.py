"""Properties: results do not depend on partitioning; ordered output is ordered."""

from mapdelta.model import NEW, OLD
from mapdelta.plans import jobs
from mapdelta.plans.compare import REPORTS, Comparison, report_keys
from mapdelta.sources.tables import read_snapshot


def _keys(spark, folder):
    c = Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))
    out = []
    for name in REPORTS:
        out += [tuple(r) for r in report_keys(name, c.report(name)).collect()]
    return sorted(out, key=repr)


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _keys(spark, folder)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = _keys(spark, folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and one


def test_moves_by_distance_delivers_rows_in_order(spark, data_dir):
    rows = jobs.moves_by_distance(spark, f"{data_dir}/sf0.01").collect()
    keys = [(-(r.dist if r.dist is not None else float("inf")), r.node_id, r.way_id) for r in rows]
    assert rows and keys == sorted(keys)
