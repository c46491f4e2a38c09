"""The grid join of deleted roads equals a brute-force check at any cell size."""

import math
import random

import pytest

from mapdelta.functions.geometry import segment_distance
from mapdelta.model import LINE
from mapdelta.operators import spatial
from pyspark.sql import functions as F


def _roads(spark, rng, n, prefix, spread):
    rows = []
    for i in range(n):
        x, y = rng.uniform(-spread, spread), rng.uniform(-spread, spread)
        pts = []
        for _ in range(rng.randint(2, 5)):
            pts.append({"x": x, "y": y})
            x += rng.uniform(-0.003, 0.003)
            y += rng.uniform(-0.003, 0.003)
        rows.append((prefix + i, "residential", pts))
    rows.append((prefix + n, "residential", None))  # a road without a line
    return spark.createDataFrame(rows, "id long, highway string, linestring " + LINE.simpleString())


def _brute(spark, missing, new, tol):
    a = missing.filter("linestring is not null").select(
        "id", F.explode(F.arrays_zip(F.slice("linestring", 1, 10000), F.slice("linestring", 2, 10000))).alias("s"))
    b = new.filter("linestring is not null").select(
        F.col("id").alias("nid"),
        F.explode(F.arrays_zip(F.slice("linestring", 1, 10000), F.slice("linestring", 2, 10000))).alias("t"))
    a = a.filter(F.col("s")["1"].isNotNull())
    b = b.filter(F.col("t")["1"].isNotNull())
    pairs = a.crossJoin(b).select(
        "id", "nid",
        segment_distance(F.col("s")["0"]["x"], F.col("s")["0"]["y"], F.col("s")["1"]["x"], F.col("s")["1"]["y"],
                         F.col("t")["0"]["x"], F.col("t")["0"]["y"], F.col("t")["1"]["x"], F.col("t")["1"]["y"]).alias("d"))
    near = pairs.filter(F.col("d") <= tol).groupBy("id", "nid").agg(F.min("d").alias("d"))
    return {(r.id, r.nid): r.d for r in near.collect()}


@pytest.mark.parametrize("cell", [0.0005, 0.001, 0.01])
def test_grid_join_equals_brute_force(spark, cell):
    rng = random.Random(3)
    tol = 0.002  # a large tolerance so that many pairs are near
    missing = _roads(spark, rng, 30, 1000, 0.01).withColumn("fc", F.lit("5"))
    new = _roads(spark, rng, 60, 5000, 0.01)
    brute = _brute(spark, missing, new, tol)
    pairs = spatial.deleted_road_neighbours(missing, new, tol, cell).collect()
    got = {(r.id, r.new_id): r.distance for r in pairs}
    assert got.keys() == brute.keys()
    for k in got:
        assert got[k] == pytest.approx(brute[k], abs=1e-12)
    deleted = {r.id for r in spatial.deleted_roads(missing, new, tol, cell).collect()}
    with_line = {r.id for r in missing.filter("linestring is not null").collect()}
    assert deleted == with_line - {k[0] for k in brute}


def test_long_diagonal_and_negative_coordinates(spark):
    line = [{"x": -1.0, "y": -1.0}, {"x": 1.0, "y": 1.0}]
    near = [{"x": 0.00005, "y": -0.00005}, {"x": 0.5, "y": -0.5}]
    far = [{"x": 0.5, "y": 0.0}, {"x": 0.6, "y": 0.0}]
    schema = "id long, highway string, linestring " + LINE.simpleString()
    missing = spark.createDataFrame([(1, "primary", line)], schema)
    assert spatial.deleted_roads(missing, spark.createDataFrame([(2, "primary", near)], schema)).count() == 0
    assert spatial.deleted_roads(missing, spark.createDataFrame([(3, "primary", far)], schema)).count() == 1
    empty = spark.createDataFrame([], schema)
    assert spatial.deleted_roads(missing, empty).count() == 1


def test_polygon_buffer_differs_only_in_the_outer_band(spark):
    schema = "id long, highway string, linestring " + LINE.simpleString()
    missing = spark.createDataFrame([(1, "primary", [{"x": 0.0, "y": 0.0}, {"x": 0.01, "y": 0.0}])], schema)
    rows = []
    for i, r in enumerate([0.00009, 0.0000999, 0.000101]):
        # beyond the end cap on the diagonal, where the polygon is furthest inside the circle
        d = r / math.sqrt(2)
        rows.append((10 + i, "primary", [{"x": -d, "y": -d}, {"x": -d - 0.001, "y": -d - 0.001}]))
    for rid, hw, pts in rows:
        new = spark.createDataFrame([(rid, hw, pts)], schema)
        exact = spatial.deleted_roads(missing, new).count()
        polygon = spatial.deleted_roads_polygon_buffer(missing, new).count()
        dist = math.hypot(pts[0]["x"], pts[0]["y"])
        if dist < 0.0000990 or dist > 0.0001:
            assert exact == polygon


def test_hot_cells_are_split_without_changing_results(spark):
    rng = random.Random(5)
    missing = _roads(spark, rng, 20, 1000, 0.002).withColumn("fc", F.lit("5"))
    new = _roads(spark, rng, 80, 5000, 0.002)
    plain = {(r.id, r.new_id) for r in spatial.deleted_road_neighbours(missing, new, 0.001).collect()}
    split = {(r.id, r.new_id) for r in spatial.deleted_road_neighbours(missing, new, 0.001, target=3).collect()}
    assert plain == split
    a = {r.id for r in spatial.deleted_roads(missing, new, 0.001).collect()}
    b = {r.id for r in spatial.deleted_roads(missing, new, 0.001, target=3).collect()}
    assert a == b
