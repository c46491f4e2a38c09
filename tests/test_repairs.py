"""Edits that give back lost features, on a small made-up map."""

from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_on
from mapdelta.model import NEW, OLD
from mapdelta.operators import repairs, roads, signposts
from mapdelta.plans import jobs
from mapdelta.plans.compare import Comparison
from mapdelta.sources.tables import read_snapshot
from tiny_map import MapBuilder


def test_lost_tags_and_restrictions_come_back(spark):
    old, new = MapBuilder(), MapBuilder()
    old.ways[26][0]["name"] = ""  # an empty name is not restored
    old.relations[32] = (1, {"type": "restriction"}, [("N", 2, "via"), ("W", 99, "to")])  # NEW lacks way 99
    old.relations[33] = (1, {"type": "restriction"}, [])
    for way in (21, 22, 26):
        del new.ways[way][0]["name"]
    new.ways[22][0]["name"] = None
    new.ways[23] = ({"highway": "motorway_link", "destination": "Other", "destination:ref": None}, new.ways[23][1])
    new.relations = {40: (1, {"type": "route"}, [("W", 21, "")])}
    c = Comparison(old.build(spark, OLD), new.build(spark, NEW))
    edits = repairs.restored_tags(
        c.old.ways, c.new.ways, roads.deleted_names(c.new_road_rows, c.old_road_rows),
        signposts.lossy_signposts(c.signpost_rows, c.new.ways))
    assert {r.id: r.tags for r in edits.collect()} == {
        21: {"highway": "primary", "name": "Main"}, 22: {"highway": "residential", "name": "Oak"},
        23: {"highway": "motorway_link", "destination": "Other", "destination:ref": "A1", "destination:street": "High"},
    }
    created, = repairs.restored_restrictions(c.old, c.new).collect()
    assert (created.id, created.version, created.nodes) == (31, None, None)
    assert [tuple(m) for m in created.members] == [("W", 21, "from"), ("N", 2, "via"), ("W", 22, "to")]


def test_applied_edits_leave_no_lost_name(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    old, new = (read_snapshot(spark, folder, name) for name in (OLD, NEW))
    edits = jobs.restore_lost_features(spark, folder).filter("kind = 'way'").select("id", F.col("tags").alias("edited"))
    assert edits.count() > 0
    ways = new.ways.join(edits, "id", "left").withColumn("tags", F.coalesce("edited", "tags"))
    left = roads.deleted_names(roads.road_rows(ways), roads.road_rows(old.ways)).select("id")
    names = distinct_on(old.ways, "id").join(left, "id", "left_semi").select(F.col("tags")["name"].alias("name")).collect()
    assert {r.name or "" for r in names} <= {""}
