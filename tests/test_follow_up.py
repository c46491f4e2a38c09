"""Jobs that follow up the reports, against brute force on small made-up maps and on the smallest tables."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapdelta.functions.geodesic import vincenty
from mapdelta.functions.rows import comparable
from mapdelta.model import LINE, NEW, OLD, TOLERANCE
from mapdelta.operators import changes, editors, networks, restrictions, road_lengths, spatial, stretches
from mapdelta.plans import jobs
from mapdelta.plans.compare import Comparison
from mapdelta.sources.tables import read_snapshot
from tiny_map import U, MapBuilder


# --- severed roads -------------------------------------------------------------


def parts_of(ways):
    """Union-find over ``{way: nodes}``: the smallest way of each way's part."""
    root = {w: w for w in ways}

    def find(w):
        while root[w] != w:
            w = root[w]
        return w

    first = {}
    for way, nodes in ways.items():
        for node in nodes:
            a, b = find(way), find(first.setdefault(node, way))
            root[max(a, b)] = min(a, b)
    return {w: find(w) for w in ways}


def severed(old, new):
    old_part, new_part = parts_of(old), parts_of(new)
    groups = defaultdict(lambda: defaultdict(set))
    for way in old.keys() & new.keys():
        groups[old_part[way]][new_part[way]].add(way)
    out = set()
    for part, own in groups.items():
        stays = min(own, key=lambda p: (-len(own[p]), min(own[p])))
        out |= {(way, part, p, len(g)) for p, g in own.items() if p != stays for way in g}
    return out


def road_tables(spark, ways):
    rows = [(i, {"highway": "service"}) for i in ways]
    nodes = [(i, n, s) for i, own in ways.items() for s, n in enumerate(own)]
    return (spark.createDataFrame(rows + rows[:1], "id long, tags map<string,string>"),
            spark.createDataFrame(nodes + nodes[:1], "way_id long, node_id long, sequence_id int"))


@pytest.mark.parametrize("seed", range(2))
def test_severed_roads_equal_union_find(spark, seed):
    rng = random.Random(seed)
    old = {100 + w: [rng.randrange(70) for _ in range(2)] for w in range(60)}
    old |= {200 + w: [1000 + w, 1001 + w] for w in range(80)}  # a long chain, numbered in order
    old |= {400 + w: [5000, 6000 + w] for w in range(40)}  # all at one node
    new = {w: list(own) for w, own in old.items() if rng.random() > 0.1}
    for way in rng.sample(sorted(new), 8):
        new[way] = [9000 + way]
    found = networks.severed_roads(*(networks.road_parts(*road_tables(spark, ways)) for ways in (old, new)))
    assert {(r.id, r.old_part, r.new_part, r.roads) for r in found.collect()} == severed(old, new)
    assert {r.highway for r in found.collect()} == {"service"}


def test_severed_roads_of_whole_tables(spark, data_dir):
    sides = []
    for name in (OLD, NEW):
        snap = read_snapshot(spark, f"{data_dir}/sf0.001", name)
        ways = {r.id: [] for r in networks.navigable_ways(snap.ways).collect()}
        for r in snap.way_nodes.collect():
            if r.way_id in ways:
                ways[r.way_id].append(r.node_id)
        sides.append(ways)
    found = jobs.severed_roads(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.id, r.old_part, r.new_part, r.roads) for r in found} == severed(*sides)


def test_no_road_is_severed_from_itself(spark):
    parts = networks.road_parts(*road_tables(spark, {1: [1, 2], 2: [2, 3], 3: [7, 8], 4: []}))
    assert networks.severed_roads(parts, parts).count() == 0
    assert {r.id: r.part for r in parts.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


# --- lost stretches ------------------------------------------------------------


def near(x, y, lines):
    for line in lines:
        for (ax, ay), (bx, by) in zip(line, line[1:]):
            dx, dy = bx - ax, by - ay
            t = ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy) if dx or dy else 0
            t = min(max(t, 0), 1)
            if math.hypot(x - ax - t * dx, y - ay - t * dy) <= TOLERANCE:
                return True
    return False


def test_lost_stretches_equal_dense_sampling(spark):
    rng = random.Random(5)

    def line(n, step):
        x, y = 10 + rng.uniform(0, 12) * U, 45 + rng.uniform(0, 12) * U
        points = [(x, y)]
        for _ in range(n):
            x, y = x + rng.uniform(-step, step) * U, y + rng.uniform(-step, step) * U
            points.append((x, y))
        return points

    old = {i: line(3, 8) for i in range(12)}
    old[20] = old[0] + old[0][::-1]  # passed twice
    old[21] = [old[1][0]] * 2  # no length
    old[22] = [(11.0, 45.0), (11.001, 45.0)]  # far from everything
    new = {100 + i: line(2, 4) for i in range(10)} | {200: old[2], 201: old[2][:2]}
    schema = "id long, highway string, linestring " + LINE.simpleString()
    frames = [spark.createDataFrame([(i, "service", p) for i, p in s.items()] + [(999, "road", None)], schema) for s in (old, new)]
    found = {r.id: r for r in stretches.lost_road_stretches(*frames).collect()}
    assert found.keys() == old.keys()
    for i, points in old.items():
        length = lost = 0.0
        for (ax, ay), (bx, by) in zip(points, points[1:]):
            metres = float(vincenty(*(np.array([v]) for v in (ax, ay, bx, by)))[0]) if (ax, ay) != (bx, by) else 0.0
            steps = 4000
            share = sum(not near(ax + (bx - ax) * (k + 0.5) / steps, ay + (by - ay) * (k + 0.5) / steps, new.values()) for k in range(steps)) / steps
            length, lost = length + metres, lost + metres * share
        assert found[i].length_m == pytest.approx(length, abs=1e-6)
        assert found[i].lost_m == pytest.approx(lost, abs=0.01 + length / 2000)
        assert 0 <= found[i].lost_m <= found[i].length_m + 1e-9
    assert found[22].lost_m == pytest.approx(found[22].length_m)
    assert found[2].lost_m == pytest.approx(0, abs=1e-6)


def test_lost_stretches_of_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {r.id: r for r in jobs.lost_road_stretches(spark, folder).collect()}
    gone = {r.id for r in jobs.deleted_roads(spark, folder).collect()}
    assert gone <= found.keys()
    for i in gone:
        assert found[i].lost_m == pytest.approx(found[i].length_m, abs=1e-9)


def test_crowded_cell_is_split_on_both_sides(spark):
    """Everything lies in one cell; a low target splits both sides into several shards."""
    schema = "id long, fc string, highway string, linestring " + LINE.simpleString()

    def rows(first, n, y):
        return [(first + i, "5", "service", [(10.0, y + i * 1e-6), (10.0002, y + i * 1e-6)]) for i in range(n)]

    missing = spark.createDataFrame(rows(0, 40, 45.0), schema)
    new = spark.createDataFrame(rows(1000, 30, 45.0001195), schema)
    old, other, _ = spatial.near_segments(missing, new, target=7)
    assert old.select("old_salt").distinct().count() > 3 and other.select("new_salt").distinct().count() > 3
    pairs = {(r.id, r.new_id) for r in spatial.deleted_road_neighbours(missing, new, target=7).collect()}
    assert pairs == {(i, 1000 + j) for i in range(40) for j in range(30) if i - j >= 20}
    assert {r.id for r in spatial.deleted_roads(missing, new, target=7).collect()} == set(range(20))


# --- change sets -----------------------------------------------------------------


def plain(df):
    out, keys = comparable(df)
    return sorted(map(repr, (tuple(r) for r in out.select(*sorted(keys)).collect())))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_turn_old_into_new(spark, data_dir, folder):
    old, new = (read_snapshot(spark, f"{data_dir}/{folder}", s) for s in (OLD, NEW))
    found = changes.change_set(old, new)
    applied, after = changes.apply_changes(changes.entities(old), found), changes.entities(new)
    for kind in after:
        assert plain(applied[kind].select(*after[kind].columns)) == plain(after[kind])
    assert changes.change_set(new, new).count() == 0


def test_tag_values_and_keys_are_told_apart(spark):
    old, new = MapBuilder(), MapBuilder()
    tags = [({"a": None}, {"a": ""}), ({"a": None}, {}), ({"a": "1", "b": "2"}, {"b": "2", "a": "1"}), ({"a": None}, {"a": None})]
    for i, (before, after) in enumerate(tags):
        old.ways[21 + i], new.ways[21 + i] = (before, [1, 2]), (after, [1, 2])
    new.relations[31] = (1, new.relations[31][1], [])
    found = changes.change_set(old.build(spark, OLD), new.build(spark, NEW)).collect()
    assert {(r.kind, r.action, r.id) for r in found} == {("way", "modify", 21), ("way", "modify", 22), ("relation", "modify", 31)}
    assert [r.members for r in found if r.kind == "relation"] == [[]]


# --- broken restrictions -----------------------------------------------------------


def test_each_fault_of_a_restriction(spark):
    old, new = MapBuilder(), MapBuilder()
    tags = {"type": "restriction"}
    cases = {
        40: ([("W", 21, "from"), ("N", 2, "via"), ("W", 22, "to")], None),
        41: ([("W", 21, "from"), ("N", 2, "via"), ("W", 22, "too")], "missing_member"),
        42: ([], "missing_member"),
        43: ([("W", 21, "from"), ("N", 2, "via"), ("W", 27, "to")], "not_a_road"),
        44: ([("N", 21, "from"), ("N", 2, "via"), ("W", 22, "to")], "not_a_road"),
        45: ([("W", 21, "from"), ("N", 2, "via"), ("W", 24, "to")], "not_joined"),
        46: ([("W", 23, "from"), ("W", 24, "via"), ("W", 25, "to")], None),  # a via way joins with all its nodes
        47: ([("W", 21, "from"), ("R", 2, "via"), ("W", 22, "to")], "not_joined"),
        48: ([("W", 21, "from"), ("N", 2, "via"), ("W", 777, "to")], "not_a_road"),
    }
    for i, (members, _) in cases.items():
        new.relations[i] = (1, tags, members)
    old.relations[45] = new.relations[45]
    old.relations[43] = new.relations[40]
    old.relations[41] = (1, {"type": "route"}, [])
    found = restrictions.broken_restrictions(old.build(spark, OLD), new.build(spark, NEW)).collect()
    assert {r.id: r.fault for r in found} == {i: fault for i, (_, fault) in cases.items() if fault}
    assert {r.id for r in found if r.was_broken} == {45}


# --- findings ----------------------------------------------------------------------


def test_findings_add_up_to_the_entities_of_each_report(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    c = Comparison(*(read_snapshot(spark, folder, s) for s in (OLD, NEW)))
    keys = jobs.compare_snapshots(spark, folder)
    found = editors.findings_by_changeset(keys, c.new)
    rows = found.collect()
    assert len({(r.changeset_id, r.user_id, r.report) for r in rows}) == len(rows)
    sums = {r.report: r.n for r in found.groupBy("report").agg(F.sum("findings").alias("n")).collect()}
    assert sums == {r.report: r.n for r in keys.groupBy("report").agg(F.countDistinct("id").alias("n")).collect()}
    owner = {r.id: r.changeset_id for r in c.new.nodes.collect()}
    moved = {r.id for r in keys.filter("report = 'modified_roads'").collect()}
    assert {r.changeset_id for r in rows if r.report == "modified_roads"} == {owner.get(i) for i in moved}


# --- editors and areas ---------------------------------------------------------------


def test_edit_survival_by_kind(spark):
    old, new = MapBuilder(), MapBuilder()
    new.move(3, 21, 20)  # changes way 22 too
    del new.ways[26]
    new.ways[27] = ({"barrier": "wall"}, new.ways[27][1])
    new.relations[31] = (2, new.relations[31][1], new.relations[31][2])  # only another version
    new.nodes.pop(10)  # way 27 loses a point
    found = editors.edit_survival(old.build(spark, OLD), new.build(spark, NEW)).collect()
    assert {(r.kind, r.kept, r.changed, r.deleted) for r in found} == {("node", 8, 1, 1), ("way", 4, 2, 1), ("relation", 1, 0, 0)}
    assert {(r.user_id, r.user_name) for r in found} == {(1, "someone")}


def test_every_entity_of_old_survives_in_old(spark, data_dir):
    old = read_snapshot(spark, f"{data_dir}/odd", OLD)
    found = editors.edit_survival(old, old).collect()
    assert sum(r.kept for r in found) == sum(df.count() for df in changes.entities(old).values())
    assert not any(r.changed or r.deleted for r in found)


def test_road_lengths_are_cut_at_cell_borders(spark):
    lines = {
        "inside": [(0.01, 0.01), (0.05, 0.03)], "over": [(0.03, 0.03), (0.20, 0.11), (-0.07, -0.01)],
        "border": [(0.0625, 0.01), (0.0625, 0.05)], "corner": [(0.0, 0.0), (0.125, 0.125)], "point": [(0.3, 0.3), (0.3, 0.3)],
    }
    schema = "id long, fc string, linestring " + LINE.simpleString()
    roads = spark.createDataFrame([(i, fc, p) for i, (fc, p) in enumerate(lines.items())] + [(9, "none", None)], schema)
    found = {(r.fc, r.cell_x, r.cell_y): r for r in road_lengths.length_by_area(roads, roads.filter("fc <> 'corner'")).collect()}
    want, total = defaultdict(float), defaultdict(float)
    for fc, points in lines.items():
        for (ax, ay), (bx, by) in zip(points, points[1:]):
            metres, steps = float(vincenty(*(np.array([v]) for v in (ax, ay, bx, by)))[0]), 20_000
            total[fc] += metres
            for k in range(steps if metres else 0):
                t = (k + 0.5) / steps
                want[fc, math.floor(16 * (ax + (bx - ax) * t)), math.floor(16 * (ay + (by - ay) * t))] += metres / steps
    assert found.keys() == want.keys()
    for key, r in found.items():
        assert r.old_m == pytest.approx(want[key], abs=total[key[0]] / 5000)
        assert r.new_m == (0 if key[0] == "corner" else pytest.approx(r.old_m))
    for fc, metres in total.items():
        assert sum(r.old_m for r in found.values() if r.fc == fc) == pytest.approx(metres)
