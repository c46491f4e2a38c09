"""Hand-built edits of one small map and the report rows they must give."""

import pytest

from mapdelta.operators import spatial
from mapdelta.plans.compare import Comparison
from tiny_map import MapBuilder, pos


def compare(spark, edit_new=None, edit_old=None):
    old, new = MapBuilder(), MapBuilder()
    if edit_old:
        edit_old(old)
    if edit_new:
        edit_new(new)
    return Comparison(old.build(spark, "old"), new.build(spark, "new"))


def ids(df, *cols):
    cols = cols or (df.columns[0],)
    return sorted(tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect())


def test_unchanged_map_gives_no_rows(spark):
    c = compare(spark)
    for name in ("deleted_roads", "deleted_restrictions", "deleted_names", "modified_roads",
                 "modified_restrictions", "modified_signposts"):
        assert c.report(name).count() == 0, name


def test_deleted_road_is_reported_even_beside_a_fence(spark):
    c = compare(spark, lambda m: m.ways.pop(26))
    assert ids(c.deleted_roads()) == [26]


def test_deleted_road_touching_a_surviving_road_is_hidden(spark):
    c = compare(spark, lambda m: m.ways.pop(22))
    assert ids(c.deleted_roads()) == []


def _replace_26(a, b):
    def edit(m):
        m.ways.pop(26)
        m.nodes[11], m.nodes[12] = pos(*a), pos(*b)
        m.ways[28] = ({"highway": "residential"}, [11, 12])
    return edit


@pytest.mark.parametrize("a,b,expected", [
    ((0, 80.5), (20, 80.5), []),     # within the tolerance
    ((0, 82), (20, 82), [26]),       # beyond it
    ((10, 70), (10, 90), []),        # crossing with far end points
])
def test_replacement_road_hides_deletion_only_when_near(spark, a, b, expected):
    c = compare(spark, _replace_26(a, b))
    assert ids(c.deleted_roads()) == expected
    assert ids(c.deleted_roads()) == ids(spatial.deleted_roads_polygon_buffer(c.missing_roads, c.new_roads))


def test_retagged_road_counts_as_deleted(spark):
    c = compare(spark, lambda m: m.ways[26][0].update(highway="footway"))
    assert ids(c.deleted_roads()) == [26]


def test_road_with_one_node_has_no_line_and_is_not_reported(spark):
    def old(m):
        m.ways[26] = (m.ways[26][0], [8])
    c = compare(spark, lambda m: m.ways.pop(26), old)
    assert ids(c.missing_roads, "id") == [26]
    assert ids(c.deleted_roads()) == []


def test_deleted_restriction_lists_road_members_only(spark):
    c = compare(spark, lambda m: m.relations.pop(31))
    assert ids(c.deleted_restrictions(), "member_id") == [21, 22]


def test_member_ids_match_roads_without_type_check(spark):
    def both(m):
        m.nodes[26] = pos(100, 100)
        rel = m.relations[31]
        m.relations[31] = (rel[0], rel[1], [("W", 21, "from"), ("N", 26, "via"), ("W", 22, "to")])
    def new(m):
        both(m)
        m.relations.pop(31)
    c = compare(spark, new, both)
    assert ids(c.deleted_restrictions(), "member_id") == [21, 22, 26]


def test_retyped_restriction_counts_as_deleted(spark):
    def new(m):
        m.relations[31] = (2, {"type": "restriction:hgv"}, m.relations[31][2])
    c = compare(spark, new)
    assert ids(c.deleted_restrictions(), "member_id") == [21, 22]


def test_lost_name_is_reported_without_a_junction_key(spark):
    c = compare(spark, lambda m: m.ways[21][0].pop("name"))
    rows = c.deleted_names().collect()
    assert [(r.id, r.fc) for r in rows] == [(21, "2")]


def test_roundabout_needs_no_name(spark):
    def new(m):
        m.ways[22][0].pop("name")
        m.ways[22][0]["junction"] = "roundabout"
    assert compare(spark, new).deleted_names().count() == 0


def test_construction_keeps_its_class_text_and_ferry_is_five(spark):
    def new(m):
        m.ways[22][0].pop("name")
        m.ways[22][0]["highway"] = "construction"
        m.ways[21][0].pop("name")
        m.ways[21][0]["route"] = "ferry"
    rows = compare(spark, new).deleted_names().collect()
    assert sorted((r.id, r.fc) for r in rows) == [(21, "5"), (22, "construction")]


@pytest.mark.parametrize("node,dy,expected", [
    (3, 2, []),                      # 22 m: under 30 m
    (2, 4, [(2, 22)]),               # 44 m: over residential 30 m, under primary 50 m
    (1, 6, [(1, 21)]),               # 67 m: over primary 50 m, under motorway_link 75 m
    (4, 8, [(4, 23), (4, 24)]),      # 89 m: over every limit
    (9, 4, [(9, 26), (9, 27)]),      # fence parent with NULL class uses 30 m
])
def test_moved_nodes_over_their_class_limit(spark, node, dy, expected):
    def new(m):
        x, y = m.nodes[node]
        m.nodes[node] = (x, round(y + dy * 0.0001, 7))
    c = compare(spark, new)
    assert ids(c.modified_roads(), "node_id", "way_id") == expected


def test_detached_node_still_counts_by_old_membership(spark):
    def new(m):
        m.nodes[11] = pos(0, 80)
        m.ways[26] = (m.ways[26][0], [11, 9])
        x, y = m.nodes[8]
        m.nodes[8] = (x, round(y + 4 * 0.0001, 7))
    assert ids(compare(spark, new).modified_roads(), "node_id", "way_id") == [(8, 26)]


def _reversion(m):
    m.relations[31] = (2, dict(m.relations[31][1]), m.relations[31][2])


def test_tag_only_restriction_edit_is_not_reported(spark):
    def new(m):
        _reversion(m)
        m.relations[31][1]["restriction"] = "no_right_turn"
    assert compare(spark, new).modified_restrictions().count() == 0


def test_restriction_with_all_member_shapes_changed_is_reported(spark):
    def new(m):
        _reversion(m)
        x, y = m.nodes[2]
        m.nodes[2] = (x, round(y + 0.0001, 7))
    rows = compare(spark, new).modified_restrictions().collect()
    assert sorted((r.id, r.member_id, r.version) for r in rows) == [(31, 21, 2), (31, 22, 2)]


def test_same_shape_under_another_id_keeps_restriction_out(spark):
    def new(m):
        _reversion(m)
        x, y = m.nodes[2]
        m.nodes[2] = (x, round(y + 0.0001, 7))
        m.nodes[11], m.nodes[12] = pos(0, 0), pos(20, 0)
        m.ways[28] = ({"highway": "residential"}, [11, 12])
    assert compare(spark, new).modified_restrictions().count() == 0


@pytest.mark.parametrize("way,edit,expected", [
    (23, lambda t: t.pop("destination:ref"), [23]),
    (25, lambda t: t.pop("destination:ref"), [25]),
    (23, lambda t: t.pop("destination"), []),
    (23, lambda t: (t.pop("destination:ref"), t.update({"destination:street": "Ci%"})), []),
])
def test_lost_signpost_tags(spark, way, edit, expected):
    c = compare(spark, lambda m: edit(m.ways[way][0]))
    assert ids(c.modified_signposts(), "id_verify") == expected


def test_off_ramp_needs_the_new_junction_tags(spark):
    def new(m):
        m.ways[25][0].pop("destination:ref")
        m.node_tags.pop(5)
    assert compare(spark, new).modified_signposts().count() == 0


def test_ramp_that_is_on_and_off_ramp_is_one_signpost(spark):
    def both(m):
        m.node_tags[1] = {"highway": "motorway_junction", "noref": "yes"}
    c = compare(spark, both, both)
    assert ids(c.signposts, "id") == [23, 25]


def test_class_change_that_stays_a_road(spark):
    from mapdelta.operators import roads
    c = compare(spark, lambda m: m.ways[22][0].update(highway="tertiary"))
    rows = roads.class_changes(c.old_road_rows, c.new_road_rows).collect()
    assert [(r.id, r.old_fc, r.new_fc) for r in rows] == [(22, "5", "4")]
    assert c.deleted_roads().count() == 0
