"""Builds small snapshot pairs by hand for tests.

The map, its names and its tags are made up for the tests.

Positions are given in steps of ``U`` = 0.0001 degrees (the deleted-road
tolerance) from an origin at (10.0, 45.0).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from mapdelta.model import SCHEMAS, Snapshot

U = 0.0001
X0, Y0 = 10.0, 45.0


def pos(dx: float, dy: float) -> tuple[float, float]:
    return (round(X0 + dx * U, 7), round(Y0 + dy * U, 7))


BASE_NODES = {
    1: (0, 0), 2: (20, 0), 3: (20, 20), 4: (0, 40), 5: (40, 40), 6: (80, 40), 7: (60, 20),
    8: (0, 80), 9: (20, 80), 10: (20, 100),
}
RAMP_TAGS = {"highway": "motorway_link", "destination": "City", "destination:ref": "A1",
             "destination:street": "High"}
BASE_WAYS = {
    21: ({"highway": "primary", "name": "Main"}, [1, 2]),
    22: ({"highway": "residential", "name": "Oak"}, [2, 3]),
    23: (dict(RAMP_TAGS), [1, 4]),
    24: ({"highway": "motorway"}, [4, 5, 6]),
    25: (dict(RAMP_TAGS), [5, 7]),
    26: ({"highway": "residential", "name": "Elm"}, [8, 9]),
    27: ({"barrier": "fence"}, [9, 10]),
}
BASE_NODE_TAGS = {5: {"highway": "motorway_junction", "ref": "7"}}
BASE_RELATIONS = {
    31: (1, {"type": "restriction", "restriction": "no_left_turn"},
         [("W", 21, "from"), ("N", 2, "via"), ("W", 22, "to")]),
}


class MapBuilder:
    """Mutable description of one snapshot, turned into six DataFrames."""

    def __init__(self):
        self.nodes = {k: pos(*v) for k, v in BASE_NODES.items()}
        self.node_tags = {k: dict(v) for k, v in BASE_NODE_TAGS.items()}
        self.ways = {k: (dict(t), list(n)) for k, (t, n) in BASE_WAYS.items()}
        self.relations = {k: (v, dict(t), list(m)) for k, (v, t, m) in BASE_RELATIONS.items()}

    def move(self, node: int, dx: float, dy: float) -> "MapBuilder":
        self.nodes[node] = pos(dx, dy)
        return self

    def build(self, spark: SparkSession, name: str) -> Snapshot:
        nodes = [(i, 1, 1, None, 1, self.node_tags.get(i, {}), {"x": x, "y": y})
                 for i, (x, y) in self.nodes.items()]
        ways = [(i, 1, 1, None, 1, t, n) for i, (t, n) in self.ways.items()]
        way_nodes = [(i, n, s) for i, (_, ns) in self.ways.items() for s, n in enumerate(ns)]
        relations = [(i, v, 1, None, 1, t) for i, (v, t, _) in self.relations.items()]
        members = [(i, mid, mt, role, s) for i, (_, _, ms) in self.relations.items()
                   for s, (mt, mid, role) in enumerate(ms)]
        users = [(1, "someone")]
        frames = [
            spark.createDataFrame(rows, SCHEMAS[t])
            for rows, t in ((nodes, "nodes"), (ways, "ways"), (way_nodes, "way_nodes"),
                            (relations, "relations"), (members, "relation_members"), (users, "users"))
        ]
        return Snapshot(name, *frames)
