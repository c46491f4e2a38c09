"""Data model: table names, keys, schemas and the rule constants of the comparison.

A snapshot of the road map is six tables (nodes, ways, way_nodes, relations,
relation_members, users).  Tags are ``map<string,string>``, a point is
``struct<x: double, y: double>`` (x longitude, y latitude, degrees) and a line
is an ``array`` of points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

OLD = "old"
NEW = "new"
SNAPSHOTS = (OLD, NEW)

TABLES = ("nodes", "ways", "way_nodes", "relations", "relation_members", "users")

# Columns that identify one row of each table; rows equal on them are copies.
TABLE_KEYS = {
    "nodes": ("id",),
    "ways": ("id",),
    "way_nodes": ("way_id", "sequence_id"),
    "relations": ("id",),
    "relation_members": ("relation_id", "sequence_id"),
    "users": ("id",),
}

# Road classes (tags['highway'] values) that count as navigable roads.
NAVIGABLE = (
    "motorway", "motorway_link", "trunk", "trunk_link", "primary", "primary_link",
    "secondary", "secondary_link", "tertiary", "tertiary_link", "residential",
    "unclassified", "service", "construction", "proposed",
)

# Classes of the streets an on-ramp may start from.
SURFACE = ("primary", "secondary", "tertiary", "residential", "unclassified", "service")

# Ramps whose start on a surface street makes them on-ramps.
MAJOR_LINKS = ("motorway_link", "trunk_link")

# Way keys that make a ramp signposted.
DEST_KEYS = ("destination", "destination:ref", "destination:ref:to", "destination:street")

# Junction-node keys that mark a signed exit.
EXIT_KEYS = ("exit_to", "exit_to:left", "exit_to:right", "ref", "ref:left", "ref:right", "noref")

# Way keys whose loss is reported for a signposted ramp (destination:ref:to is not).
LOSS_KEYS = ("destination", "destination:ref", "destination:street")

# Classes that need no name, so an unnamed road of these classes is not reported.
NAME_EXEMPT = (
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
    "service", "track", "road",
)

# Functional class level for each navigable class; construction and proposed keep their text.
FUNCTIONAL_CLASS = {
    "motorway": "1", "motorway_link": "1",
    "trunk": "2", "trunk_link": "2", "primary": "2", "primary_link": "2",
    "secondary": "3", "secondary_link": "3",
    "tertiary": "4", "tertiary_link": "4",
    "residential": "5", "unclassified": "5", "service": "5",
}

# Radius, in planar degrees, within which a surviving road hides a deleted one.
TOLERANCE = 0.0001

# Move limits in metres by the parent way's raw class; anything else uses DEFAULT_MOVE_LIMIT.
MOVE_LIMITS = {
    "motorway": 75.0, "motorway_link": 75.0, "trunk": 75.0, "trunk_link": 75.0,
    "primary": 50.0, "primary_link": 50.0, "secondary": 50.0, "secondary_link": 50.0,
    "tertiary": 50.0, "tertiary_link": 50.0,
}
DEFAULT_MOVE_LIMIT = 30.0

TAGS = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)

_META = [
    T.StructField("version", T.IntegerType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("tstamp", T.TimestampNTZType()),
    T.StructField("changeset_id", T.LongType()),
]

SCHEMAS = {
    "nodes": T.StructType(
        [T.StructField("id", T.LongType())] + _META
        + [T.StructField("tags", TAGS), T.StructField("geom", POINT)]
    ),
    "ways": T.StructType(
        [T.StructField("id", T.LongType())] + _META
        + [T.StructField("tags", TAGS), T.StructField("nodes", T.ArrayType(T.LongType()))]
    ),
    "way_nodes": T.StructType([
        T.StructField("way_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("sequence_id", T.IntegerType()),
    ]),
    "relations": T.StructType(
        [T.StructField("id", T.LongType())] + _META + [T.StructField("tags", TAGS)]
    ),
    "relation_members": T.StructType([
        T.StructField("relation_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("member_type", T.StringType()),
        T.StructField("member_role", T.StringType()),
        T.StructField("sequence_id", T.IntegerType()),
    ]),
    "users": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
}


@dataclass(frozen=True)
class Snapshot:
    """The six raw tables of one extract, as read (copies not yet removed)."""

    name: str
    nodes: DataFrame
    ways: DataFrame
    way_nodes: DataFrame
    relations: DataFrame
    relation_members: DataFrame
    users: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
