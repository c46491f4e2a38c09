"""One snapshot pair and the reports computed from it.

``Comparison`` builds each shared table once (the classified road tables of
both snapshots, the turn restrictions and the signposts) and hands them to the
report operators.  Every report is an independent lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.model import NEW, OLD, Snapshot
from mapdelta.operators import moves, restrictions, roads, signposts, spatial
from mapdelta.operators.lines import way_lines

REPORTS = (
    "deleted_roads", "deleted_restrictions", "deleted_names",
    "modified_roads", "modified_restrictions", "modified_signposts",
)
DELETED_REPORTS = REPORTS[:3]
MODIFIED_REPORTS = REPORTS[3:]

# Which column of each report gives its feature id and its member id.
REPORT_KEYS = {
    "deleted_roads": ("id", None),
    "deleted_restrictions": ("id", "member_id"),
    "deleted_names": ("id", None),
    "modified_roads": ("node_id", "way_id"),
    "modified_restrictions": ("id", "member_id"),
    "modified_signposts": ("id_verify", None),
}


@dataclass
class Comparison:
    """OLD and NEW snapshots with the tables the reports share.

    Reports that keep few ways (restriction members, lost names, signposts)
    attach lines only to the ways they keep: the small id set filters the way
    nodes before they meet the node table, so neither big table is shuffled.
    When full road tables with lines are given (``use``), lines come from them.
    """

    old: Snapshot
    new: Snapshot
    _cache: dict = field(default_factory=dict, repr=False)
    _given: set = field(default_factory=set, repr=False)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def use(self, **tables: DataFrame) -> "Comparison":
        """Replaces shared tables, e.g. with stored copies read back."""
        self._cache.update(tables)
        self._given.update(tables)
        return self

    def _snap(self, side: str) -> Snapshot:
        return self.old if side == OLD else self.new

    def _stored_lines(self, side: str) -> bool:
        name = f"{side}_roads"
        return name in self._given and "linestring" in self._cache[name].columns

    def lines(self, side: str, ids: DataFrame) -> DataFrame:
        """``(id, linestring)`` of the given way ids in one snapshot."""
        if self._stored_lines(side):
            return self._cache[f"{side}_roads"].select("id", "linestring").join(ids, "id", "left_semi")
        snap = self._snap(side)
        return way_lines(snap.way_nodes, snap.nodes, ids)

    def with_lines(self, side: str, rows: DataFrame, key: str = "id") -> DataFrame:
        """``rows`` plus ``linestring``, the line of way ``key`` in ``side`` (NULL if none)."""
        if "linestring" in rows.columns:
            return rows
        if self._stored_lines(side):
            stored = self._cache[f"{side}_roads"].select(F.col("id").alias(key), "linestring")
            return rows.join(stored, key, "left")
        ids = rows.select(F.col(key).alias("id"))  # repeats are harmless in the semi-join
        lines = self.lines(side, ids).withColumnRenamed("id", key)
        return rows.join(lines, key, "left")

    # shared tables
    @property
    def old_roads(self) -> DataFrame:
        o = self.old
        return self._memo("old_roads", lambda: roads.road_table(o.ways, o.way_nodes, o.nodes))

    @property
    def new_roads(self) -> DataFrame:
        n = self.new
        return self._memo("new_roads", lambda: roads.road_table(n.ways, n.way_nodes, n.nodes))

    @property
    def old_road_rows(self) -> DataFrame:
        """OLD roads (``id, tags, highway, fc``), with lines only when stored ones are given."""
        if "old_roads" in self._given:
            return self.old_roads
        return self._memo("old_road_rows", lambda: roads.road_rows(self.old.ways))

    @property
    def new_road_rows(self) -> DataFrame:
        """NEW roads (``id, tags, highway, fc``), with lines only when stored ones are given."""
        if "new_roads" in self._given:
            return self.new_roads
        return self._memo("new_road_rows", lambda: roads.road_rows(self.new.ways))

    @property
    def old_restrictions(self) -> DataFrame:
        return self._memo("old_restrictions", lambda: restrictions.turn_restrictions(self.old.relations))

    @property
    def new_restrictions(self) -> DataFrame:
        return self._memo("new_restrictions", lambda: restrictions.turn_restrictions(self.new.relations))

    @property
    def on_ramps(self) -> DataFrame:
        return self._memo("on_ramps", lambda: self.with_lines(
            OLD, signposts.on_ramps(self.old_road_rows, self.old.ways, self.old.way_nodes)))

    @property
    def off_ramps(self) -> DataFrame:
        return self._memo("off_ramps", lambda: self.with_lines(
            OLD, signposts.off_ramps(self.old_road_rows, self.old.way_nodes, self.new.nodes), "way_id"
        ).select("way_id", "way_tags", "node_tags", "linestring"))

    @property
    def signpost_rows(self) -> DataFrame:
        """Signposts (``id, tags``), with lines only when stored OLD ones are given."""
        return signposts.signposts(
            signposts.on_ramps(self.old_road_rows, self.old.ways, self.old.way_nodes),
            signposts.signed_off_ramps(signposts.off_ramps(self.old_road_rows, self.old.way_nodes, self.new.nodes)),
        )

    @property
    def signposts(self) -> DataFrame:
        return self._memo("signposts", lambda: self.with_lines(OLD, self.signpost_rows).select(*signposts.SIGNPOST_COLUMNS))

    @property
    def missing_roads(self) -> DataFrame:
        light = roads.missing_roads(self.old_road_rows, self.new_road_rows)
        return self.with_lines(OLD, light).select("id", "fc", "highway", "linestring")

    @property
    def node_moves(self) -> DataFrame:
        return self._memo(
            "node_moves",
            lambda: moves.node_moves(
                self.old.ways, self.old.way_nodes, self.old.nodes, self.new_road_rows, self.new.nodes
            ),
        )

    def _member_lines(self, member_rows: DataFrame) -> DataFrame:
        light = restrictions.member_lines(member_rows, self.old_road_rows)
        return self.with_lines(OLD, light, "member_id").select(*restrictions.LINE_COLUMNS)

    @property
    def changed_restriction_lines(self) -> DataFrame:
        changed = restrictions.changed_restrictions(self.old_restrictions, self.new_restrictions)
        return self._member_lines(restrictions.restriction_members(changed, self.old.relation_members))

    @property
    def lost_destinations(self) -> DataFrame:
        n = self.new
        return signposts.lost_destinations(self.signposts, n.ways, n.way_nodes, n.nodes)

    # the six reports
    def deleted_roads(self) -> DataFrame:
        return spatial.deleted_roads(self.missing_roads, self.new_roads, new_points=self.new.nodes)

    def deleted_restrictions(self) -> DataFrame:
        gone = restrictions.missing_restrictions(self.old_restrictions, self.new_restrictions)
        return self._member_lines(restrictions.restriction_members(gone, self.old.relation_members))

    def deleted_names(self) -> DataFrame:
        light = roads.deleted_names(self.new_road_rows, self.old_road_rows)
        return self.with_lines(NEW, light).select("id", "tags", "fc", "linestring")

    def modified_roads(self) -> DataFrame:
        return moves.order_by_distance(moves.modified_roads(self.node_moves))

    def new_roads_sharing_a_start(self, lines: DataFrame) -> DataFrame:
        """NEW roads, with lines, that could equal one of ``lines``.

        A NEW line equal to an OLD one has a node exactly at the OLD line's
        first point, so only ways holding a NEW node at one of those few
        positions get their lines built.  With stored NEW lines, all roads.
        """
        if self._stored_lines(NEW):
            return self.new_roads
        firsts = lines.filter(F.col("linestring").isNotNull()).select(
            F.col("linestring")[0]["x"].alias("x"), F.col("linestring")[0]["y"].alias("y")
        )
        at_start = self.new.nodes.select(
            F.col("id").alias("node_id"), F.col("geom.x").alias("x"), F.col("geom.y").alias("y")
        ).join(firsts, ["x", "y"], "left_semi").select("node_id")
        ways = self.new.way_nodes.join(at_start, "node_id", "left_semi").select(F.col("way_id").alias("id"))
        return self.with_lines(NEW, self.new_road_rows.join(ways, "id", "left_semi"))

    def modified_restrictions(self) -> DataFrame:
        lines = self.changed_restriction_lines
        return restrictions.modified_restrictions(lines, self.new_roads_sharing_a_start(lines))

    def modified_signposts(self) -> DataFrame:
        return signposts.modified_signposts(self.lost_destinations)

    def report(self, name: str) -> DataFrame:
        if name not in REPORTS:
            raise ValueError(f"unknown report {name!r}")
        return getattr(self, name)()


def report_keys(name: str, report: DataFrame) -> DataFrame:
    """``(report, id, member_id)`` rows of one report, one per report row."""
    id_col, member_col = REPORT_KEYS[name]
    member = F.col(member_col).cast("bigint") if member_col else F.lit(None).cast("bigint")
    return report.select(
        F.lit(name).alias("report"), F.col(id_col).cast("bigint").alias("id"), member.alias("member_id")
    )
