"""Jobs over a folder of snapshot tables (``old_*.parquet`` and ``new_*.parquet``).

Each job takes a session and the folder and returns a DataFrame.  Jobs whose
result is a report also store it as a committed table in the shared folder
(``spark.checkpoint.dir``) and return the stored copy, which cuts the lineage
and survives the loss of executors.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.functions.rows import distinct_rows
from mapdelta.model import NEW, OLD, SCHEMAS, TABLES
from mapdelta.operators import lines as lines_op
from mapdelta.operators import changes, editors, moves, networks, quality, repairs, replacements, restrictions, road_lengths, roads, signposts, spatial, stretches
from mapdelta.plans import export, pipeline
from mapdelta.plans.compare import DELETED_REPORTS, MODIFIED_REPORTS, Comparison
from mapdelta.session import run_folder
from mapdelta.sources import commit, extract, store
from mapdelta.sources.tables import read_snapshot, stored, stored_all, table_path
from mapdelta.streaming import streams


def comparison(spark: SparkSession, folder: str) -> Comparison:
    """The OLD and NEW snapshots of ``folder`` with their shared tables."""
    return Comparison(read_snapshot(spark, folder, OLD), read_snapshot(spark, folder, NEW))


def _both(c: Comparison, build) -> DataFrame:
    """Applies ``build(snapshot_roads)`` to both snapshots and tags the rows."""
    return build(c.old_roads).select(F.lit(OLD).alias("snapshot"), "*").unionByName(
        build(c.new_roads).select(F.lit(NEW).alias("snapshot"), "*")
    )


def _stored(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Commits ``df`` as a table in a fresh run folder and returns the stored copy."""
    root = run_folder(spark, job)
    commit.publish(df, root, job)
    return commit.read(spark, root, job)


# --- roads -------------------------------------------------------------------


def navigable_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Drivable roads of both snapshots with their raw class as ``fc``."""
    return _both(comparison(spark, folder),
                 lambda r: r.select("id", "tags", F.col("highway").alias("fc"), "linestring"))


def functional_class(spark: SparkSession, folder: str) -> DataFrame:
    """Roads of both snapshots with their functional class level."""
    return _both(comparison(spark, folder), lambda r: r.select("id", "tags", "fc", "linestring"))


def way_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Every way's line in both snapshots."""
    c = comparison(spark, folder)
    sides = [
        lines_op.way_geometries(s.ways, s.way_nodes, s.nodes).select(F.lit(s.name).alias("snapshot"), "*")
        for s in (c.old, c.new)
    ]
    return sides[0].unionByName(sides[1])


def unnamed_roads(spark: SparkSession, folder: str) -> DataFrame:
    """NEW roads without a name value, apart from classes that need none."""
    c = comparison(spark, folder)
    return c.with_lines(NEW, roads.unnamed_roads(c.new_road_rows)).select("id", "tags", "fc", "linestring")


def missing_roads(spark: SparkSession, folder: str) -> DataFrame:
    """OLD roads whose id is no NEW road, before the spatial check."""
    return comparison(spark, folder).missing_roads


def ramp_ways(spark: SparkSession, folder: str) -> DataFrame:
    """OLD link roads, marking motorway and trunk links as major."""
    c = comparison(spark, folder)
    return c.with_lines(OLD, roads.ramp_ways(c.old_road_rows)).select("id", "tags", "linestring", "major")


def deleted_names(spark: SparkSession, folder: str) -> DataFrame:
    """The deleted_names report, stored."""
    return _stored(spark, "deleted_names", comparison(spark, folder).deleted_names())


# --- spatial -----------------------------------------------------------------


def deleted_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The deleted_roads report, stored."""
    return _stored(spark, "deleted_roads", comparison(spark, folder).deleted_roads())


def deleted_road_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each missing OLD road, the NEW roads within the tolerance that hide it."""
    c = comparison(spark, folder)
    return spatial.deleted_road_neighbours(c.missing_roads, c.new_roads, new_points=c.new.nodes)


def deleted_roads_polygon_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted roads with the buffer drawn as a polygon of 8 segments per quarter circle."""
    c = comparison(spark, folder)
    return spatial.deleted_roads_polygon_buffer(c.missing_roads, c.new_roads, new_points=c.new.nodes)


# --- restrictions ------------------------------------------------------------


def turn_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """Turn restriction relations of both snapshots."""
    c = comparison(spark, folder)
    return c.old_restrictions.select(F.lit(OLD).alias("snapshot"), "*").unionByName(
        c.new_restrictions.select(F.lit(NEW).alias("snapshot"), "*")
    )


def missing_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """OLD turn restrictions that are no NEW turn restriction."""
    c = comparison(spark, folder)
    return restrictions.missing_restrictions(c.old_restrictions, c.new_restrictions)


def restriction_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the missing OLD turn restrictions, one row per member row."""
    c = comparison(spark, folder)
    return restrictions.restriction_members(
        restrictions.missing_restrictions(c.old_restrictions, c.new_restrictions), c.old.relation_members
    )


def changed_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """Turn restrictions in both snapshots whose version changed, with NEW values."""
    c = comparison(spark, folder)
    return restrictions.changed_restrictions(c.old_restrictions, c.new_restrictions)


def changed_restriction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Road members of re-versioned restrictions with their OLD lines."""
    return comparison(spark, folder).changed_restriction_lines


def unchanged_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of re-versioned restrictions whose OLD shape still exists in NEW."""
    c = comparison(spark, folder)
    lines = c.changed_restriction_lines
    return restrictions.unchanged_members(lines, c.new_roads_sharing_a_start(lines))


def deleted_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """The deleted_restrictions report, stored."""
    return _stored(spark, "deleted_restrictions", comparison(spark, folder).deleted_restrictions())


def modified_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """The modified_restrictions report, stored."""
    return _stored(spark, "modified_restrictions", comparison(spark, folder).modified_restrictions())


# --- signposts ---------------------------------------------------------------


def surface_road_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of OLD surface streets, one row per position."""
    c = comparison(spark, folder)
    return signposts.surface_road_nodes(c.old.ways, c.old.way_nodes)


def on_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """OLD motorway and trunk links that start on a surface street."""
    return comparison(spark, folder).on_ramps


def junction_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """NEW nodes tagged as motorway junctions."""
    return signposts.junction_nodes(comparison(spark, folder).new.nodes)


def off_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """OLD links whose first node is a NEW motorway junction."""
    return comparison(spark, folder).off_ramps


def signed_off_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Off-ramps with a destination key whose junction carries an exit key."""
    return signposts.signed_off_ramps(comparison(spark, folder).off_ramps).select("id", "tags", "linestring")


def signposts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signposted OLD ramps."""
    return comparison(spark, folder).signposts


def lost_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Signposted OLD ramps whose NEW way dropped a destination value."""
    return comparison(spark, folder).lost_destinations


def modified_signposts(spark: SparkSession, folder: str) -> DataFrame:
    """The modified_signposts report, stored."""
    return _stored(spark, "modified_signposts", comparison(spark, folder).modified_signposts())


# --- moved nodes -------------------------------------------------------------


def road_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct nodes of OLD roads and of NEW road ids, by OLD membership."""
    c = comparison(spark, folder)
    return moves.road_node_ids(c.old.way_nodes, c.old_road_rows, c.new_road_rows)


def _coordinates(c: Comparison) -> DataFrame:
    """Positions of the road nodes in their own snapshot."""
    ids = moves.road_node_ids(c.old.way_nodes, c.old_road_rows, c.new_road_rows)
    return moves.node_coordinates(ids, c.old.nodes, c.new.nodes)


def node_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Every road node's position, once in OLD and once in NEW."""
    return _coordinates(comparison(spark, folder))


def paired_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Road nodes located in both snapshots, with both positions."""
    return moves.paired_nodes(_coordinates(comparison(spark, folder)))


def node_parent_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Each paired node once per distinct OLD way holding it."""
    c = comparison(spark, folder)
    return moves.node_parent_ways(moves.paired_nodes(_coordinates(c)), c.old.way_nodes)


def node_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of candidate nodes per OLD parent way, in degrees and metres."""
    return comparison(spark, folder).node_moves.select(*moves.DISPLACEMENT_COLUMNS)


def displacement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Measured moves with the two-point line from OLD to NEW position."""
    return moves.with_line(comparison(spark, folder).node_moves).select(*moves.DISPLACEMENT_COLUMNS, "line")


def classified_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Measured moves with the parent way's raw OLD class, before limits."""
    m = comparison(spark, folder).node_moves
    return moves.with_line(m.filter("in_old_ways")).select(*moves.REPORT_COLUMNS)


def modified_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The modified_roads report, stored largest move first."""
    return _stored(spark, "modified_roads", comparison(spark, folder).modified_roads())


def moves_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """The moved-node report ordered from the largest move down."""
    return comparison(spark, folder).modified_roads()


def moved_road_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each moved candidate node once, with its geodesic move."""
    return moves.moved_road_nodes(comparison(spark, folder).node_moves)


# --- whole pipeline ----------------------------------------------------------


def compare_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All six reports, each committed as a table; ``(report, id, member_id)``."""
    return pipeline.compare(comparison(spark, folder), run_folder(spark, "compare"))


def deleted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted roads, deleted turn restrictions and lost names, committed as tables."""
    return pipeline.compare(comparison(spark, folder), run_folder(spark, "deleted"), DELETED_REPORTS)


def modified_features(spark: SparkSession, folder: str) -> DataFrame:
    """Moved nodes, modified turn restrictions and lost signposts, committed as tables."""
    return pipeline.compare(comparison(spark, folder), run_folder(spark, "modified"), MODIFIED_REPORTS)


def prepare_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the shared road and signpost tables; ``(table, id, fc)`` as stored."""
    root = run_folder(spark, "prepare")
    c = pipeline.prepare_roads(comparison(spark, folder), root, refresh=True)
    return pipeline.prepared_rows(c, root)


# --- quality -----------------------------------------------------------------


def distinct_features(spark: SparkSession, folder: str) -> DataFrame:
    """OLD ways with identical rows collapsed (tag maps compared by entries)."""
    return distinct_rows(comparison(spark, folder).old.ways)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Way-node and member references to entities missing from their snapshot."""
    c = comparison(spark, folder)
    return quality.dangling_references(c.old).unionByName(quality.dangling_references(c.new))


def dedupe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Writes de-duplicated copies of the twelve tables; rows in and out per table."""
    root = run_folder(spark, "dedupe")
    c = comparison(spark, folder)
    counts = []
    for snap in (c.old, c.new):
        for table in TABLES:
            raw = snap.table(table)
            name = f"{snap.name}_{table}"
            commit.publish(distinct_rows(raw), root, name)
            counts.append((name, raw.count(), commit.read(spark, root, name).count()))
    return spark.createDataFrame(counts, "table string, rows_in bigint, rows_out bigint")


def validate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rule breaches per (snapshot, table, rule); offending rows are quarantined."""
    root = run_folder(spark, "validate")
    c = comparison(spark, folder)

    def quarantine(snap: str, table: str, rows: DataFrame) -> DataFrame:
        commit.publish(rows, root, f"quarantine_{snap}_{table}")
        return commit.read(spark, root, f"quarantine_{snap}_{table}")

    counts, _ = quality.rule_breaches(c.old, c.new, keep=quarantine)
    commit.publish(counts, root, "rule_counts")
    return commit.read(spark, root, "rule_counts")


# --- streams -----------------------------------------------------------------


def _stream_to_table(spark: SparkSession, root: str, name: str, result: DataFrame) -> DataFrame:
    """Runs a stream until all available input is processed; returns its output table."""
    streams.start(result, root, name).awaitTermination()
    return spark.read.parquet(f"{root}/{name}")


def modified_roads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The modified_roads report as NEW node rows stream in from ``new_nodes``; the emitted rows."""
    root = run_folder(spark, "modified_roads_stream")
    c = comparison(spark, folder)
    arriving = streams.read_stream(spark, "nodes", table_path(folder, NEW, "nodes") + "*")
    return _stream_to_table(spark, root, "modified_roads",
                            streams.modified_roads_stream(c.old, c.new_road_rows, arriving, root))


def changed_restrictions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Re-versioned turn restrictions as NEW relation rows stream in."""
    root = run_folder(spark, "changed_restrictions_stream")
    c = comparison(spark, folder)
    arriving = streams.read_stream(spark, "relations", table_path(folder, NEW, "relations") + "*")
    return _stream_to_table(spark, root, "changed_restrictions",
                            streams.changed_restrictions_stream(c.old, arriving, root))


def deleted_names_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The deleted_names report as NEW way rows stream in."""
    root = run_folder(spark, "deleted_names_stream")
    c = comparison(spark, folder)
    arriving = streams.read_stream(spark, "ways", table_path(folder, NEW, "ways") + "*")
    return _stream_to_table(spark, root, "deleted_names",
                            streams.deleted_names_stream(c.old, c.new.way_nodes, c.new.nodes, arriving, root))


# --- snapshot store ----------------------------------------------------------


def store_snapshot_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Stores both snapshots partitioned by snapshot; the stored nodes read back."""
    root = run_folder(spark, "store")
    c = comparison(spark, folder)
    store.store_pair(c.old, c.new, root)
    return store.read_stored_table(spark, root, "nodes").select("snapshot", *SCHEMAS["nodes"].fieldNames())


# --- exports -----------------------------------------------------------------


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All reports as shapefiles and GeoJSON; ``(report, format, rows)``."""
    root = run_folder(spark, "export")
    return export.export_reports(comparison(spark, folder), root, f"{root}/output")


def write_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """All reports as GeoJSON features; ``(report, feature)`` as written."""
    root = run_folder(spark, "geojson")
    return export.geojson_features(comparison(spark, folder), root, f"{root}/output")


def write_shapefile(spark: SparkSession, folder: str) -> DataFrame:
    """All reports as shapefile sets, one per task; ``(report, file, rows)``."""
    root = run_folder(spark, "shapefile")
    return export.shapefiles(comparison(spark, folder), root, f"{root}/output")


# --- extracts ----------------------------------------------------------------


def load_extract_pair(spark: SparkSession, old_path: str, new_path: str, store_root: str) -> DataFrame:
    """Decodes both PBF extracts, stores the six tables of each side by side and
    returns every stored way with its line: ``(snapshot, id, tags, nodes, linestring)``."""
    # six tables come from each extract, so it is decoded once and stored
    decoded = stored_all({name: extract.read_extract(spark, path) for name, path in ((OLD, old_path), (NEW, new_path))})
    snaps = {name: extract.snapshot_from_entities(entities, name) for name, entities in decoded.items()}
    store.store_pair(snaps[OLD], snaps[NEW], store_root)
    parts = []
    for name in (OLD, NEW):
        s = store.read_stored(spark, store_root, name)
        lines = lines_op.way_geometries(s.ways, s.way_nodes, s.nodes)
        parts.append(s.ways.select(F.lit(name).alias("snapshot"), "id", "tags", "nodes").join(lines, "id", "left")
                     .select("snapshot", "id", "tags", "nodes", "linestring"))
    return parts[0].unionByName(parts[1])


def cut_history(spark: SparkSession, path: str, cuts: dict[str, datetime], store_root: str) -> DataFrame:
    """Cuts the OLD and NEW snapshots out of one history file and stores them side by side.

    ``cuts`` gives each snapshot's date.  Returns the stored entities:
    ``(snapshot, kind, id, tags, geom, nodes, members)``.
    """
    states = stored(extract.as_of(extract.read_history(spark, path), cuts), "entities")
    snaps = (extract.snapshot_from_entities(extract.existing(states, name), name) for name in (OLD, NEW))
    store.store_pair(*snaps, store_root)
    content = {name: kind for name, kind in changes.STATE.items() if name in ("tags", "geom", "nodes", "members")}
    parts = [
        rows.select(F.lit(name).alias("snapshot"), F.lit(kind).alias("kind"), "id",
                    *((F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in content.items()))
        for name in (OLD, NEW) for kind, rows in changes.entities(store.read_stored(spark, store_root, name)).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_map_comparison(spark: SparkSession, old_path: str, new_path: str, root: str) -> DataFrame:
    """The whole tool: load both extracts, compute the six reports, export them.

    Returns the export manifest ``(report, format, rows)``.
    """
    store_root = f"{root}/store"
    load_extract_pair(spark, old_path, new_path, store_root)
    c = Comparison(store.read_stored(spark, store_root, OLD), store.read_stored(spark, store_root, NEW))
    return export.export_reports(c, f"{root}/compare", f"{root}/output")


def road_class_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Roads present in both snapshots whose functional class changed."""
    c = comparison(spark, folder)
    return roads.class_changes(c.old_road_rows, c.new_road_rows)


def editor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Entities each NEW editor created and modified, per entity kind."""
    c = comparison(spark, folder)
    return editors.editor_activity(c.old, c.new)


# --- follow-up of the reports --------------------------------------------------


def severed_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving roads that edits cut off from the road network they were connected to."""
    c = comparison(spark, folder)
    return networks.severed_roads(*(networks.road_parts(s.ways, s.way_nodes) for s in (c.old, c.new)))


def lost_road_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """How many metres of each road missing from NEW no NEW road runs along."""
    c = comparison(spark, folder)
    return stretches.lost_road_stretches(stored(c.missing_roads, "missing-roads"), c.new_roads, c.new.nodes)


def derive_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity created, modified or deleted between the snapshots, with its NEW state."""
    c = comparison(spark, folder)
    return changes.change_set(c.old, c.new)


def broken_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """NEW turn restrictions that no router can apply, and whether they were broken in OLD."""
    c = comparison(spark, folder)
    return restrictions.broken_restrictions(c.old, c.new)


def findings_by_changeset(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the six reports by the changeset and editor that last touched them."""
    c = comparison(spark, folder)
    return editors.findings_by_changeset(pipeline.compare(c, run_folder(spark, "compare")), c.new)


def edit_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the entities each editor last edited in OLD are kept, changed or deleted in NEW."""
    c = comparison(spark, folder)
    return editors.edit_survival(c.old, c.new)


def road_length_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Metres of road per map cell and functional class in both snapshots."""
    c = comparison(spark, folder)
    return road_lengths.length_by_area(c.old_roads, c.new_roads)


def restore_lost_features(spark: SparkSession, folder: str) -> DataFrame:
    """Edits to NEW that give back names, destinations and turn restrictions lost since OLD."""
    c = comparison(spark, folder)
    unnamed = roads.deleted_names(c.new_road_rows, c.old_road_rows)
    unsigned = signposts.lossy_signposts(c.signpost_rows, c.new.ways)
    return repairs.restored_tags(c.old.ways, c.new.ways, unnamed, unsigned).unionByName(
        repairs.restored_restrictions(c.old, c.new))


def replaced_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The NEW road drawn in place of each road missing from NEW, and the gap between their lines."""
    c = comparison(spark, folder)
    added = c.with_lines(NEW, roads.missing_roads(c.new_road_rows, c.old_road_rows))  # NEW ids that are no OLD road
    return replacements.replaced_roads(stored(c.missing_roads, "missing-roads"), stored(added, "added-roads"))
