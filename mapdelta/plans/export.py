"""Export of the committed reports as shapefiles and GeoJSON.

Reports are read from their committed tables, so the export never recomputes
a report and an export can be rerun on its own.  Each export of a report goes to
a fresh folder and is committed like a table; ``commit.current(spark, out,
report)`` is the newest complete one.  Any failed write raises and fails the
job; a manifest is only returned after every write succeeded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.plans import pipeline
from mapdelta.plans.compare import REPORTS, Comparison
from mapdelta.sinks.geojson import GEOMETRY_COLUMN, write_geojson
from mapdelta.sinks.shapefile import write_shapefile
from mapdelta.sources import commit

MANIFEST_SCHEMA = "report string, format string, rows bigint"


def export_reports(c: Comparison, root: str, out: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Commits the reports under ``root``, writes each one as a shapefile set per
    task and as GeoJSON, committed under ``out/<report>/``; returns ``(report, format, rows)``."""
    spark = c.old.nodes.sparkSession
    pipeline.compare(c, root, reports)
    manifest = []
    for name in reports:
        report = commit.read(spark, root, name)
        geometry = GEOMETRY_COLUMN[name]
        folder = commit.fresh_folder(out, name)
        written = write_shapefile(report, f"{folder}/shapefile", geometry)
        shp_rows = written.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        geo_rows = write_geojson(report, f"{folder}/geojson", geometry)
        commit.commit(spark, out, name, folder)
        manifest += [(name, "shapefile", int(shp_rows)), (name, "geojson", int(geo_rows))]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def geojson_features(c: Comparison, root: str, out: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Writes every report as GeoJSON and returns ``(report, feature)`` as written."""
    spark = c.old.nodes.sparkSession
    pipeline.compare(c, root, reports)
    parts = []
    for name in reports:
        folder = commit.fresh_folder(out, name)
        path = f"{folder}/geojson"
        write_geojson(commit.read(spark, root, name), path, GEOMETRY_COLUMN[name])
        commit.commit(spark, out, name, folder)
        parts.append(spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("feature")))
    return reduce(DataFrame.unionByName, parts)


def shapefiles(c: Comparison, root: str, out: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Writes every report as shapefile sets; returns ``(report, file, rows)``."""
    spark = c.old.nodes.sparkSession
    pipeline.compare(c, root, reports)
    parts = []
    for name in reports:
        folder = commit.fresh_folder(out, name)
        written = write_shapefile(commit.read(spark, root, name), f"{folder}/shapefile", GEOMETRY_COLUMN[name])
        parts.append(spark.createDataFrame(
            [(name, r["file"], r["rows"]) for r in written.collect()], "report string, file string, rows bigint"
        ))
        commit.commit(spark, out, name, folder)
    return reduce(DataFrame.unionByName, parts)
