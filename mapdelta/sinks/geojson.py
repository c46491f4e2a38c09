"""GeoJSON export of report rows, built JVM-side with ``to_json``.

Each report row becomes one Feature: the report's line is the geometry (NULL
line, null geometry), every other column is a property under its own name:
tag maps as objects (NULL values as null), other lines as WKT text.  Output is
newline-delimited GeoJSON (one Feature per line), written by every task in
parallel; nothing is truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapdelta.functions.geometry import line_wkt
from mapdelta.model import LINE

# The column holding each report's geometry.
GEOMETRY_COLUMN = {
    "deleted_roads": "linestring",
    "deleted_restrictions": "linestring",
    "deleted_names": "linestring",
    "modified_roads": "line",
    "modified_restrictions": "linestring",
    "modified_signposts": "linestring_public",
}


def _is_line(dtype: T.DataType) -> bool:
    return dtype == LINE or (
        isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)
        and [f.name for f in dtype.elementType.fields] == ["x", "y"]
    )


def geometry(line: Column) -> Column:
    """A GeoJSON LineString object for a line; NULL for a NULL line."""
    return F.when(
        line.isNotNull(),
        F.struct(
            F.lit("LineString").alias("type"),
            F.transform(line, lambda p: F.array(p["x"], p["y"])).alias("coordinates"),
        ),
    )


def features(report: DataFrame, geometry_column: str) -> DataFrame:
    """``feature``: the JSON text of one Feature per report row."""
    props = []
    for field in report.schema.fields:
        if field.name == geometry_column:
            continue
        col = F.col(field.name)
        props.append((line_wkt(col) if _is_line(field.dataType) else col).alias(field.name))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry(F.col(geometry_column)).alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    return report.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson(report: DataFrame, path: str, geometry_column: str) -> int:
    """Writes the features as text files under ``path``; returns the features written."""
    report.transform(lambda df: features(df, geometry_column)).write.mode("errorifexists").text(path)
    return report.sparkSession.read.text(path).count()
