"""Rows repeated many times on both sides of a join, and stores that cannot be written."""

import pytest
from pyspark.sql import functions as F

from mapdelta.functions.tags import like
from mapdelta.operators.lines import way_lines
from mapdelta.operators.moves import moved_nodes
from mapdelta.sources import commit

NODE = "id long, geom struct<x: double, y: double>"


def repeated(df, copies):
    return df.crossJoin(df.sparkSession.range(copies).select()).select(df.columns)


def test_repeated_rows_do_not_multiply(spark):
    copies = 30_000
    old = repeated(spark.createDataFrame([(1, (0.0, 0.0)), (2, (1.0, 0.0))], NODE), copies)
    new = repeated(spark.createDataFrame([(1, (0.0, 0.5)), (2, (1.0, 0.0))], NODE), copies)
    places = repeated(spark.createDataFrame([(9, 1, 0), (9, 2, 1)], "way_id long, node_id long, sequence_id int"), copies)
    lines = [(r.id, [tuple(p) for p in r.linestring]) for r in way_lines(places, old).collect()]
    assert lines == [(9, [(0.0, 0.0), (1.0, 0.0)])]
    assert [tuple(r) for r in moved_nodes(old, new).collect()] == [(1, 0.0, 0.0, 0.0, 0.5)]


def test_like_with_a_backslash_before_a_line_break(spark):
    rows = [("a\nb", "a\\\nb"), ("a\\", "a\\"), ("a\n", "a_"), ("x", "\\%")]
    found = spark.createDataFrame(rows, "value string, pattern string").select(like(F.col("value"), F.col("pattern"))).collect()
    assert [r[0] for r in found] == [True, True, True, False]


def test_a_folder_that_cannot_be_written_stops_the_commit(spark, tmp_path):
    (tmp_path / "roads").write_text("a file where the table's folder should be")
    with pytest.raises(Exception, match="(?i)not a directory|parent path|exist|mkdirs"):
        commit.commit(spark, str(tmp_path), "roads", f"{tmp_path}/roads/data-1")
