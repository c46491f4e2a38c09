"""Shapefile bytes read back by hand; GeoJSON parses back to the rows."""

import json
import struct


from mapdelta.model import LINE
from mapdelta.session import run_folder
from mapdelta.sinks.geojson import features
from mapdelta.sinks.shapefile import dbf_names, write_shapefile

SCHEMA = "id long, name string, tags map<string,string>, linestring " + LINE.simpleString()


def _rows():
    # made-up rows: one plain, one with non-ASCII and long text, one without a line
    return [
        (1, "Main", {"highway": "primary"}, [{"x": 1.5, "y": 2.5}, {"x": 3.0, "y": 4.0}]),
        (2, "Ülmenstraße " * 40, {"note": None}, [{"x": -1.0, "y": 0.1}, {"x": -2.0, "y": 0.2}, {"x": -3.0, "y": 0.3}]),
        (3, None, {}, None),
    ]


def test_field_names_are_cut_and_unique():
    names = dbf_names(["linestring_public", "linestring_verify", "id", "tags_public", "tags_verify"])
    assert all(len(n) <= 10 for n in names) and len(set(names)) == len(names)


def test_shapefile_bytes(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).coalesce(1)
    out = run_folder(spark, "shp-test")
    manifest = write_shapefile(df, out, "linestring").collect()
    assert sum(r.rows for r in manifest) == 3
    shp = open(manifest[0].file, "rb").read()
    code, length = struct.unpack(">i20xi", shp[:28])
    version, shape_type = struct.unpack("<ii", shp[28:36])
    assert (code, version, shape_type) == (9994, 1000, 3)
    assert length * 2 == len(shp)
    pos, shapes = 100, []
    while pos < len(shp):
        number, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8:pos + 8 + 2 * words]
        kind = struct.unpack("<i", body[:4])[0]
        if kind == 3:
            parts, points = struct.unpack("<ii", body[36:44])
            coords = struct.unpack(f"<{2 * points}d", body[48:48 + 16 * points])
            shapes.append(list(zip(coords[0::2], coords[1::2])))
        else:
            shapes.append(None)
        pos += 8 + 2 * words
    assert shapes == [[(1.5, 2.5), (3.0, 4.0)], [(-1.0, 0.1), (-2.0, 0.2), (-3.0, 0.3)], None]
    dbf = open(manifest[0].file[:-4] + ".dbf", "rb").read()
    records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    assert records == 3
    first = dbf[header_len:header_len + record_len]
    assert b"Main" in first
    second = dbf[header_len + record_len:header_len + 2 * record_len]
    second.decode("utf-8")  # cut on a character boundary
    shx = open(manifest[0].file[:-4] + ".shx", "rb").read()
    assert len(shx) == 100 + 8 * 3


def test_geojson_features_parse_back(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = sorted((json.loads(r.feature) for r in features(df, "linestring").collect()),
                 key=lambda f: f["properties"]["id"])
    assert got[0]["geometry"] == {"type": "LineString", "coordinates": [[1.5, 2.5], [3.0, 4.0]]}
    assert got[1]["properties"]["name"] == "Ülmenstraße " * 40
    assert got[1]["properties"]["tags"] == {"note": None}
    assert got[2]["geometry"] is None and got[2]["properties"]["name"] is None


def _shapes(file):
    """Points of each shape of a ``.shp`` file."""
    shp, pos, shapes = open(file, "rb").read(), 100, []
    while pos < len(shp):
        words = struct.unpack(">i", shp[pos + 4:pos + 8])[0]
        body = shp[pos + 8:pos + 8 + 2 * words]
        points = struct.unpack("<i", body[40:44])[0] if len(body) > 4 else 0
        coords = struct.unpack(f"<{2 * points}d", body[48:]) if points else ()
        shapes.append(list(zip(coords[0::2], coords[1::2])))
        pos += 8 + 2 * words
    return shapes


def test_shapefile_keeps_long_text_and_second_lines_over_several_sets(spark):
    line = LINE.simpleString()
    second = [{"x": i / 100, "y": -i / 200} for i in range(2000)]
    tags = {"note": "long " * 500, "name": "Ü"}
    rows = [(i, tags, [{"x": 0.0, "y": float(i)}, {"x": 1.0, "y": 1.0}], second) for i in range(5)]
    df = spark.createDataFrame(rows, f"id long, tags map<string,string>, line {line}, line_before {line}").coalesce(1)
    manifest = write_shapefile(df, run_folder(spark, "shp-long"), "line", set_bytes=60_000).collect()
    assert [r.rows for r in manifest] == [2, 2, 1]
    ids = []
    for file, count in manifest:
        texts = [json.loads(t) for t in open(file[:-4] + ".jsonl", encoding="utf-8")]
        assert [t["record"] for t in texts] == list(range(1, count + 1))
        assert all(t["tags"] == tags for t in texts)
        assert [s[0] for s in _shapes(file)] == [(0.0, t["id"]) for t in texts]
        assert _shapes(file[:-4] + "-line_before.shp") == [[(p["x"], p["y"]) for p in second]] * count
        ids += [t["id"] for t in texts]
    assert ids == list(range(5))
