"""The PBF decoder on bytes assembled by hand, field by field."""

import struct
import zlib
from datetime import datetime

import pytest

from mapdelta.sources import pbf


def v(n):
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def ld(number, payload):
    return v(number << 3 | 2) + v(len(payload)) + payload


def num(number, value):
    return v(number << 3) + v(value)


def zig(n):
    return (n << 1) ^ (n >> 63)


def blob(kind, data, compress=True):
    body = num(2, len(data)) + (ld(3, zlib.compress(data)) if compress else ld(1, data))
    header = ld(1, kind) + num(3, len(body))
    return struct.pack(">i", len(header)) + header + body


HEADER = ld(4, b"OsmSchema-V0.6") + ld(4, b"DenseNodes")
STRINGS = ld(1, ld(1, b"") + ld(1, b"highway") + ld(1, b"residential") + ld(1, b"alice") + ld(1, b"from"))


def data_block():
    # a plain node with metadata, id above 2^32, at (-0.5, 51.25)
    node = (num(1, zig(5_000_000_000)) + ld(4, num(1, 3) + num(2, 1_700_000_000) + num(3, 99) + num(4, 7) + num(5, 3))
            + num(8, zig(512_500_000)) + num(9, zig(-5_000_000)))
    # two dense nodes without metadata, the second tagged highway=residential
    dense = (ld(1, v(zig(10)) + v(zig(1))) + ld(8, v(zig(10)) + v(zig(-20))) + ld(9, v(zig(30)) + v(zig(5)))
             + ld(10, v(0) + v(1) + v(2) + v(0)))
    way = num(1, 20) + ld(2, v(1)) + ld(3, v(2)) + ld(8, v(zig(10)) + v(zig(1)) + v(zig(-1)))
    rel = num(1, 30) + ld(8, v(4)) + ld(9, v(zig(20))) + ld(10, v(1))
    groups = ld(2, ld(1, node)) + ld(2, ld(2, dense)) + ld(2, ld(3, way)) + ld(2, ld(4, rel))
    return STRINGS + groups


def write(tmp_path, content):
    path = tmp_path / "test.osm.pbf"
    path.write_bytes(content)
    return str(path)


def test_decode_hand_made_blocks(tmp_path):
    path = write(tmp_path, blob(b"OSMHeader", HEADER) + blob(b"OSMData", data_block(), compress=False)
                 + blob(b"OSMData", data_block()))
    blobs = pbf.scan_blobs(path)
    assert len(blobs) == 2
    with open(path, "rb") as f:
        f.seek(blobs[1][0])
        rows = pbf.decode_block(pbf._blob_data(f.read(blobs[1][1])))
    by_id = {r["id"]: r for r in rows}
    n = by_id[5_000_000_000]
    assert n["geom"] == {"x": -0.5, "y": 51.25}
    assert (n["version"], n["user_id"], n["user"], n["changeset_id"]) == (3, 7, "alice", 99)
    assert n["tstamp"] == datetime(2023, 11, 14, 22, 13, 20)
    assert by_id[10]["geom"] == {"x": 3e-6, "y": 1e-6} and by_id[10]["version"] is None
    assert by_id[11]["tags"] == {"highway": "residential"}
    assert by_id[11]["geom"] == {"x": 3.5e-6, "y": -1e-6}
    assert by_id[20]["nodes"] == [10, 11, 10] and by_id[20]["tags"] == {"highway": "residential"}
    assert by_id[30]["members"] == [{"type": "W", "id": 20, "role": "from"}]


def test_truncated_file_fails(tmp_path):
    content = blob(b"OSMHeader", HEADER) + blob(b"OSMData", data_block())
    with pytest.raises(pbf.PbfError):
        pbf.scan_blobs(write(tmp_path, content[:-10]))


def test_unknown_required_feature_fails(tmp_path):
    header = HEADER + ld(4, b"HistoricalInformation")
    with pytest.raises(pbf.PbfError):
        pbf.scan_blobs(write(tmp_path, blob(b"OSMHeader", header)))


def test_spark_reads_blobs_in_parallel(spark, tmp_path):
    path = write(tmp_path, blob(b"OSMHeader", HEADER) + blob(b"OSMData", data_block()) * 3)
    from mapdelta.sources.extract import read_extract, snapshot_from_entities
    df = read_extract(spark, path, blobs_per_partition=1)
    assert df.rdd.getNumPartitions() == 3
    snap = snapshot_from_entities(df, "new")
    assert snap.way_nodes.count() == 9
    assert sorted(r.id for r in snap.users.collect()) == [7]


def test_column_wise_and_row_wise_decoding_agree(tmp_path):
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, StructField, LongType, IntegerType, StringType, \
        TimestampNTZType, MapType, DoubleType, ArrayType

    point = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
    member = StructType([StructField("type", StringType()), StructField("id", LongType()), StructField("role", StringType())])
    schema = to_arrow_schema(StructType([
        StructField("kind", StringType()), StructField("id", LongType()), StructField("version", IntegerType()),
        StructField("user_id", IntegerType()), StructField("user", StringType()), StructField("tstamp", TimestampNTZType()),
        StructField("changeset_id", LongType()), StructField("tags", MapType(StringType(), StringType())),
        StructField("geom", point), StructField("nodes", ArrayType(LongType())), StructField("members", ArrayType(member)),
    ]))
    # dense nodes with metadata this time: versions, stamps, changesets, users
    dense = (ld(1, v(zig(10)) + v(zig(1)))
             + ld(5, ld(1, v(2) + v(5)) + ld(2, v(zig(1_600_000_000)) + v(zig(60))) + ld(3, v(zig(7)) + v(zig(1)))
                  + ld(4, v(zig(42)) + v(zig(0))) + ld(5, v(zig(3)) + v(zig(0))))
             + ld(8, v(zig(10)) + v(zig(-20))) + ld(9, v(zig(30)) + v(zig(5))) + ld(10, v(1) + v(2) + v(0) + v(0)))
    block = STRINGS + ld(2, ld(2, dense)) + data_block()[len(STRINGS):]
    rows = {(r["kind"], r["id"]): r for r in pbf.decode_block(block)}
    cols = {}
    for batch in pbf.decode_block_batches(block, schema):
        for r in batch.to_pylist():
            cols[(r["kind"], r["id"])] = r
    assert rows.keys() == cols.keys()
    for key, r in rows.items():
        c = cols[key]
        assert dict(c["tags"]) == r["tags"]
        for name in ("version", "user_id", "user", "tstamp", "changeset_id", "geom", "nodes", "members"):
            assert c[name] == r[name], (key, name)


def test_absent_metadata_fields_are_null(spark, tmp_path):
    # dense nodes with versions only
    dense = (ld(1, v(zig(10)) + v(zig(1))) + ld(5, ld(1, v(2) + v(5)))
             + ld(8, v(zig(10)) + v(zig(-20))) + ld(9, v(zig(30)) + v(zig(5))))
    path = write(tmp_path, blob(b"OSMHeader", HEADER) + blob(b"OSMData", STRINGS + ld(2, ld(2, dense))))
    pbf.register(spark)
    rows = spark.read.format("pbf").load(path).orderBy("id").collect()
    assert [r.version for r in rows] == [2, 5]
    assert all((r.user_id, r.user, r.tstamp, r.changeset_id) == (None,) * 4 for r in rows)


def test_ways_are_decoded_together(spark, tmp_path, monkeypatch):
    meta = num(1, 3) + num(2, 1_700_000_000) + num(3, 99) + num(4, 7) + num(5, 3)
    plain = num(1, 21) + ld(2, v(1)) + ld(3, v(2)) + ld(4, meta) + ld(8, v(zig(5_000_000_000)) + v(zig(-1)))
    bare = num(1, 22) + ld(2, b"") + ld(3, b"") + ld(8, b"")
    other = num(1, 23) + ld(8, v(zig(4))) + ld(99, "é".encode())
    path = write(tmp_path, blob(b"OSMHeader", HEADER) + blob(b"OSMData", STRINGS + ld(2, ld(3, plain) + ld(3, bare))))
    schema = to_schema(spark, path)
    alone = []
    monkeypatch.setattr(pbf, "_way", lambda *a, of=pbf._way: alone.append(a) or of(*a))
    batch, = pbf.decode_block_batches(STRINGS + ld(2, ld(3, plain) + ld(3, bare)), schema)
    first, second = batch.to_pylist()
    assert not alone
    assert (first["id"], first["version"], first["user_id"], first["user"], first["changeset_id"]) == (21, 3, 7, "alice", 99)
    assert first["tstamp"] == datetime(2023, 11, 14, 22, 13, 20)
    assert (dict(first["tags"]), first["nodes"]) == ({"highway": "residential"}, [5_000_000_000, 4_999_999_999])
    assert (second["id"], second["version"], second["user"], second["tags"], second["nodes"]) == (22, None, None, [], [])
    # unknown fields are skipped way by way
    batch, = pbf.decode_block_batches(STRINGS + ld(2, ld(3, plain) + ld(3, other)), schema)
    assert [r["nodes"] for r in batch.to_pylist()] == [[5_000_000_000, 4_999_999_999], [4]]
    assert len(alone) == 2


def to_schema(spark, path):
    from pyspark.sql.pandas.types import to_arrow_schema

    pbf.register(spark)
    return to_arrow_schema(spark.read.format("pbf").load(path).schema)


def test_one_pass_serves_all_cuts(spark):
    from mapdelta.sources.extract import as_of, existing

    rows = [("node", 1, 1, datetime(2025, 1, 1), True), ("node", 1, 2, datetime(2026, 1, 1), False),
            ("way", 1, 1, datetime(2026, 1, 1), True), ("way", 2, 1, None, True)]
    versions = spark.createDataFrame(rows, "kind string, id long, version int, tstamp timestamp_ntz, visible boolean")
    states = as_of(versions, {"old": datetime(2025, 6, 1), "new": datetime(2026, 6, 1)})
    found = {name: [(r.kind, r.id, r.version) for r in existing(states, name).collect()] for name in ("old", "new")}
    assert found == {"old": [("node", 1, 1)], "new": [("way", 1, 1)]}
