"""Reads OpenStreetMap PBF extracts as a Spark data source, in parallel by block.

A PBF file is a run of blobs: a 4-byte big-endian length, a ``BlobHeader``
and a ``Blob`` (raw or zlib), each data blob decoding on its own.  The driver
only walks the headers to list the data blobs (offset and size) and groups
them into input partitions; executors read and decode their blobs.  Packed
arrays (dense node ids and positions, way node lists, member ids) and the ways of
a block are decoded vectorised with numpy.  Tags with empty values come back as empty strings.

Use::

    register(spark)
    entities = spark.read.format("pbf").load("/data/new.osm.pbf")

One row per entity: ``kind`` ('node', 'way', 'relation'), ``id``, metadata
(``version``, ``user_id``, ``user``, ``tstamp``, ``changeset_id``; NULL when
the block carries none), ``tags``, ``geom`` (nodes), ``nodes`` (ways) and
``members`` (relations).  A truncated file, a compression other than zlib or
an unknown required feature fails the read.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "kind string, id bigint, version int, user_id int, user string, tstamp timestamp_ntz, "
    "changeset_id bigint, tags map<string,string>, geom struct<x: double, y: double>, "
    "nodes array<bigint>, members array<struct<type: string, id: bigint, role: string>>"
)
SUPPORTED_FEATURES = {"OsmSchema-V0.6", "DenseNodes"}
#: marks files that hold every version of each entity, deleted ones as not visible
HISTORY = "HistoricalInformation"
MEMBER_TYPES = ("N", "W", "R")
BYTES_PER_PARTITION = 8 << 20
_EPOCH = datetime(1970, 1, 1)


class PbfError(ValueError):
    """The file is not a readable PBF extract."""


# --- protobuf wire format ------------------------------------------------------


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf):
            raise PbfError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def fields(buf: bytes):
    """Yields (field number, wire type, value) of one message; value is an int or bytes."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 2:
            size, pos = _varint(buf, pos)
            if pos + size > end:
                raise PbfError("truncated field")
            value, pos = buf[pos:pos + size], pos + size
        elif wire == 1:
            value, pos = struct.unpack_from("<q", buf, pos)[0], pos + 8
        elif wire == 5:
            value, pos = struct.unpack_from("<i", buf, pos)[0], pos + 4
        else:
            raise PbfError(f"unsupported wire type {wire}")
        yield number, wire, value


def packed(buf: bytes) -> np.ndarray:
    """Packed varints as uint64, decoded without a Python loop."""
    a = np.frombuffer(buf, dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(a < 0x80)
    if ends.size == 0 or ends[-1] != a.size - 1:
        raise PbfError("truncated packed field")
    starts = np.concatenate(([0], ends[:-1] + 1))
    owner = np.repeat(np.arange(ends.size), ends - starts + 1)
    shift = (7 * (np.arange(a.size) - starts[owner])).astype(np.uint64)
    parts = (a & 0x7F).astype(np.uint64) << shift
    return np.add.reduceat(parts, starts)


# Below this many bytes a plain loop beats numpy's per-call overhead.
_SHORT = 256


def packed_list(buf: bytes) -> list[int]:
    """Packed varints as Python ints; short fields are decoded in a plain loop."""
    if len(buf) > _SHORT:
        return packed(buf).tolist()
    out, pos, end = [], 0, len(buf)
    while pos < end:
        value, pos = _varint(buf, pos)
        out.append(value)
    return out


def delta_list(buf: bytes) -> list[int]:
    """Packed zigzag deltas (way node lists, member ids) as absolute ids."""
    if len(buf) > _SHORT:
        return np.cumsum(zigzag(packed(buf))).tolist()
    out, acc = [], 0
    for value in packed_list(buf):
        acc += (value >> 1) ^ -(value & 1)
        out.append(acc)
    return out


def zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.uint64)
    return ((v >> np.uint64(1)).astype(np.int64)) ^ -((v & np.uint64(1)).astype(np.int64))


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _unzig(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


# --- blobs -------------------------------------------------------------------


@dataclass(frozen=True)
class BlobRange(InputPartition):
    """Data blobs ``[(offset, size), ...]`` of one file, read by one task."""

    path: str
    blobs: tuple


def _open(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        fs, p = pafs.FileSystem.from_uri(path)
    else:
        fs, p = pafs.LocalFileSystem(), path
    return fs.open_input_file(p)


def scan_blobs(path: str, history: bool = False) -> list[tuple[int, int]]:
    """Offsets and sizes of the data blobs; checks the header blob's features."""
    out = []
    with _open(path) as f:
        size = f.size()
        pos = 0
        while pos < size:
            head = f.read_at(4, pos)
            if len(head) < 4:
                raise PbfError("truncated blob length")
            (hlen,) = struct.unpack(">i", head)
            header = f.read_at(hlen, pos + 4)
            if len(header) < hlen:
                raise PbfError("truncated blob header")
            kind, datasize = None, None
            for number, _, value in fields(header):
                if number == 1:
                    kind = value.decode()
                elif number == 3:
                    datasize = value
            if datasize is None or pos + 4 + hlen + datasize > size:
                raise PbfError("truncated blob")
            start = pos + 4 + hlen
            if kind == "OSMHeader":
                _check_header(_blob_data(f.read_at(datasize, start)), history)
            elif kind == "OSMData":
                out.append((start, datasize))
            pos = start + datasize
    return out


def _blob_data(blob: bytes) -> bytes:
    raw = zdata = None
    for number, _, value in fields(blob):
        if number == 1:
            raw = value
        elif number == 3:
            zdata = value
        elif number in (4, 5, 6, 7):
            raise PbfError("unsupported blob compression")
    if raw is not None:
        return raw
    if zdata is None:
        raise PbfError("empty blob")
    try:
        return zlib.decompress(zdata)
    except zlib.error as exc:
        raise PbfError("corrupt zlib blob") from exc


def _check_header(block: bytes, history: bool) -> None:
    known = SUPPORTED_FEATURES | ({HISTORY} if history else set())
    for number, _, value in fields(block):
        if number == 4 and value.decode() not in known:
            raise PbfError(f"unsupported required feature {value.decode()!r}")


# --- primitive blocks --------------------------------------------------------


def _tags(strings: list[str], keys, vals) -> dict:
    return {strings[k]: strings[v] for k, v in zip(keys, vals)}


def _info(buf: bytes, strings: list[str], date_gran: int) -> tuple:
    version = tstamp = changeset = uid = user = None
    visible = True
    for number, _, value in fields(buf):
        if number == 1:
            version = value
        elif number == 2:
            tstamp = _EPOCH + timedelta(milliseconds=_signed(value) * date_gran)
        elif number == 3:
            changeset = _signed(value)
        elif number == 4:
            uid = _signed(value)
        elif number == 5:
            user = strings[value]
        elif number == 6:
            visible = bool(value)
    return version, uid, user, tstamp, changeset, visible


def _row(kind, eid, meta, tags, geom=None, nodes=None, members=None) -> dict:
    version, uid, user, tstamp, changeset, visible = meta
    return {"visible": visible, "kind": kind, "id": eid, "version": version, "user_id": uid, "user": user, "tstamp": tstamp,
            "changeset_id": changeset, "tags": tags, "geom": geom, "nodes": nodes, "members": members}


_NO_META = (None, None, None, None, None, True)


def decode_block(block: bytes) -> list[dict]:
    """Entity rows of one PrimitiveBlock."""
    strings: list[str] = []
    groups = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for number, _, value in fields(block):
        if number == 1:
            strings = [s.decode("utf-8") for n, _, s in fields(value) if n == 1]
        elif number == 2:
            groups.append(value)
        elif number == 17:
            gran = value
        elif number == 18:
            date_gran = value
        elif number == 19:
            lat_off = _signed(value)
        elif number == 20:
            lon_off = _signed(value)
    rows: list[dict] = []
    for group in groups:
        for number, _, value in fields(group):
            if number == 1:
                rows.append(_plain_node(value, strings, gran, lat_off, lon_off, date_gran))
            elif number == 2:
                rows.extend(_dense(value, strings, gran, lat_off, lon_off, date_gran))
            elif number == 3:
                rows.append(_way(value, strings, date_gran))
            elif number == 4:
                rows.append(_relation(value, strings, date_gran))
    return rows


def _plain_node(buf, strings, gran, lat_off, lon_off, date_gran) -> dict:
    eid, keys, vals, meta, lat, lon = 0, [], [], _NO_META, 0, 0
    for number, _, value in fields(buf):
        if number == 1:
            eid = _unzig(value)
        elif number == 2:
            keys = packed_list(value)
        elif number == 3:
            vals = packed_list(value)
        elif number == 4:
            meta = _info(value, strings, date_gran)
        elif number == 8:
            lat = _unzig(value)
        elif number == 9:
            lon = _unzig(value)
    geom = {"x": (lon_off + gran * lon) / 1e9, "y": (lat_off + gran * lat) / 1e9}
    return _row("node", eid, meta, _tags(strings, keys, vals), geom=geom)


def _dense(buf, strings, gran, lat_off, lon_off, date_gran) -> list[dict]:
    ids = lats = lons = kv = None
    info = {}
    for number, _, value in fields(buf):
        if number == 1:
            ids = np.cumsum(zigzag(packed(value)))
        elif number == 5:
            for n, _, v in fields(value):
                info[n] = packed(v)
        elif number == 8:
            lats = np.cumsum(zigzag(packed(value)))
        elif number == 9:
            lons = np.cumsum(zigzag(packed(value)))
        elif number == 10:
            kv = packed(value).astype(np.int64)
    if ids is None:
        return []
    n = ids.size
    # integer nanodegrees divided once, so each double is the one nearest the decimal
    xs = (lon_off + gran * lons).astype(np.float64) / 1e9
    ys = (lat_off + gran * lats).astype(np.float64) / 1e9
    if info:
        versions = info.get(1, np.zeros(n, np.uint64)).astype(np.int64)
        stamps = np.cumsum(zigzag(info.get(2, np.zeros(n, np.uint64))))
        changesets = np.cumsum(zigzag(info.get(3, np.zeros(n, np.uint64))))
        uids = np.cumsum(zigzag(info.get(4, np.zeros(n, np.uint64))))
        sids = np.cumsum(zigzag(info.get(5, np.zeros(n, np.uint64))))
        shown = info.get(6, np.ones(n, np.uint64))
    tag_lists: list[dict] = []
    if kv is not None and kv.size:
        bounds = np.flatnonzero(kv == 0)
        start = 0
        for b in bounds:
            pairs = kv[start:b]
            tag_lists.append(_tags(strings, pairs[0::2].tolist(), pairs[1::2].tolist()))
            start = b + 1
    else:
        tag_lists = [{} for _ in range(n)]
    rows = []
    for i in range(n):
        meta = (
            (int(versions[i]), int(uids[i]), strings[int(sids[i])],
             _EPOCH + timedelta(milliseconds=int(stamps[i]) * date_gran), int(changesets[i]), bool(shown[i]))
            if info else _NO_META
        )
        rows.append(_row("node", int(ids[i]), meta, tag_lists[i], geom={"x": float(xs[i]), "y": float(ys[i])}))
    return rows


def _way(buf, strings, date_gran) -> dict:
    eid, keys, vals, meta, refs = 0, [], [], _NO_META, []
    for number, _, value in fields(buf):
        if number == 1:
            eid = _signed(value)
        elif number == 2:
            keys = packed_list(value)
        elif number == 3:
            vals = packed_list(value)
        elif number == 4:
            meta = _info(value, strings, date_gran)
        elif number == 8:
            refs = delta_list(value)
    return _row("way", eid, meta, _tags(strings, keys, vals), nodes=refs)


def _relation(buf, strings, date_gran) -> dict:
    eid, keys, vals, meta, roles, mids, types = 0, [], [], _NO_META, [], [], []
    for number, _, value in fields(buf):
        if number == 1:
            eid = _signed(value)
        elif number == 2:
            keys = packed_list(value)
        elif number == 3:
            vals = packed_list(value)
        elif number == 4:
            meta = _info(value, strings, date_gran)
        elif number == 8:
            roles = packed_list(value)
        elif number == 9:
            mids = delta_list(value)
        elif number == 10:
            types = packed_list(value)
    members = [{"type": MEMBER_TYPES[t], "id": m, "role": strings[r]} for t, m, r in zip(types, mids, roles)]
    return _row("relation", eid, meta, _tags(strings, keys, vals), members=members)


def _dense_columns(buf, strings, gran, lat_off, lon_off, date_gran, schema):
    """One dense node group as an Arrow record batch, built column-wise."""
    import pyarrow as pa

    ids = lats = lons = kv = None
    info = {}
    for number, _, value in fields(buf):
        if number == 1:
            ids = np.cumsum(zigzag(packed(value)))
        elif number == 5:
            for n, _, v in fields(value):
                info[n] = packed(v)
        elif number == 8:
            lats = np.cumsum(zigzag(packed(value)))
        elif number == 9:
            lons = np.cumsum(zigzag(packed(value)))
        elif number == 10:
            kv = packed(value).astype(np.int64)
    if ids is None or ids.size == 0:
        return None
    n = ids.size
    names = pa.array(strings, pa.string())
    t = {f.name: f.type for f in schema}
    cols = {
        "kind": pa.repeat(pa.scalar("node", t["kind"]), n),
        "id": pa.array(ids.astype(np.int64), t["id"]),
    }
    # each metadata field may be absent on its own
    cols |= {name: pa.nulls(n, t[name]) for name in ("version", "user_id", "user", "tstamp", "changeset_id")}
    info = {number: values for number, values in info.items() if values.size}
    if 1 in info:
        cols["version"] = pa.array(info[1].astype(np.int32), t["version"])
    if 2 in info:
        millis = np.cumsum(zigzag(info[2])) * date_gran
        cols["tstamp"] = pa.array(millis.astype("datetime64[ms]"), pa.timestamp("ms")).cast(t["tstamp"])
    if 3 in info:
        cols["changeset_id"] = pa.array(np.cumsum(zigzag(info[3])), t["changeset_id"])
    if 4 in info:
        cols["user_id"] = pa.array(np.cumsum(zigzag(info[4])).astype(np.int32), t["user_id"])
    if 5 in info:
        cols["user"] = names.take(pa.array(np.cumsum(zigzag(info[5])))).cast(t["user"])
    if "visible" in t:
        cols["visible"] = pa.array(info.get(6, np.ones(n, np.uint64)).astype(bool), t["visible"])
    if kv is not None and kv.size:
        ends = np.flatnonzero(kv == 0)
        starts = np.concatenate(([0], ends[:-1] + 1))
        offsets = np.concatenate(([0], np.cumsum((ends - starts) // 2))).astype(np.int32)
        pairs = np.delete(kv, ends)
        keys, vals = names.take(pa.array(pairs[0::2])), names.take(pa.array(pairs[1::2]))
    else:
        offsets = np.zeros(n + 1, np.int32)
        keys = vals = pa.array([], pa.string())
    cols["tags"] = pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), keys, vals, type=t["tags"])
    xs = (lon_off + gran * lons).astype(np.float64) / 1e9
    ys = (lat_off + gran * lats).astype(np.float64) / 1e9
    cols["geom"] = pa.StructArray.from_arrays([pa.array(xs), pa.array(ys)], fields=list(t["geom"]))
    cols["nodes"] = pa.nulls(n, t["nodes"])
    cols["members"] = pa.nulls(n, t["members"])
    return pa.RecordBatch.from_arrays([cols[f.name] for f in schema], schema=schema)


class _Varints:
    """Messages that hold nothing but varints, looked through all at once."""

    def __init__(self, messages: list[bytes]):
        data = b"".join(messages)
        last = np.frombuffer(data, np.uint8) < 0x80
        self.values = packed(data)
        self.ends = np.flatnonzero(last) + 1
        self.before = np.concatenate(([0], np.cumsum(last)))  # varints that end before each byte
        stop = self.before[np.cumsum([len(m) for m in messages])]
        self.messages = np.concatenate(([0], stop[:-1])), stop

    def fields(self, start: np.ndarray, stop: np.ndarray, known: set[int]) -> dict | None:
        """Per field number the first varint of each message's value and the one after it
        (the same where it lacks the field); None if a message has other fields than ``known``."""
        found = {number: (np.zeros(start.size, np.int64), np.zeros(start.size, np.int64)) for number in known}
        at, rows = start.copy(), np.arange(start.size)
        while (rows := rows[at[rows] < stop[rows]]).size:
            key, first = self.values[at[rows]].astype(np.int64), at[rows] + 1
            number, listed = key >> 3, key & 7 == 2
            if not (listed | (key & 7 == 0)).all() or not np.isin(number, list(known)).all() or first.max() >= self.values.size:
                return None
            end = self.ends[first] + np.where(listed, self.values[first].astype(np.int64), 0)
            if end.min() < 0 or end.max() >= self.before.size:
                raise PbfError("truncated field")
            first, after = first + listed, self.before[end]
            if (after > stop[rows]).any():
                raise PbfError("truncated field")
            for k in np.unique(number):
                own = number == k
                found[k][0][rows[own]], found[k][1][rows[own]] = first[own], after[own]
            at[rows] = after
        return found

    def lists(self, first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values from ``first`` to ``after`` of each message in one array, and where each one's start."""
        offsets = np.concatenate(([0], np.cumsum(after - first)))
        return self.values[np.repeat(first - offsets[:-1], after - first) + np.arange(offsets[-1])], offsets


def _way_columns(ways: list[bytes], strings, date_gran, schema):
    """The ways of a group as an Arrow record batch, built column-wise; None if they
    hold anything unusual, such as unknown fields or a key twice."""
    import pyarrow as pa

    if any(way[-1:] >= b"\x80" for way in ways):
        return None
    data = _Varints(ways)
    own = data.fields(*data.messages, {1, 2, 3, 4, 8})
    info = own and data.fields(*own[4], {1, 2, 3, 4, 5, 6})
    if info is None:
        return None
    (keys, offsets), (vals, ends) = data.lists(*own[2]), data.lists(*own[3])
    n, names = len(ways), pa.array(strings, pa.string())
    pairs = np.repeat(np.arange(n), np.diff(offsets)) * len(strings) + keys.astype(np.int64)
    if not np.array_equal(offsets, ends) or np.unique(pairs).size < pairs.size:
        return None
    t = {f.name: f.type for f in schema}

    def single(where, kind, of=lambda v: v):
        first, after = where
        absent = first == after
        return pa.array(of(data.values[np.where(absent, 0, first)].astype(np.int64)), mask=absent).cast(kind)

    steps, starts = data.lists(*own[8])
    nodes = np.concatenate(([0], np.cumsum(zigzag(steps))))
    nodes = nodes[1:] - np.repeat(nodes[starts[:-1]], np.diff(starts))
    cols = {
        "kind": pa.repeat(pa.scalar("way", t["kind"]), n),
        "id": single(own[1], t["id"]).fill_null(0),
        "version": single(info[1], t["version"]),
        "user_id": single(info[4], t["user_id"]),
        "user": names.take(single(info[5], pa.int64())).cast(t["user"]),
        "tstamp": single(info[2], pa.timestamp("ms"), lambda v: (v * date_gran).astype("datetime64[ms]")).cast(t["tstamp"]),
        "changeset_id": single(info[3], t["changeset_id"]),
        "tags": pa.MapArray.from_arrays(
            pa.array(offsets, pa.int32()), names.take(pa.array(keys)), names.take(pa.array(vals)), type=t["tags"]),
        "geom": pa.nulls(n, t["geom"]),
        "nodes": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(nodes), type=t["nodes"]),
        "members": pa.nulls(n, t["members"]),
    }
    if "visible" in t:
        cols["visible"] = single(info[6], pa.int64()).fill_null(1).cast(t["visible"])
    return pa.RecordBatch.from_arrays([cols[f.name] for f in schema], schema=schema)


def decode_block_batches(block: bytes, schema) -> list:
    """Arrow batches of one PrimitiveBlock: dense node groups and ways column-wise,
    the rest (plain nodes, relations) row by row."""
    import pyarrow as pa

    strings: list[str] = []
    groups = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for number, _, value in fields(block):
        if number == 1:
            strings = [s.decode("utf-8") for n, _, s in fields(value) if n == 1]
        elif number == 2:
            groups.append(value)
        elif number == 17:
            gran = value
        elif number == 18:
            date_gran = value
        elif number == 19:
            lat_off = _signed(value)
        elif number == 20:
            lon_off = _signed(value)
    batches, rows = [], []
    for group in groups:
        ways = []
        for number, _, value in fields(group):
            if number == 1:
                rows.append(_plain_node(value, strings, gran, lat_off, lon_off, date_gran))
            elif number == 2:
                dense = _dense_columns(value, strings, gran, lat_off, lon_off, date_gran, schema)
                if dense is not None:
                    batches.append(dense)
            elif number == 3:
                ways.append(value)
            elif number == 4:
                rows.append(_relation(value, strings, date_gran))
        if ways:
            columns = _way_columns(ways, strings, date_gran, schema)
            if columns is not None:
                batches.append(columns)
            else:
                rows.extend(_way(way, strings, date_gran) for way in ways)
    if rows:
        for r in rows:
            r["tags"] = list(r["tags"].items())
        batches.append(pa.RecordBatch.from_pylist(rows, schema=schema))
    return batches


# --- the data source -----------------------------------------------------------


class PbfReader(DataSourceReader):
    def __init__(self, path: str, schema, bytes_per_partition: int, min_partitions: int,
                 blobs_per_partition: int | None = None, history: bool = False):
        self.history = history
        self.path = path
        self.schema = schema
        self.bytes_per_partition = bytes_per_partition
        self.min_partitions = min_partitions
        self.blobs_per_partition = blobs_per_partition

    def partitions(self):
        """Consecutive blobs grouped to about ``bytes_per_partition`` compressed
        bytes, but into at least ``min_partitions`` groups when there are enough
        blobs (or a fixed number of blobs per group when asked)."""
        blobs = scan_blobs(self.path, self.history)
        if self.blobs_per_partition:
            step = self.blobs_per_partition
            return [BlobRange(self.path, tuple(blobs[i:i + step])) for i in range(0, len(blobs), step)]
        total = sum(size for _, size in blobs)
        target = max(1, min(self.bytes_per_partition, total // max(1, self.min_partitions)))
        groups, current, acc = [], [], 0
        for blob in blobs:
            current.append(blob)
            acc += blob[1]
            if acc >= target:
                groups.append(BlobRange(self.path, tuple(current)))
                current, acc = [], 0
        if current:
            groups.append(BlobRange(self.path, tuple(current)))
        return groups

    def read(self, partition: BlobRange):
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(self.schema)
        with _open(partition.path) as f:
            for offset, size in partition.blobs:
                yield from decode_block_batches(_blob_data(f.read_at(size, offset)), schema)


class PbfDataSource(DataSource):
    """``spark.read.format("pbf").load(path)``.

    Options: ``bytesPerPartition`` (compressed bytes per task, default 8 MB),
    ``minPartitions`` (default 1) or a fixed ``blobsPerPartition``.  With
    ``history`` set to true, files with every version of each entity are read
    too, and a column ``visible`` tells deleted versions.
    """

    @classmethod
    def name(cls) -> str:
        return "pbf"

    def schema(self) -> str:
        return SCHEMA + (", visible boolean" if self._history() else "")

    def _history(self) -> bool:
        return self.options.get("history", "").lower() == "true"

    def reader(self, schema) -> PbfReader:
        path = self.options.get("path")
        if not path:
            raise PbfError("no path given")
        fixed = self.options.get("blobsPerPartition")
        return PbfReader(
            path, schema,
            int(self.options.get("bytesPerPartition", BYTES_PER_PARTITION)),
            int(self.options.get("minPartitions", 1)),
            int(fixed) if fixed else None, self._history(),
        )


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PbfDataSource)
