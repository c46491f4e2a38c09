"""ESRI shapefile export (PolyLine), in file sets of bounded size.

Every task encodes its rows as they come and writes a set whenever enough have
gathered: ``.shp``, ``.shx``, ``.dbf``, ``.prj`` and ``.cpg`` files named after
its partition, written under temporary names and renamed when complete, so a
retried task replaces nothing half written.  The files go to shared storage
through Arrow's file systems (local paths, HDFS, S3).  Each set gives one
manifest row (file, row count).

The format cuts field names to 10 characters (made unique) and text fields to
254 bytes (UTF-8).  Nothing is lost by that: ``<set>.jsonl`` beside each set
holds the whole attributes, one JSON object a line in record order with its
``record`` number, and every further line column is a shapefile set of its own,
``<set>-<column>``, with the same records.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapdelta.sinks.geojson import _is_line

# Coordinate system of every export: WGS 84 longitude/latitude.
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
NULL_SHAPE = 0
POLYLINE = 3
TEXT_WIDTH = 254
# Encoded bytes after which a task writes a set and starts the next one.
SET_BYTES = 64 << 20

MANIFEST_SCHEMA = "file string, rows bigint"


def dbf_names(columns: list[str]) -> list[str]:
    """Field names cut to 10 characters and made unique."""
    out: list[str] = []
    for name in columns:
        candidate = name[:10]
        n = 1
        while candidate in out:
            suffix = f"_{n}"
            candidate = name[: 10 - len(suffix)] + suffix
            n += 1
        out.append(candidate)
    return out


def _field_specs(schema: T.StructType, names: list[str]) -> list[tuple[str, str, int, int]]:
    specs = []
    for field, name in zip(schema.fields, names):
        dt = field.dataType
        if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType)):
            specs.append((name, "N", 20, 0))
        elif isinstance(dt, (T.DoubleType, T.FloatType)):
            specs.append((name, "N", 24, 12))
        elif isinstance(dt, T.BooleanType):
            specs.append((name, "L", 1, 0))
        else:
            specs.append((name, "C", TEXT_WIDTH, 0))
    return specs


def _format(value, kind: str, width: int, decimals: int) -> bytes:
    if value is None or (isinstance(value, float) and value != value):
        return b" " * width
    if kind == "N":
        text = f"{value:.{decimals}f}" if decimals else str(int(value))
        return text.rjust(width)[:width].encode("ascii")
    if kind == "L":
        return b"T" if value else b"F"
    raw = str(value).encode("utf-8")[:width]
    while raw:
        try:
            raw.decode("utf-8")
            break
        except UnicodeDecodeError:
            raw = raw[:-1]  # never cut inside a multi-byte character
    return raw.ljust(width, b" ")


def _header(length_bytes: int, box) -> bytes:
    box = box or (0.0, 0.0, 0.0, 0.0)
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_bytes // 2)
            + struct.pack("<2i4d4d", 1000, POLYLINE, *box, 0.0, 0.0, 0.0, 0.0))


class Lines:
    """The ``.shp`` and ``.shx`` files of one set, which grow line by line."""

    def __init__(self):
        self.shp, self.shx, self.extent, self.count = bytearray(), bytearray(), None, 0

    def add(self, points: np.ndarray | None) -> None:
        """Appends a line given as rows of x and y; without two points it has no shape."""
        self.count += 1
        body = struct.pack("<i", NULL_SHAPE)
        if points is not None and len(points) > 1:
            low, high = points.min(0), points.max(0)
            if self.extent is not None:
                self.extent = np.minimum(self.extent[0], low), np.maximum(self.extent[1], high)
            else:
                self.extent = low, high
            body = struct.pack("<i4diii", POLYLINE, *low, *high, 1, len(points), 0) + points.astype("<f8").tobytes()
        self.shx += struct.pack(">2i", (100 + len(self.shp)) // 2, len(body) // 2)
        self.shp += struct.pack(">2i", self.count, len(body) // 2) + body

    def files(self) -> dict[str, bytes]:
        box = None if self.extent is None else (*self.extent[0], *self.extent[1])
        return {"shp": _header(100 + len(self.shp), box) + self.shp, "shx": _header(100 + len(self.shx), box) + self.shx,
                "prj": WGS84_PRJ.encode("ascii"), "cpg": b"UTF-8"}


class Attributes:
    """The ``.dbf`` file of one set, which grows row by row."""

    def __init__(self, specs: list[tuple[str, str, int, int]]):
        self.specs, self.rows, self.count = specs, bytearray(), 0

    def add(self, row: tuple) -> None:
        self.count += 1
        self.rows += b" "
        for value, (_, kind, width, decimals) in zip(row, self.specs):
            self.rows += _format(value, kind, width, decimals)

    def file(self) -> bytes:
        today = date.today()
        out = bytearray(struct.pack("<BBBBIHH20x", 3, today.year - 1900, today.month, today.day, self.count,
                                    32 + 32 * len(self.specs) + 1, 1 + sum(w for _, _, w, _ in self.specs)))
        for name, kind, width, decimals in self.specs:
            out += struct.pack("<11sc4xBB14x", name.encode("ascii", "replace"), kind.encode(), width, decimals)
        return bytes(out + b"\r" + self.rows + b"\x1a")


def _points(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The points of each line of a column, as rows of x and y."""
    xy = np.stack([column.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1)
    bounds = column.offsets.to_numpy()
    for i, known in enumerate(column.is_valid().to_pylist()):
        yield xy[bounds[i] : bounds[i + 1]] if known else None


def _filesystem(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _write_set(path: str, stem: str, files: dict[str, bytes]) -> None:
    fs, base = _filesystem(path)
    fs.create_dir(base, recursive=True)
    token = uuid.uuid4().hex[:8]
    for ext, data in files.items():
        tmp = f"{base}/_tmp-{token}-{stem}.{ext}"
        with fs.open_output_stream(tmp) as out:
            out.write(data)
        fs.move(tmp, f"{base}/{stem}.{ext}")


def write_shapefile(report: DataFrame, path: str, geometry_column: str, set_bytes: int = SET_BYTES) -> DataFrame:
    """Writes the rows of ``report`` as shapefile sets of about ``set_bytes`` under ``path``.

    Returns the manifest ``(file, rows)``, one row per set of the geometry column.
    """
    others = [f.name for f in report.schema.fields if _is_line(f.dataType) and f.name != geometry_column]
    fields = [f for f in report.schema.fields if f.name not in (geometry_column, *others)]
    attrs = [(F.to_json(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)).alias(f.name) for f in fields]
    whole = F.to_json(F.struct(*(f.name for f in fields)), {"ignoreNullFields": "false"})
    flat = report.select(
        F.struct(*attrs).alias("attributes"), whole.alias("whole"), *(F.col(c).alias(f"line{i}") for i, c in enumerate([geometry_column, *others]))
    )
    columns = [f.name for f in fields]
    specs = _field_specs(flat.schema["attributes"].dataType, dbf_names(columns))
    suffixes = ["", *(f"-{name}" for name in others)]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        written = 0

        def empty_set():
            return Attributes(specs), bytearray(), [Lines() for _ in suffixes]

        def write(rows: Attributes, texts: bytearray, lines: list[Lines]) -> pa.RecordBatch:
            stem = f"part-{TaskContext.get().partitionId():05d}-{written:04d}"
            for suffix, own in zip(suffixes[1:], lines[1:]):
                _write_set(path, stem + suffix, own.files() | {"dbf": rows.file()})
            _write_set(path, stem, lines[0].files() | {"dbf": rows.file(), "jsonl": bytes(texts)})
            return pa.RecordBatch.from_pydict({"file": [f"{path}/{stem}.shp"], "rows": [rows.count]})

        rows, texts, lines = empty_set()
        for batch in batches:
            shapes = zip(*(_points(batch.column(f"line{i}")) for i in range(len(suffixes))))
            for row, text, points in zip(batch.column("attributes"), batch.column("whole"), shapes):
                row = row.as_py()
                rows.add(tuple(row[c] for c in columns))
                texts += json.dumps({"record": rows.count})[:-1].encode() + b", " + text.as_py()[1:].encode() + b"\n"
                for own, line in zip(lines, points):
                    own.add(line)
                if max(len(rows.rows) + len(texts), *(len(own.shp) for own in lines)) >= set_bytes:
                    yield write(rows, texts, lines)
                    written += 1
                    rows, texts, lines = empty_set()
        if rows.count:
            yield write(rows, texts, lines)

    return flat.mapInArrow(write_partition, MANIFEST_SCHEMA)
