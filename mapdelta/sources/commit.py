"""Atomic publication of written tables on shared storage.

A table lives in ``<root>/<name>/``.  Each write goes to a fresh
``data-<id>`` folder and becomes visible only when a numbered marker
``_v000001``, ``_v000002`` ... naming that folder is created.  Markers are
created exclusively, so two writers never take the same number, and readers
use the highest complete marker.  Nothing is ever overwritten or deleted: a
half-written folder without a marker is simply never read, and a rerun
replaces a table by publishing a newer version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"^_v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _markers(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _MARKER.match(status.getPath().getName())
        if m:
            found.append((int(m.group(1)), status.getPath().toString()))
    return sorted(found)


def _read_marker(spark: SparkSession, marker: str) -> str | None:
    fs, jpath = _fs(spark, marker)
    stream = fs.open(jpath)
    try:
        return stream.readUTF()
    except Exception:
        return None  # created but never completed
    finally:
        stream.close()


def current(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of the table, or None."""
    folder = f"{root.rstrip('/')}/{name}"
    for _, marker in reversed(_markers(spark, folder)):
        data = _read_marker(spark, marker)
        if data:
            return f"{folder}/{data}"
    return None


def commit(spark: SparkSession, root: str, name: str, data_folder: str) -> str:
    """Publishes ``data_folder`` (a child of ``<root>/<name>``) as the newest version."""
    folder = f"{root.rstrip('/')}/{name}"
    while True:
        taken = _markers(spark, folder)
        number = (taken[-1][0] + 1) if taken else 1
        fs, jpath = _fs(spark, f"{folder}/_v{number:06d}")
        try:
            out = fs.create(jpath, False)
        except Exception:
            if not fs.exists(jpath):
                raise
            continue  # another writer took this number
        out.writeUTF(data_folder.rsplit("/", 1)[-1])
        out.close()
        return f"{folder}/{data_folder.rsplit('/', 1)[-1]}"


def fresh_folder(root: str, name: str) -> str:
    """A folder for the next version of ``name``, to fill and then ``commit``."""
    return f"{root.rstrip('/')}/{name}/data-{uuid.uuid4().hex[:16]}"


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, inputs: str | None = None) -> str:
    """Writes ``df`` as a new version of table ``name`` and commits it; returns its path.

    ``inputs`` identifies what the table was made from, for ``made_from``.
    """
    spark = df.sparkSession
    data = fresh_folder(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    if inputs is not None:
        write_file(spark, f"{data}/_inputs", inputs)
    return commit(spark, root, name, data)


def made_from(spark: SparkSession, root: str, name: str, inputs: str) -> bool:
    """Whether the newest committed version was made from ``inputs``."""
    path = current(spark, root, name)
    return path is not None and read_file(spark, f"{path}/_inputs") == inputs


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name``."""
    path = current(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    return spark.read.parquet(path)


def write_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Writes a small text file (a manifest or a note) on shared storage."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, overwrite)
    out.writeUTF(text)
    out.close()


def read_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    return _read_marker(spark, path)
