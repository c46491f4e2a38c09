"""Session helpers: where jobs keep their tables, and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and stream checkpoints go there so that every executor sees
    them and a lost executor loses nothing.  Only a local-mode session without
    the setting gets a private temporary folder; a cluster session must set it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = _checkpoint_parent(spark)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="mapdelta-")
        spark.sparkContext.setCheckpointDir(folder)
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/mapdelta/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, partitions: int | None = None) -> SparkSession:
    """A local session configured as the jobs expect (tests, laptops, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("mapdelta")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_parent(spark: SparkSession) -> str | None:
    """The folder given to ``setCheckpointDir`` (Spark adds a random child)."""
    current = spark.sparkContext.getCheckpointDir()
    return current.rsplit("/", 1)[0] if current else None
