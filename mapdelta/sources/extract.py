"""Turns decoded extract entities into the six tables of a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapdelta.model import SCHEMAS, Snapshot
from mapdelta.sources import pbf

META = ("version", "user_id", "tstamp", "changeset_id")


def read_extract(spark: SparkSession, path: str, blobs_per_partition: int | None = None) -> DataFrame:
    """Entity rows of one PBF file, decoded in parallel by groups of blobs.

    Groups hold about 8 MB of compressed blobs, and a small file is still
    spread over the session's default parallelism.
    """
    pbf.register(spark)
    reader = spark.read.format("pbf").option("minPartitions", spark.sparkContext.defaultParallelism)
    if blobs_per_partition:
        reader = reader.option("blobsPerPartition", blobs_per_partition)
    return reader.load(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each entity of a history file; deleted ones have ``visible`` false."""
    pbf.register(spark)
    return spark.read.format("pbf").option("minPartitions", spark.sparkContext.defaultParallelism).option("history", "true").load(path)


def as_of(versions: DataFrame, cuts: dict[str, datetime]) -> DataFrame:
    """The entities as they were just before each of the ``cuts``: ``(id, kind)`` and
    per cut a struct of that name with the entity's highest version dated earlier, NULL if there is none.

    All cuts come from one pass.  Versions are reduced on the map side, so an entity
    with very many of them is no burden.  Versions without a date belong to no point in time.
    """
    state = F.struct(*(c for c in versions.columns if c not in ("kind", "id")))

    def last(cut):
        return F.max_by(state, F.when(F.col("tstamp") < F.lit(cut).cast("timestamp_ntz"), F.col("version")))

    # ids come first, as rows sort faster by them than by the few kinds
    return versions.groupBy("id", "kind").agg(*(last(cut).alias(name) for name, cut in cuts.items()))


def existing(states: DataFrame, name: str) -> DataFrame:
    """The entities of one cut of ``as_of`` that were not deleted by then."""
    return states.filter(F.col(f"{name}.visible")).select("kind", "id", f"{name}.*").drop("visible")


def snapshot_from_entities(entities: DataFrame, name: str) -> Snapshot:
    """The six tables of one snapshot; positions in way and member lists become
    ``sequence_id`` from 0, and users are the distinct editors with a name."""
    kinds = {k: entities.filter(F.col("kind") == k) for k in ("node", "way", "relation")}
    nodes = kinds["node"].select("id", *META, "tags", "geom")
    ways = kinds["way"].select("id", *META, "tags", "nodes")
    way_nodes = kinds["way"].select(
        F.col("id").alias("way_id"), F.posexplode("nodes").alias("sequence_id", "node_id")
    ).select("way_id", "node_id", "sequence_id")
    relations = kinds["relation"].select("id", *META, "tags")
    members = kinds["relation"].select(
        F.col("id").alias("relation_id"), F.posexplode("members").alias("sequence_id", "m")
    ).select(
        "relation_id", F.col("m.id").alias("member_id"), F.col("m.type").alias("member_type"),
        F.col("m.role").alias("member_role"), "sequence_id",
    )
    users = (
        entities.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").cast("bigint").alias("id"))
        .agg(F.max("user").alias("name"))
    )
    frames = [nodes, ways, way_nodes, relations, members, users]
    tables = ("nodes", "ways", "way_nodes", "relations", "relation_members", "users")
    cast = [df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[t].fields]) for df, t in zip(frames, tables)]
    return Snapshot(name, *cast)
