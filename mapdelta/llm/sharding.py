"""Shuffles documents into shards of exact sizes, uniformly at random.

How many rows each partition sends to each block of a shard is one draw from
the multivariate hypergeometric law, which is the law of a uniform shuffle.
Each partition permutes its labels, rows are exchanged, and each block is
permuted again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.spans import mix
from mapdelta.llm.tables import stored

#: the largest population numpy draws from
_DRAWN = 10**9 - 1
#: bytes of text and binary columns that one block holds on average, at most
BLOCK_BYTES = 64 << 20


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (a gapless random order in it) to every row, in place of such columns.

    Shard sizes differ by one row at most.  Rows are told apart by their place
    alone, so nulls, empty texts and repeated rows are rows like any other.
    They are written once with that place, so the result doesn't depend on how
    they are read again, by other cores or after a lost executor.  A shard is
    exchanged in blocks, as many as its bytes need.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    place = F.monotonically_increasing_id()  # the partition, then the row in it
    placed = stored(docs.withColumn("__place", place), "shard-rows").withColumns({
        "__part": F.shiftright("__place", 33).cast("int"), "__at": F.col("__place").bitwiseAND(2**33 - 1)}).drop("__place")
    found = placed.groupBy("__part").agg(F.count("*").alias("n"), F.sum(_bytes(docs)).alias("bytes")).orderBy("__part").collect()
    before = np.concatenate([[0], np.cumsum([row["n"] for row in found], dtype=np.int64)])
    per_shard = 1 + sum(row["bytes"] for row in found) // (shards * BLOCK_BYTES)
    sizes = np.concatenate([even_sizes(size, per_shard) for size in even_sizes(int(before[-1]), shards)])
    labelled = placed.mapInArrow(
        _label([row["__part"] for row in found], before, sizes, seed),
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", __block int, __order long, __place long",
    )
    # rows of earlier blocks of the same shard
    first = sizes.reshape(shards, per_shard).cumsum(1).ravel() - sizes
    blocks = spark.createDataFrame([(b, int(n)) for b, n in enumerate(first)], "__block int, __first long")
    order = F.row_number().over(Window.partitionBy("__block").orderBy("__order", "__place")) - 1
    return labelled.repartition(len(sizes), "__block").withColumn("__slot", order).join(F.broadcast(blocks), "__block").select(
        *docs.columns, F.floor(F.col("__block") / per_shard).cast("int").alias("shard"), (F.col("__first") + F.col("__slot")).alias("slot")
    )


def _bytes(docs: DataFrame) -> Column:
    """The size of a row's text and binary columns."""
    long = [f"`{f.name}`" for f in docs.schema if f.dataType.simpleString() in ("string", "binary")]
    return reduce(Column.__add__, (F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in long), F.lit(8).cast("long"))


def even_sizes(total: int, parts: int) -> np.ndarray:
    return np.array([total // parts + (i < total % parts) for i in range(parts)], np.int64)


def matrix_row(before: np.ndarray, sizes: np.ndarray, part: int, seed: int) -> np.ndarray:
    """How many rows a partition sends to each block: its row of the random matrix.

    ``before`` are running row counts of the partitions.  The matrix is drawn by
    halving the partitions again and again, with a seed for each half, so every
    task can draw its own row and none holds the whole.
    """
    low, high, left = 0, len(before) - 1, sizes
    while high - low > 1:
        middle = (low + high) // 2
        drawn = draw(left, int(before[middle] - before[low]), np.random.default_rng([seed, low, high]))
        low, high, left = (low, middle, drawn) if part < middle else (middle, high, left - drawn)
    return left


def draw(sizes: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``count`` rows, drawn from all, come from each of some groups."""
    if sizes.sum() <= _DRAWN:
        return random.multivariate_hypergeometric(sizes, count, method="marginals")
    drawn, rest = np.zeros_like(sizes), int(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        rest -= size
        drawn[i] = draw_large(size, rest, count, random) if size + rest > _DRAWN else random.hypergeometric(size, rest, count) if size + rest else 0
        count -= int(drawn[i])
    return drawn


def draw_large(size: int, rest: int, count: int, random: np.random.Generator) -> int:
    """The same for one group and the rest, of any size.

    Each row is first taken with the same chance, which gives two binomial
    draws.  Then single rows, each as likely as any other, are put back or taken
    until there are ``count``; all sets of that size stay equally likely.
    """
    chance = count / (size + rest)
    own, other = int(random.binomial(size, chance)), int(random.binomial(rest, chance))
    more = count - own - other
    if more < 0:
        return own - _among(own, own + other, -more, random)
    return own + _among(size - own, size + rest - own - other, more, random)


def _among(first: int, total: int, count: int, random: np.random.Generator) -> int:
    """How many of ``count`` different rows, drawn one by one from ``total``, are among the ``first`` ones."""
    rows = np.zeros(0, np.int64)
    while len(rows) < count:  # a row drawn twice is drawn anew
        new = random.integers(0, total, count - len(rows))
        rows = np.unique(np.concatenate([rows, new]))
    return int((rows < first).sum())


def _label(parts: list[int], before: np.ndarray, sizes: np.ndarray, seed: int):
    def run(batches):
        part = labels = None
        for batch in batches:
            own, at = (batch.column(name).to_numpy() for name in ("__part", "__at"))
            blocks = np.zeros(len(batch), np.int32)
            for other in np.unique(own):
                if other != part:
                    part, index = other, parts.index(other)
                    row = matrix_row(before, sizes, index, seed)
                    labels = np.random.default_rng([seed, index]).permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), row))
                blocks[own == part] = labels[at[own == part]]
            place = own.astype(np.int64) << 33 | at
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("__part", "__at")}
            yield pa.RecordBatch.from_pydict(columns | {"__block": pa.array(blocks), "__order": pa.array(_mixed(place, seed)), "__place": pa.array(place)})

    return run


def _mixed(place: np.ndarray, seed: int) -> np.ndarray:
    """A random number for each row that is the same whenever the row is read."""
    keys = np.random.default_rng(seed).integers(0, 2**63, 2, np.uint64)
    return (mix(mix(place.astype(np.uint64) + keys[0]) + keys[1]) >> np.uint64(1)).astype(np.int64)
