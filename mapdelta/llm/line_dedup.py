"""Removes lines that repeat across documents, keeping the last document's copy.

Line hashes are gathered in levelled sorted runs of ``(key, n_docs, last_rank)``.
Documents come in batches, the last ones first.  Once a run counts enough
documents for a line, no earlier document can change what is known about it:
each new batch is anti-joined with these lines and adds a run of all others.
Runs of a level are compacted into one of the next when there are enough.
Documents are then joined with the runs and lose the lines found there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.spans import code_points, hash_spans, lines, slices, text_bytes
from mapdelta.llm.tables import stored


class LineRuns:
    """Levelled sorted runs of line keys with their document counts.

    ``enough`` is the number of documents from which on a line counts as repeated.
    """

    def __init__(self, enough: int, fanout: int = 3):
        self.enough = enough
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Adds the ``(key, rank)`` rows of a batch, all of lower rank than those of earlier batches."""
        own = keys.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("rank").alias("last_rank"))
        for run in self.runs():
            own = own.join(run.where(F.col("n_docs") >= self.enough).select("key").hint("merge"), "key", "left_anti")
        self._put(own, 0)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def repeated(self) -> DataFrame:
        """The keys that enough documents hold, with the highest rank of these."""
        return _merge(self.runs()).where(F.col("n_docs") >= self.enough).select("key", "last_rank")

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(_merge(full), level + 1)


def _merge(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return (
        reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_rank").alias("last_rank"))
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Drops lines found in at least ``min_docs`` documents, except in the largest doc_id with them.

    Lines are compared without white space at their ends and with A-Z as lower
    case; shorter ones than ``min_chars`` always stay.  Returns the columns of
    ``docs`` with the remaining ``text``, and ``n_lines`` (before) and
    ``n_dropped``.  A null text stays null and counts as one empty line.  Rows
    with the same doc_id are one document; those without one come before all
    others and are one document too.
    Columns of ``docs`` named like those two are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    docs = docs.withColumns({"__rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))})
    keys = docs.select(F.col("__rank").alias("rank"), "text").mapInArrow(_keys(min_chars), "rank long, key binary")
    cuts = docs.approxQuantile("__rank", [n / batches for n in range(1, batches)], 0.01)
    batch = sum(((F.col("rank") <= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    keys = stored(keys.withColumn("batch", batch), "line-keys", "batch")
    runs = LineRuns(min_docs)
    for number in range(batches):
        runs.add(keys.where(F.col("batch") == number).select("key", "rank"))
    drops = (
        keys.select("key", "rank").distinct().join(runs.repeated(), "key").where("rank < last_rank")
        .groupBy(F.col("rank").alias("__rank")).agg(F.collect_list("key").alias("__drop"))
    )
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema if f.name in names}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()) + ", n_lines long, n_dropped long"
    joined = docs.join(drops, "__rank", "left").select(*names, "__drop")
    return joined.mapInArrow(_without(), schema)


def _line_keys(column: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the lines long enough, their 16-byte keys, and each text's first line."""
    data, _ = text_bytes(column)
    starts, ends, first = lines(column)
    at = np.flatnonzero(code_points(data, starts, ends) >= min_chars)
    keys = np.stack([hash_spans(data, starts[at], ends[at], seed) for seed in (1, 2)], 1)
    return at, np.frombuffer(keys.tobytes(), "V16"), first


def _keys(min_chars: int):
    def run(batches):
        for batch in slices(batches):
            at, keys, first = _line_keys(batch.column("text"), min_chars)
            owner = np.searchsorted(first, at, "right") - 1
            ranks = batch.column("rank").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays([pa.array(ranks), pa.array(keys.tolist(), pa.binary())], ["rank", "key"])

    return run


def _without():
    def run(batches):
        for batch in slices(batches):
            texts, drops = batch.column("text"), batch.column("__drop")
            _, _, first = lines(texts)
            dropped = np.zeros(len(batch), np.int64)
            some = np.flatnonzero(drops.is_valid().to_numpy(zero_copy_only=False))
            if len(some):
                own = texts.take(pa.array(some))
                at, keys, own_first = _line_keys(own, 1)
                bounds, shorter = np.searchsorted(at, own_first), []
                for i, (text, drop) in enumerate(zip(own.to_pylist(), drops.take(pa.array(some)).to_pylist(), strict=True)):
                    drop = set(drop)
                    inside = slice(bounds[i], bounds[i + 1])
                    gone = {a - own_first[i] for a, key in zip(at[inside], keys[inside].tolist(), strict=True) if key in drop}
                    shorter.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone))
                    dropped[some[i]] = len(gone)
                texts = pc.replace_with_mask(texts, drops.is_valid(), pa.array(shorter, texts.type))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "__drop"}
            columns |= {"text": texts, "n_lines": pa.array(np.diff(first)), "n_dropped": pa.array(dropped)}
            yield pa.RecordBatch.from_pydict(columns)

    return run
