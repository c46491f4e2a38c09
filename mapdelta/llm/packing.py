"""Packs tokenised documents into training sequences of one length.

Documents are cut into full sequences and one rest.  Pieces are packed by their
length histogram: lengths are placed longest first, each into the emptiest
packing pattern, and patterns are counted, not listed.  The n-th piece of a
length then takes the n-th place that the patterns have for it.
"""

from __future__ import annotations

import heapq
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.spans import slices
from mapdelta.llm.tables import stored
from mapdelta.llm.token_ids import WordIds


class Place(NamedTuple):
    """Places for pieces of one length, in order of the pieces' ranks.

    Each of a pattern's sequences has ``copies`` of them from ``offset`` on.
    """

    length: int
    first_rank: int
    copies: int
    first_sequence: int
    offset: int


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Packs all documents ``(doc_id, text)`` into sequences of at most ``length`` ids.

    Returns the pieces of ``tokenize`` with the ``sequence_id`` (from 0) and the
    ``offset`` of each.  Sequences have no gaps.  Repeated rows are packed each.
    """
    pieces = stored(tokenize(docs, tokenizer, end_id, length).withColumn("row", F.monotonically_increasing_id()), "pieces")
    # ranks within a length: first within one written partition, then over all
    part = F.shiftright("row", 33).alias("part")
    counts = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = stored(counts.select("length", "part", "n", before.alias("before")), "piece-counts")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spark = docs.sparkSession
    places = spark.createDataFrame(place(histogram, length), "length long, first_rank long, copies long, first_sequence long, first_offset long")
    # at most one row per pattern and distinct length in it, whatever the number of documents
    places = places.withColumn("next_rank", F.lead("first_rank", 1, 2**62).over(Window.partitionBy("length").orderBy("first_rank")))
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = pieces.withColumn("part", part).withColumn("local", local).join(counts.drop("n"), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("local") + F.col("before"))
    within = (ranked["length"] == places["length"]) & F.expr("rank >= first_rank AND rank < next_rank")
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(places), within).select(
        "doc_id", "start", ranked["length"], "ids", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * ranked["length"]).cast("long").alias("offset"),
    )


def place(histogram: dict[int, int], longest: int) -> list[Place]:
    """Packs a histogram of lengths, the longest first, each into the emptiest patterns."""
    patterns: list[tuple[int, int, tuple]] = []  # filled, count, ((length, copies), ...)
    for size in sorted(histogram, reverse=True):
        left, full = histogram[size], []
        while left and patterns and patterns[0][0] + size <= longest:
            filled, count, items = heapq.heappop(patterns)
            # as many at once as keep this the emptiest pattern
            copies = -(-(patterns[0][0] - filled) // size) if patterns else longest
            copies = max(1, min(copies, (longest - filled) // size, left // count))
            used = min(count, left // copies)
            if used < count:
                heapq.heappush(patterns, (filled, count - used, items))
            if items and items[-1][0] == size:
                items, copies_now = items[:-1], items[-1][1] + copies
            else:
                copies_now = copies
            heapq.heappush(patterns, (filled + copies * size, used, (*items, (size, copies_now))))
            left -= used * copies
        if left:
            copies = min(longest // size, left)
            for each, n in ((copies, left // copies), (left % copies, 1)):
                if each and n:
                    full.append((each * size, n, ((size, each),)))
        for pattern in full:
            heapq.heappush(patterns, pattern)
    places, rank, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, count, items in patterns:
        offset = 0
        for size, copies in items:
            places.append(Place(size, rank[size], copies, sequence, offset))
            rank[size] += count * copies
            offset += size * copies
        sequence += count
    return places


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Cuts each document's ids, with ``end_id`` after them, into pieces of at most ``length``.

    Returns ``doc_id, start, length, ids, ids_crc32, doc_tokens`` with one row
    per piece.  ``tokenizer`` is the path of a tokenizers file whose words
    do not reach across white space, present on every machine; ``ids`` are
    unsigned 32-bit little-endian.  A null text is empty and has the end id only.
    """
    schema = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer, end_id, length), schema)


def _pieces(tokenizer: str, end_id: int, length: int):
    def run(batches):
        known = WordIds(tokenizer)
        for batch in slices(batches):
            ids, bounds = known.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // length)
            text = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            at, stop = bounds[text] + start, np.minimum(bounds[text] + start + length, bounds[text + 1])
            parts = [ids[a:b].tobytes() for a, b in zip(at, stop, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text)), "start": pa.array(start), "length": pa.array(stop - at),
                "ids": pa.array(parts, pa.binary()), "ids_crc32": pa.array([zlib.crc32(part) for part in parts], pa.int64()),
                "doc_tokens": pa.array(sizes[text]),
            })

    return run
