"""Finds benchmark passages in documents by winnowed fingerprints.

A fingerprint is the smallest hash of ``GRAM`` consecutive words among those
inside a window.  Equal windows choose equal fingerprints, so joining the
fingerprints of documents and benchmark items finds every shared window.  Each
match is then extended, word by word, to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapdelta.llm.spans import WORD_BYTES, mix, ngrams, slices, words
from mapdelta.llm.tables import Marks, stored

#: words of a fingerprint
GRAM = 5


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words of an item.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as lower case.  An item of fewer words matches as a whole; one without any
    never does.  Returns, for every row of ``docs (doc_id, text)``: ``doc_id,
    n_words, n_hit`` and the sorted ``item_ids`` (as strings).  Null and empty
    texts have no words.  Repeated rows each get their result.  Passages of items
    without an item_id count as hits, but add nothing to ``item_ids``.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = stored(items.mapInArrow(_item_prints(window), "key long, item_id string, size int, item_around binary"), "item-prints")
    short = [row["size"] for row in items.select("size").distinct().collect() if row["size"] < window]
    marks = Marks(items, "key")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    kept = "array<struct<key: long, at: long, around: binary>>"
    rows = stored(rows.mapInArrow(_doc_prints(window, short, marks), f"row long, doc_id long, n_words long, prints {kept}"), "doc-prints")
    met = rows.select("row", F.inline("prints")).join(items, "key")
    spans = met.mapInArrow(_extend(window), "row long, item_id string, start long, stop long")
    found = spans.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["stop"]).alias("upto"),
            (a["n"] + F.greatest(s["stop"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drops documents that hold a benchmark passage; rows without a doc_id stay."""
    found = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def winnow(keys: np.ndarray, width: int) -> np.ndarray:
    """Places of the keys that are the smallest of some ``width`` consecutive ones."""
    if len(keys) < width:
        return np.zeros(0, np.int64)
    count = len(keys) - width + 1
    least = np.minimum.reduce([keys[i : i + count] for i in range(width)])
    chosen = np.zeros(len(keys), bool)
    for i in range(width):
        chosen[i : i + count] |= keys[i : i + count] == least
    return np.flatnonzero(chosen)


def _around(hashes: np.ndarray, first: np.ndarray, owner: np.ndarray, at: np.ndarray, margin: int, outside: int) -> list[bytes]:
    """The words from ``margin`` before each place to ``margin`` after its gram; ``outside`` beyond the text."""
    place = at[:, None] + np.arange(-margin, GRAM + margin)
    inside = (place >= first[owner][:, None]) & (place < first[owner + 1][:, None])
    found = np.where(inside, hashes[np.clip(place, 0, len(hashes) - 1)] | np.uint64(2), np.uint64(outside))
    return [row.tobytes() for row in found]


def _whole(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys, at = ngrams(hashes, first, size)
    return mix(keys + np.uint64(size)), at


def _item_prints(window: int):
    def run(batches):
        for batch in slices(batches):
            found = words(batch.column("text"), WORD_BYTES)
            sizes = np.diff(found.first)
            keys, at = ngrams(found.hashes, found.first, GRAM)
            chosen = winnow(keys, window - GRAM + 1)
            owner = np.searchsorted(found.first, at[chosen], "right") - 1
            chosen, owner = chosen[sizes[owner] >= window], owner[sizes[owner] >= window]
            parts = [(keys[chosen], owner, np.full(len(chosen), window), _around(found.hashes, found.first, owner, at[chosen], window - GRAM, 1))]
            for text in np.flatnonzero((sizes > 0) & (sizes < window)):
                own = found.hashes[found.first[text] : found.first[text + 1]]
                key = _whole(own, np.array([0, len(own)]), len(own))[0]
                parts.append((key, np.array([text]), np.array([len(own)]), [b""]))
            keys, owner, size = (np.concatenate([part[i] for part in parts]) for i in range(3))
            around = [x for part in parts for x in part[3]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("item_id").take(pa.array(owner)), pa.array(size, pa.int32()), pa.array(around, pa.binary())],
                ["key", "item_id", "size", "item_around"],
            )

    return run


def _doc_prints(window: int, short: list[int], marks: Marks):
    def run(batches):
        for batch in slices(batches):
            found = words(batch.column("text"), WORD_BYTES)
            keys, at = ngrams(found.hashes, found.first, GRAM)
            chosen = winnow(keys, window - GRAM + 1)
            chosen = chosen[marks.maybe(keys[chosen])]
            keys, at = keys[chosen], at[chosen]
            owner = np.searchsorted(found.first, at, "right") - 1
            around = _around(found.hashes, found.first, owner, at, window - GRAM, 0)
            for size in short:
                more, place = _whole(found.hashes, found.first, size)
                maybe = marks.maybe(more)
                keys, at = np.concatenate([keys, more[maybe]]), np.concatenate([at, place[maybe]])
                around += [b""] * int(maybe.sum())
            order = np.argsort(at, kind="stable")
            bounds = np.searchsorted(at[order], found.first)
            # places count from the start of the text
            owner = np.searchsorted(found.first, at[order], "right") - 1
            prints = pa.StructArray.from_arrays(
                [pa.array(keys[order].view(np.int64)), pa.array(at[order] - found.first[owner]), pa.array([around[i] for i in order], pa.binary())],
                ["key", "at", "around"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(found.first)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), prints)],
                ["row", "doc_id", "n_words", "prints"],
            )

    return run


def _extend(window: int):
    margin = window - GRAM

    def run(batches):
        for batch in batches:
            at, size = batch.column("at").to_numpy(), batch.column("size").to_numpy().astype(np.int64)
            start, stop = at.copy(), at + size
            whole = size < window
            ours, theirs = batch.column("around").to_pylist(), batch.column("item_around").to_pylist()
            long = np.flatnonzero(~whole & np.array([len(x) > 0 for x in ours], bool))
            width = GRAM + 2 * margin
            same = np.frombuffer(b"".join(ours[i] for i in long), np.uint64).reshape(-1, width) == np.frombuffer(
                b"".join(theirs[i] for i in long), np.uint64
            ).reshape(-1, width)
            before = np.cumprod(same[:, :margin][:, ::-1], 1).sum(1)
            after = np.cumprod(same[:, margin + GRAM :], 1).sum(1)
            start[long], stop[long] = at[long] - before, at[long] + GRAM + after
            hit = whole & np.array([not x for x in ours], bool)
            hit[long] = same[:, margin : margin + GRAM].all(1) & (stop[long] - start[long] >= window)
            hit = pa.array(hit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(hit), batch.column("item_id").filter(hit), pa.array(start).filter(hit), pa.array(stop).filter(hit)],
                ["row", "item_id", "start", "stop"],
            )

    return run
