"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents are rows and shingles are columns of a sparse 0/1 matrix; a product
of two rows counts the shingles they share.  The size of two sets bounds how
many shingles can differ between them while they are similar enough.  The
columns are dealt into more blocks than that, so two similar rows agree on a
whole block.  Only rows that agree on one meet, and their blocked product
accumulates exact overlaps.  No links are lost and no candidates are capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.components import components
from mapdelta.llm.spans import NOT_SPACE, mix, ngrams, slices, words
from mapdelta.llm.tables import Marks, stored

#: shingles (8 bytes each) of one group's rows that a task multiplies at a time
BLOCK_SHINGLES = 4_000_000


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that links of at least ``percent`` similarity connect.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs
    (doc_id, text)``; ``component_id`` is the smallest doc_id of the group.
    Words are split at ASCII white space and A-Z count as lower case.  A text
    with fewer words than a shingle is one shingle; a null text or one without
    words has none and stays alone.  Repeated rows each get their result.
    A null doc_id takes the group's smallest known id, or null.  ``percent`` is
    75 or more: below, sets may differ in as many shingles as they have.
    """
    if percent < 75:
        raise ValueError("percent must be at least 75")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(docs.mapInArrow(_sets(shingle_words), "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    agree = docs.select("text").mapInArrow(_blocks(shingle_words, percent), "block long, set_id long")
    star = F.min("set_id").over(Window.partitionBy("block"))
    candidates = agree.select("set_id", star.alias("first")).where("set_id <> first").distinct()
    groups = stored(components(stored(candidates.toDF("a", "b"), "candidates")), "candidate-groups")
    marks = Marks(groups, "node")
    rows = docs.select("text").mapInArrow(_rows(shingle_words, marks), "node long, shingles binary")
    sizes = sets.select(F.col("set_id").alias("node"), "n_shingles").distinct()
    links = components(stored(_products(rows, groups.join(sizes, "node"), percent), "similar"))
    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(links, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return sets.join(classes.join(smallest, "root").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Drops all but the document with the smallest doc_id of each group of similar ones.

    Of repeated rows with that doc_id all stay; rows without a doc_id stay.
    """
    groups = similar_groups(docs, shingle_words, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    found = words(column, NOT_SPACE)
    hashes, at = ngrams(found.hashes, found.first, size)
    bounds = np.searchsorted(at, found.first)
    for text in range(len(column)):
        n = found.first[text + 1] - found.first[text]
        if n >= size:
            yield np.unique(hashes[bounds[text] : bounds[text + 1]])
        elif n:
            yield ngrams(found.hashes[found.first[text] : found.first[text + 1]], np.array([0, n]), n)[0]
        else:
            yield np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)


def _sets(size: int):
    def run(batches):
        for batch in slices(batches):
            sizes, ids = [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return run


def size_classes(percent: int, largest: int) -> list[int]:
    """First sizes of consecutive classes; sets of similar size lie in one or in neighbours."""
    firsts = [1]
    while len(firsts) < 4 or firsts[-3] <= largest:
        firsts.append(max(firsts[-1] + 1, 100 * (firsts[-1] - 1) // percent + 1))
    return firsts


def block_keys(shingles: np.ndarray, percent: int, firsts: list[int]) -> np.ndarray:
    """Keys of the column blocks of one row; two similar rows have a key in common.

    Sets ``x`` and ``y`` with ``100 |x & y| >= percent |x | y|`` differ in at
    most ``(100 - percent) (|x| + |y|) / (100 + percent)`` shingles.  A row that
    takes more filled blocks than that has one in common with each similar row.
    A row with fewer is dealt anew into more blocks, and so are its similar rows
    that have too few as well.  The fullest blocks are taken: equal blocks are
    equally full, so both rows take them in the same order, and rows that only
    share a passage rarely agree on a full one.

    Rows meet those of the class below under the number of their own class, and
    all others under the next one, which bounds the partner's size more closely.
    """
    n = len(shingles)
    own = int(np.searchsorted(firsts, n, "right")) - 1
    keys = []
    for kind, partner in ((own, firsts[own] - 1), (own + 1, 100 * n // percent)):
        differ = (100 - percent) * (n + partner) // (100 + percent)
        most = (100 - percent) * (firsts[kind] + firsts[kind + 1] - 2) // (100 + percent)  # of any two rows here
        spread, deal = shingles, 0
        while True:
            blocks = most + 1 + (most * (deal + 1) + 3) // 4
            block = ((spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(blocks, np.uint64)
            if deal:
                np.add.at(sums, block, mix(shingles + np.uint64(1)))
                held = np.bincount(block, minlength=blocks)
            else:  # sorted, so each block is a range
                totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
                bounds = np.searchsorted(block, np.arange(blocks + 1))
                sums, held = totals[bounds[1:]] - totals[bounds[:-1]], np.diff(bounds)
            filled = np.count_nonzero(held)
            first = np.argsort(-held, kind="stable")[: min(filled, differ + 1)]  # more are not needed
            place = first.astype(np.uint64) + np.uint64((kind << 40) + (deal << 32))
            keys.append(mix(sums[first] + mix(place)))
            if filled > differ:
                break
            deal += 1
            spread = mix(shingles + np.uint64(deal))
    return np.concatenate(keys)


def _blocks(size: int, percent: int):
    def run(batches):
        seen: set[int] = set()  # equal sets need not be sent twice by one task
        firsts = size_classes(percent, 1000)
        for batch in slices(batches):
            keys, ids = [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                if not len(shingles) or (own := _set_id(shingles)) in seen:
                    continue
                seen.add(own)
                if firsts[-3] <= len(shingles):
                    firsts = size_classes(percent, 2 * len(shingles))
                keys.append(block_keys(shingles, percent, firsts))
                ids.append(np.full(len(keys[-1]), own, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["block", "set_id"]
                )

    return run


def _rows(size: int, marks: Marks):
    def run(batches):
        seen: set[int] = set()
        for batch in slices(batches):
            ids, rows = [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                own = _set_id(shingles)
                if len(shingles) and own not in seen and marks.maybe(np.array([own]))[0]:
                    seen.add(own)
                    ids.append(own)
                    rows.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["node", "shingles"])

    return run


def _products(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between similar rows of each candidate group, enough to connect them.

    A group too large for one task is cut into row blocks, and each pair of
    blocks is multiplied on its own.
    """
    blocks = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    places = groups.join(blocks, "root").select(
        "root", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    pairs = rows.join(places, "node").withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    pairs = pairs.select("root", "i", "j", "node", "shingles")
    return pairs.groupBy("root", "i", "j").applyInArrow(_multiply(percent), "a long, b long")


def _multiply(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids, at = np.unique(group.column("node").to_numpy(), return_index=True)
        texts = group.column("shingles").to_pylist()
        a, b = spanning_links([np.frombuffer(texts[i], np.uint64) for i in at], percent)
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def spanning_links(rows: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect the same rows as all links between similar rows do.

    Each turn multiplies one row with the matrix, adding up its overlaps with
    all rows.  Pairs inside one component need no test, so rows of the largest
    component are taken only while they could still reach others.
    """
    n = len(rows)
    sizes = np.array([len(r) for r in rows])
    _, columns = np.unique(np.concatenate(rows), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    column_first = np.concatenate([[0], np.cumsum(np.bincount(columns))])
    row_first = np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(n)
    done = np.zeros(n, bool)
    a, b = [], []
    while True:
        # a pair of two components has a row outside the largest one
        outside = np.flatnonzero(~done & (label != np.bincount(label, minlength=n).argmax()))
        if not len(outside):
            return a, b
        row = outside[0]
        own = columns[row_first[row] : row_first[row + 1]]
        overlap = np.bincount(np.concatenate([owner[column_first[c] : column_first[c + 1]] for c in own]), minlength=n)
        alike = 100 * overlap >= percent * (sizes[row] + sizes - overlap)
        for other in np.flatnonzero(alike & (label != label[row])):
            if label[other] != label[row]:
                a.append(int(row))
                b.append(int(other))
                label[label == label[other]] = label[row]
        done[row] = True
