"""Aligns the tokens that two tokenizers, A and B, make of the same text.

Both cut the same bytes.  Places where a token of A and one of B end together
split a text into groups, the smallest stretches that both write with whole
tokens.  The places are found by merging the two sorted lists of token ends.
The merge path is cut at evenly spaced diagonals, each found by binary search,
into independent pieces of equal work; an end that two pieces share is
stitched at their boundary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapdelta.llm.spans import SPAN_BYTES, slices
from mapdelta.llm.tables import stored
from mapdelta.session import run_folder

#: how a byte-level vocabulary splits texts before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: token ends that one piece of the merge path covers
PIECE = 1 << 16
#: linked ids of a few texts, or a part of one, that are handled together
PAIRS = 1 << 19
#: id pairs whose counts are sent to every task, at most
FREQUENT = 250_000

LINKS = "array<struct<a: int, b: int, n: long>>"


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """The groups of every row of ``docs (doc_id, text)``: ``row, doc_id, n_a, n_b, n_groups, groups, links``.

    ``byte_tokenizer`` is the JSON file of a byte-level vocabulary (A), which
    gets the text after a space; ``piece_tokenizer`` is a SentencePiece model
    (B), which adds that space itself.  Special tokens in a text are ordinary
    text.  A text that is null, empty, or not written byte for byte by both has
    no tokens and no groups.  ``groups`` writes their ids as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has each pair of ids that share a group
    once, with the number ``n`` of their occurrences that do.  ``row`` tells
    rows apart, also those that repeat.

    A text with very many links has further rows with more of them, where
    ``groups`` is null.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = f"row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links {LINKS}"
    folder = run_folder(docs.sparkSession, "aligned-tokens")
    rows.mapInArrow(_align(byte_tokenizer, piece_tokenizer), schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)``: in how many texts two ids share a group, and whether no other id does so with ``a`` in more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    # an id has at most as many partners as the other vocabulary has ids
    best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))
    return stored(counts.withColumn("best", best), "token-links")


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` for every row that has links.

    ``n_links`` counts all pairs of token occurrences that share a group,
    ``n_best`` those that ``counts`` marks as best, and ``count_sum`` adds up
    their ``n_docs``.  Links of the most frequent pairs are looked up in place;
    only rarer ones are exchanged, so no pair brings many rows to one task.
    """
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    often = total // FREQUENT + 1  # at most FREQUENT pairs can reach this count
    links = aligned.select("row", F.inline("links"))
    links = links.join(F.broadcast(counts.where(F.col("n_docs") >= often)), ["a", "b"], "left")
    rare = links.where("n_docs IS NULL").drop("n_docs", "best").join(counts.where(F.col("n_docs") < often), ["a", "b"])
    found = links.where("n_docs IS NOT NULL").unionByName(rare)
    return found.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"),
    )


class _Vocabulary:
    """The bytes of every id of a tokenizer."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = self.sizes.cumsum() - self.sizes

    def text(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        before = sizes.cumsum() - sizes
        return self.data[np.repeat(self.starts[ids] - before, sizes) + np.arange(sizes.sum())].tobytes()


class Tokenizers:
    """Both tokenizers with the bytes of their ids."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        import sentencepiece
        import tiktoken

        with open(byte_tokenizer, encoding="utf-8") as file:
            own = json.load(file)
        special = {token["content"] for token in own["added_tokens"]}
        # bytes without a visible Latin-1 character are written as 256, 257, ...
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        as_byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(as_byte[c] for c in token): i for token, i in own["model"]["vocab"].items() if token not in special}
        self.bytes_bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces_a = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces_a[i] = piece
        self.pieces_bpe = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        self.a, self.b = _Vocabulary(pieces_a), _Vocabulary([self._piece(i) for i in range(self.pieces_bpe.get_piece_size())])

    def _piece(self, i: int) -> bytes:
        piece = self.pieces_bpe.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces_bpe.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and B, none where one of them does not give back the text."""
        if text:
            whole = " " + text
            a = self.bytes_bpe.encode_to_numpy(whole, disallowed_special=()).astype(np.int32)
            b = np.array(self.pieces_bpe.encode(text), np.int32)
            if self.a.text(a) == self.b.text(b) == whole.encode():
                return a, b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays stands after every ``piece`` steps; of equal values ``a`` goes first."""
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():  # all diagonals at once
        middle = (low + high) // 2
        open_ = low < high
        other = np.where(open_, steps - middle - 1, 0)
        more = open_ & (a[np.where(open_, middle, 0)] <= b[other])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, steps - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """The values that two rising arrays share, found piece by piece."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64)
    at_a, at_b = merge_path(a, b, piece)
    found = [np.zeros(0, np.int64)]
    for i, i_end, j, j_end in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:], strict=True):
        if i and j < len(b) and a[i - 1] == b[j]:  # the boundary parts two equal ends
            found.append(a[i - 1 : i])
        own, other = a[i:i_end], b[j:j_end]
        if len(own) and len(other):
            found.append(own[other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own])
    return np.concatenate(found)


def _align(byte_tokenizer: str, piece_tokenizer: str):
    def run(batches):
        tokenizers = Tokenizers(byte_tokenizer, piece_tokenizer)
        for batch in slices(batches, SPAN_BYTES):
            ids = [tokenizers.encode(text.as_py()) for text in batch.column("text")]
            a, b = (np.concatenate(side) for side in zip(*ids, strict=True))
            n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in zip(*ids, strict=True))
            ends_a, ends_b = tokenizers.a.sizes[a].cumsum(), tokenizers.b.sizes[b].cumsum()
            ends = common_ends(ends_a, ends_b)  # each text ends with a common end
            bounds = [np.append(0, np.searchsorted(e, ends, "right")).astype(np.int32) for e in (ends_a, ends_b)]
            sides = [pa.ListArray.from_arrays(at, pa.array(x)) for at, x in zip(bounds, (a, b), strict=True)]
            first = np.searchsorted(bounds[0][:-1], np.append(0, n_a.cumsum())).astype(np.int32)
            groups = pa.ListArray.from_arrays(first, pa.StructArray.from_arrays(sides, ["a", "b"]))
            columns = {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_a": pa.array(n_a), "n_b": pa.array(n_b)}
            columns["n_groups"], written = pa.array(np.diff(first).astype(np.int64)), _written(groups)
            for part, links in enumerate(text_links(groups)):
                own = written if part == 0 else pa.nulls(len(batch), written.type)
                yield pa.RecordBatch.from_pydict(columns | {"groups": own, "links": links})

    return run


def _written(groups: pa.ListArray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    both = groups.flatten()
    ids = (both.field(k) for k in (0, 1))
    sides = [pc.binary_join(pa.ListArray.from_arrays(side.offsets, side.values.cast(pa.string())), ",") for side in ids]
    return pc.binary_join(pa.ListArray.from_arrays(groups.offsets, pc.binary_join_element_wise(*sides, "|")), ";")


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _occurrences(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct id of each group, with how often it is there: group, id, count."""
    groups = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    keys, n = np.unique(_key(groups, lists.flatten().to_numpy()), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, n


def text_links(groups: pa.ListArray) -> Iterator[pa.ListArray]:
    """For each text the pairs of ids that share a group, in parts of bounded size; a pair is in one part only."""
    text = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy(zero_copy_only=False))
    both = groups.flatten()
    (group_a, a, n_a), (group_b, b, n_b) = (_occurrences(both.field(k)) for k in (0, 1))
    first = np.searchsorted(group_b, np.arange(len(text) + 1))
    partners = first[group_a + 1] - first[group_a]
    parts = int(partners.sum()) // PAIRS + 1
    for part in range(parts):  # by the pair's first id
        own = np.flatnonzero(a % parts == part)
        g, size = group_a[own], partners[own]
        at = np.repeat(first[g] - (size.cumsum() - size), size) + np.arange(size.sum())
        texts, pair = np.repeat(text[g], size), _key(np.repeat(a[own], size), b[at])
        order = np.lexsort((pair, texts))
        n = (np.repeat(n_a[own], size) * n_b[at])[order]
        texts, pair = texts[order], pair[order]
        new = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (pair[1:] != pair[:-1]))[: len(pair)])
        sums = np.add.reduceat(n, new) if len(new) else n
        columns = [pa.array(x.astype(np.int32)) for x in (pair[new] >> 32, pair[new] & 0xFFFFFFFF)] + [pa.array(sums)]
        bounds = np.searchsorted(texts[new], np.arange(len(groups) + 1)).astype(np.int32)
        yield pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["a", "b", "n"]))
