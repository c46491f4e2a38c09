"""Hashes of words, lines and word n-grams of whole Arrow text columns.

Everything works on the UTF-8 bytes of a batch at once with numpy; texts are
never cut.  ``A-Z`` hash like ``a-z``; other characters are left as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: bytes of text whose hashes are computed together
SPAN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: bytes of words that only white space separates
NOT_SPACE = ~SPACE
#: bytes of words made of ASCII letters, digits and everything beyond ASCII
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: longest span whose hash is a sum of powers: long strings can be made whose sums agree for every seed
SUMMED = 128

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Spans of a batch: hash, first and last byte, and each text's first span."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and the bounds of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], most: int = 4 * SPAN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each hold at most ``most`` bytes, or are a single one."""
    for batch in batches:
        _, bounds = text_bytes(batch.column("text"))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each span of bytes (spans in order, without overlap)."""
    codes = np.random.default_rng(seed).integers(1, 2**64, 256, np.uint64, endpoint=False)[_FOLD]
    powers = np.cumprod(np.full(2 * SPAN_BYTES + 1, _BASE))
    found = np.zeros(len(starts), np.uint64)
    at, stops = 0, [*np.flatnonzero(ends - starts > SPAN_BYTES), len(starts)]
    for stop in stops:
        while at < stop:
            base = starts[at]
            to = min(stop, int(np.searchsorted(starts, base + SPAN_BYTES)))
            sums = np.zeros(ends[to - 1] - base + 1, np.uint64)
            np.cumsum(codes[data[base : ends[to - 1]]] * powers[: len(sums) - 1], out=sums[1:])
            s, e = starts[at:to] - base, ends[at:to] - base
            found[at:to] = (sums[e] - sums[s]) * powers[2 * SPAN_BYTES - s]
            at = to
        at = stop + 1
    found = mix(found)
    for i in np.flatnonzero(ends - starts > SUMMED):
        text = _FOLD[data[starts[i] : ends[i]]].tobytes()
        found[i] = int.from_bytes(hashlib.blake2b(text, digest_size=8, key=bytes([seed])).digest(), "little")
    return found


def find_words(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, cut: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of each word: longest runs, inside one text, of the bytes marked in ``inside``.

    ``cut`` marks bytes (and the end) where a word stops and the next may begin.
    """
    is_word = np.zeros(len(data) + 2, bool)
    is_word[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool) if cut is None else cut
    cut[bounds] = True
    starts = np.flatnonzero(is_word[1:] & (~is_word[:-1] | cut))
    return starts, np.flatnonzero(is_word[:-1] & (~is_word[1:] | cut))


def words(column: pa.Array, inside: np.ndarray) -> Spans:
    """The words of each text with their hashes."""
    data, bounds = text_bytes(column)
    starts, ends = find_words(data, bounds, inside)
    return Spans(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of each line without white space at its ends, and each text's first line.

    A text has one line more than it has line feeds.
    """
    data, bounds = text_bytes(column)
    feeds = np.flatnonzero(data == 0x0A)
    first = np.searchsorted(feeds, bounds) + np.arange(len(bounds))
    begins = np.sort(np.concatenate([feeds + 1, bounds[:-1]]), kind="stable")
    stops = np.sort(np.concatenate([feeds, bounds[1:]]), kind="stable")
    starts, ends = find_words(data, bounds, NOT_SPACE)
    i, j = np.searchsorted(starts, begins), np.searchsorted(ends, stops, "right")
    full = i < j
    begins[full], stops[full] = starts[i[full]], ends[j[full] - 1]
    stops[~full] = begins[~full]
    return begins, stops, first


def code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of characters in each span (spans in order)."""
    if not len(starts):
        return np.zeros(0, np.int64)
    leads = np.append((data & 0xC0) != 0x80, False)
    counts = np.add.reduceat(leads, np.stack([starts, ends], 1).ravel(), dtype=np.int64)[::2]
    return np.where(ends > starts, counts, 0)


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the position of their first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + len(total)]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[: len(total)] == text[n - 1 :])
    return mix(total[at]), at
