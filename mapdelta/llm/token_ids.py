"""Token ids of whole texts, with each distinct word tokenised once per task."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa

from mapdelta.llm.spans import NOT_SPACE, find_words, hash_spans, text_bytes

#: places for words that a task remembers; it starts over when half are taken
SLOTS = 1 << 22

# kinds of bytes: 0 never cut beside it (white space, apostrophe, non-ASCII), 1 letter, 2 digit, 3 other
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = 3
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[0x30:0x3A] = 2
_KIND[0x27] = 0

#: byte-level vocabularies write bytes without a visible Latin-1 character as 256, 257, ...
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_VISIBLE = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordIds:
    """Ids of texts under a lower-casing byte-level tokenizer that drops white space.

    Texts are cut at white space and between ASCII letters, digits and other
    characters, where the tokenizer cuts them too, so ids of the parts in a row
    are those of the text.  Texts with special tokens are tokenised whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entry = np.zeros(SLOTS, np.int32)  # 0: free
        self.bounds, self.n_words = np.zeros(1 << 20, np.int64), 1  # entry e has ids bounds[e] to bounds[e + 1]
        self.ids = np.zeros(1 << 20, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column in a row, and the bounds of each text."""
        data, bounds = text_bytes(column)
        kind = _KIND[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) | (kind[1:] == 2) & (kind[:-1] == 2)
        starts, ends = find_words(data, bounds, NOT_SPACE, cut)
        entries = self._entries(data, starts, ends)
        first = self.bounds[entries]
        sizes = self.bounds[entries + 1] - first
        totals = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - totals[:-1], sizes) + np.arange(totals[-1])]
        bounds_out = totals[np.searchsorted(starts, bounds)]
        special = np.flatnonzero((data[:-1] == 0x3C) & (data[1:] == 0x7C))  # <|
        if len(special):
            parts = [ids[a:b] for a, b in zip(bounds_out[:-1], bounds_out[1:], strict=True)]
            for text in np.unique(np.searchsorted(bounds, special, "right") - 1):
                parts[text] = np.array(self.tokenizer.encode(column[int(text)].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, bounds_out = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, bounds_out

    def _entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = hash_spans(data, starts, ends)
        if self.n_words > SLOTS // 2:
            self._forget()
        found = self._find(hashes)
        missing = np.flatnonzero(found == 0)
        if len(missing):
            _, at = np.unique(hashes[missing], return_index=True)
            for word in missing[at]:
                self._add(int(hashes[word]), data[starts[word] : ends[word]].tobytes().decode())
            found[missing] = self._find(hashes[missing])
        return found

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entries of hashed words, 0 where unknown."""
        slot = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        found = self.entry[slot]
        other = np.flatnonzero((found > 0) & (self.keys[slot] != hashes))
        while len(other):
            slot[other] = (slot[other] + 1) & (len(self.keys) - 1)
            found[other] = self.entry[slot[other]]
            other = other[(found[other] > 0) & (self.keys[slot[other]] != hashes[other])]
        return found

    def _add(self, key: int, word: str) -> None:
        if self.n_words > len(self.keys) * 3 // 4:  # one batch with very many words
            self._grow()
        ids = self._ids(word)
        at = int(self.bounds[self.n_words])
        if at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        if self.n_words + 2 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[at : at + len(ids)] = ids
        self.bounds[self.n_words + 1] = at + len(ids)
        self._place(key, self.n_words)
        self.n_words += 1

    def _place(self, key: int, entry: int) -> None:
        slot = key & (len(self.keys) - 1)
        while self.entry[slot]:
            slot = (slot + 1) & (len(self.keys) - 1)
        self.keys[slot], self.entry[slot] = key, entry

    def _grow(self) -> None:
        taken = np.flatnonzero(self.entry)
        old = self.keys[taken].tolist(), self.entry[taken].tolist()
        self.keys, self.entry = np.zeros(2 * len(self.keys), np.uint64), np.zeros(2 * len(self.keys), np.int32)
        for key, entry in zip(*old, strict=True):
            self._place(key, entry)

    def _ids(self, word: str) -> list[int]:
        lower = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        if lower.isalpha():  # one unit: only the merges are left to do
            shown = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_VISIBLE)
            return [token.id for token in self.model.tokenize(shown)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids
