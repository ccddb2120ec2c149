"""Character n-grams of many words at once, and a per-worker table of word features."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np

_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
MEMO_WORDS = 400_000
#: New words whose features are computed at once; their n-grams take far more room than they do.
NEW_WORDS = 8_000


def gram_rows(words: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed table rows of all words' byte n-grams, ``<`` and ``>`` marking the ends,
    and of the words themselves: (index of the word, row), in order of the word."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.frombuffer(b"".join([b"<%b>" % w for w in words]), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    owners, hashes = [np.arange(len(words))], [np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + _STEP]
    rolling = np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, max(sizes) + 1):
        rolling = rolling[:len(letters) - n + 1] * _STEP + letters[n - 1:] + np.uint64(1)
        if n in sizes:
            inside = room[:len(rolling)] >= n
            owners.append(owner[:len(rolling)][inside])
            hashes.append(rolling[inside])
    word, row = np.concatenate(owners), ((np.concatenate(hashes) * _MIX) >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(word, kind="stable")
    return word[order], row[order].astype(np.int64)


class WordTable:
    """Features per distinct word, computed once per worker for all new words of a batch."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = MEMO_WORDS):
        self.compute, self.limit = compute, limit
        self.places: dict[bytes, int] = {}
        self.table: np.ndarray | None = None

    def look_up(self, texts: list[list[bytes]]) -> np.ndarray:
        """A row per word, text after text."""
        distinct = set().union(*texts)
        missing = distinct.difference(self.places)
        if self.table is None or len(self.places) + len(missing) > self.limit:
            self.places, self.table, missing = {}, self.compute([])[:0], distinct
        new, known = list(missing), len(self.places)
        self.places.update(zip(new, range(known, known + len(new))))
        if len(self.places) > len(self.table):
            room = np.empty((max(2 * len(self.table), len(self.places)), *self.table.shape[1:]), self.table.dtype)
            room[:known] = self.table[:known]
            self.table = room
        for start in range(0, len(new), NEW_WORDS):
            part = new[start:start + NEW_WORDS]
            self.table[known + start:known + start + len(part)] = self.compute(part)
        total = sum(map(len, texts))
        return self.table[np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, total)]
