"""Exact token counts of whole documents, huge ones included.

A huge text is encoded in overlapping chunks of bounded size, with offsets.
Neighbouring chunks are spliced at a boundary that both agree on: once two
left-to-right cuts of the same text start a piece at the same place, every
later cut is the same, so the splice is exact and not a guess.  Boundaries
within ``margin`` characters of a chunk's end are not trusted, because the
text that decides them may lie beyond it.  When the overlap holds no common
boundary (one unbroken run longer than it), it is doubled until it does.

Defined results: null counts as the empty text (0 tokens); repeated rows are
counted alike; extra columns are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import SegmentEncoder
from .texts import id_and_text, map_texts, texts_of

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


class _Chunk:
    """One encoded stretch of a text and where its pieces start."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        self.end = min(end, len(text))
        found = tokenizer.encode(text[start:self.end], add_special_tokens=False)
        self.ids = np.array(found.ids, dtype="<u4")
        pieces = np.array(found.word_ids, dtype=np.int64)
        self.first = np.flatnonzero(np.diff(pieces, prepend=-1))
        offsets = found.offsets
        self.starts = start + np.array([offsets[i][0] for i in self.first], dtype=np.int64)


def encode_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids of ``tokenizer.encode(text)``, never encoding the text in one call unless it has no boundary."""
    longest = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    margin = max(16, longest + 1)
    parts, start, skip = [], 0, 0
    current = _Chunk(tokenizer, text, 0, chunk + overlap)
    while current.end < len(text):
        following = _Chunk(tokenizer, text, start + chunk, start + 2 * chunk + overlap)
        width = overlap
        while True:
            trusted = len(text) if current.end == len(text) else current.end - margin
            common, here, there = np.intersect1d(current.starts, following.starts, return_indices=True)
            at = np.flatnonzero((common >= start + chunk) & (common <= trusted))
            at = at[current.first[here[at]] >= skip]
            if len(at) or current.end == len(text):
                break
            width *= 2
            current = _Chunk(tokenizer, text, start, start + chunk + width)
            if following.end < current.end:
                following = _Chunk(tokenizer, text, start + chunk, current.end + chunk)
        if not len(at):
            break
        parts.append(current.ids[skip:current.first[here[at[0]]]])
        skip = int(following.first[there[at[0]]])
        current, start = following, start + chunk
    parts.append(current.ids[skip:])
    return np.concatenate(parts)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> SegmentEncoder:
    """One encoder per worker and file, kept between tasks."""
    return SegmentEncoder(path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text has more than ``limit`` tokens."""

    def run(batch) -> dict:
        texts = [t.decode("utf-8", "replace") for t in texts_of(batch)]
        use = encoder(tokenizer_path)
        short = [t for t in texts if len(t) <= chunk]
        counts = iter([len(ids) // 4 for ids in use.encode(short)])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": [next(counts) if len(t) <= chunk else len(encode_long(use.tokenizer, t, chunk)) for t in texts],
            "n_bytes": [len(t) for t in texts_of(batch)],
        }

    counted = map_texts(id_and_text(docs), run, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
