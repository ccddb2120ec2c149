"""Fast exact token ids from a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE first cuts a text into pieces that never hold a space after
another character, then merges inside each piece.  A cut before a space is
therefore certain whenever the space does not stand between two other
white-space characters, so a text's ids are those of its space-separated
segments one after another.  Segments repeat, and the library encodes each
once per worker.  Texts where a cut would not be certain (runs of spaces,
strings of added tokens) are given to the library whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .texts import Memo

#: A space between two white-space characters, or at the end after one: no certain cut there.
_UNCERTAIN = re.compile(r"[\s᠎​﻿] (?:[\s᠎​﻿]|\Z)")
MEMO_SEGMENTS = 250_000
#: Many segments occur once, so misses alone don't show that the texts have changed.
PATIENCE = 10
#: Latin letters, runs of marks (no apostrophe: it can open a contraction) and
#: single line breaks are pieces for certain, whatever stands around them.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", r"[!-&(-/:-@\[-`{-~]+"
_PLAIN = re.compile(rf"(?:{_LETTERS}|{_MARKS})(?:{_LETTERS}|{_MARKS}|\n(?=\S))*")
_PIECE = re.compile(rf"{_LETTERS}|{_MARKS}|\n")
#: The most usual plain segment: a word with marks after it, perhaps the next line's first word.
_ENDED = re.compile(rf"({_LETTERS})({_MARKS})(?:\n({_LETTERS}))?")


def load_tokenizer(path: str):
    """The tokenizer at ``path``, single-threaded: Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cuts_at_spaces(tokenizer) -> bool:
    """True for the byte-level kind described above; texts of others are encoded whole."""
    spec = json.loads(tokenizer.to_str())
    before = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
        and not before.get("add_prefix_space") and not spec["model"].get("ignore_merges")
    )


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the rest take the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class SegmentEncoder:
    """Little-endian 32-bit ids of whole texts, equal to the library's."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.merge = self.tokenizer.model.tokenize
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.by_segment = cuts_at_spaces(self.tokenizer)
        self.letters = byte_letters()
        self.space = self.letters[0x20]
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.memo = Memo(self._segment, MEMO_SEGMENTS, PATIENCE)
        self.inner = Memo(self._piece, MEMO_SEGMENTS // 4, PATIENCE)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        return b"".join([self.written[t.id] for t in self.merge(piece.translate(self.letters))])

    def _segment(self, segment: str) -> bytes:
        """Ids of a segment with the space before it."""
        if segment.isascii() and segment.isalpha():
            return b"".join([self.written[t.id] for t in self.merge(self.space + segment)])
        if ended := _ENDED.fullmatch(segment):
            word, marks, following = ended.groups()
            ids = self.memo[word] + self.inner[marks]
            return ids if following is None else ids + self.inner["\n"] + self.inner[following]
        if not _PLAIN.fullmatch(segment):
            return self._library([" " + segment])[0]
        head, *rest = _PIECE.findall(segment)
        if not rest:
            return self._piece(" " + head)
        return self.memo[head] + b"".join([self.inner[x] for x in rest])

    def _whole(self, text: str) -> bool:
        return not self.by_segment or _UNCERTAIN.search(text) or (self.added and self.added.search(text))

    def encode(self, texts: list[str]) -> list[bytes]:
        """One run of ids per text.  A segment that repeats in ``texts`` is looked up once."""
        cuts = [-1 if self._whole(text) else text.find(" ") for text in texts]
        # No space precedes a text's first segment, so it is encoded by itself.
        first = self._library([text if cut < 0 else text[:cut] for text, cut in zip(texts, cuts)])
        rest = pa.array([None if cut < 0 else text[cut + 1:] for text, cut in zip(texts, cuts)], pa.string())
        parts = pc.split_pattern(rest, " ")
        segments = parts.flatten().dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array(list(map(self.memo.__getitem__, distinct)), pa.large_binary())
        # Taken in the order of the segments, their ids lie one after another in one buffer.
        _, starts, ids = known.take(segments.indices).buffers()
        bounds = np.frombuffer(starts, dtype=np.int64)[parts.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return [b"".join((head, ids[a:b])) for head, a, b in zip(first, bounds, bounds[1:])]
