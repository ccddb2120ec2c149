"""Language of mixed texts: script ranges, word scores and a Viterbi path.

The script of a word's letters narrows the languages it can be in.  Among
those, the word's character n-grams score each language, and a Viterbi path
over the words, with a penalty for each switch, labels spans of one language.
A text's language is the one whose spans hold most of its letters.

The n-gram counts come from a bounded sample of labelled documents
(``max_docs`` rows of each language, of at most ``MAX_TRAIN_BYTES`` bytes each),
so a rare language is learned like any other; every whole text is labelled.

Defined results: ``und`` with score 0 for a text that is null or has no
letter, and for every text when nothing was learned; ties go to the language
first in order; repeated rows are labelled alike; extra columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grams import WordTable, gram_rows
from .texts import id_and_text, map_texts, texts_of, within_bytes

BUCKETS = 1 << 18
GRAMS = (1, 2, 3, 4, 5)
SMOOTHING = 0.1
SWITCH_PENALTY = 12.0
MAX_TRAIN_DOCS = 1000
#: Bytes of text to learn a language from; the document that fills them is taken whole.
TRAIN_BYTES = 4_000_000
UNKNOWN = "und"

#: First and last code point of the letters of each script.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)), "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),), "armenian": ((0x530, 0x58F),), "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)), "indic": ((0x900, 0xDFF),), "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF),), "kana": ((0x3040, 0x30FF),), "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
}
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for name, spans in SCRIPTS.items() if any(a <= code <= b for a, b in spans)), "other")


def first_letter(word: bytes) -> str:
    return next(filter(str.isalpha, word.decode("utf-8", "replace")), "")


def clean(word: bytes) -> bytes:
    """A word without its ASCII marks and digits; empty if no letter is left."""
    kept = word.translate(None, _NO_LETTERS)
    return kept if kept.isascii() or first_letter(kept) else b""


def script_of_word(word: bytes) -> str:
    """The script of a cleaned word's first letter."""
    return "latin" if word.isascii() else script_of(first_letter(word))


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # (BUCKETS, languages) log probabilities
    scripts: dict[str, np.ndarray]  # languages seen in each script


def train(texts: list[bytes], langs: list[str]) -> LanguageModel:
    languages = sorted(set(langs))
    counts = np.zeros((len(languages), BUCKETS), dtype=np.float64)
    letters = {}
    for number, lang in enumerate(languages):
        words: dict[bytes, int] = {}
        for text, own in zip(texts, langs):
            if own == lang:
                for w in text.lower().split():
                    words[w] = words.get(w, 0) + 1
        cleaned = [(c, n) for w, n in words.items() if (c := clean(w))]
        repeats = np.array([n for _, n in cleaned], dtype=np.float64)
        word, row = gram_rows([c for c, _ in cleaned], GRAMS, BUCKETS)
        counts[number] = np.bincount(row, repeats[word] if len(word) else None, BUCKETS)
        for c, n in cleaned:
            letters.setdefault(script_of_word(c), np.zeros(len(languages)))[number] += n * len(c)
    total = sum(letters.values()) if letters else np.zeros(len(languages))
    scripts = {s: seen > 0.01 * total for s, seen in letters.items()}
    chance = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    return LanguageModel(languages, np.ascontiguousarray(np.log(chance).T.astype(np.float32)), scripts)


def fit(docs: DataFrame, max_docs: int = MAX_TRAIN_DOCS) -> LanguageModel:
    """Train on about ``max_docs`` documents (doc_id, text, lang) of each language, picked by id hash."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"), "lang")
    shares = labelled.groupBy("lang").agg((F.lit(float(max_docs)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
    picked = labelled.join(F.broadcast(shares), "lang").where((F.col("share") >= 1) | place).select("doc_id", "text", "lang")
    rows = within_bytes(picked, "lang", TRAIN_BYTES).select("text", "lang").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def word_scores(model: LanguageModel, words: list[bytes]) -> np.ndarray:
    """Per word: its score in each language (0 for the best), then its letters."""
    out = np.zeros((len(words), len(model.languages) + 1), dtype=np.float32)
    cleaned = [(i, c) for i, w in enumerate(words) if (c := clean(w))]
    if not cleaned:
        return out
    at = np.array([i for i, _ in cleaned])
    word, row = gram_rows([c for _, c in cleaned], GRAMS, BUCKETS)
    scores = np.stack([np.bincount(word, x, len(at)) for x in model.grams[row].T], axis=1)
    scripts = [script_of_word(c) for _, c in cleaned]
    for script in set(scripts):
        allowed = model.scripts.get(script)
        if allowed is not None and allowed.any() and not allowed.all():
            own = np.array([s == script for s in scripts])
            scores[np.ix_(own, ~allowed)] -= 1000
    out[at, :-1] = scores - scores.max(axis=1, keepdims=True)
    out[at, -1] = [len(c.decode("utf-8", "replace")) for _, c in cleaned]
    return out


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label per word; documents are runs of ``scores`` rows, stepped together."""
    if not scores.size:
        return np.zeros(len(scores), dtype=np.int8)
    order = np.argsort(-lengths, kind="stable")
    begin, size = starts[order], lengths[order]
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), side="left")
    value = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
    came = np.zeros(scores.shape, dtype=np.int8)
    own = np.arange(scores.shape[1], dtype=np.int8)
    for t in range(steps):
        k = active[t]
        now = value[:k]
        if t:
            best = now.argmax(axis=1)
            top = now[np.arange(k), best][:, None] - penalty
            came[begin[:k] + t] = np.where(top > now, best[:, None], own)
            np.maximum(now, top, out=now)
        now += scores[begin[:k] + t]
    path = np.zeros(len(scores), dtype=np.int8)
    label = value.argmax(axis=1).astype(np.int8)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        path[at] = label[:k]
        label[:k] = came[at, label[:k]] if t else label[:k]
    return path


def languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score (its share of the letters) and the labelled spans of words."""
    names = model.languages
    table = WordTable(lambda words: word_scores(model, words))
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t.lower().split() for t in texts_of(batch)] if names else [[] for _ in range(batch.num_rows)]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        found = table.look_up(texts)
        path = viterbi(found[:, :-1], starts, lengths, penalty)
        preds, scores, spans = [], [], []
        for start, length in zip(starts, lengths):
            labels, letters = path[start:start + length], found[start:start + length, -1]
            held = np.bincount(labels, letters, len(names)) if length else np.zeros(1)
            total = held.sum()
            preds.append(names[held.argmax()] if total else UNKNOWN)
            scores.append(float(held.max() / total) if total else 0.0)
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1), length] if total else []
            spans.append([{"lang": names[labels[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])])
        return {"doc_id": batch["doc_id"], "lang_pred": pa.array(preds, pa.string()), "score": pa.array(scores, pa.float64()),
                "spans": pa.array(spans, span)}

    return map_texts(id_and_text(docs), run, (
        "doc_id long, lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: long, words: long>>"))
