"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the bag of its character n-grams (and itself), each hashed to a row
of an embedding table; a text is the average of its words' vectors, and a
linear softmax on top gives the class.  Embeddings and softmax are trained
jointly, in numpy, so a misspelling never seen before shares most n-gram
vectors with the word it hides.

Averaging is linear, so a trained word has one fixed logit: scoring computes
it once per distinct word and takes the mean over a text's words.

Training reads a bounded sample of labelled documents (``max_docs`` rows of
at most ``MAX_TRAIN_BYTES`` bytes each); scoring reads every whole text.

Defined results: a null or empty text, or one without words, has the score of
the bias alone; without labelled documents of both classes every score is the
share of toxic labels seen (0 when there are none); repeated rows are scored
alike; extra columns are ignored when scoring and kept when filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grams import WordTable, gram_rows
from .texts import id_and_text, map_texts, texts_of, within_bytes

BUCKETS = 1 << 17
DIM = 8
GRAMS = (3, 4, 5)
MAX_TRAIN_DOCS = 3000
#: Bytes of text to learn each class from; the document that fills them is taken whole.
TRAIN_BYTES = 8_000_000
EPOCHS = 8
BATCH_DOCS = 256
RATE = 1.0


@dataclass
class ToxicityModel:
    """Difference of the two softmax logits per embedding row, and the bias."""

    logits: np.ndarray
    bias: float

    def word_logits(self, words: list[bytes]) -> np.ndarray:
        """Each word's logit: the mean over its n-grams."""
        word, row = gram_rows(words, GRAMS, BUCKETS)
        return np.bincount(word, self.logits[row], len(words)) / np.maximum(1, np.bincount(word, minlength=len(words)))


class _Batch:
    """Documents as averages over distinct words, words as averages over n-gram rows."""

    def __init__(self, docs: list[list[bytes]], labels: np.ndarray):
        vocabulary: dict[bytes, int] = {}
        ids = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words] or [0]) for words in docs]
        word, self.gram_rows = gram_rows(list(vocabulary or {b"": 0}), GRAMS, BUCKETS)
        self.gram_rows = self.gram_rows.astype(np.int32)
        self.gram_count = np.bincount(word)
        self.gram_start = np.cumsum(self.gram_count) - self.gram_count
        distinct = [np.unique(x, return_counts=True) for x in ids]
        self.words = np.concatenate([u for u, _ in distinct])
        self.weights = np.concatenate([c / c.sum() for _, c in distinct]).astype(np.float32)
        lengths = np.array([len(u) for u, _ in distinct])
        self.doc_start = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.doc_of = np.repeat(np.arange(len(docs)), lengths)
        self.labels = labels

    def average(self, table: np.ndarray) -> np.ndarray:
        """Each document's average vector."""
        vectors = np.add.reduceat(table[self.gram_rows], self.gram_start, axis=0) / self.gram_count[:, None]
        return np.add.reduceat(vectors[self.words] * self.weights[:, None], self.doc_start, axis=0)


def _evidence(batches: list[_Batch], share: float, prior: float = 5.0) -> np.ndarray:
    """Where each embedding row starts: the cube of its log odds among toxic documents.

    An insult is one word in forty, so most rows of a toxic document say
    nothing; the cube lets the few telling rows outweigh the sum of the rest.
    """
    counts = np.zeros((2, BUCKETS))
    for batch in batches:
        for words, label in zip(np.split(batch.words, batch.doc_start[1:]), batch.labels):
            found = np.zeros(BUCKETS, dtype=bool)
            for w in words:
                start = batch.gram_start[w]
                found[batch.gram_rows[start:start + batch.gram_count[w]]] = True
            counts[label] += found
    odds = np.log((counts[1] + prior * share) / (counts[0] + prior * (1 - share))) - np.log(share / (1 - share))
    return odds ** 3


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by Adagrad on the cross entropy."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    batches = [
        _Batch([texts[i].lower().split() for i in part], toxic[part])
        for part in np.array_split(order, max(1, len(order) // BATCH_DOCS))
    ]
    direction = rng.choice([-1.0, 1.0], DIM) / np.sqrt(DIM)
    table = (_evidence(batches, float(toxic.mean()))[:, None] * direction).astype(np.float32)
    table /= max(1e-9, float(np.concatenate([b.average(table) @ direction for b in batches]).std()))
    softmax = np.stack([-direction, direction], axis=1).astype(np.float32)
    bias = np.log([1 - toxic.mean(), toxic.mean()]).astype(np.float32)
    seen = [np.full_like(x, 1.0) for x in (table, softmax, bias)]
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for batch in batches:
            hidden = batch.average(table)
            scores = hidden @ softmax + bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(chance)), batch.labels] -= 1
            error = chance.astype(np.float32)
            back = (error @ softmax.T)[batch.doc_of] * batch.weights[:, None]
            step = np.empty_like(table)
            for d in range(DIM):
                per_word = np.bincount(batch.words, back[:, d], len(batch.gram_count)) / batch.gram_count
                step[:, d] = np.bincount(batch.gram_rows, np.repeat(per_word, batch.gram_count), BUCKETS)
            for value, total, slope in zip((table, softmax, bias), seen, (step, hidden.T @ error, error.sum(axis=0))):
                total += slope * slope
                value -= rate * slope / np.sqrt(total)
    return ToxicityModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAIN_DOCS) -> ToxicityModel:
    """Train on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    The sample keeps the documents whose id hash lies under a cut that leaves
    about half of ``max_docs`` rows of each class, so equal inputs give equal
    models and a rare class is learned too.  The model's bias is then set from
    the sample's share of toxic rows to that of all labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    cuts = [int(min(1.0, max_docs / 2 / counts.get(x, 1)) * (1 << 40)) for x in (0, 1)]
    at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sample = known.where(at < F.when(F.col("toxic") == 1, cuts[1]).otherwise(cuts[0]))
    picked = id_and_text(docs).where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
    rows = (
        within_bytes(picked, "toxic", TRAIN_BYTES).toArrow()
        .sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
    )
    toxic = rows["toxic"].to_numpy()
    model = train(rows["text"].to_pylist(), toxic)
    if 0 < toxic.sum() < len(toxic):
        model.bias += float(np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum())))
    return model


def _scorer(model: ToxicityModel):
    logits = WordTable(model.word_logits)

    def score(texts: list[bytes]) -> np.ndarray:
        words = [text.lower().split() for text in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        sums = np.bincount(np.repeat(np.arange(len(texts)), sizes), logits.look_up(words), len(texts))
        raw = model.bias + sums / np.maximum(1, sizes)
        return 1 / (1 + np.exp(-np.clip(raw, -60, 60)))

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability that the whole text is toxic."""
    score = _scorer(model)

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": score(texts_of(batch))}

    return map_texts(id_and_text(docs), run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The documents scored under ``threshold``, with all their columns, in one pass."""
    score = _scorer(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x.encode() if x is not None else b"" for x in batch["text"].to_pylist()]
        return batch.filter(pa.array(score(texts) < threshold))

    return map_texts(docs, run, docs.schema)
