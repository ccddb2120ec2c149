"""Document probabilities from a subword lattice.

The model reads a text as words and one end.  A word spans a lattice: every
way of cutting it into pieces of an existing subword vocabulary is a path, and
the forward recursion, in log space, sums all paths into the word's marginal
probability.  Pieces never cross a space, so a document's probability is the
product over its words, and each distinct word's lattice is summed once.

Piece scores are relative frequencies in the distinct training words, as the
vocabulary's own segmentation cuts them.  Words seen in training have one more
path: a single arc with the word's own frequency.  With N training tokens of
V kinds, the arcs share N / (N + V) of the probability and the pieces the rest.

Word counts are aggregated in Spark over all texts.  Words that make up more
than a ``1 / HEAD_WORDS`` of all tokens, at most ``HEAD_WORDS`` by
construction, go to every worker; the others are joined by word and have no
hot key, because the frequent ones are gone.

Defined results: a null or empty text is the end alone; without training rows
every count is 0 and pieces are equally likely; rows that repeat a doc_id are
one document with the tokens of all; extra columns are ignored.
"""

from __future__ import annotations

import functools
import math

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .texts import id_and_text, slices, stored_run, texts_of

HEAD_WORDS = 1_000_000
#: Words held by one task before it passes their counts on.
COUNTED_WORDS = 300_000
MAX_PIECE = 24
SPACE = "▁"
#: Stands for the end of a text; words hold no white space, so it is none of them.
END = b"\n"


@functools.lru_cache(maxsize=2)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_words(docs: DataFrame, training) -> DataFrame:
    """word, its count in rows where ``training`` holds, and its count in all rows; ends included."""

    def run(batches):
        known, others = Counter(), Counter()

        def out() -> pa.RecordBatch:
            words = list(known.keys() | others.keys())
            trained = [known[w] for w in words]
            return pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.binary()), "trained": pa.array(trained, pa.int64()),
                "found": pa.array([t + others[w] for t, w in zip(trained, words)], pa.int64())})

        for batch in slices(batches):
            for text, used in zip(texts_of(batch), batch["training"].to_pylist()):
                counter = known if used else others
                counter.update(text.lower().split())
                counter[END] += 1
            if len(known) + len(others) > COUNTED_WORDS:
                yield out()
                known.clear()
                others.clear()
        yield out()

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("text").cast("binary").alias("text"), training.alias("training"))
    return rows.mapInArrow(run, "word binary, trained long, found long").groupBy("word").agg(
        F.sum("trained").alias("trained"), F.sum("found").alias("found"))


def piece_scores(words: DataFrame, vocabulary_path: str) -> dict[str, float]:
    """Natural log score of every piece of the vocabulary, from the distinct training words."""

    def run(batches):
        processor = _processor(vocabulary_path)
        counts = np.zeros(processor.get_piece_size(), dtype=np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            for ids in processor.encode(texts, num_threads=1) if texts else []:
                np.add.at(counts, ids, 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"piece": at, "n": counts[at]})

    rows = words.where("trained > 0").select("word").mapInArrow(run, "piece long, n long")
    # One row per piece of the vocabulary at most.
    found = {r["piece"]: r["n"] for r in rows.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    processor = _processor(vocabulary_path)
    size = processor.get_piece_size()
    total = sum(found.values()) + 0.1 * size
    return {
        processor.id_to_piece(i): math.log((found.get(i, 0) + 0.1) / total)
        for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i))
    }


class Lattice:
    """Marginal log probabilities of words over all their segmentations."""

    def __init__(self, scores: dict[str, float]):
        # Beginnings of pieces are kept as well, so a search stops where no piece goes on.
        self.arcs: dict[str, float | None] = {}
        for piece, score in scores.items():
            for end in range(1, len(piece)):
                self.arcs.setdefault(piece[:end], None)
            self.arcs[piece] = score
        self.byte = [scores.get(f"<0x{b:02X}>", min(scores.values(), default=-10.0)) for b in range(256)]

    def log_probability(self, word: str) -> float:
        text = SPACE + word
        n, arcs = len(text), self.arcs
        forward = [-math.inf] * (n + 1)
        forward[0] = 0.0
        for start in range(n):
            here = forward[start]
            if arcs.get(text[start]) is None:
                # A character without a piece of its own is spelt in bytes.
                arc = here + sum(self.byte[b] for b in text[start].encode("utf-8", "replace"))
                forward[start + 1] = _log_add(forward[start + 1], arc)
            for end in range(start + 1, min(n, start + MAX_PIECE) + 1):
                score = arcs.get(text[start:end], 0.0)
                if score is None:
                    continue
                if score == 0.0:
                    break
                forward[end] = _log_add(forward[end], here + score)
        return forward[n]


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def word_probability(trained: int, lattice: float | None, total: int, kinds: int) -> float:
    """Log10 probability of a token from its training count and its lattice's natural log."""
    mass = max(1, total + kinds)
    own = trained / mass
    spelt = (kinds / mass if total else 1.0) * (math.exp(lattice) if lattice is not None and lattice > -700 else 0.0)
    if own + spelt > 0:
        return math.log10(own + spelt)
    return (math.log(max(kinds, 1) / mass) + lattice) / math.log(10) if lattice is not None else 0.0


def document_scores(docs: DataFrame, training, vocabulary_path: str, head_words: int = HEAD_WORDS) -> DataFrame:
    """Per doc_id: n_tokens, n_known, train_tokens, base_score and score, both log10.

    ``base_score`` is the plain smoothed unigram score of the same tokens:
    log10((c + 0.1) / (N + 0.1 (V + 1))) each.
    """
    spark = docs.sparkSession
    words = stored_run(count_words(docs, training), "word-counts")
    totals = words.agg(F.sum("trained").alias("n"), F.sum("found").alias("all"), F.count_if(F.col("trained") > 0).alias("v")).first()
    total, everything, kinds = totals["n"] or 0, totals["all"] or 0, totals["v"] or 0
    lattice = spark.sparkContext.broadcast(Lattice(piece_scores(words, vocabulary_path)))
    floor = total + 0.1 * (kinds + 1)

    def score_words(batches):
        sums = lattice.value
        for batch in batches:
            rows = list(zip(batch["word"].to_pylist(), batch["trained"].to_pylist()))
            marginal = [None if w == END else sums.log_probability(w.decode("utf-8", "replace")) for w, _ in rows]
            yield pa.RecordBatch.from_pydict({
                "word": batch["word"], "found": batch["found"], "known": pa.array([c > 0 for _, c in rows], pa.bool_()),
                "base": pa.array([math.log10((c + 0.1) / floor) for _, c in rows], pa.float64()),
                "score": pa.array([word_probability(c, m, total, kinds) for (_, c), m in zip(rows, marginal)], pa.float64())})

    scored = stored_run(words.mapInArrow(
        score_words, "word binary, found long, known boolean, base double, score double"), "word-scores")
    frequent = F.col("found") * head_words > everything
    head = scored.where(frequent | (F.col("word") == F.lit(bytearray(END)))).toArrow()
    places = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(head["word"].to_pylist())},
        np.stack([head["known"].to_numpy().astype(float), head["base"].to_numpy(), head["score"].to_numpy()], axis=1)))

    def look_up(batches):
        index, table = places.value
        for batch in slices(batches):
            ids, keys, counts, sums = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch)):
                found = text.lower().split()
                found.append(END)
                at = [index.get(w, -1) for w in found]
                rows = np.array(at)
                rest = Counter([w for w, i in zip(found, at) if i < 0])
                # The sums over frequent words travel under a key that is no word.
                ids += [doc_id] * (1 + len(rest))
                keys += [b" %d" % (doc_id or 0), *rest]
                counts += [len(found), *rest.values()]
                sums += [table[rows[rows >= 0]].sum(axis=0), *[_NOTHING] * len(rest)]
            values = np.array(sums, dtype=np.float64).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary()), "n": pa.array(counts, pa.int64()),
                "head_known": values[:, 0], "head_base": values[:, 1], "head_score": values[:, 2]})

    ship_package(spark)
    parts = id_and_text(docs).mapInArrow(
        look_up, "doc_id long, key binary, n long, head_known double, head_base double, head_score double")
    rare = scored.where(~frequent).select(F.col("word").alias("key"), "known", "base", "score")
    is_head = F.substring("key", 1, 1) == F.lit(bytearray(b" "))
    joined = parts.join(rare, "key", "left")
    def times(column: str):
        return F.coalesce(F.col("n") * F.col(column), F.lit(0.0))

    return joined.groupBy("doc_id").agg(
        F.sum(F.when(is_head, F.col("n")).otherwise(0)).alias("n_tokens"),
        F.sum(F.col("head_known").cast("long") + F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("head_base") + times("base")).alias("base_score"),
        F.sum(F.col("head_score") + times("score")).alias("score"))


_NOTHING = np.zeros(3)
