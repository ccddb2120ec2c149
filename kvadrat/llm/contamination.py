"""Benchmark passages inside training documents, paraphrases included.

Passages are TF-IDF vectors over the benchmark's words.  A randomised singular
value decomposition, with its products summed over Spark tasks, gives each word
a latent vector; windows of a document and of the benchmark items are compared
by cosine there, so that a window finds its item although words were changed.
Each candidate is then checked in the text itself: the longest common
subsequence of words must cover enough of the item, and where it is only a
paraphrase, the item's answer must be present too.

A common subsequence is never longer than the number of words that text and
item share.  So a passage with enough of an item's words holds one at least of
its rarest ones, as many as may be missing and one more.  Around those words the
shared ones are counted, for many places at once, and only places that can pass
the later check are compared at all.  The subsequence of a longer stretch of text is a limit in the same way: it
drops many places with one alignment.

Word frequencies are counted over all documents, and the decomposition is fitted
on the passages of all documents and of the benchmark.  The benchmark (item_id, text and, if present, answer) is the query
set: it goes to every worker, and every place of every text is compared with it.

Defined results: null or empty texts and items match nothing; an item without
an ``answer`` column has its last sentence as answer; repeated items are
reported under each id; a document that repeats is reported per row; with no
benchmark the result is empty; extra columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, map_texts, stored_run, texts_of

WINDOW = 16
STRIDE = 4
#: Words around which shared words are counted at once.
COUNTED = 8000
#: Passages that are multiplied at once; more would leave the processor's cache.
ROWS_AT_ONCE = 100
#: Room for added words: the longest passage of an item, as a share of its length.
STRETCH = 1.25
RANK = 64
#: Weight that a word in every document still has.
LEAST_WEIGHT = 0.1
MIN_COSINE = 0.5
#: Share of an item's words that must be found in order.
VERBATIM = 0.75
PARAPHRASE = 0.55
ANSWER = 0.6
MARKS = b".,;:!?\"'()[]{}"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(None, MARKS).split()


def answer_of(text: str) -> str:
    """The last sentence or line."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n+", text.strip()) if p]
    return parts[-1] if parts else ""


@dataclass
class Item:
    item_id: int
    words: list[bytes]
    answer: list[bytes]
    places: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self):
        for i, w in enumerate(self.words):
            self.places[w] = self.places.get(w, 0) | 1 << i


def common_subsequence(places: dict[bytes, int], length: int, text: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit per item word."""
    full = (1 << length) - 1
    row = full
    for word in text:
        if match := places.get(word):
            kept = row & match
            row = ((row + kept) | (row - kept)) & full
    return length - row.bit_count()


def read_items(benchmark: DataFrame) -> list[Item]:
    """The query set, in memory."""
    answered = "answer" in benchmark.columns
    rows = benchmark.where(F.col("text").isNotNull()).select("item_id", "text", *["answer"] * answered).collect()
    items = [Item(r["item_id"], words_of(r["text"].encode()),
                  words_of(((r["answer"] if answered else None) or answer_of(r["text"])).encode())) for r in rows]
    return [i for i in items if i.words]


def known_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document the numbers of its words that the vocabulary has, and how many of them each window holds."""

    def run(batch: pa.RecordBatch) -> dict:
        ids, sizes = [], []
        for text in texts_of(batch):
            words = words_of(text)
            found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
            at = np.flatnonzero(found >= 0)
            ids.append(found[at])
            sizes.append(np.bincount(at // WINDOW))
        return {"ids": lists(ids, pa.int32()), "sizes": lists(sizes, pa.int32())}

    return map_texts(id_and_text(docs), run, "ids array<int>, sizes array<int>")


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), kind))


def document_frequencies(known: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many documents each of the vocabulary's ``size`` words occurs, and the number of documents."""

    def run(batches):
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), batch["ids"].value_lengths().to_numpy())
            once = np.unique(owner * size + batch["ids"].flatten().to_numpy())
            counts[:-1] += np.bincount(once % size, minlength=size)
            counts[-1] += batch.num_rows
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"word": at, "n": counts[at]})

    out = np.zeros(size + 1, dtype=np.int64)
    for row in known.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row["word"]] = row["n"]
    return out[:-1], int(out[-1])


def windows_of(words: list[bytes], stride: int) -> list[list[bytes]]:
    return [words[i:i + WINDOW] for i in range(0, max(1, len(words) - WINDOW + stride), stride)]


@dataclass
class Passages:
    """TF-IDF rows of unit length, as word numbers one after another."""

    ids: np.ndarray
    starts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, passages: list[list[int]], weights: np.ndarray) -> Passages:
        """``passages`` hold one word at least."""
        sizes = np.array([len(p) for p in passages], np.int64)
        return cls.joined(np.fromiter(chain.from_iterable(passages), np.int64, int(sizes.sum())), sizes, weights)

    @classmethod
    def joined(cls, ids: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> Passages:
        """Passages of ``sizes`` words, one at least, that follow each other in ``ids``."""
        starts = np.cumsum(sizes) - sizes
        values = weights[ids]
        norms = np.sqrt(np.add.reduceat(values**2, starts)) if len(sizes) else np.zeros(0, np.float32)
        return cls(ids, starts, (values / np.repeat(norms, sizes)).astype(np.float32))

    def times(self, basis: np.ndarray) -> np.ndarray:
        """The rows times ``basis``."""
        if not len(self.starts):
            return np.zeros((0, basis.shape[1]), np.float32)
        return np.add.reduceat(self.values[:, None] * basis[self.ids], self.starts, axis=0)

    def gram_times(self, basis: np.ndarray) -> np.ndarray:
        """The rows' transpose times the rows times ``basis``, by small dense matrices of the words that some rows hold."""
        out = np.zeros(basis.shape)
        ends = np.append(self.starts, len(self.ids))
        for start in range(0, len(self.starts), ROWS_AT_ONCE):
            cuts = ends[start:start + ROWS_AT_ONCE + 1]
            words, column = np.unique(self.ids[cuts[0]:cuts[-1]], return_inverse=True)
            place = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)) * len(words) + column
            rows = np.bincount(place, self.values[cuts[0]:cuts[-1]], (len(cuts) - 1) * len(words))
            rows = rows.reshape(-1, len(words)).astype(np.float32)
            out[words] += rows.T @ (rows @ basis[words])
        return out


def latent_words(known: DataFrame, own: Passages, weights: np.ndarray, rank: int = RANK, seed: int = 5) -> np.ndarray:
    """Randomised SVD: an orthonormal basis of the passages' main directions, a row per word.

    ``known`` holds the documents' words as ``known_words`` gives them, ``own``
    the benchmark's rows.  The products of the passage matrix are summed per
    task and then per word, so that only a row per word comes back.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        names = [f"d{i}" for i in range(basis.shape[1])]

        def run(batches):
            total = np.zeros(basis.shape)
            for batch in batches:
                ids, sizes = batch["ids"].flatten().to_numpy(), batch["sizes"].flatten().to_numpy()
                several = np.repeat(sizes > 1, sizes)
                total += Passages.joined(ids[several], sizes[sizes > 1], weights).gram_times(basis)
                # The row of a single word is 1 there, so it gives that word's row of the basis.
                total += np.bincount(ids[~several], minlength=len(basis))[:, None] * basis
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_pydict({"word": at, **{name: total[at, i] for i, name in enumerate(names)}})

        sums = known.mapInArrow(run, ", ".join(["word long", *(f"{name} double" for name in names)])).groupBy("word").agg(
            *(F.sum(name).alias(name) for name in names)).toArrow()
        out = own.gram_times(basis)
        out[sums["word"].to_numpy()] += np.stack([sums[name].to_numpy() for name in names], axis=1)
        return out

    start = np.random.default_rng(seed).standard_normal((len(weights), min(rank, len(weights)))).astype(np.float32)
    basis = np.linalg.qr(product(start))[0].astype(np.float32)
    return np.linalg.qr(product(basis))[0].astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))


class Retriever:
    """Everything a worker needs to search texts for the items, which come in order of length."""

    def __init__(self, items: list[Item], vocabulary: dict[bytes, int], weights: np.ndarray,
                 basis: np.ndarray, targets: np.ndarray, owner: np.ndarray):
        self.items, self.vocabulary = items, vocabulary
        self.vectors = basis * weights[:, None]  # weighted latent vector per word
        self.targets = [targets[owner == i] for i in range(len(items))]  # unit latent vectors of each item's windows
        self.holds = np.zeros((len(vocabulary) + 1, len(items)), np.uint8)  # the last row is for words of no item
        sizes = np.array([len(item.words) for item in items])
        self.widths = np.ceil(sizes * STRETCH).astype(int)
        self.needed = np.ceil(sizes * PARAPHRASE - 1e-9).astype(int)
        rarest: dict[int, list[int]] = {}
        for i, item in enumerate(items):
            ids = sorted((vocabulary[w] for w in item.words), key=lambda word: -weights[word])
            self.holds[ids, i] = 1
            for word in set(ids[:len(ids) - self.needed[i] + 1]):
                rarest.setdefault(word, []).append(i)
        self.tells = np.array([len(rarest.get(word, ())) for word in range(len(vocabulary))])
        self.first = np.cumsum(self.tells) - self.tells
        self.told = np.array([i for word in range(len(vocabulary)) for i in rarest.get(word, ())], np.int64)

    def places(self, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, item, shared words) where the passage from a word on shares enough words with an item.

        ``ids`` are the texts' words one after another, -1 for words of no item; a word's text has the words from
        its ``begins`` to before its ``ends``.
        """
        hits = np.flatnonzero(ids >= 0)
        tells = self.tells[ids[hits]]
        at = np.repeat(hits, tells)
        item = self.told[np.repeat(self.first[ids[hits]] - np.cumsum(tells) + tells, tells) + np.arange(len(at))]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        cuts = np.flatnonzero(np.diff(self.widths[item], prepend=0, append=0))
        found = [(np.zeros(0, np.int64),) * 3]
        for start, end in ((x, min(x + COUNTED, b)) for a, b in zip(cuts, cuts[1:]) for x in range(a, b, COUNTED)):
            near, number = at[start:end, None], item[start:end, None]
            width = int(self.widths[number[0, 0]])
            around = near + np.arange(1 - width, width)
            inside = (around >= begins[near]) & (around < ends[near])
            held = self.holds[np.where(inside, ids[np.clip(around, 0, len(ids) - 1)], -1), number]
            sums = np.cumsum(held, axis=1, dtype=np.int32)
            shared = sums[:, width - 1:] - sums[:, :width] + held[:, :width]
            row, column = np.nonzero((shared >= self.needed[number]) & (held[:, :width] == 1))
            found.append((around[row, column], number[row, 0], shared[row, column]))
        places, numbers, shared = (np.concatenate(x) for x in zip(*found))
        once = np.unique(places * len(self.items) + numbers, return_index=True)[1]
        return places[once], numbers[once], shared[once]

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, float, float, float]]:
        """(text, item, first word, cosine, share of the item found, share of its answer)."""
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        ids = np.fromiter(map(self.vocabulary.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        places, numbers, shared = self.places(ids, np.repeat(begins, sizes), np.repeat(begins + sizes, sizes))
        owner = np.searchsorted(begins, places, side="right") - 1
        order = np.lexsort((places, numbers, owner))
        places, numbers, shared, owner = places[order], numbers[order], shared[order], owner[order]
        apart = np.diff(places, prepend=-1) > self.widths[numbers]
        new = apart | (np.diff(numbers, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
        cuts = np.append(np.flatnonzero(new), len(places))
        out: dict[tuple[int, int], tuple] = {}
        for a, b in zip(cuts, cuts[1:]):
            text, number = int(owner[a]), int(numbers[a])
            begin = int(begins[text])
            found = self._check(number, words[text], ids[begin:begin + len(words[text])], places[a:b] - begin, shared[a:b])
            if found and found[2] > out.get((text, number), (0, 0, 0))[2]:
                out[text, number] = found
        return [(*key, *found) for key, found in out.items()]

    def _cosine(self, number: int, ids: np.ndarray) -> float:
        """The greatest cosine between a window of the passage and one of the item."""
        vectors = np.where(ids[:, None] >= 0, self.vectors[ids], 0)
        sums = np.concatenate([np.zeros((1, vectors.shape[1])), np.cumsum(vectors, axis=0, dtype=np.float64)])
        width = min(WINDOW, len(ids))
        return float((unit(sums[width:] - sums[:-width]) @ self.targets[number].T).max())

    def _check(self, number: int, text: list[bytes], ids: np.ndarray, places: np.ndarray, shared: np.ndarray):
        """The passage, of those that begin at ``places``, with the longest common subsequence.

        A stretch of text that holds many of them gives an upper limit for all; it is halved where that is high enough.
        """
        item, width = self.items[number], int(self.widths[number])
        length, best, cosine = int(self.needed[number]) - 1, -1, None
        waiting = [(0, len(places))]
        while waiting:
            a, b = waiting.pop()
            if shared[a:b].max() <= length:
                continue
            common = common_subsequence(item.places, len(item.words), text[places[a]:places[b - 1] + width])
            if common <= length:
                continue
            if cosine is None:
                cosine = self._cosine(number, ids[places[0]:places[-1] + width])
                if cosine < MIN_COSINE:
                    return None
            if b - a == 1:
                length, best = common, int(places[a])
            else:
                waiting += [((a + b) // 2, b), (a, (a + b) // 2)]
        if best < 0:
            return None
        share = length / len(item.words)
        answer = Item(0, item.answer, [])
        around = text[max(0, best - len(item.words)):best + width + len(item.words)]
        told = common_subsequence(answer.places, len(item.answer), around) / max(1, len(item.answer))
        return (best, cosine, share, told) if share >= VERBATIM or told >= ANSWER else None


def build_retriever(docs: DataFrame, items: list[Item]) -> Retriever:
    items = sorted(items, key=lambda item: len(item.words))
    vocabulary = {w: i for i, w in enumerate(sorted({w for item in items for w in item.words}))}
    known = stored_run(known_words(docs, vocabulary), "known-words")
    counts, rows = document_frequencies(known, len(vocabulary))
    weights = (np.log((1 + rows) / (1 + counts)) + LEAST_WEIGHT).astype(np.float32)
    windows = [(n, [vocabulary[w] for w in part]) for n, item in enumerate(items) for part in windows_of(item.words, STRIDE)]
    own = Passages.of([ids for _, ids in windows], weights)
    basis = latent_words(known, own, weights)
    return Retriever(items, vocabulary, weights, basis, unit(own.times(basis)), np.array([n for n, _ in windows]))


MATCHES = ("doc_id long, item_id long, first_word long, cosine double, item_share double, answer_share double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    spark = docs.sparkSession
    items = read_items(benchmark)
    if not items:
        return spark.createDataFrame([], MATCHES)
    retriever = spark.sparkContext.broadcast(build_retriever(docs, items))
    names = [item.item_id for item in retriever.value.items]

    def run(batch: pa.RecordBatch) -> dict:
        found = retriever.value.search(texts_of(batch))
        ids = batch["doc_id"].to_pylist()
        column = lambda k, kind: pa.array([x[k] for x in found], kind)
        return {
            "doc_id": pa.array([ids[x[0]] for x in found], pa.int64()),
            "item_id": pa.array([names[x[1]] for x in found], pa.int64()),
            "first_word": column(2, pa.int64()), "cosine": column(3, pa.float64()),
            "item_share": column(4, pa.float64()), "answer_share": column(5, pa.float64())}

    return map_texts(id_and_text(docs), run, MATCHES)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = stored_run(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "benchmark-documents")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
