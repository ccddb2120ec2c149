"""Mix sources to target weights in fixed-length blocks.

Each source's documents form one stream of words, cut into blocks of
``block_words``.  Every output shard draws how many of its blocks come from
each source, multinomially by what the sources still have to give, so the
totals are met exactly.  A source's slots, numbered through all shards, map to
its blocks by a pseudorandom permutation per epoch; slots and blocks are then
joined by index.  The last slot of a source is cut to the words still wanted.

Nothing but one row per source passes the driver.  The draw halves the range of
shards again and again from a fixed seed, so every task computes its own shards'
counts.  Word offsets are prefix sums over buckets of documents and over groups
of buckets, so a source that holds a third of all rows is spread like any other.

Defined results: rows that repeat a doc_id are one document (the row with the
greatest source and text size); texts without words (null or empty) take part
with size 0; a null source is a source of its own, last in order; an empty
table gives an empty mix; extra columns stay with the document they came with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import map_texts, slices, stored_run, texts_of
from ..session import ship_package

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 512
SHARD_BLOCKS = 2048
BUCKET_ROWS = 2_000
GROUP_BUCKETS = 2_000


def share_targets(sizes: list[int], weights: list[float], most: int = MAX_REPEATS) -> list[float]:
    """Split the total size by weight; no target exceeds ``most`` times its size, the rest is shared again."""
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(most * sizes[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


@dataclass(frozen=True)
class SourcePlan:
    """One source's stream of ``size`` words and the ``wanted`` words of it."""

    number: int
    size: int
    wanted: int
    block_words: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def slots(self) -> int:
        epochs, rest = divmod(self.wanted, self.size) if self.size else (0, 0)
        return epochs * self.blocks + -(-rest // self.block_words)


def permuted(index: np.ndarray, n: int, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of range(n) for each key: a four-round Feistel
    network on the next even power of two, walked until the index is in range."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    todo = np.ones(len(value), dtype=bool)
    while todo.any():
        left, right, k = value[todo] >> half, value[todo] & mask, key[todo].astype(np.uint64)
        for turn in range(4):
            mixed = (right + k + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        value[todo] = (left << half) | right
        todo &= value >= n
    return value.astype(np.int64)


class ShardDraw:
    """Multinomial source counts per output shard, of all the sources' ``slots`` and no more.

    A range of shards is halved, and its left half draws from what the range
    holds; each half is drawn on in the same way.  Every shard can so be
    computed by itself, and two neighbours share most of the way.
    """

    def __init__(self, slots: list[int], shard_blocks: int, seed: int):
        self.slots, self.shard_blocks, self.seed = np.array(slots, dtype=np.int64), shard_blocks, seed
        self.shards = -(-int(self.slots.sum()) // shard_blocks)

    def _left(self, held: np.ndarray, first: int, middle: int) -> np.ndarray:
        """What the shards from ``first`` to before ``middle`` take of ``held``."""
        size = (middle - first) * self.shard_blocks
        rng = np.random.default_rng((self.seed, first, middle))
        counts = np.minimum(rng.multinomial(size, held / held.sum()), held)
        for i in np.argsort(counts - held, kind="stable"):
            counts[i] += min(size - counts.sum(), held[i] - counts[i])
        return counts

    def between(self, first: int, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, slots of each source before it, its own slots) of the shards from ``first`` to before ``end``."""
        ranges = [(0, self.shards, np.zeros_like(self.slots), self.slots)]
        while ranges:
            low, high, before, held = ranges.pop()
            if high <= first or low >= end:
                continue
            if high - low == 1:
                yield low, before, held
                continue
            middle = (low + high) // 2
            left = self._left(held, low, middle)
            ranges += [(middle, high, before + left, held - left), (low, middle, before, left)]


@dataclass(frozen=True)
class SlotPlaces:
    """Where the slots of each source lie in its stream of words."""

    plans: list[SourcePlan]
    block_words: int
    seed: int

    def __call__(self, number: int, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source block of each slot, and the words that may be taken of it."""
        plan = self.plans[number]
        epoch, turn = np.divmod(slot, plan.blocks)
        # The short last block closes each epoch; the full ones are permuted.
        block, full = turn.copy(), turn < plan.blocks - 1
        block[full] = permuted(turn[full], plan.blocks - 1, epoch[full] * 1_000_003 + number * 7919 + self.seed)
        rest = np.minimum(self.block_words, plan.wanted % plan.size - turn * self.block_words)
        return block, np.where(epoch == plan.wanted // plan.size, rest, self.block_words)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words; one row per doc_id."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "source": batch["source"], "size": [len(t.split()) for t in texts_of(batch)]}

    narrow = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    rows = map_texts(narrow, run, "doc_id long, source string, size long")
    best = rows.groupBy("doc_id").agg(F.max(F.struct("source", "size")).alias("row"))
    return stored_run(best.select("doc_id", "row.source", "row.size"), "document-sizes")


class Mix:
    """The plan of one mix: sizes, targets and the placement of every block."""

    def __init__(self, docs: DataFrame, weights=WEIGHTS, block_words: int = BLOCK_WORDS,
                 shard_blocks: int = SHARD_BLOCKS, seed: int = 11):
        self.docs, self.spark, self.block_words, self.seed = docs, docs.sparkSession, block_words, seed
        ship_package(self.spark)
        self.sizes = document_sizes(docs)
        found = self.sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        self.rows = sum(r["rows"] for r in found)
        targets = share_targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
        self.plans = [SourcePlan(i, r["size"], round(t), block_words) for i, (r, t) in enumerate(zip(found, targets))]
        self.draw = ShardDraw([p.slots for p in self.plans], shard_blocks, seed)
        self.sources = self.spark.createDataFrame(
            [(r["source"], i, r["size"], t) for i, (r, t) in enumerate(zip(found, targets))],
            "source string, number int, source_size long, target double")

    def documents(self) -> DataFrame:
        """Sizes with each source's number, size and target."""
        sources = self.sources.withColumnRenamed("source", "name")
        return self.sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def _pieces(self) -> DataFrame:
        """Per document and block of its source: the words of it that lie there."""
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 + self.rows // BUCKET_ROWS))
        rows = self.documents().where("size > 0").withColumn("bucket", bucket)
        until = Window.rowsBetween(Window.unboundedPreceding, -1)
        before = lambda *keys, order: F.coalesce(F.sum("words").over(until.partitionBy(*keys).orderBy(order)), F.lit(0))
        buckets = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words")).withColumn(
            "group", F.floor(F.col("bucket") / GROUP_BUCKETS))
        groups = buckets.groupBy("number", "group").agg(F.sum("words").alias("words")).select(
            "number", "group", before("number", order="group").alias("start"))
        bases = buckets.withColumn("base", before("number", "group", order="bucket")).join(groups, ["number", "group"]).select(
            "number", "bucket", (F.col("start") + F.col("base")).alias("base"))
        inside = F.coalesce(F.sum("size").over(until.partitionBy("number", "bucket").orderBy("doc_id")), F.lit(0))
        placed = rows.withColumn("inside", inside).join(bases, ["number", "bucket"])
        begin, width = F.col("base") + F.col("inside"), F.lit(self.block_words)
        cut = placed.select("number", "doc_id", "size", begin.alias("begin")).withColumn(
            "block", F.explode(F.expr(
                f"sequence(begin div {self.block_words}, (begin + size - 1) div {self.block_words})")))
        start = F.greatest(F.col("begin"), F.col("block") * width)
        end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * width)
        return cut.select("number", "block", "doc_id", (start - F.col("block") * width).alias("place"),
                          (start - F.col("begin")).alias("first_word"), (end - start).alias("words"))

    def _slots(self) -> DataFrame:
        """Per slot of the mix: its shard, source block, and the words it may take of it."""
        draw, places = self.draw, SlotPlaces(self.plans, self.block_words, self.seed)

        def run(batches):
            """Shards come in order, so that a batch is one stretch of them."""
            for batch in batches:
                if batch.num_rows:
                    ids = batch["id"].to_numpy()
                    for shard, before, counts in draw.between(ids[0], ids[-1] + 1):
                        for number in np.flatnonzero(counts):
                            slot = np.arange(before[number], before[number] + counts[number])
                            block, keep = places(number, slot)
                            yield pa.RecordBatch.from_pydict({
                                "shard": np.full(len(slot), shard), "number": np.full(len(slot), number, np.int32),
                                "slot": slot, "block": block, "keep": keep})

        return self.spark.range(draw.shards).mapInArrow(run, "shard long, number int, slot long, block long, keep long")

    def placements(self) -> DataFrame:
        """The mix: per shard, source number and slot, the document words [first_word, first_word + words)."""
        taken = F.least(F.col("words"), F.col("keep") - F.col("place"))
        # The slots grow with the data, which a plan that starts from shard numbers does not show.
        return self._slots().hint("merge").join(self._pieces(), ["number", "block"]).where(taken > 0).select(
            "shard", "number", "slot", "doc_id", "first_word", taken.alias("words"))

    def taken(self) -> DataFrame:
        """Per document: size, its source's size and target, and the words the mix takes of it."""
        sums = self.placements().groupBy("doc_id").agg(F.sum("words").alias("taken")).withColumnRenamed("doc_id", "id")
        return self.documents().join(sums, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self) -> DataFrame:
        """The mixed documents: a row per placed piece, with its text and the document's other columns."""
        parts = self.placements().groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "words")).alias("parts"))
        columns = self.docs.columns
        # A document is one column here, so that its own names cannot clash with others.
        rows = self.docs.select("doc_id", F.struct(*columns).alias("doc"))
        # Repeated rows of a doc_id: the same one that document_sizes keeps.
        single = rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("id"))
        again = F.col("doc_id").eqNullSafe(F.col("id"))
        words = F.size(F.split(F.trim("doc.text"), r"[ \t-\r]+"))
        chosen = F.row_number().over(Window.partitionBy("doc_id").orderBy(
            F.col("doc.source").cast("string").desc_nulls_last(), words.desc(), "doc.text"))
        once = rows.join(single, again, "left_anti").unionByName(
            rows.join(single, again, "left_semi").withColumn("turn", chosen).where("turn = 1").drop("turn"))
        joined = once.join(parts.withColumnRenamed("doc_id", "id"), again).select("doc", "parts")

        def mixed(batch: pa.RecordBatch, parts: list) -> pa.RecordBatch:
            origin, pieces = [], []
            for i, (text, places) in enumerate(zip(batch["text"].to_pylist(), parts)):
                for piece in cut_words((text or "").encode(), [(p["first_word"], p["words"]) for p in places]):
                    origin.append(i)
                    pieces.append(piece.decode())
            kind = batch.schema.field("text").type
            empty = batch.set_column(columns.index("text"), "text", pa.nulls(batch.num_rows, kind))
            rows = empty.take(pa.array(origin, pa.int64())).set_column(columns.index("text"), "text", pa.array(pieces, kind))
            if "n_chars" in columns:
                at = columns.index("n_chars")
                rows = rows.set_column(at, "n_chars", pa.array([len(p) for p in pieces]).cast(rows.schema.field(at).type))
            return rows

        def run(batches):
            for batch in batches:
                at = 0
                for part in slices([pa.RecordBatch.from_struct_array(batch["doc"])]):
                    yield mixed(part, batch["parts"].slice(at, part.num_rows).to_pylist())
                    at += part.num_rows
            pa.default_memory_pool().release_unused()

        return joined.mapInArrow(run, self.docs.schema)


def cut_words(text: bytes, parts: list[tuple[int, int]]) -> list[bytes]:
    """Stretches of a text by (first word, words), white space between words included."""
    space = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(b" \t\n\r\x0b\f", np.uint8))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    cuts = [0, *starts[1:].tolist(), len(text)]
    return [text[cuts[first]:cuts[first + words]] for first, words in parts]
