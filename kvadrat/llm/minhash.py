"""Near-duplicate groups by min-max hashing, confirmed on whole shingle sets.

Every permutation of the shingle hashes gives two values of a signature, the
least and the greatest.  Each agrees between two sets with the probability of
their Jaccard similarity, so half the permutations are enough, and the two
values of one permutation even out each other's error.  A band is ``BAND``
permutations; with ``BANDS`` of them, two sets at the limit of 85 % share none
with a probability of about 1e-7, while sets that are half equal seldom meet.

Sets that share a band belong to one family, however they are connected.
Families are found from ids alone.  Then the shingle sets of a family are
brought together and compared: each set found equal enough leaves the rest and
is compared with what remains, so a family of thousands of copies costs about
one comparison a member, not one a pair.  No signature decides about a link.

A family of more than ``BLOCK_SHINGLES`` is dealt over blocks.  A few members
visit every block, which connects its main group.  All members outside that
group then visit every block as well, a bounded number at a time, so no pair
that could add a link is left out and no task holds the family.

Defined results: texts of fewer words than a shingle are one shingle; texts
without words, null ones too, have no shingles and link with nothing; rows that
share a doc_id are one document with the links of all its texts; a row without
a doc_id has the group of its text; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import ship_package
from .grams import WordTable
from .texts import id_and_text, map_texts, slices, stored_run, texts_of

WORDS = 3
PERCENT = 85
BAND = 5
BANDS = 72
BLOCK_SHINGLES = 1_000_000
HUBS = 8
#: Shingles hashed under all permutations at once.
PERMUTED = 4096

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, given the words' hashes."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs * _STEP + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


class ShingleSets:
    """Shingle sets of a batch of texts; the words' hashes are kept per worker."""

    def __init__(self, size: int = WORDS):
        self.size, self.table = size, WordTable(word_hashes)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        words = [t.lower().split() for t in texts]
        cuts = np.cumsum([len(w) for w in words])[:-1]
        return [shingle_set(x, self.size) for x in np.split(self.table.look_up(words), cuts)]


def permutations(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and masks: x -> (x ^ mask) * factor permutes the 32-bit numbers."""
    drawn = np.random.default_rng(seed).integers(0, 1 << 32, (2, BANDS * BAND, 1), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def signature(shingles: np.ndarray, factors: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Least and greatest value under every permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(len(factors), 0xFFFFFFFF, np.uint32), np.zeros(len(factors), np.uint32)
    for start in range(0, len(short), PERMUTED):
        values = (short[start:start + PERMUTED] ^ masks) * factors
        least, most = np.minimum(least, values.min(axis=1)), np.maximum(most, values.max(axis=1))
    return np.stack([least, most], axis=1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key per text and band."""
    values = signatures.reshape(len(signatures), BANDS, 2 * BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(2 * BAND):
        keys = _mixed(keys * _STEP + values[..., i])
    return keys.view(np.int64)


def signed_texts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row: doc_id, size and digest of its shingle set, and its band keys."""
    sets, drawn = ShingleSets(words), permutations()

    def run(batch: pa.RecordBatch) -> dict:
        found = sets(texts_of(batch))
        filled = np.array([len(s) > 0 for s in found], dtype=bool)
        keys = band_keys(np.array([signature(s, *drawn) for s in found if len(s)], np.uint32)) if filled.any() else np.zeros((0, BANDS), np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
        return {
            "doc_id": batch["doc_id"], "n_shingles": np.array([len(s) for s in found], np.int64),
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found],
            "keys": pa.ListArray.from_arrays(ends, keys.ravel())}

    return stored_run(map_texts(id_and_text(docs), run, "doc_id long, n_shingles long, digest binary, keys array<long>"), "signed-texts")


def families(distinct: DataFrame) -> DataFrame:
    """node and family: sets that share a band key, directly or over others."""
    keys = distinct.select("node", F.explode("keys").alias("key"))
    hubs = stored_run(keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
                      .select("key", "hub"), "shared-bands")
    edges = keys.join(hubs, "key").where("node > hub").select(F.col("hub").alias("src"), F.col("node").alias("dst")).distinct()
    return stored_run(connected_components(edges).withColumnRenamed("component", "family"), "set-families")


class Rest:
    """Shingle sets that are still to be compared, as one array."""

    def __init__(self, sets: list[np.ndarray]):
        self.values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        self.own = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.left, self.numbers = np.arange(len(sets)), numbers
        self.marked = np.zeros(len(self.values), np.uint8)

    def near(self, one: int, percent: int) -> np.ndarray:
        """Which of the sets left are as similar as ``percent`` to set ``one``."""
        self.marked[self.own[one]] = 1
        sizes = self.sizes[self.left]
        common = np.add.reduceat(self.marked[self.numbers], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[self.own[one]] = 0
        return 100 * common >= percent * (sizes + self.sizes[one] - common)

    def drop(self, gone: np.ndarray) -> None:
        self.numbers = self.numbers[np.repeat(~gone, self.sizes[self.left])]
        self.left = self.left[~gone]


def connected(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For every set the number of the first one that it is connected with by links."""
    rest, first = Rest(sets), np.arange(len(sets))
    while len(rest.left):
        start = rest.left[0]
        frontier = [start]
        rest.drop(rest.left == start)
        while frontier and len(rest.left):
            near = rest.near(frontier.pop(), percent)
            if near.any():
                found = rest.left[near]
                first[found] = start
                frontier.extend(found)
                rest.drop(near)
    return first


def visitor_links(visitors: list[np.ndarray], residents: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(visitor, resident): for each visitor one linked resident of every label."""
    if not visitors or not residents:
        return []
    rest = Rest(residents + visitors)
    rest.drop(rest.left >= len(residents))
    out = []
    for i in range(len(visitors)):
        near = np.flatnonzero(rest.near(len(residents) + i, percent))
        out += [(i, int(near[j])) for j in np.unique(labels[near], return_index=True)[1]]
    return out


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows of one group after another; groups are cut so that they stay small."""
    rows = (row for batch in slices(batches, "shingles") for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=itemgetter(*range(keys))):
        yield list(group)


def _linked(rows: DataFrame, keys: list[str], link: Callable[[list[tuple]], list[tuple[int, int]]]) -> DataFrame:
    """Apply ``link`` to the rows (keys..., node, shingles, ...) of every group; it returns (src, dst) pairs."""

    def run(batches):
        for group in _groups(batches, len(keys)):
            pairs = np.array(link(group), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"src": pairs[:, 0], "dst": pairs[:, 1]})

    ship_package(rows.sparkSession)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src long, dst long")


def _set(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)


def set_links(sets: DataFrame, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (src, dst) that connect the sets (family, node, shingles) as all their similar pairs would."""
    size = F.octet_length("shingles") / 8
    weights = sets.groupBy("family").agg(F.ceil(F.sum(size) / block_shingles).cast("int").alias("blocks"))
    sets = stored_run(sets.join(stored_run(weights, "family-blocks"), "family"), "family-sets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")

    def inside(group: list[tuple]) -> list[tuple[int, int]]:
        first = connected([_set(row[3]) for row in group], percent)
        return [(group[i][2], row[2]) for i, row in zip(first, group) if group[i][2] != row[2]]

    large = sets.where("blocks > 1")
    turn = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
    hubs = large.select("family", "node", "blocks").withColumn("turn", turn).where(F.col("turn") <= HUBS)
    visiting = large.join(hubs.select("node", "family"), ["node", "family"], "left_semi").select(
        "family", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "node", "shingles")
    home = sets.select("family", block.alias("block"), "node", "shingles")
    links = stored_run(_linked(home.unionByName(visiting), ["family", "block"], inside), "set-links")
    if large.isEmpty():
        return links

    # Members outside a family's main group visit all its blocks, in bounded parts.
    labels = connected_components(links)
    known = stored_run(large.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")), "labelled-sets")
    main = known.groupBy("family", "label").agg(F.count("*").alias("members")).groupBy("family").agg(
        F.max_by("label", F.struct("members", "label")).alias("main"))
    guests = known.join(main, "family").where(F.col("label") != F.col("main"))
    parts = guests.groupBy("family").agg(F.ceil(F.sum(size) / block_shingles).cast("int").alias("parts"))
    known = known.join(stored_run(parts, "visiting-parts"), "family")
    every = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))
    own_part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    residents = known.select("family", block.alias("block"), "parts", "node", "shingles", "label").select(
        "family", "block", every("parts").alias("part"), "node", "shingles", "label", F.lit(False).alias("guest"))
    visits = known.join(main, "family").where(F.col("label") != F.col("main")).select(
        "family", every("blocks").alias("block"), own_part.alias("part"), "node", "shingles", "label", F.lit(True).alias("guest"))

    def across(group: list[tuple]) -> list[tuple[int, int]]:
        here, guests = [r for r in group if not r[6]], [r for r in group if r[6]]
        found = visitor_links([_set(r[4]) for r in guests], [_set(r[4]) for r in here], np.array([r[5] for r in here]), percent)
        return [(guests[i][3], here[j][3]) for i, j in found if guests[i][5] != here[j][5]]

    return links.unionByName(_linked(residents.unionByName(visits), ["family", "block", "part"], across))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (it is that document)."""
    signed = signed_texts(docs, words)
    first = stored_run(signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")), "distinct-sets")
    distinct = signed.join(first.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = families(distinct.select(F.col("doc_id").alias("node"), "keys"))
    sets = ShingleSets(words)

    def packed(batch: pa.RecordBatch) -> dict:
        return {"family": batch["family"], "node": batch["doc_id"], "shingles": [s.tobytes() for s in sets(texts_of(batch))]}

    related = id_and_text(docs).join(members, F.col("doc_id") == F.col("node")).select("family", "doc_id", "text")
    full = map_texts(related, packed, "family long, node long, shingles binary").where(F.octet_length("shingles") > 0)
    groups = connected_components(set_links(full, percent, block_shingles))
    linked = first.join(groups, "node", "left").where("node < last OR component IS NOT NULL")
    known = stored_run(linked.select("digest", F.coalesce("component", "node").alias("component_id")), "set-groups")
    grouped = signed.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
