"""Near-duplicate groups by SimHash, found through a byte-position inverted index.

A fingerprint is eight bytes, and two fingerprints that differ in at most four
bits agree in at least four of those positions.  The index therefore posts
fingerprints under their positional bytes; pairs that meet there have their
shared positional bytes tallied, pairs under the guaranteed minimum of four
are dropped, and the rest are verified bit by bit.

A posting list of a single byte would hold a 256th of all documents, so lists
are keyed by three positions at once.  ``KEYS`` holds triples such that any
four positions contain one of them: no qualifying pair is missed.

Equal fingerprints are posted once, however many documents share them.  Inside
a list, fingerprints already known to be connected are not compared again, and
only the links that connect them leave it, so a large group of near copies
gives as many links as members instead of all its pairs.

Defined results: a text without words (null or empty) has fingerprint zero and
is linked like any other; rows that repeat a doc_id are one document per
fingerprint; extra columns are ignored.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .texts import id_and_text, map_texts, stored_run, texts_of

SEED = 42
SHINGLES_AT_ONCE = 1_000_000


def covering_triples() -> list[tuple[int, int, int]]:
    """Position triples of which any four of the eight positions contain one.

    Positions fall into three classes; the triples are those inside a class
    and those with two positions in a class and one in the next.
    """
    def chosen(triple: tuple[int, ...]) -> bool:
        classes = sorted(p % 3 for p in triple)
        return len(set(classes)) == 1 or classes in ([0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in combinations(range(8), 3) if chosen(t)]


KEYS = covering_triples()


def fingerprint(text: bytes, words: int = 4) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, repeats included."""
    found = text.lower().split()
    if not found:
        return 0
    if len(found) < words:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED)
    total = len(found) - words + 1
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(found, i, None) for i in range(words)))), repeat(SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), dtype=">u8", count=min(SHINGLES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a signed 64-bit number."""

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, words) for t in texts_of(batch)], dtype=np.uint64)
        return {"doc_id": batch["doc_id"], "bits": values.view(np.int64)}

    return map_texts(id_and_text(docs), run, "doc_id long, bits long")


def links_in_list(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one posting list as all their close pairs would."""
    links, rest = [], values
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)
            if near.any():
                found = rest[near]
                links.extend((int(one), int(x)) for x in found)
                frontier.extend(found)
                rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column bits) at most ``max_bits`` apart."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees a shared posting list up to 4 differing bits")

    def byte(position: int):
        return F.shiftrightunsigned("bits", 8 * position).bitwiseAND(F.lit(255))

    keys = F.array(*(
        F.lit(k << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c) for k, (a, b, c) in enumerate(KEYS)
    ))
    posted = distinct.select(F.explode(keys).alias("list"), "bits")

    def run(batches):
        key, held = None, []

        def close(values: np.ndarray) -> list[tuple[int, int]]:
            return links_in_list(values.view(np.uint64), max_bits) if len(values) > 1 else []

        def out(links: list[tuple[int, int]]) -> pa.RecordBatch:
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_pydict({"a": ends.min(axis=1), "b": ends.max(axis=1)})

        for batch in batches:
            keys, values = batch["list"].to_numpy(), batch["bits"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            links = []
            for first, last in zip([0, *cuts], [*cuts, len(keys)]):
                if keys[first] != key:
                    links += close(np.concatenate(held)) if held else []
                    key, held = keys[first], []
                held.append(values[first:last].copy())
            yield out(links)
        if held:
            yield out(close(np.concatenate(held)))

    grouped = posted.repartition("list").sortWithinPartitions("list", "bits")
    return grouped.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links."""
    marked = stored_run(fingerprints(docs, words), "fingerprints")
    first = stored_run(marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "distinct-fingerprints")
    links = stored_run(fingerprint_links(first.select("bits"), max_bits), "fingerprint-links")
    named = first.select("bits", "node")
    edges = (
        links.join(named.select(F.col("bits").alias("a"), F.col("node").alias("src")), "a")
        .join(named.select(F.col("bits").alias("b"), F.col("node").alias("dst")), "b").select("src", "dst")
    )
    groups = connected_components(edges)
    # Only fingerprints with copies or links need a lookup; others are their own group.
    linked = first.join(groups, "node", "left").where((F.col("copies") > 1) | F.col("component").isNotNull())
    known = stored_run(linked.select("bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return marked.join(known, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose id is the smallest of their group, with all their columns."""
    surplus = near_duplicate_groups(docs, words, max_bits).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(surplus.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
