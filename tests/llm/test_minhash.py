"""Min-max hashing against the comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from kvadrat.llm import minhash

SCHEMA = "doc_id long, text string, node long, family string"


def made_up_texts(seed):
    """Invented texts: copies of a few with 0 to 12 % of the words changed, and odd ones."""
    rng = np.random.default_rng(seed)
    bases = [[f"w{x}" for x in rng.integers(0, 5000, 150)] for _ in range(6)]
    rows = []
    for i in range(240):
        words = list(bases[i % 6])
        for at in rng.choice(150, rng.integers(0, 18), replace=False) if i % 3 else ():
            words[at] = f"new{rng.integers(10**6)}"
        rows.append((i + 10, " ".join(words).upper() if i % 5 == 0 else " ".join(words), i, "x"))
    odd = [None, "", " \n", "one", "ONE", "one two", "one  two", "two one", "one two three", "a b c d", "a b c d"]
    return rows + [(1000 - i, t, None, None) for i, t in enumerate(odd)]


def plain_groups(rows, percent=85):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 700])
def test_groups_equal_all_pairs(spark, block):
    rows = made_up_texts(block)
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(4), block_shingles=block).collect()
    expected = plain_groups(rows)
    assert len(got) == len(rows) + 3
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected
    sizes = {c: sum(x[1] == c for x in expected.values()) for _, c, _ in expected.values()}
    assert max(sizes.values()) > 10 and len(sizes) > 20


def test_no_documents(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_values_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    drawn = minhash.permutations()
    shares = []
    for _ in range(40):
        pool = rng.integers(0, 1 << 63, 230, dtype=np.uint64) * np.uint64(2)
        a, b = (minhash.signature(x, *drawn) for x in (pool[:200], pool[30:]))
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 170 / 230) < 0.01
