"""Running maximum over a global order without a single-task window."""

from __future__ import annotations

import random

from kvadrat.operators.ordering import prior_max


def test_prior_max_matches_running_max(spark):
    rng = random.Random(3)
    ids = rng.sample(range(100000), 3000)
    rows = [(i, rng.randrange(1000)) for i in ids]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["pm"] for r in prior_max(df, "id", "v", "pm", partitions=7).collect()}
    expected, best = {}, None
    for i, v in sorted(rows):
        expected[i] = best
        best = v if best is None else max(best, v)
    assert got == expected
