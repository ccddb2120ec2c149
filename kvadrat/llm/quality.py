"""Quality rules run as a short-circuit cascade.

Every rule costs time and rejects a share of the documents.  Both are measured
on a sample, and the rules run in the order of rejections per cost: a document
leaves at its first failed rule, so the expensive rules see few documents.
The verdict is the conjunction of all rules and does not depend on the order,
only the time does.

Words are runs of bytes other than ASCII white space.

Defined results: a null or empty text has no words and fails the base rules;
repeated rows are judged alike; extra columns are ignored.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, map_texts, texts_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\f"
SAMPLE_DOCS = 2000
#: Words among which the distinct ones are counted; longer texts always have a small share of them.
STRETCH = 2000


@dataclass
class Measures:
    """What the base pass knows of a text; rules may reuse it."""

    text: bytes
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.uint64, count=len(words))
    if len(numbers) == len(words):
        return 0
    # Equal windows are equal ids in order: pairs of runs are renamed to new ids, exactly, doubling the run.
    done, runs = 1, ids
    while done < window:
        step = min(done, window - done)
        left, right = runs[:len(runs) - step], runs[step:]
        runs = np.unique(left * np.uint64(len(words) + 1) + right, return_inverse=True)[1].astype(np.uint64)
        done += step
    counts = np.bincount(runs.astype(np.int64))
    starts = np.flatnonzero(counts[runs.astype(np.int64)] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: bytes) -> Measures:
    words = text.split()
    inside = text.translate(None, SPACE)
    return Measures(
        text, words, len(inside.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
        duplicate_lines(text), repeated_words(words),
    )


def base_failed(m: Measures) -> bool:
    return len(m.words) < MIN_WORDS or 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * len(m.words)


def _few_distinct(m: Measures) -> bool:
    """Under a twentieth of the words are distinct, counted in stretches of ``STRETCH`` words; the last ends with the text."""
    n = len(m.words)
    starts = [*range(0, n - STRETCH, STRETCH), max(0, n - STRETCH)]
    return 20 * sum(len(set(m.words[i:i + STRETCH])) for i in starts) < len(starts) * min(n, STRETCH)


def _letters(m: Measures) -> bool:
    """Under half of the word characters are letters."""
    text = m.text.decode("utf-8", "replace")
    return 2 * len(_LETTER.findall(text)) < m.word_chars


_LETTER = re.compile(r"[^\W\d_]")

#: Name and test of each rule; a rule is true where it rejects.
RULES: dict[str, Callable[[Measures], bool]] = {
    "word_length": lambda m: not 2 * len(m.words) <= m.word_chars <= 20 * len(m.words),
    "symbols": lambda m: 2 * m.n_symbols > len(m.words),
    "duplicate_lines": lambda m: 10 * m.n_dup_lines > 3 * (1 + m.text.count(b"\n")),
    "few_letters": _letters,
    "one_word": _few_distinct,
}


def order_rules(docs: DataFrame, rules: dict = RULES, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by measured rejections per second on about ``sample_docs`` documents.

    Ties, as when nothing is rejected, go to the cheaper rule.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = id_and_text(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def run(batch: pa.RecordBatch) -> dict:
        found = [m for m in map(measure, texts_of(batch)) if not base_failed(m)]
        spent, rejected = [], []
        for rule in rules.values():
            start = time.perf_counter()
            rejected.append(sum(map(bool, map(rule, found))))
            spent.append(time.perf_counter() - start)
        return {"rule": list(rules), "spent": spent, "rejected": rejected}

    sums = map_texts(sample, run, "rule string, spent double, rejected long").groupBy("rule").agg(
        F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected")).collect()
    merit = {r["rule"]: (-r["rejected"] / max(r["spent"], 1e-9), r["spent"]) for r in sums}
    return sorted(rules, key=lambda name: (*merit.get(name, (0.0, 0.0)), name))


def first_failure(m: Measures, order: list[str], rules: dict = RULES) -> str | None:
    """The first rule in ``order`` that rejects; later rules are not run."""
    return next((name for name in order if rules[name](m)), None)


def quality_verdicts(docs: DataFrame, rules: dict = RULES, order: list[str] | None = None) -> DataFrame:
    """Per document the base measures, base_failed, the rule that rejected it (null if none) and kept."""
    order = order or order_rules(docs, rules)

    def run(batch: pa.RecordBatch) -> dict:
        found = [measure(t) for t in texts_of(batch)]
        failed = [base_failed(m) for m in found]
        rejected = [None if bad else first_failure(m, order, rules) for m, bad in zip(found, failed)]
        return {
            "doc_id": batch["doc_id"], "n_words": [len(m.words) for m in found],
            "word_chars": [m.word_chars for m in found], "n_symbols": [m.n_symbols for m in found],
            "n_dup_lines": [m.n_dup_lines for m in found], "n_repeat_words": [m.n_repeat_words for m in found],
            "base_failed": failed, "kept": [not bad and name is None for bad, name in zip(failed, rejected)],
            "failed_rule": pa.array(rejected, pa.string()),
        }

    return map_texts(id_and_text(docs), run, (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, failed_rule string"))
