"""Conversation repair against a plain search over whole strings of edits."""

from __future__ import annotations

import functools
import hashlib
import re

import numpy as np
import pytest

from kvadrat.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, repeated string"


def plain_report(rows):
    """Faults, cost, letters and digest of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)

    @functools.cache
    def rest(at, last, inserts):
        """Cheapest way from here to the end, the letters that sort first: (cost, letters, turns)."""
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        full = {"u": "user", "a": "assistant"}
        if inserts < 3:
            for f in follows.replace("s", ""):
                if found := rest(at, f, inserts + 1):
                    options.append((found[0] + 5, "I" + found[1], (full[f] + ":",) + found[2]))
        if at < len(rows):
            _, role, text = rows[at]
            if found := rest(at + 1, last, 0):
                options.append((found[0] + 2, "D" + found[1], found[2]))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                for f in follows:
                    if found := rest(at + 1, f, 0):
                        if role[:1] == f:
                            options.append((found[0] + more, "K" + found[1], (f"{role}:{text}",) + found[2]))
                        if f in full:
                            options.append((found[0] + more + 1, "R" + found[1], (f"{full[f]}:{text}",) + found[2]))
        return min(options, default=None)

    cost, letters, kept = rest(0, "", 0)
    initials = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up_rows(seed, count):
    """Short invented turns with every kind of fault, so that many repairs cost the same."""
    rng = np.random.default_rng(seed)
    roles = ["user", "assistant", "system", None, "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Well. \t", "café."]
    return [(int(c), None if rng.random() < 0.05 else int(rng.integers(0, 14)),
             roles[rng.choice(6, p=[0.4, 0.35, 0.1, 0.05, 0.05, 0.05])], str(texts[rng.integers(9)] or "") + ("" if rng.random() < 0.3 else f" {rng.integers(9)}.")
             if rng.random() < 0.9 else None, "x") for c in rng.integers(0, count, count * 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_equal_a_plain_search(spark, seed):
    rows = made_up_rows(seed, 400) + [(None, 1, "user", "No id.", None), (None, 2, "assistant", "Well.", None)]
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.conversation_reports(
        spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    groups = {}
    for conv_id, *row, _ in rows:
        groups.setdefault(conv_id, []).append(row)
    assert got == {c: plain_report(r) for c, r in groups.items()}


def test_turns_hash_to_the_report(spark):
    rows = spark.createDataFrame(made_up_rows(3, 60), SCHEMA)
    turns = {}
    for r in sorted(conversations.repaired_turns(rows).collect(), key=lambda r: (r["conv_id"], r["place"])):
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in conversations.conversation_reports(rows).collect():
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(turns.get(r["conv_id"], [])).encode()).hexdigest()


def test_certain_edits_are_written_while_rows_still_come():
    edits = []
    repair = conversations.Repair(lambda letter, turn: edits.append(letter))
    held = 0
    for i in range(20_000):
        repair.add("user" if i % 2 == 0 else "assistant", f"Turn {i}.", False, False)
        held = max(held, i + 1 - len(edits))
    assert held < 20
    assert repair.finish() == 0 and edits == ["K"] * 20_000


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.conversation_reports(empty).count() == conversations.repaired_turns(empty).count() == 0
