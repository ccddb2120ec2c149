"""Repair of conversations whose turns are lost, blank, repeated, cut off or in the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each row is kept (K), given the role that its
place needs (R, user or assistant) or deleted (D), and empty turns can be
inserted anywhere (I).  Blank rows and repeats must go; a cut-off row may stay
at a price.  The cheapest edits win, and of equally cheap ones the row of
letters that sorts first.

The edits are found by a Viterbi search over the roles a conversation can have
ended with.  The best path to each role is a branch of a tree that counts its
references: a branch that loses is dropped up to the last fork.  As soon as all
branches share a stretch from the root, no later row can change it, so its
edits are written out and forgotten.  What stays in memory is the undecided
part, however long the conversation.  Where two paths cost the same, all their
undecided letters are compared from the fork on.  Equal costs and equally many
rows mean equally many inserts, so neither of the two is a beginning of the
other and later letters cannot turn the order.

Rows are streamed in order of the turn, so a conversation of any length passes
a task row by row.  Repeats are marked before, in groups of equal text, so no
task remembers the texts it has seen.

Defined results: a null role or text reads as one space; rows are ordered by
turn (null first), then role and text; rows without a conv_id are one
conversation; roles count by their first letter, and a role that starts with
none of s, u and a has to be changed or deleted; repeated rows are repeats like
any other; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACE = " \t\n\r\x0b\x0c"
ENDS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: What may follow the start, a system turn, a user turn and an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")


class Branch:
    """An edit on the way to one or more best paths.

    Its reference count is the branches that go on from it plus the paths that end in it.
    """

    __slots__ = ("before", "depth", "letter", "turn", "references")

    def __init__(self, before: Branch | None, letter: str, turn: tuple[str, str] | None):
        self.before, self.letter, self.turn = before, letter, turn
        self.depth = before.depth + 1 if before else 0
        self.references = 0

    def hold(self) -> None:
        branch = self
        while branch:
            branch.references += 1
            branch = branch.before if branch.references == 1 else None

    def release(self) -> None:
        branch = self
        while branch:
            branch.references -= 1
            branch = None if branch.references else branch.before


def sorts_before(one: Branch, other: Branch) -> bool:
    """Compare the letters of two paths from their fork on."""
    mine, theirs = [], []
    while one is not other:
        if one.depth >= other.depth:
            mine.append(one.letter)
            one = one.before
        else:
            theirs.append(other.letter)
            other = other.before
    return mine[::-1] < theirs[::-1]


class Repair:
    """The search over one conversation; ``emit(letter, turn)`` gets each edit once it is certain."""

    def __init__(self, emit: Callable[[str, tuple[str, str] | None], None]):
        self.emit = emit
        self.root = Branch(None, "", None)
        self.best: dict[str, tuple[int, Branch]] = {}
        best = {"": (0, self.root)}
        self._insert(best)
        self._replace(best)

    @staticmethod
    def _offer(best: dict, last: str, cost: int, before: Branch, letter: str, turn: tuple[str, str] | None) -> bool:
        least, known = best.get(last, (None, None))
        if known and cost > least:
            return False
        branch = Branch(before, letter, turn)
        if known and cost == least and not sorts_before(branch, known):
            return False
        best[last] = (cost, branch)
        return True

    def _insert(self, best: dict) -> None:
        """Add the paths that go on with inserted turns."""
        open_ = sorted(best, key=lambda last: best[last][0])
        while open_:
            last = open_.pop(0)
            cost, branch = best[last]
            for role in FOLLOWS[last].replace("s", ""):
                if self._offer(best, role, cost + INSERT, branch, "I", (ROLES[role], "")):
                    open_.append(role)

    def add(self, role: str, text: str, unusable: bool, cut_off: bool) -> None:
        best: dict[str, tuple[int, Branch]] = {}
        initial = role[:1]
        for last, (cost, branch) in self.best.items():
            self._offer(best, last, cost + DELETE, branch, "D", None)
            if unusable:
                continue
            stay = cost + CUT_OFF * cut_off
            for follower in FOLLOWS[last]:
                if follower == initial:
                    self._offer(best, follower, stay, branch, "K", (role, text))
                if follower in ROLES:
                    self._offer(best, follower, stay + REROLE, branch, "R", (ROLES[follower], text))
        self._insert(best)
        # After an assistant turn all can follow that follows a system turn or, but for a
        # system turn that would then be deleted, the start: dearer paths to those have lost.
        for last, more in (("", DELETE), ("s", 0)):
            if last in best and best[last][0] > best["a"][0] + more:
                del best[last]
        self._replace(best)

    def _replace(self, best: dict) -> None:
        for _, branch in best.values():
            branch.hold()
        for _, branch in self.best.values():
            branch.release()
        self.best = best
        ends = {branch for _, branch in best.values()}
        if self.root.references > 1 or self.root in ends:
            return
        way = [next(iter(ends))]
        while way[-1].before is not self.root:
            way.append(way[-1].before)
        while self.root.references == 1 and self.root not in ends:
            self.root = way.pop()
            self.root.before = None
            self.emit(self.root.letter, self.root.turn)

    def finish(self) -> int:
        """Emit the rest of the cheapest complete path; its cost."""
        final = [self.best[last] for last in COMPLETE if last in self.best]
        chosen = final[0]
        for cost, branch in final[1:]:
            if cost < chosen[0] or (cost == chosen[0] and sorts_before(branch, chosen[1])):
                chosen = (cost, branch)
        self._replace({"end": chosen})
        return chosen[0]


def is_cut_off(text: str) -> bool:
    """True if the last character other than white space ends no sentence."""
    return text.rstrip(SPACE)[-1:] not in ENDS


class Report:
    """Faults of one conversation, its repair, and a digest of the repaired turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.gaps, self.illegal = conv_id, 0, 0
        self.blank = self.duplicate = self.truncated = 0
        self.last_turn = self.last_initial = None
        self.letters: list[str] = []
        self.digest, self.turns = hashlib.sha256(), 0
        self.repair = Repair(self._edit)

    def _edit(self, letter: str, turn: tuple[str, str] | None) -> None:
        self.letters.append(letter)
        if turn:
            self.digest.update(("\n" * (self.turns > 0) + f"{turn[0]}:{turn[1]}").encode())
            self.turns += 1

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            self.gaps += max(0, turn - self.last_turn - 1) if self.last_turn is not None else 0
            self.last_turn = turn
        initial = role[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in LEGAL
        self.last_initial = initial
        blank = not text.strip(SPACE)
        cut_off = not blank and not repeated and is_cut_off(text)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut_off
        self.repair.add(role, text, blank or repeated, cut_off)

    def row(self) -> tuple:
        cost = self.repair.finish()
        return (self.conv_id, self.gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join(self.letters), self.digest.hexdigest())


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Rows of a conversation one after another, with a mark on repeats of an earlier role and text."""
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated")))


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of the cheapest edits, and the repaired turns' SHA-256."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])

    def run(batches):
        report, done = None, []
        for conv_id, turn, role, text, repeated in _rows(batches):
            if report is None or report.conv_id != conv_id:
                if report:
                    done.append(report.row())
                report = Report(conv_id)
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*done), schema)], schema=schema)
                    done = []
            report.add(turn, role, text, repeated)
        if report:
            done.append(report.row())
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*done), schema)], schema=schema)

    ship_package(conversations.sparkSession)
    return ordered_turns(conversations).mapInArrow(run, REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: a row per turn with its place from 0 and the edit that made it."""

    def run(batches):
        out: list[tuple] = []
        repair, current, place = None, None, 0

        def emit(letter: str, turn: tuple[str, str] | None) -> None:
            nonlocal place
            if turn:
                out.append((current, place, letter, *turn))
                place += 1

        def block() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            columns = list(zip(*out)) or [()] * 5
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(columns, kinds)], names=[c.split()[0] for c in TURNS.split(", ")])

        for conv_id, _, role, text, repeated in _rows(batches):
            if repair is None or conv_id != current:
                if repair:
                    repair.finish()
                current, place = conv_id, 0
                repair = Repair(emit)
            blank = not text.strip(SPACE)
            repair.add(role, text, blank or repeated, not blank and is_cut_off(text))
            if len(out) >= 1000:
                yield block()
        if repair:
            repair.finish()
        yield block()

    ship_package(conversations.sparkSession)
    return ordered_turns(conversations).mapInArrow(run, TURNS)
