"""Repair of conversations by the cheapest edits, with depth-first branch and bound.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last. Turns are kept, given another role or deleted, and empty ones
inserted. An explicit stack holds partial repairs. A table of lower bounds says what the
rest costs at least, from every turn and every role that may come next. A partial
repair is dropped if its cost and bound exceed the best complete one, or if another
reached the same place for less. When the stack is empty, the best is proved.

A conversation is read as a stream in parts of ``PART`` turns. Each part is solved from every
place in the pattern where the parts before it may have ended, so memory is bounded
however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits, and of a truncated turn that is not deleted.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Turns that are solved together.
PART = 1000

# Places in the pattern: before all turns, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next at each place, its initial, and the place after it.
NEXT = {START: ("user", "u", USER), SYSTEM: ("user", "u", USER), USER: ("assistant", "a", ASSISTANT), ASSISTANT: ("user", "u", USER)}
#: Places where a conversation may end.
ENDS = (START, ASSISTANT)
_NEVER = 1 << 60

SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
Turn = tuple[str, int]  # a role's initial, and the turn's first fault


def _edits(turn: Turn, place: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn at a place: edit, cost and next place, in the order of the edits' letters."""
    initial, fault = turn
    out = [("D", DELETE, place)]
    if fault <= TRUNCATED:
        extra = LEFT_TRUNCATED * (fault == TRUNCATED)
        _, wanted, after = NEXT[place]
        if initial == wanted:
            out.append(("K", extra, after))
        elif initial == "s" and place == START:
            out.append(("K", extra, SYSTEM))
        out.append(("R", REROLE + extra, after))
    return out


def _bounds(turns: list[Turn], ends: tuple[int, ...], last: bool) -> list[list[int]]:
    """Least cost of all that follows, by turn and place."""
    rest = [0 if place in ends else _NEVER for place in range(4)]
    out = []
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            rest = [min(cost + out[-1][after] for _, cost, after in _edits(turns[at], place)) for place in range(4)]
        if at < len(turns) or last:  # at most two turns are worth inserting at once
            one = [INSERT + rest[NEXT[place][2]] for place in range(4)]
            rest = [min(rest[place], one[place], INSERT + one[NEXT[place][2]]) for place in range(4)]
        out.append(rest)
    return out[::-1]


def cheapest_repair(turns: list[Turn], start: int = START, ends: tuple[int, ...] = ENDS, last: bool = True) -> tuple[int, str] | None:
    """Least cost and its edits, the first in ASCII order if several cost as little.

    ``start`` is the place in the pattern before the turns, ``ends`` are those allowed after them. Turns are inserted after
    the given ones only if these are the ``last``. None if no end can be reached.
    """
    bounds = _bounds(turns, ends, last)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, place, cost, edits = stack.pop()
        bound = cost + bounds[at][place]
        if bound >= _NEVER or best and (bound, edits) >= best or reached.get((at, place), (_NEVER, "")) <= (cost, edits):
            continue
        reached[at, place] = cost, edits
        if at == len(turns) and place in ends:
            best = min(best or (_NEVER, ""), (cost, edits))
        steps = [(e, c, at + 1, p) for e, c, p in _edits(turns[at], place)] if at < len(turns) else []
        if at < len(turns) or last:
            steps.append(("I", INSERT, at, NEXT[place][2]))
        # the most promising is taken next, so that the first complete repair is nearly always the best
        steps.sort(key=lambda s: (s[1] + bounds[s[2]][s[3]], s[0]), reverse=True)
        stack += [(a, p, cost + c, edits + e) for e, c, a, p in steps]
    return best


def repaired_turns(turns: list[tuple[str, str]], edits: str, place: int = START) -> tuple[list[tuple[str, str]], int]:
    """The turns (role, text) after the edits, and the place in the pattern that they end at."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, initial, after = NEXT[place]
        if edit == "I":
            out.append((role, ""))
        else:
            given, text = next(rest)
            if edit == "D":
                continue
            if edit == "K" and given[:1] != initial:
                after = SYSTEM
            out.append((given if edit == "K" else role, text))
        place = after
    return out, place


@dataclass
class _Path:
    """The best repair so far that ends at one place."""

    cost: int = 0
    edits: tuple = ()  # nested pairs (all before, those of the last part)
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)
    empty: bool = True

    def text(self) -> str:
        parts, rest = [], self.edits
        while rest:
            rest, part = rest
            parts.append(part)
        return "".join(reversed(parts))


@dataclass
class _Conversation:
    key: object
    counts: list[int] = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    initial: str | None = None
    turns: list[tuple[str, str, int]] = field(default_factory=list)
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    paths: dict[int, _Path] = field(default_factory=lambda: {START: _Path()})  # in the ASCII order of their edits

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if len(self.turns) == PART:
            self.solve(False)
        self.counts[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        self.turns.append((role, text, fault))

    def solve(self, last: bool) -> None:
        """Continue every path over the turns at hand, and keep the best to each place."""
        codes = [(role[:1], fault) for role, _, fault in self.turns]
        found: dict[int, tuple[int, int, str, int]] = {}
        for order, (place, path) in enumerate(self.paths.items()):
            for end in [ENDS] if last else [(p,) for p in range(4)]:
                part = cheapest_repair(codes, place, end, last)
                if part:
                    option = path.cost + part[0], order, part[1], place
                    found[end[0]] = min(found.get(end[0], option), option)
        paths = {}
        for end, (cost, _, edits, place) in sorted(found.items(), key=lambda f: f[1][1:3]):
            before = self.paths[place]
            digest, empty = before.digest.copy(), before.empty
            for role, text in repaired_turns([t[:2] for t in self.turns], edits, place)[0]:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
            paths[end] = _Path(cost, (before.edits, edits), digest, empty)
        self.paths, self.turns = paths, []

    def row(self) -> dict:
        self.solve(True)
        path = self.paths[START]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conv": self.key, "gaps": gaps, "blank": self.counts[BLANK], "duplicate": self.counts[DUPLICATE],
                "truncated": self.counts[TRUNCATED], "illegal": self.illegal, "cost": path.cost, "audit": path.text(),
                "repaired_sha256": path.digest.hexdigest()}


def _repaired(schema: pa.Schema):
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each conversation, whose turns come in order."""
        at, done = None, []
        for batch in batches:
            for key, turn, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "fault")), strict=True):
                if at is None or key != at.key:
                    done += [at.row()] if at else []
                    at = _Conversation(key)
                at.add(turn, role, text, fault)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if at:
            yield pa.RecordBatch.from_pylist([at.row()], schema)

    return repaired


def _fault(again: Column) -> Column:
    """The first fault of a turn."""
    return (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(again, DUPLICATE)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))


def repair_conversations(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Returns ``conv``, ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles don't follow each other), ``cost``,
    ``audit`` (a letter for each edit: Keep, Rerole, Delete, Insert) and ``repaired_sha256``, of the repaired turns as lines ``role:text``.

    Turns are taken by number, those without one first, and equal numbers by role and text. A null role or text counts as one
    space, so such a turn is blank or has an unknown role. A turn is a duplicate if its role and text came before.
    Rows without a conversation id are one conversation.
    """
    space = F.lit(" ")
    turns = rows.select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), space).alias("role"), F.coalesce(F.col(f"`{text}`"), space).alias("text"))
    alike = Window.partitionBy("conv", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    turns = turns.withColumn("again", F.row_number().over(alike) > 1).withColumn("fault", _fault(F.col("again")))
    kind = turns.schema["conv"].dataType.simpleString()
    out = (f"conv {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")
    schema = to_arrow_schema(StructType.fromDDL(out))
    return (turns.repartition("conv").sortWithinPartitions(F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), "role", "text", "again")
            .mapInArrow(_repaired(schema), out).withColumnRenamed("conv", conv))
