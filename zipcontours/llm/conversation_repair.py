"""Repair conversations whose turns are lost, blank, repeated, cut off or in the wrong order.

Each conversation gets the cheapest edits after which its roles are an optional system turn and then user and
assistant in turn. Rows are dealt out by conversation and sorted, and read from the last turn to the first: the
costs of the rest of the conversation, one number for each role that may have gone before, are all that has to be
carried on. The best edit for each of them is kept in one byte a turn. From the first turn on these bytes then
lead through the repaired conversation. They and the turns wait on disk where a conversation is large.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits, in the order in which equally cheap ones are taken.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

#: What went before: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to follow. A conversation may be empty or end with an assistant.
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

#: Characters of turns held in memory for one conversation; more wait on disk.
IN_MEMORY = 8_000_000

REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")
TURNS = "conv_id bigint, position bigint, edit string, role string, text string"


class Stack:
    """Turns, given back in reverse; the earlier ones lie in a file that vanishes with the task."""

    def __init__(self, limit: int = IN_MEMORY):
        self.limit, self.held, self.size, self.file, self.places = limit, [], 0, None, []

    def push(self, best: int, role: str, text: str) -> None:
        self.held.append((best, role, text))
        self.size += len(role) + len(text) + 50
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.tell())
            pickle.dump(self.held, self.file)
            self.held, self.size = [], 0

    def reversed(self) -> Iterator[tuple[int, str, str]]:
        yield from reversed(self.held)
        for place in reversed(self.places):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def _keeps(before: int, initial: str) -> int | None:
    """The role of a kept turn after ``before``, or None if it can't stand there."""
    if before == START and initial == "s":
        return SYSTEM
    return FOLLOWS[before] if initial == "sua"[FOLLOWS[before] - 1] else None


class Conversation:
    """One conversation, fed from its last turn to its first."""

    def __init__(self, conv_id: int, limit: int = IN_MEMORY):
        self.conv_id, self.costs, self.turns = conv_id, AT_END, Stack(limit)
        self.faults = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.high = self.low = self.next = None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        self.faults[fault] += 1
        if self.next is not None and initial + self.next not in ("su", "ua", "au"):
            self.illegal += 1
        self.next = initial
        if turn is not None and turn != self.low:
            self.distinct += 1
            self.high, self.low = turn if self.high is None else self.high, turn
        rest, extra = self.costs, TRUNCATED_COST * (fault == TRUNCATED)
        options = []
        for before in range(4):
            ways = {DELETE: rest[before] + COST[DELETE]}
            if fault not in (BLANK, DUPLICATE):
                ways[REROLE] = rest[FOLLOWS[before]] + COST[REROLE] + extra
                kept = _keeps(before, initial)
                if kept is not None:
                    ways[KEEP] = rest[kept] + COST[KEEP] + extra
            options.append(ways)
        costs = [min(ways.values()) for ways in options]
        for _ in range(2):  # two turns may be put in before this one
            costs = [min(c, costs[FOLLOWS[before]] + COST[INSERT]) for before, c in enumerate(costs)]
        best = 0
        for before, ways in enumerate(options):
            ways[INSERT] = costs[FOLLOWS[before]] + COST[INSERT]
            best |= min(edit for edit, cost in ways.items() if cost == costs[before]) << 2 * before
        self.costs = tuple(costs)
        self.turns.push(best, role, text)

    @property
    def gaps(self) -> int:
        return 0 if self.high is None else self.high - self.low + 1 - self.distinct

    def steps(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(letter of the edit, role, text) from the first turn on; deleted turns keep their role and text."""
        before = START
        for best, role, text in self.turns.reversed():
            while (edit := best >> 2 * before & 3) == INSERT:
                before = FOLLOWS[before]
                yield LETTERS[INSERT], NAMES[before], ""
            if edit == KEEP:
                before = _keeps(before, role[:1])
            elif edit == REROLE:
                before = FOLLOWS[before]
                role = NAMES[before]
            yield LETTERS[edit], role, text
        while before in (SYSTEM, USER):
            before = FOLLOWS[before]
            yield LETTERS[INSERT], NAMES[before], ""

    def report(self) -> tuple:
        audit, digest, begun = [], hashlib.sha256(), False
        for letter, role, text in self.steps():
            audit.append(letter)
            if letter != LETTERS[DELETE]:
                digest.update(("\n" * begun + f"{role}:{text}").encode())
                begun = True
        return (self.conv_id, self.gaps, *self.faults[1:], self.illegal, self.costs[START], "".join(audit), digest.hexdigest())


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Conversations of sorted rows; one may go on over many batches."""
    current = None
    for batch in batches:
        for conv_id, turn, placed, role, text, fault in zip(*(batch[c].tolist() for c in ("conv_id", "turn", "placed", "role", "text", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id)
            current.add(turn if placed else None, role, text, fault)
    if current is not None:
        yield current


def _in_batches(rows: Iterator[tuple], schema: str, size: int = 1000, characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in schema.split(", ")]
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += len(row[-1]) + len(row[-2])
        if len(held) == size or length > characters:
            yield pd.DataFrame(held, columns=names)
            held, length = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _in_batches((c.report() for c in _conversations(batches)), REPORT)


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _in_batches(((c.conv_id, i, *step) for c in _conversations(batches) for i, step in enumerate(c.steps())), TURNS)


def _streamed(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition from its last turn to its first."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    same = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    seen = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(F.asc_nulls_first("turn")))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0))
    judged = turns.withColumn("same", same).withColumn("seen", seen).select(
        "conv_id", "turn", "role", "text", "seen", fault.alias("fault"))
    return (judged.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("seen"))
            .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("placed"), "role", "text", "fault"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the repair: one row per turn, deleted (``D``), kept (``K``), given another role (``R``) or
    inserted (``I``), with its ``position`` among the conversation's edits. Without the deleted turns these rows are
    the repaired conversations. Input as for :func:`repair_reports`.
    """
    return _streamed(turns).mapInPandas(_turns, TURNS)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults and its repair.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other columns are left out. Turns go
    by ``turn``, NULL first; equal ones by role and text. A NULL role or text is the empty one. Rows without
    ``conv_id`` are left out. ``conversations`` may list further ``conv_id`` that have no turns left: their counts are
    0, the audit and the repaired text empty.

    - ``gaps``: numbers missing between the lowest and the highest turn
    - ``blank``, ``duplicate`` (role and text were there before), ``truncated`` (the text doesn't end with ``.``, ``!``
      or ``?``): turns by their first fault
    - ``illegal``: neighbours whose roles can't follow each other
    - ``cost``, ``audit``: cost and letters of the cheapest edits, of equally cheap ones the first in the alphabet
    - ``repaired_sha256``: SHA-256 of the repaired turns as lines ``role:text``
    """
    reports = _streamed(turns).mapInPandas(_reports, REPORT)
    if conversations is None:
        return reports
    listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return listed.join(reports, "conv_id", "full").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
