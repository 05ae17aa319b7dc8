"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every conversation is brought into that form by
the cheapest edits: keep a turn (free), change its role to user or assistant
(3), delete it (4; blank and repeated turns must go) or insert an empty user or
assistant turn (3).  Keeping a truncated turn costs 3 more.  Of equally cheap
repairs the one whose edit letters (D, I, K, R) come first in ASCII order wins.

Turns without their texts are dealt by conversation and streamed through each
task from the last turn to the first.  What the remaining turns cost from each
of the four places in the pattern is all the state a conversation needs; it
passes from one Arrow batch to the next, and two bytes per turn record the way
back.  A conversation of any length thus takes a few bytes per turn, about what
its own string of edits takes.  A second pass streams the texts forward and
applies the edits.

Turns are ordered by number, nulls first; turns of one number by role and the
digest of their text.  A null text is blank and a null role fits nowhere.  Rows
without a conversation id belong to one conversation of their own.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NON_BLANK = r"[^\x20\x09-\x0D]"
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}

#: Cost from each place when no turn is left, and how the letters to come compare ("" < "I" < "II").
AT_END = ((0, 2 * INSERT, INSERT, 0), (0, 2, 1, 0))

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

PLAN_FIELDS = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
               ("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())]
PLAN_SCHEMA = "conversation string, " + ", ".join(
    f"{name} {'string' if name == 'edits' else 'bigint'}" for name, _ in PLAN_FIELDS)


@cache
def step_back(after: tuple, initial: str, fault: int) -> tuple[int, tuple, tuple]:
    """Costs before a turn from those after it.

    ``after`` holds, for every place, the cost of what follows and the rank of
    its letters.  Returns the least cost, the same pair for the places before
    the turn (costs less that least one), and per place the letters to write
    and the place they lead to.
    """
    costs, ranks = after
    best = []
    for place in range(4):
        options = []
        for inserts in range(2):
            at = place
            for _ in range(inserts):
                at = FOLLOWS.get((at, "u"), FOLLOWS.get((at, "a")))
            ways = [("D", DELETE, at)]
            if fault < DUPLICATE:
                extra = CUT_OFF if fault == TRUNCATED else 0
                ways += [(letter, price + extra, FOLLOWS[at, role]) for letter, price, role in
                         (("K", 0, initial), ("R", REROLE, "u"), ("R", REROLE, "a")) if (at, role) in FOLLOWS]
            options += [(inserts * INSERT + price + costs[to], "I" * inserts + letter, ranks[to], to)
                        for letter, price, to in ways]
        best.append(min(options))
    least = min(option[0] for option in best)
    order = sorted({option[1:3] for option in best})
    state = tuple(option[0] - least for option in best), tuple(order.index(option[1:3]) for option in best)
    return least, state, tuple((letters, to) for _, letters, _, to in best)


class _Conversation:
    """The turns of one conversation so far, from the last one back."""

    #: Every way back seen by this worker, and its number: a few dozen for any data.
    ways: list[tuple] = []
    numbers: dict[tuple, int] = {}

    def __init__(self) -> None:
        self.state, self.cost, self.back = AT_END, 0, array("H")
        self.faults = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.next_initial = self.last_turn = self.turn = None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        least, self.state, way = step_back(self.state, initial if initial in "sua" else " ", fault)
        self.cost += least
        if way not in self.numbers:
            self.numbers[way] = len(self.ways)
            self.ways.append(way)
        self.back.append(self.numbers[way])
        self.faults[fault] += 1
        if self.next_initial is not None and initial + self.next_initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.next_initial = initial
        if turn is not None and turn != self.turn:
            self.distinct += 1
            self.last_turn = turn if self.last_turn is None else self.last_turn
            self.turn = turn

    def plan(self) -> tuple:
        place, letters = START, []
        for number in reversed(self.back):
            written, place = self.ways[number][place]
            letters.append(written)
        letters.append({SYSTEM: "II", USER: "I"}.get(place, ""))
        gaps = self.last_turn - self.turn + 1 - self.distinct if self.distinct else 0
        return (gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal,
                self.cost + self.state[0][START], "".join(letters))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan per conversation, from turns sorted by conversation and from last to first."""
    names, types = ["conversation", *(name for name, _ in PLAN_FIELDS)], [pa.string(), *(t for _, t in PLAN_FIELDS)]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    key, open_one = None, None
    for batch in batches:
        done, size = [], 0
        for conversation, turn, initial, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if open_one is None or conversation != key:
                if open_one is not None:
                    done.append((key, *open_one.plan()))
                    size += len(done[-1][-1])
                    if size > 1 << 24:
                        yield table(done)
                        done, size = [], 0
                key, open_one = conversation, _Conversation()
            open_one.add(turn, initial, fault)
        if done:
            yield table(done)
    if open_one is not None:
        yield table([(key, *open_one.plan())])


def _turn_rows(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("digest", F.unhex(F.md5("text")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation of ``turns`` and how to mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conversation`` (the id as text), ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours in an order the pattern forbids),
    ``cost`` and ``edits``, a letter for every turn and insertion.
    """
    rows = _turn_rows(turns).select(
        "conversation", "turn", "role", "digest",
        (~F.col("text").rlike(NON_BLANK)).alias("blank"), F.col("text").rlike(CLOSED).alias("closed"))
    earlier = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("blank"), BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("closed"), TRUNCATED).otherwise(SOUND))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    return (rows.repartition("conversation")
            .select("conversation", "turn", initial.alias("initial"), fault.alias("fault"), "role", "digest")
            # From last to first, the repeats of a turn come before the turn itself.
            .sortWithinPartitions("conversation", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("digest"),
                                  F.desc("fault"))
            .select("conversation", "turn", "initial", "fault").mapInArrow(_plans, PLAN_SCHEMA))


REPAIRED_SCHEMA = "conversation string, position bigint, edit string, role string, text string"


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from each conversation's edits followed by its turns in order."""
    names = ["conversation", "position", "edit", "role", "text"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    edits, at, position, system = "", 0, 0, 0
    for batch in batches:
        out = []

        def put(conversation, edit, role, text):
            nonlocal position
            wanted = role if edit == "K" else ("user", "assistant")[(position - system) % 2]
            out.append((conversation, position, edit, wanted, text))
            position += 1

        columns = (batch.column(i).to_pylist() for i in range(4))
        for conversation, plan, role, text in zip(*columns):
            if plan is not None:
                edits, at, position = plan, 0, 0
                system = (len(plan) - plan.count("D")) % 2
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    put(conversation, edit, role, text)
            while at < len(edits) and edits[at] == "I":
                put(conversation, "I", None, "")
                at += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its plan.

    Returns ``conversation``, ``position`` (from 0), ``edit`` (K, R or I),
    ``role`` and ``text``.  Rows of a conversation stand in one partition, in order.
    """
    none = F.lit(None)
    heads = plans.select("conversation", F.col("edits").alias("plan"), none.cast("string").alias("role"),
                         none.cast("string").alias("text"), F.lit(0).alias("part"), none.cast("long").alias("turn"),
                         none.cast("binary").alias("digest"))
    rows = _turn_rows(turns).select("conversation", none.cast("string").alias("plan"), "role", "text",
                                    F.lit(1).alias("part"), "turn", "digest")
    return (heads.unionByName(rows).repartition("conversation")
            .sortWithinPartitions("conversation", "part", F.asc_nulls_first("turn"), "role", "digest")
            .select("conversation", "plan", "role", "text").mapInArrow(_apply_edits, REPAIRED_SCHEMA))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)],
                                          ["conversation", "repaired_sha256"])

    for batch in batches:
        done = []
        for conversation, position, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
            if position == 0:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield table(done)
    if digest is not None:
        yield table([(key, digest.hexdigest())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, ``role:text`` lines joined by line feeds.

    Takes :func:`repaired_turns` as it is: its rows must still stand in order.
    """
    return repaired.mapInArrow(_digests, "conversation string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired conversation for every conversation in ``turns``."""
    plans = repair_plans(turns).checkpoint()
    digests = conversation_digests(repaired_turns(turns, plans))
    same = F.col("p.conversation").eqNullSafe(F.col("d.conversation"))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    conv_id = F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return (plans.alias("p").join(digests.alias("d"), same, "left")
            .select("p.*", F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
            .select(conv_id, *(name for name, _ in PLAN_FIELDS), "repaired_sha256"))
