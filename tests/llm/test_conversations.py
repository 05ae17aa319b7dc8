"""Conversation repair against trying every sequence of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from aspectra.llm.conversation_repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, conversation string, digest int"


def brute_force(turns):
    """Faults and the cheapest edits of one conversation of a few turns, in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        kept = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else
                      "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    for ops in itertools.product(["D", "K", "Ru", "Ra"], repeat=len(turns)):
        if any(op != "D" and fault in ("blank", "duplicate") for op, fault in zip(ops, faults)):
            continue
        price = sum(4 if op == "D" else (3 if op[0] == "R" else 0) + (3 if fault == "truncated" else 0)
                    for op, fault in zip(ops, faults))
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(("" if op == "D" else op[1:] or turn[1][:1]) + gap
                                      for op, turn, gap in zip(ops, turns, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(op[0] + "I" * len(gap) for op, gap in zip(ops, gaps[1:]))
                rows = [("", g) for g in gaps[0]]
                for op, turn, gap in zip(ops, turns, gaps[1:]):
                    rows += ([] if op == "D" else [(turn[2], turn[1] if op == "K" else op[1])]) + [("", g) for g in gap]
                lines = [f"{dict(u='user', a='assistant').get(role, role)}:{text}" for text, role in rows]
                found = (price + 3 * sum(map(len, gaps)), audit, "\n".join(lines))
                best = min(best, found) if best else found
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def report(spark, conversations, partitions=3):
    rows = [(c, *turn, "x", 1) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return {r.conv_id: tuple(r)[1:] for r in repair_report(frame).collect()}


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(120):
        turns = [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                  rng.choice(["Yes.", "No!  ", "and then", " ", "", "Why?", f"Turn {t}."])) for t in range(rng.randint(1, 3))]
        if rng.random() < 0.3:
            turns[-1] = (turns[-1][0] + 4, *turns[-1][1:])
        conversations[c] = turns
    conversations[200] = [(None, "user", "Hello."), (3, "assistant", "Hi.")]
    got = report(spark, conversations)
    assert got == {c: brute_force(turns) for c, turns in conversations.items()}


def test_long_conversation_spans_batches(spark):
    size = 25_000
    turns = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(size)]
    turns[700] = (700, "user", " ")
    got = report(spark, {1: turns, 2: [(0, "user", "A."), (1, "assistant", "B.")]})
    # The blank turn goes; an inserted one takes its place.
    assert got[1][5:7] == (7, "K" * 700 + "DI" + "K" * (size - 701))
    assert got[2][6] == "KK"


def test_repeats_of_one_turn_follow_it(spark):
    turns = [(0, "user", "Hello."), (0, "user", "Hello."), (1, "assistant", "Hi"), (1, "assistant", "Hi"),
             (1, "assistant", "Hi")]
    got = report(spark, {1: turns})
    assert got == {1: brute_force(turns)} and got[1][6] == "KDKDD"


def test_odd_rows(spark):
    rows = [(None, 0, "user", "Hello.", "x", 1), (None, 1, "assistant", "Hi.", "x", 1), (7, 0, None, None, "x", 1),
            (8, None, None, "Hello.", "x", 1), (8, None, None, "Hello.", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair_report(frame).collect()}
    assert got[None].edits == "KK" and got[7].edits == "D" and got[7].blank == 1
    assert got[8].duplicate == 1 and got[8].edits == "DD"
    assert got[7].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(frame.filter(F.lit(False))).count() == 0
