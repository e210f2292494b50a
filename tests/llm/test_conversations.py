"""Tries and repairs of conversations against plain Python versions, on turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from zipcontours.llm.conversation_repair import Conversation, repair_reports, repaired_turns
from zipcontours.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)


def plain_trie(convs):
    members, children, leaves, saved, out = defaultdict(list), defaultdict(list), {}, {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0d]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * words + sum(saved[k] for k in children[p])
        ends = ",".join(str(c) for c in sorted(members[p]) if len(convs[c]) == len(p))
        out[min(members[p]), len(p)] = (min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
                                        hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("stretch", [4, 32])
def test_trie_equals_a_plain_one(spark, stretch):
    rng = random.Random(1)
    shared = [(rng.choice(["user", "assistant"]), rng.choice(["a", "b c", "", "d\x0b e f"])) for _ in range(40)]
    convs = {7 * i: shared[: rng.randint(0, 40)] + [("x", rng.choice(["a", "b c"])) for _ in range(rng.randint(0, 5))] for i in range(50)}
    convs |= {1000 + i: shared[:3] for i in range(600)}  # more ends than one text of ids holds
    rows = [(c, d or None, *turn) for c, turns in convs.items() for d, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_trie(table(spark, rows), ids, stretch).collect()}
    assert got == plain_trie(convs)


def test_trie_of_odd_rows(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (2, 0, "", ""), (None, 0, "user", "lost")]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(table(spark, rows)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert prefix_trie(table(spark, rows[3:])).count() == 0


def plain_repair(rows):
    """(cost, audit, roles and texts) of the best edits, by trying them all; ``rows`` have role, text and fault."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, before, inserted):
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        to = follows[before]

        def way(cost, letter, rest, turn=None):
            ways.append((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]))

        if inserted < 2:
            way(5, "I", best(i, to, inserted + 1), (names[to], ""))
        if i < len(rows):
            role, text, fault = rows[i]
            way(2, "D", best(i + 1, before, 0))
            if fault not in (1, 2):
                way(1 + 5 * (fault == 3), "R", best(i + 1, to, 0), (names[to], text))
                if role[:1] == to or (role[:1], before) == ("s", ""):
                    way(5 * (fault == 3), "K", best(i + 1, role[0], 0), (role, text))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def test_repairs_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(3000):
        rows = tuple((rng.choice(["user", "assistant", "system", " ", ""]), str(i), rng.choice([0, 0, 0, 1, 2, 3])) for i in range(rng.randint(0, 9)))
        conversation = Conversation(1, limit=rng.choice([60, 10**6]))  # a low limit sends turns to disk
        for i, row in reversed(list(enumerate(rows))):
            conversation.add(i, *row)
        steps = list(conversation.steps())
        cost, audit, turns = plain_repair(rows)
        assert (conversation.costs[0], "".join(s[0] for s in steps)) == (cost, audit), rows
        assert tuple(s[1:] for s in steps if s[0] != "D") == turns


def test_reports_of_faulty_conversations(spark):
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Yes! \n"), (1, 1, "assistant", "Yes! \n"), (1, 5, "user", "cut of"), (1, None, "system", "Be kind."),
            (2, 3, None, " \t"), (3, None, "user", None), (None, 1, "user", "lost"), (4, 0, "user", "One."), (4, 1, "user", "Two.")]
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(table(spark, rows), ids).collect()}
    sha = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "system:Be kind.\nuser:Hi there.\nassistant:Yes! \n", 0: "", 4: "user:One.\nassistant:Two."}.items()}
    assert got == {1: (3, 0, 1, 1, 1, 4, "KKKDD", sha[1]), 2: (0, 1, 0, 0, 0, 2, "D", sha[0]), 3: (0, 1, 0, 0, 0, 2, "D", sha[0]),
                   4: (0, 0, 0, 0, 1, 1, "KR", sha[4]), 9: (0, 0, 0, 0, 0, 0, "", sha[0])}
    turns = repaired_turns(table(spark, rows)).where("conv_id = 4").orderBy("position").select("edit", "role", "text").collect()
    assert [tuple(r) for r in turns] == [("K", "user", "One."), ("R", "assistant", "Two.")]
    assert repair_reports(table(spark, rows).where("false")).count() == 0


def test_a_conversation_over_many_batches(spark):
    n = 25_000
    turns = spark.range(n).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"),
                                  F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    report = repair_reports(turns).first()
    assert (report["audit"], report["cost"], report["gaps"]) == ("K" * n, 0, 0)
