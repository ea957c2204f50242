"""Cheapest repairs against every possible audit. The dialogues are made up for the tests."""

import hashlib
import itertools
import random
import re

from cabstat.llm import dialogue_repair
from cabstat.llm.dialogue_repair import block_ways, chained, conversation_digests, repaired_conversations


def outcome(turns, audit):
    """(cost, role initials) of applying an audit to turn letters, for each way to relabel."""
    at, cost, roles = 0, 0, [""]
    for letter in audit:
        if letter == "I":
            cost, roles = cost + 3, [r + c for r in roles for c in "ua"]
            continue
        turn = turns[at]
        at += 1
        if letter == "D":
            cost += 4
            continue
        if turn == "x":
            return None
        cost += 3 * turn.isupper() + 3 * (letter == "R")
        roles = [r + c for r in roles for c in ("ua" if letter == "R" else turn.lower())]
    return cost, roles


def best_by_trying_all(turns):
    found = []
    for extra in range(4):
        for audit in itertools.product("DIKR", repeat=len(turns) + extra):
            if audit.count("I") == extra and (result := outcome(turns, audit)):
                if any(re.fullmatch("(s?(ua)+)?", r) for r in result[1]):
                    found.append((result[0], "".join(audit)))
    return min(found)


def solved(turns, size):
    blocks = [turns[i : i + size] for i in range(0, len(turns), size)]
    ways = [block_ways(b) for b in blocks]
    cost, path, ending = chained([[vars(w) for w in b] for b in ways])
    return cost, "".join(next(w.audit for w in b if (w.entry, w.exit) == p) for b, p in zip(ways, path)) + ending


def test_cheapest_audit_and_ties_equal_trying_all():
    chance = random.Random(5)
    for _ in range(150):
        turns = "".join(chance.choices("suaoSUAOx", [2, 5, 5, 1, 1, 2, 2, 1, 2], k=chance.randint(1, 5)))
        assert solved(turns, 99) == solved(turns, 2) == solved(turns, 1) == best_by_trying_all(turns), turns


def test_blocks_do_not_change_long_audits():
    chance = random.Random(6)
    turns = "".join(chance.choices("suaoSUAOx", [1, 5, 5, 1, 1, 2, 2, 1, 2], k=700))
    assert solved(turns, 10_000) == solved(turns, 64) == solved(turns, 7)


def test_reports_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", 1)
    said = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 3, "user", "Where is it?"), (2, 3, "user", "Where is it?"), (2, 6, "assistant", " \n"), (2, 7, "assistant", "In the"),
        (3, None, None, None), (None, 1, "user", "Lost."), (None, None, "assistant", "Well."),
    ]
    table = spark.createDataFrame([(*row, "other") for row in said], "conv_id long, turn long, role string, text string, edit string")
    report, repaired = repaired_conversations(table)
    rows = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 11, "KDDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 6, "IKKI"),
    }
    texts = {}
    for r in repaired.orderBy("place", "step").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:Where is it?", "assistant:In the"] and texts[None] == ["user:", "assistant:Well.", "user:Lost.", "assistant:"]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_empty_table(spark):
    report, repaired = repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
