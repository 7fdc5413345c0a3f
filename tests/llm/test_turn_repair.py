"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallyspark.llm import turn_repair
from tallyspark.llm.turn_repair import conversation_hashes, repair_conversations

TURNS = "chunk int, conv_id long, turn long, role string, text string"


def faults_of(rows):
    """The first fault of each turn."""
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest_repair(rows):
    """Cost, audit and turns of the cheapest repair: states are the roles so far, as the pattern sees them."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    role = {"u": "user", "a": "assistant"}
    faults = faults_of(rows)
    best = {"": (0, "", ()), "a": (0, "", ()), "u": (3, "I", (("assistant", ""),)), "s": (6, "II", (("user", ""), ("assistant", "")))}
    for (name, text), fault in zip(reversed(rows), reversed(faults), strict=True):
        ways = defaultdict(list)
        extra = 3 if fault == "truncated" else 0
        for state, allowed in after.items():
            cost, audit, turns = best[state]
            ways[state].append((cost + 4, "D" + audit, turns))
            if fault in ("blank", "duplicate"):
                continue
            for initial, then in allowed.items():
                cost, audit, turns = best[then]
                if name[:1] == initial:
                    ways[state].append((cost + extra, "K" + audit, ((name, text), *turns)))
                if initial != "s":
                    ways[state].append((cost + extra + 3, "R" + audit, ((role[initial], text), *turns)))
        best = {state: min(found) for state, found in ways.items()}
        for _ in range(3):
            for state, allowed in after.items():
                for initial, then in allowed.items():
                    if initial != "s":
                        cost, audit, turns = best[then]
                        best[state] = min(best[state], (cost + 3, "I" + audit, ((role[initial], ""), *turns)))
    return best[""]


@pytest.fixture(scope="module")
def chats():
    """Made-up chats, broken in every way: blank, repeated and cut texts, odd roles, missing and shared numbers."""
    pick = random.Random(11)
    rows = []
    for conv_id in range(60):
        length = 300 if conv_id == 0 else pick.randint(1, 14)
        for k in range(length):
            role = pick.choice(["user", "assistant"]) if pick.random() < 0.3 else ("user", "assistant")[k % 2]
            if conv_id % 7 == 1:
                role = "user"
            if pick.random() < 0.1:
                role = pick.choice(["system", "tool", None, ""])
            text = pick.choice([f"Text {pick.randint(0, 99)}.", f"Ü{k}?\n", f"cut {k}", "  \t", "", None, "Same!"])
            rows.append((k, conv_id, None if pick.random() < 0.05 else k + k // 5, role, text))
    return rows + [(0, None, 1, "user", "Lost."), (0, 99, None, None, None)]


@pytest.mark.parametrize("chunk_bits", [1, 3, 16])
def test_repair_equals_a_search(spark, chats, chunk_bits):
    # Fewer than 80 turns lie in one partition here, so the longest chat is cut between partitions as well.
    repair = repair_conversations(spark.createDataFrame(chats, TURNS), chunk_bits=chunk_bits)
    found = {r.conv_id: r for r in repair.conversations.collect()}
    hashes = dict(map(tuple, conversation_hashes(repair.turns).collect()))
    by_chat = defaultdict(list)
    for _, conv_id, turn, role, text in chats:
        if conv_id is not None:
            by_chat[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(by_chat)
    for conv_id, rows in by_chat.items():
        rows.sort()
        numbers = [turn for known, turn, _, _ in rows if known]
        rows = [row[2:] for row in rows]
        cost, audit, turns = cheapest_repair(rows)
        faults, r = faults_of(rows), found[conv_id]
        assert (r.cost, r.audit) == (cost, audit), conv_id
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()
        assert hashes.get(conv_id, hashlib.sha256(b"").hexdigest()) == digest


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], TURNS))
    assert repair.conversations.count() == repair.turns.count() == conversation_hashes(repair.turns).count() == 0


def test_chunk_runs_agree_with_plain_ones():
    pick = random.Random(4)
    tables = turn_repair.cost_tables()
    for codes in [[4] * 50, [8] * 3] + [[pick.randrange(16) for _ in range(pick.randint(1, 40))] for _ in range(50)]:
        plain = []
        for vector in range(len(tables.before)):
            for code in reversed(codes):
                vector = tables.before[vector][code]
            plain.append(vector)
        assert turn_repair.vectors_in_front(codes) == plain
