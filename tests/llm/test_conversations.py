"""Conversation repair compared with trying all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from storelens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, row string, segment string"


def expected(rows):
    """Report and digest by a search over all roles and places, for short conversations."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    # Cheapest edits for each reached string of role initials, up to a length that no optimum exceeds.
    longest = len(rows) + 4
    grammar = {""} | {"s" * system + "ua" * n for system in (0, 1) for n in range(1, longest // 2 + 1)}
    prefixes = {x[:i] for x in grammar for i in range(len(x) + 1)}
    found = {"": (0, "", ())}

    def put(held, key, value):
        if key in prefixes and (key not in held or value[:2] < held[key][:2]):
            held[key] = value

    def inserts(held):
        for key in sorted(prefixes, key=len):
            if key in held:
                for role in ("user", "assistant"):
                    cost, audit, out = held[key]
                    put(held, key + role[0], (cost + 5, audit + "I", (*out, f"{role}:")))
        return held

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for key, (cost, audit, out) in inserts(dict(found)).items():
            put(after, key, (cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                put(after, key + role[:1] if role else "?", (cost + extra, audit + "K", (*out, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    put(after, key + other[0], (cost + 1 + extra, audit + "R", (*out, f"{other}:{text}")))
        found = after
    cost, audit, out = min(v for k, v in inserts(found).items() if k in grammar)
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), hashlib.sha256("\n".join(out).encode()).hexdigest()


def made_up(n=250):
    rng = random.Random(11)
    roles = ["system", "user", "assistant", "user", "assistant", None, "", "tool"]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Long. " * 2000]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.") for _ in range(rng.randint(1, 7))] for i in range(n)}


@pytest.mark.parametrize("stretch", [1000, 2])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    held = made_up()
    rows = [(i, *r, "x", "y") for i, turns in held.items() for r in turns]
    reports, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    got = {r.conv_id: (tuple(r[1:]), digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in reports.collect()}
    assert got == {i: expected(turns) for i, turns in held.items()}


def test_one_conversation_over_many_partitions(spark):
    """All rows are of one conversation, so it is parsed in stretches by several tasks."""
    rows = [(None, i, ["user", "assistant"][i % 2], "Same." if i % 500 < 2 else f"Line {i}.", "x", "y") for i in range(20_000)]
    rows += [rows[7]] * 300
    reports, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6))
    report = reports.collect()
    assert len(report) == 1 and report[0].duplicate == 378 and report[0].cost == 2 * 378 and repaired.count() == 20_000 - 78
    assert report[0].audit.count("D") == 378 and report[0].gaps == 0


def test_no_turns(spark):
    reports, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
