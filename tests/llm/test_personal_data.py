"""Personal data told by contexts. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from storelens.llm import personal_data

SCHEMA = "doc_id long, text string, key string, kind string, start string"


def padded(rng: random.Random, middle: str) -> str:
    words = [f"w{rng.randrange(4000):x}ly".translate(str.maketrans("0123456789", "ghijklmnop")) for _ in range(40)]
    return " ".join([*words[:20], middle, *words[20:]])


@pytest.fixture(scope="module")
def planted():
    """Texts with seeds, broken identifiers in the same contexts, and clean texts with and without those contexts."""
    rng = random.Random(9)
    rows, want = [], {}
    for i in range(300):
        rows.append((i, padded(rng, f"reach me on phone +1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} before noon today")))
        rows.append((1000 + i, padded(rng, f"write to mail ann{i}@host{i % 7}.example for details please")))
    for i in range(20):
        number = f"1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}"
        address = f"bob{'abcdefghijklmnopqrst'[i]} at host dot example"
        for doc, kind, text, before, after in [(2000 + i, "phone", number, "é reach me on phone", "before noon today"), (3000 + i, "email", address, "write to mail", "for details please")]:
            rows.append((doc, padded(rng, f"{before} {text} {after}")))
            start = rows[-1][1].index(text)
            want[doc] = f"{kind}:{start}:{start + len(text)}"
    rows += [(4000 + i, padded(rng, rng.choice(["order 1 555 010 1234 pieces", "sit at the table dot", "nothing here"]))) for i in range(100)]
    rows += [(5000, padded(rng, "write to mail everyone for details please")), (5001, padded(rng, "reach me on phone 7 before noon today"))]
    return rows, want


def test_broken_identifiers_are_found_in_known_contexts(spark, planted):
    rows, want = planted
    df = spark.createDataFrame([(*r, "k", "x", "y") for r in rows], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert len(got) == len(rows)
    found = sum(got[doc].spans == spans for doc, spans in want.items())
    assert found >= 0.9 * len(want)
    assert all(got[i].n_added == 0 for i, _ in rows if i not in want)
    clean = personal_data.redact_personal_data(df)
    assert clean.columns == df.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert sum(f"<{spans.split(':')[0]}>" in texts[doc] for doc, spans in want.items()) == found
    assert all(texts[i] == text for i, text in rows if i >= 4000)


def test_odd_texts(spark):
    """Nulls, empty and very long texts, repeated rows, identifiers at both ends of a text."""
    long = "ü 日本 " * 150000 + "a.b@mail.example"
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, "a.b@mail.example"), (5, "a.b@mail.example"), (None, "+1 555 010 1234"), (6, "9" * 200000)]
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    got = sorted((r.doc_id or 0, r.spans, r.n_added) for r in personal_data.find_personal_data(df).collect())
    end = len(long)
    assert got == [(0, "phone:0:15", 0), (1, "", 0), (2, "", 0), (3, "", 0), (4, f"email:{end - 16}:{end}", 0), (5, "email:0:16", 0), (5, "email:0:16", 0), (6, "", 0)]


def test_forms_equal_their_patterns():
    """Each kind's spans equal a plain search with its pattern, on random strings of its signs."""
    rng = random.Random(1)
    plain = [
        (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda s: True),
        (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda s: all(int(x) <= 255 for x in s.split("."))),
        (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda s: 13 <= sum(map(str.isdigit, s)) <= 19 and checksum(s)),
        (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda s: 9 <= sum(map(str.isdigit, s)) <= 15),
    ]
    for signs in ("a1.@-+ é", "0123456789 -", "019.. ", "+12 ().-"):
        for _ in range(1500):
            text = "".join(rng.choices(signs, k=rng.randint(0, 60)))
            want = [(k, m.start(), m.end()) for k, (pattern, holds) in enumerate(plain) for m in pattern.finditer(text) if holds(m[0])]
            assert personal_data.well_formed(text) == want, text


def checksum(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0
