"""How often the mix takes documents, on rows that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from storelens.llm import mixing


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Share by weight; fix every source above its limit and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * unit > most * sizes[s]}
        for s in above or free:
            out[s] = min(weight[s] * unit, most * sizes[s])
        left -= sum(out[s] for s in above)
        free = free - above if above else set()
    return out


def few_long_documents(first_id: int, source: str) -> list[tuple]:
    """A source that has half of its words in twelve documents."""
    return [(first_id + i, "w " * (1000 + 200 * i if i < 12 else 100), source) for i in range(300)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 20, 50, 300]), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    rows += few_long_documents(1000, "c") + [(2000, "w " * 9000, "e"), *[(2001 + i, "w " * 10, "e") for i in range(50)]]
    return rows + [(3000, None, "a"), (3001, "", "d"), rows[0], rows[0]]


@pytest.mark.parametrize("share", [0.4, 1.5, 1.9])
def test_targets_equal_repeated_sharing_and_are_met(spark, rows, share):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixing.mix_sources(docs, share=share).collect():
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = plain_targets(sizes, share=share)
    assert target == {s: pytest.approx(want[s]) for s in sizes}
    # Nothing can make up for a document that is nearly all of its source.
    assert all(abs(taken[s] - target[s]) <= (9000 if s == "e" else 300) for s in sizes)


def test_every_document_is_taken_at_its_rate(spark):
    """Over many sources of the same make, long and short documents alike."""
    sources = 400
    rows = [r for k in range(sources) for r in few_long_documents(1000 * k, f"s{k}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter()
    for r in mixing.mix_sources(docs, weights=(1,), share=1.3).select("doc_id", "copies").collect():
        copies[r.doc_id % 1000] += r.copies
    rates = [copies[i] / sources for i in range(300)]
    assert abs(sum(rates[:12]) / 12 - 1.3) < 0.03 and abs(sum(rates[12:]) / 288 - 1.3) < 0.03
    assert all(abs(rate - 1.3) < 0.12 for rate in rates)  # over five standard errors


def test_the_mix_repeats_whole_rows(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, size string, cell int")
    copies = Counter()
    for r in mixing.mix_sources(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}
