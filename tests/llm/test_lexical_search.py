"""Ranked search compared with scoring every document. The texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from storelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, id string, query string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, most=50):
    held = [(i, Counter(terms(t))) for i, t in docs]
    count, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(x for _, c in held for x in c)
    out = []
    for item, text in items.items():
        rows = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * count // max(length, 1)
            weight = lambda x: math.floor(1000 * math.log((2 * count + 2) / (2 * df[x] + 1)))
            score = sum(weight(x) * (10**9 * c[x] // (1000 * c[x] + 20 * m)) for x in set(terms(text)) if c[x])
            if score > 0 and i is not None:
                rows.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(rows)[:most], 1)]
    return out


def made_up(seed=5):
    rng = random.Random(seed)
    words = [f"w{int(i)}" for i in range(300)] + ["Émile", "naïve", "日本", "don't", "x-y", "A_b"]
    pick = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, pick(rng.choice([0, 3, 40, 200]))) for i in range(400)] + [(900, None), (901, ""), (902, "w1 " * 20000), (None, "w1 w2 w3")]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [docs[3]]  # ties and a repeated row
    items = {i: pick(rng.choice([1, 5, 30, 120])) for i in range(25)} | {50: None, 51: "...", 52: "unheard"}
    return docs, items


@pytest.mark.parametrize("cells, characters", [(1 << 23, 1 << 19), (5000, 900)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, cells, characters):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", characters)
    docs, items = made_up()
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in docs], SCHEMA).repartition(3)
    queries = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, number string")
    got = sorted(tuple(r) for r in lexical_search.rank_documents(df, queries).collect())
    assert got == sorted(scored(docs, items))


def test_empty_tables_and_repeated_queries(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "red hen"), (3, "owl")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "fox"), (7, "hen"), (7, "hen")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_groups_below_the_last_listed_score_are_not_evaluated():
    rng = np.random.default_rng(2)
    parts = np.where(rng.random((6, 5000)) < 0.3, rng.integers(90, 100, (6, 5000)), 0).astype(np.int32)
    best = lexical_search.Best(10)
    evaluated = lexical_search.rank_block(parts, np.arange(5000), np.arange(6), np.arange(1, 7), best)
    every = np.arange(1, 7) @ parts
    assert evaluated < 500 and best.scores.tolist() == sorted(every.tolist(), reverse=True)[:10]
