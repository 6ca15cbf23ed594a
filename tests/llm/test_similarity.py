"""Groups of similar documents that are larger than a block, on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.llm import similarity


def edited(words: list[str], places: list[int], mark: str) -> str:
    return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(words))


def expected_groups(texts: list[str]) -> list[int]:
    """The least row that links between any two texts lead to."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if root[a] != root[b] and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("common", [3, 10**9])
def test_groups_of_several_blocks_equal_all_pairs(spark, monkeypatch, common):
    """Copies with one to six changes, of which many link with a few others alone, and texts that share a passage."""
    monkeypatch.setattr(similarity, "BLOCK", 6)
    monkeypatch.setattr(similarity, "COMMON", common)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = [edited(base, rng.sample(range(0, 100, 9), rng.choice([1, 2, 2, 3, 4, 6])), rng.choice("xy")) for _ in range(110)]
    texts += [" ".join([*base[:40], *(f"own{i}.{j}" for j in range(rng.randint(5, 60)))]) for i in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(40)]
    want = expected_groups(texts)
    assert 1 < len(set(want[:110])) < 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in similarity.group_similar(docs).collect()} == dict(enumerate(want))


def test_work_grows_with_a_group_not_its_square(spark, monkeypatch):
    """Sets of a group of near copies are compared in about as many places as there are sets."""
    compared, linked = [], similarity.linked

    def counted(groups, sets):
        compared.append(groups.count())
        return linked(groups, sets)

    monkeypatch.setattr(similarity, "BLOCK", 10)
    monkeypatch.setattr(similarity, "linked", counted)
    base = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, edited(base, [i % 200], f"x{i}.")) for i in range(400)], "doc_id long, text string")
    assert {r.component_id for r in similarity.group_similar(docs).collect()} == {0}
    assert sum(compared) < 5 * 400


def test_a_quarter_of_a_set_is_indexed():
    """Similar sets share enough of it, whichever shingles are common."""
    rng = np.random.default_rng(3)
    for size in (1, 4, 5, 19, 20, 90, 400):
        whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        part = np.sort(rng.permutation(whole)[: -(-4 * size // 5)])
        common = np.sort(rng.permutation(whole)[: size // 2])
        for told in (common, common[:0]):
            counts = np.arange(len(told))
            a, b = (similarity.index_keys(s, told, counts) for s in (whole, part))
            assert len(a) <= size / 4 + 1
            assert len(np.intersect1d(a, b)) >= 1 + len(part) // 20 >= 1 + (size + 1) // 25


def test_a_set_is_sent_to_one_group_of_near_copies(spark, monkeypatch):
    """Near copies that share shingles under several leads are not sent once for each lead."""
    sent, linked = [], similarity.linked

    def counted(groups, sets):
        sent.append(groups.count())
        return linked(groups, sets)

    monkeypatch.setattr(similarity, "linked", counted)
    texts = [edited([f"w{g}.{i}" for i in range(100)], [20 * copy + 10], f"x{copy}.") for g in range(20) for copy in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similarity.group_similar(docs).collect()} == {i: i - i % 5 for i in range(100)}
    assert sum(sent) == 100
