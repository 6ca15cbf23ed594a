"""Search by one-bit codes compared with all distances, on vectors made for the tests."""

from __future__ import annotations

import numpy as np

from storelens.llm import neighbours


def clustered(n: int, size: int = 64) -> np.ndarray:
    rng = np.random.default_rng(6)
    return rng.normal(size=(n // 50, size))[rng.integers(0, n // 50, n)] + 0.3 * rng.normal(size=(n, size))


def test_codes_spare_most_exact_comparisons(monkeypatch):
    vectors, ids = clustered(6000), np.arange(6000)
    compared = []
    exact = neighbours.squared_distances
    monkeypatch.setattr(neighbours, "squared_distances", lambda v, q: compared.append(len(v)) or exact(v, q))
    asked = ids[::100]
    of, found, _ = neighbours.search(vectors[asked], asked, vectors, ids, 10)
    true = {(q, i) for q in asked for i in np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11]}
    assert len(set(zip(of, found)) & true) >= 0.99 * len(true)
    assert sum(compared) < 0.1 * len(asked) * len(ids)


def test_every_length_is_searched_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    monkeypatch.setattr(neighbours, "PART", 2000)
    vectors = {i: v[: 16 if i % 3 else 8] for i, v in enumerate(clustered(600, 16))}
    rows = [(i, v.tolist(), "x", "y", 1) for i, v in vectors.items()]
    df = spark.createDataFrame([*rows, rows[30], rows[31]], "vec_id long, embedding array<double>, id string, part string, size int")
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    repeated = [*vectors, 30, 31]
    right = 0
    for q in range(0, 600, 20):
        near = sorted((float(np.sqrt(((vectors[i] - vectors[q]) ** 2).sum())), i) for i in repeated if i != q and len(vectors[i]) == len(vectors[q]))[:5]
        right += len({i for _, i in near} & {i for _, i in got[q]})
    assert len(got) == 30 and right >= 0.95 * 150
