"""Nearest neighbours from one-bit codes of randomly rotated vectors.

A vector's direction is rotated at random and kept as one bit for each dimension, with
the length of the vector and how well the bits match its direction. From these the inner
product with any query is estimated without bias, and its error is bounded with high
probability. Only vectors whose least possible distance lies below the greatest possible
one of the best so far are compared exactly, on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import table

#: Components of the vectors searched by one task and of its queries, and the fewest parts.
PART, BLOCK, FEWEST_PARTS = 1 << 23, 1 << 20, 12
#: Standard deviations of the estimate within which the true inner product is taken to lie.
BOUND = 1.5


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and the match between bits and direction."""
    length = np.sqrt((vectors**2).sum(1))
    turned = vectors @ turn / length[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def squared_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return ((vectors - query) ** 2).sum(1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[list, list, list]:
    """For each query the ``most`` nearest vectors of other ids, as flat (query, id, distance) lists."""
    size = vectors.shape[1]
    turn = rotation(size)
    bits, length, match = encode(vectors, turn)
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    error = BOUND * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(size - 1, 1))
    found: tuple[list, list, list] = [], [], []
    for start in range(0, len(queries), 64):
        part = queries[start : start + 64]
        reach = np.sqrt((part**2).sum(1))
        inner = ((part @ turn).astype(np.float32) @ signs.T) / match
        for q, own, r, estimate in zip(part, query_ids[start : start + 64], reach, inner):
            middle, slack = length**2 + r * r - 2 * length * estimate, 2 * length * r * error
            middle[ids == own] = np.inf
            first = min(2 * most, len(ids)) - 1
            likely = np.argpartition(middle, first)[: first + 1]
            likely = likely[middle[likely] < np.inf]
            reached = np.sort(squared_distances(vectors[likely], q))[:most].max(initial=0) if len(likely) >= most else np.inf
            chosen = np.flatnonzero((middle - slack <= reached) & (middle < np.inf))
            chosen = np.union1d(chosen, likely)
            distance = np.sqrt(squared_distances(vectors[chosen], q))
            best = np.lexsort((ids[chosen], distance))[:most]
            found[0].extend([own] * len(best))
            found[1].extend(ids[chosen[best]])
            found[2].extend(distance[best])
    return found


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``most`` nearest vectors of each query, by Euclidean distance.

    ``queries`` has the same columns; a vector of the query's own id is no neighbour.
    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the distance;
    ties go to the smaller id. Vectors that are null, zero or with null or non-finite
    components take no part; those of another length than the query are no neighbours.
    Repeated rows are listed as often as they occur. Other columns are not read. Each task
    searches one part of the vectors for one block of the queries; both have a bounded size.
    """

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_column].cast("long").alias("id"), df[vector_column].cast("array<double>").alias("v"))
        usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return rows.where(F.col("id").isNotNull() & usable)

    rows, asked = sound(vectors), sound(queries)
    components = lambda df: df.agg(F.coalesce(F.sum(F.size("v")), F.lit(0))).first()[0]
    parts = max(FEWEST_PARTS, -(-components(rows) // PART))
    blocks = max(1, -(-components(asked) // BLOCK))

    def one_of(number: int) -> Column:
        return F.array(F.pmod(F.xxhash64("id"), F.lit(number)))

    def every(number: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))

    def dealt(df: DataFrame, part: Column, block: Column, asks: bool) -> DataFrame:
        placed = df.select("id", "v", F.explode(part).alias("part"), block.alias("blocks"))
        return placed.select(F.size("v").alias("size"), "part", F.explode("blocks").alias("block"), "id", "v", F.lit(asks).alias("asks"))

    rows = dealt(rows, one_of(parts), every(blocks), False)
    asked = dealt(asked, every(parts), one_of(blocks), True)
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def find(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        asks = part["asks"].to_numpy()
        ids = part["id"].to_numpy()
        flat = part["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return schema.empty_table()
        found = search(flat[asks], ids[asks], flat[~asks], ids[~asks], most)
        return pa.table([pa.array(x, f.type) for x, f in zip(found, schema)], schema=schema)

    near = rows.unionByName(asked).groupBy("size", "part", "block").applyInArrow(find, "query_id long, id long, score double")
    best = near.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "id"))), 1, most).alias("best"))
    best = best.select("query_id", F.posexplode("best").alias("at", "near"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias(id_column), F.col("near.score").alias("score"))


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, location, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
