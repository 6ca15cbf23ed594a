"""Ranking all documents for each of a set of queries by the terms they share.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as
a-z. A first pass counts, for the terms of the queries, the documents that hold them. A
second one ranks. Within a block of documents, the bitmaps of a query's terms give each
document a mask of the terms it holds. Documents with equal masks form a group, and no
document of a group can score more than its terms' largest contributions add up to.
Groups are evaluated from the highest such maximum down, until the next one is below the
score of the last document that would be listed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import table
from storelens.llm.text import LOWER, slice_hashes, text_blocks, word_bounds

#: Bytes that separate terms: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Characters of queries that are ranked in one pass over the documents, about.
QUERY_CHARACTERS = 1 << 19
#: Cells of the table of terms and documents that a task fills at a time.
CELLS = 1 << 23
#: Documents that are evaluated at a time, at least, when groups are gone through.
STEP = 64


@dataclass
class Queries:
    """Queries as positions in the sorted hashes of all their terms, with the terms' weights."""

    terms: np.ndarray
    items: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0  # documents with a term
    length: int = 0  # terms of all documents, repeats included


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of a block of texts, and its row."""
    starts, ends, rows = word_bounds(data, offsets, SEPARATORS)
    return slice_hashes(LOWER[data], starts, ends), rows


def read_queries(rows: list[tuple[object, str | None]]) -> tuple[list, Queries]:
    """Query ids and the terms of each; rows with the same id are one query."""
    held: dict[object, list[np.ndarray]] = defaultdict(list)
    for block, data, offsets in text_blocks(pa.array([text for _, text in rows], pa.string())):
        hashes, at = terms_of(data, offsets)
        for i in range(len(offsets) - 1):
            held[rows[block + i][0]].append(hashes[at == i])
    items = {key: np.unique(np.concatenate(parts)) for key, parts in held.items()}
    items = {key: terms for key, terms in items.items() if len(terms)}
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *items.values()]))
    return list(items), Queries(terms, [np.searchsorted(terms, x) for x in items.values()])


def matches(queries: Queries, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms per document, and (document, term, occurrences) of the queries' terms in a block."""
    hashes, rows = terms_of(data, offsets)
    lengths = np.bincount(rows, minlength=len(offsets) - 1)
    at = np.searchsorted(queries.terms, hashes)
    at[at == len(queries.terms)] = 0
    hit = queries.terms[at] == hashes
    cells, counts = np.unique(rows[hit] * len(queries.terms) + at[hit], return_counts=True)
    return lengths, cells // len(queries.terms), cells % len(queries.terms), counts


def with_statistics(docs: DataFrame, queries: Queries) -> Queries:
    """``queries`` with the weights of their terms over all texts of ``docs`` (one column, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        totals = np.zeros(len(q.terms) + 2, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                lengths, _, terms, _ = matches(q, data, offsets)
                totals[:-2] += np.bincount(terms, minlength=len(q.terms))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["term", "n"])

    totals = np.zeros(len(queries.terms) + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    *held, documents, length = totals.tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held]
    return Queries(queries.terms, queries.items, np.array(weights, np.int64), documents, length)


class Best:
    """The highest-scoring documents of one query so far, equal scores by ascending id."""

    def __init__(self, limit: int):
        self.limit = limit
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must have to be listed."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.r_[self.scores, scores[good]], np.r_[self.ids, ids[good]]
        order = np.lexsort((ids, -scores))[: self.limit]
        self.scores, self.ids = scores[order], ids[order]


def rank_block(parts: np.ndarray, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Add a block's documents to ``best``; returns how many had to be evaluated.

    ``parts`` holds what each term (row) counts in each document (column) before weighting,
    0 where it is missing.
    """
    own = parts[terms]
    bitmaps = np.packbits(own > 0, axis=0)
    wide = np.zeros((len(ids), -(-len(bitmaps) // 8) * 8), np.uint8)
    wide[:, : len(bitmaps)] = bitmaps.T
    keys = wide.view(np.uint64 if wide.shape[1] == 8 else np.dtype((np.void, wide.shape[1])))[:, 0]
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    highest = (own.max(axis=1).astype(np.int64) * weights) @ (own[:, first] > 0)
    order = np.argsort(-highest[group], kind="stable")
    falling = -highest[group[order]]
    at = 0
    while at < len(order) and -falling[at] >= best.least:
        stop = np.searchsorted(falling, falling[min(at + STEP, len(order)) - 1], "right")
        docs = order[at:stop]
        best.add(weights @ own[:, docs].astype(np.int64), ids[docs])
        at = stop
    return at


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 50, id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id") -> DataFrame:
    """The ``most`` highest-scoring documents of each query, as query id, rank, document id and score.

    ``queries`` has an id and a ``text``. All documents take part with their whole texts,
    however long. A null text has no terms; a query without terms, or an empty table, gives
    no rows. Rows with the same query id are one query. Repeated documents are listed as
    often as they occur. A document whose id is null counts for the weights but cannot be
    listed. Equal scores rank by ascending id. Other columns are not read. Terms are told
    apart by 64-bit hashes.

    Queries are ranked in blocks of bounded size, each in two passes over the documents.
    """
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    asked = queries.select(queries[query_column].alias("query"), queries["text"].alias("text"))
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS)
    kind = asked.schema["query"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"query {kind}, id long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        out = out.unionByName(_rank_block_of_queries(rows, part, most, kind))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = out.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")


def _rank_block_of_queries(docs: DataFrame, rows: list[tuple], most: int, kind: str) -> DataFrame:
    """Each task's highest-scoring documents for the queries of ``rows``."""
    spark = docs.sparkSession
    keys, queries = read_queries(rows)
    if not keys:
        return spark.createDataFrame([], f"query {kind}, id long, score long")
    shared = spark.sparkContext.broadcast(with_statistics(docs.select("text"), queries))
    names = spark.createDataFrame(list(enumerate(keys)), f"number long, query {kind}")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = [Best(most) for _ in q.items]
        columns = max(1, CELLS // len(q.terms))
        for batch in batches:
            ids = batch.column(0)
            listed, ids = ids.is_valid().to_numpy(False), ids.fill_null(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                lengths, docs_, terms, counts = matches(q, data, offsets)
                m = 50 + 50 * lengths * q.documents // max(q.length, 1)
                value = 1_000_000_000 * counts // (1000 * counts + 20 * m[docs_])
                value[~listed[row + docs_]] = 0
                for start in range(0, len(lengths), columns):
                    a, b = np.searchsorted(docs_, [start, start + columns])
                    held, columns_of = np.unique(docs_[a:b], return_inverse=True)
                    parts = np.zeros((len(q.terms), len(held)), np.int32)
                    parts[terms[a:b], columns_of] = value[a:b]
                    for item, b_ in zip(q.items, best):
                        if len(held):
                            rank_block(parts, ids[row + held], item, q.weights[item], b_)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        found = [np.concatenate([getattr(b, x) for b in best]) for x in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(number), *map(pa.array, found)], ["number", "id", "score"])

    found = docs.mapInArrow(rank, "number long, id long, score long")
    return found.join(F.broadcast(names), "number").select("query", "id", "score")


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(table(spark, location, "documents"), table(spark, location, "benchmark"))
