"""Joining documents whose sets of five-word shingles are 80% alike, without loss.

Two sets of that similarity have at least four fifths of the larger one in common. If all
sets are read in one fixed order of shingles, they therefore share one of the first
``size // 5 + 1``, and with each further one that is read they share one more. About a
quarter of each set is indexed, and sets that share too few of these shingles with others
are left out. The order may be any: shingles that many texts of a sample hold come last,
so common passages bring few candidates.

The other sets that share an indexed shingle meet in groups of bounded size, where a matrix product
of their full contents verifies all pairs at once; only what connects them is returned,
not the pairs. Groups whose sets all meet in another one are left out. A large cluster is dealt into blocks that all hold its lead. Mostly that
connects the whole cluster; the sets that it leaves apart are then compared with all
others. Equal sets are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import maybe_among, stored, table
from storelens.llm.text import LOWER, SMALL_BLOCK_BYTES, mix, slice_hashes, text_blocks, window_hashes, word_bounds

WORDS = 5
#: Texts of the sample that tells common shingles, how many of them hold one, and the most that are told.
SAMPLE, COMMON, MOST_COMMON = 5000, 3, 1 << 20
#: Sets and shingles in a block of a large cluster, and shingles in one step of the matrix product.
BLOCK, BLOCK_SHINGLES, COLUMNS = 1024, 1 << 20, 2048


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    starts, ends, text = word_bounds(data, offsets)
    words = slice_hashes(LOWER[data], starts, ends)
    windows = window_hashes(words, WORDS)
    first = np.searchsorted(text, np.arange(len(offsets))).tolist()
    for a, b in zip(first, first[1:]):
        if b - a < WORDS:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]
        else:
            s = np.sort(windows[a : b - WORDS + 1])
            yield s[np.r_[True, s[1:] != s[:-1]]]


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that stands for a set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _longs(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in arrays]


def common_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample hold, sorted, and the number of those texts."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), SMALL_BLOCK_BYTES):
                for s in shingle_sets(data, offsets):
                    yield pa.RecordBatch.from_arrays(_longs(s), ["shingle"])

    sample = rows.select("text").sample(min(1.0, SAMPLE / max(1, rows.count())), seed=1).distinct()
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON)
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toPandas()
    shingle = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found["count"].to_numpy(np.int64)[order]


def index_keys(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a sorted set: rare ones first, then by their counts.

    Two similar sets share at least ``1 + size // 20`` of them, by the size of the smaller set.
    """
    needed = len(shingles) // 5 + 1 + len(shingles) // 20
    if not len(common):
        return shingles[:needed]
    place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    is_common = common[place] == shingles
    rare = shingles[~is_common][:needed]
    if len(rare) == needed:
        return rare
    rest, count = shingles[is_common], counts[place[is_common]]
    return np.r_[rare, rest[np.argsort(count, kind="stable")][: needed - len(rare)]]


def describe_sets(rows: DataFrame) -> DataFrame:
    """Size and hash of each document's set: ``id``, ``n_shingles``, ``owner`` (null if empty).

    ``text_hash`` is a hash of the text. ``keys`` has the set's index keys; copies within a
    task have none.
    """
    common = rows.sparkSession.sparkContext.broadcast(common_shingles(rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2), SMALL_BLOCK_BYTES):
                sizes, owners, keys = [], [], []
                for s in shingle_sets(data, offsets):
                    owner = set_hash(s) if len(s) else None
                    sizes.append(len(s))
                    owners.append(owner)
                    keys.append(s[:0] if owner is None or owner in seen else index_keys(s, *common.value))
                    seen.add(owner)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), _longs(np.concatenate(keys))[0])
                ids, hashes = (batch.column(i).slice(row, len(sizes)) for i in (0, 1))
                columns = [ids, hashes, pa.array(sizes, pa.int64()), pa.array(owners, pa.int64()), keys]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "n_shingles", "owner", "keys"])

    return rows.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, n_shingles long, owner long, keys array<long>")


def meetings(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Of rows (key, owner, size): key, owner, size and first row of each run of sets that share a key.

    A run ends where the next larger set has more than five fourths of the size, since no two
    sets from both sides can be similar. Sets that are alone in a run are left out.
    """
    parts = [[c.to_numpy() for c in b.columns] for b in batches] or [[np.zeros(0, np.int64)] * 3]
    key, owner, size = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)] if len(key) else order
    order = order[np.lexsort((owner[order], size[order], key[order]))]
    key, owner, size = key[order], owner[order], size[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner, size = key[new], owner[new], size[new]
    starts = np.ones(len(key), bool)
    starts[1:] = (key[1:] != key[:-1]) | (5 * size[:-1] < 4 * size[1:])
    first = np.flatnonzero(starts)
    length = np.diff(np.append(first, len(key)))
    several = np.repeat(length > 1, length)
    length = length[length > 1]
    return key[several], owner[several], size[several], np.cumsum(length) - length


def shared_keys(index: DataFrame) -> DataFrame:
    """The rows (key, owner, size) of ``index`` whose key other sets of like size have, once each."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(_longs(*meetings(batches)[:3]), ["key", "owner", "size"])

    return index.repartition("key").mapInArrow(share, "key long, owner long, size long")


def promising_keys(shared: DataFrame) -> DataFrame:
    """The rows of ``shared`` of sets that share as many keys as a similar set would need."""
    # A similar set has at least four fifths of the size.
    enough = shared.groupBy("owner", "size").count().where("count >= 1 + (size + 1) div 25").select("owner")
    return shared.join(enough, "owner", "left_semi").select("key", "owner", "size")


def clusters(index: DataFrame) -> DataFrame:
    """(cluster, owner, size) of sets of like size that share a key of ``index``.

    The least of the sets that meet at a key leads them, and all keys that the same set leads
    make up one cluster, so copies that share many keys meet once. The lead itself has no row.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owner, size, first = meetings(batches)
        if len(first):
            least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(owner))))
            met = np.unique(np.stack([least, owner, size])[:, least != owner], axis=1)
            yield pa.RecordBatch.from_arrays(_longs(*met), ["cluster", "owner", "size"])

    return index.repartition("key").mapInArrow(lead, "cluster long, owner long, size long").distinct()


def candidate_sets(rows: DataFrame, described: DataFrame, members: DataFrame) -> DataFrame:
    """``owner`` and ``shingles`` of the sets that occur in ``members``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), SMALL_BLOCK_BYTES):
                sets = [s for s in shingle_sets(data, offsets) if len(s)]
                columns = [pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "shingles"])

    owners = members.select("owner").union(members.select("cluster")).distinct()
    # One text of each set is enough.
    texts = described.groupBy("owner").agg(F.min("text_hash").alias("text_hash")).join(owners, "owner", "left_semi").select("text_hash")
    marked = maybe_among(rows.select("text", F.xxhash64("text").alias("text_hash")), "text_hash", texts)
    sets = marked.where("_maybe").select("text").mapInArrow(read, "owner long, shingles binary")
    return sets.groupBy("owner").agg(F.first("shingles").alias("shingles"))


def dealt_members(members: DataFrame) -> DataFrame:
    """``members`` with their ``block`` and the number of ``blocks`` of their cluster."""
    needed = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    # Few clusters can be larger than a block, so their list is short.
    large = members.groupBy("cluster").agg(F.ceil(needed).alias("blocks")).where("blocks > 1")
    dealt = members.join(F.broadcast(large), "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    return dealt.select("cluster", "owner", F.pmod(F.xxhash64("owner"), "blocks").alias("block"), "blocks")


def outer_clusters(dealt: DataFrame) -> DataFrame:
    """``dealt`` without clusters whose sets, the lead included, all meet in one other block."""
    small = dealt.where("blocks = 1")
    homes = small.groupBy("owner").agg(F.min("cluster").alias("home"))
    within = small.join(homes, "owner").groupBy("cluster").agg(F.min("home").alias("home"), F.max("home").alias("last")).where("home = last")
    inner = within.join(homes.withColumnRenamed("owner", "cluster"), ["cluster", "home"]).select("cluster")
    return dealt.where("blocks > 1").unionByName(small.join(inner, "cluster", "left_anti"))


def _each(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def groups_with_lead(dealt: DataFrame) -> DataFrame:
    """(cluster, i, j, owner): each block of a cluster together with the cluster's lead."""
    leads = dealt.select("cluster", "block").distinct().select("cluster", "block", F.col("cluster").alias("owner"))
    return dealt.select("cluster", "block", "owner").union(leads).select("cluster", F.col("block").alias("i"), F.col("block").alias("j"), "owner")


def groups_of_rest(dealt: DataFrame, roots: DataFrame) -> DataFrame:
    """(cluster, i, j, owner): in clusters of several blocks, the sets apart from most others, with all of them."""
    large = dealt.where("blocks > 1").join(roots, F.col("owner") == F.col("node"), "left").withColumn("root", F.coalesce("root", "owner"))
    sizes = large.groupBy("cluster", "root").agg(F.count("*").alias("sets"), F.first("blocks").alias("blocks"))
    most = sizes.groupBy("cluster").agg(
        F.max(F.struct("sets", "root"))["root"].alias("main"),
        F.ceil((F.sum("sets") - F.max("sets")) / F.sum("sets") * F.first("blocks")).alias("parts")).where("parts > 0")
    large = large.join(most, "cluster")
    apart = large.where("root <> main").select("cluster", F.pmod(F.xxhash64("owner"), "parts").alias("i"), _each("blocks").alias("j"), "owner")
    return apart.union(large.select("cluster", _each("parts").alias("i"), F.col("block").alias("j"), "owner"))


def similar_members(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links lead to, from counts of the shingles that any two have in common."""
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    alike = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    np.fill_diagonal(alike, True)
    first = np.arange(len(sets))
    while True:
        near = np.array([first[x].min() for x in alike])
        near = near[near]
        if (near == first).all():
            return first
        first = near


def linked(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) for sets that links within a group connect."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(group: pa.Table) -> pa.Table:
        owners = group["owner"].to_numpy()
        first = similar_members([np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]])
        moved = owners != owners[first]
        return pa.table([pa.array(owners[moved]), pa.array(owners[first[moved]])], schema=schema)

    return groups.join(sets, "owner").groupBy("cluster", "i", "j").applyInArrow(verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of undirected links (a, b); the root is the smallest node reachable.

    Each turn a node takes the smallest root of its neighbours, and then that root's own.
    """
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "similarity")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "similarity")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        next_ = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        own = roots.select(F.col("node").alias("via"), F.col("root").alias("further"))
        next_ = stored(next_.join(own, "via").select("node", "old", F.least("via", "further").alias("root")), "similarity")
        if next_.where("old <> root").isEmpty():
            return next_.select("node", "root")
        roots = next_.select("node", "root")


def similar_sets(rows: DataFrame, described: DataFrame) -> DataFrame:
    """(node, root) of all sets that have a similar one."""
    shared = stored(shared_keys(described.select(F.explode("keys").alias("key"), "owner", F.col("n_shingles").alias("size"))), "similarity")
    # Without the sets that this leaves out, others may share too few keys as well.
    members = stored(clusters(promising_keys(shared_keys(promising_keys(shared)))), "similarity")
    dealt = stored(outer_clusters(stored(dealt_members(members), "similarity")), "similarity")
    # Sets take much more room than their keys: they go straight from the texts to their groups.
    links = stored(linked(groups_with_lead(dealt), candidate_sets(rows, described, dealt)), "similarity")
    roots = components(links)
    if dealt.where("blocks > 1").isEmpty():
        return roots
    rest = stored(groups_of_rest(dealt, roots), "similarity")
    if rest.isEmpty():
        return roots
    more = stored(linked(rest, candidate_sets(rows, described, rest)), "similarity")
    return roots if more.isEmpty() else components(links.union(more))


def group_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's number of shingles and its group: one row per input row.

    ``component_id`` is the smallest id that links of at least 80% similarity reach,
    the document's own included. Words are runs without white space, A-Z in lower case;
    a text of fewer than five words is one shingle. Texts that are null or without words
    are linked with nothing. Sets are compared by 64-bit hashes of their shingles.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    described = stored(describe_sets(rows), "similarity")
    owners = described.where("owner is not null").groupBy("owner").agg(F.min("id").alias("least_id"))
    roots = similar_sets(rows, described)
    owners = owners.join(roots, F.col("owner") == F.col("node"), "left").select("owner", "least_id", F.coalesce("root", "owner").alias("root"))
    owners = stored(owners, "similarity")
    least = owners.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = stored(owners.join(least, "root").select("owner", "component_id"), "similarity")
    return described.join(groups, "owner", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def distinct_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of similar documents, that of the smallest id, with all columns.

    Of rows that repeat an id one stays. Rows without an id stay.
    """
    groups = group_similar(docs, id_column, text_column)
    ids = stored(groups.groupBy(F.col(id_column).alias("_id")).agg(F.min("component_id").alias("_group"), F.count("*").alias("_rows")), "similarity")
    is_kept = F.col("_group") == F.col("_id")
    # Most rows surely stay. The texts of the others alone are shuffled to tell which do.
    marked = maybe_among(docs, id_column, ids.where(~is_kept | (F.col("_rows") > 1)).select("_id"))
    unsure = marked.where("_maybe").drop("_maybe")
    kept = ids.where(is_kept).select("_id")
    chosen = unsure.join(kept, unsure[id_column] == kept["_id"], "left_semi").dropDuplicates([id_column])
    return marked.where("not _maybe").drop("_maybe").unionByName(chosen)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return group_similar(table(spark, location, "documents"))
