"""Scoring texts with a class-based bigram model.

Words fall into classes by exchange clustering: each word moves to the class that most
raises the likelihood of the class bigrams, until few words move. This starts with the
most frequent words one by one and all others in groups that share their last letters.
Then every other word moves to the class that fits best between the classes that stand
before and after it in the texts. The probability of a word is that of its class after the class before, times that of the word
within its class. Counts of all training texts enter the model. Those of frequent words
are sent to every task (their number is bounded); the others are joined.

Texts are read twice, to count the words and to write every text as word numbers. All
later passes read those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import remainder, stored, table
from storelens.llm.text import LOWER, slice_hashes, text_blocks, word_bounds

#: Words clustered one by one, groups of others, and classes.
WORDS, GROUPS, CLASSES = 767, 256, 48
UNITS = WORDS + GROUPS + 1
#: At most so many words have their counts in every task.
FREQUENT = 1 << 20
SWEEPS = 6
#: Turns in which the words outside the first clustering move.
TURNS = 2
#: Weight of a class's own frequency against what follows a class.
PRIOR = 5.0
END = np.uint64(1)  # the hash that stands for the end of a text


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, spelling group and text of each word, with an end after each text."""
    low = LOWER[data]
    starts, ends, text = word_bounds(data, offsets)
    before = np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0).astype(np.int64)
    group = (low[ends - 1] * 31 + before * 17) % GROUPS
    texts = np.arange(len(offsets) - 1)
    at = np.searchsorted(text, texts, "right")
    return np.insert(slice_hashes(low, starts, ends), at, END), np.insert(group, at, 0), np.insert(text, at, texts)


def look_up(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return at, keys[at] == words


def word_counts(rows: DataFrame) -> DataFrame:
    """(word, group, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                words, group, _ = tokens(data, offsets)
                word, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(group[first]), pa.array(n)], ["word", "group", "n"])

    return rows.select("text").mapInArrow(count, "word long, group long, n long").groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n"))


def coded(rows: DataFrame, words: np.ndarray, numbers: np.ndarray) -> DataFrame:
    """``rows`` with ``codes`` and ``rare`` for ``text``, both as little-endian bytes.

    A word among ``words`` (sorted) has its number as code, another one -1 less its
    spelling group; ``rare`` has the hashes of those others.
    """
    model = rows.sparkSession.sparkContext.broadcast((words, numbers.astype(np.int32)))

    def slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        size = values.dtype.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * size), pa.py_buffer(values.tobytes())]).cast(pa.binary())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers = model.value
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                found, group, text = tokens(data, offsets)
                at, common = look_up(words, found)
                codes = (-1 - group).astype(np.int32)
                codes[common] = numbers[at[common]]
                texts = np.arange(len(offsets))
                columns = [slices(codes, np.searchsorted(text, texts)), slices(found[~common], np.searchsorted(text[~common], texts))]
                others = [c[first : first + len(offsets) - 1] for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*columns, *others], ["codes", "rare", *batch.schema.names[1:]])

    others = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    ordered = rows.select("text", *(c for c in rows.columns if c != "text"))
    return stored(ordered.mapInArrow(code, ", ".join(["codes binary", "rare binary", *others])), "language_model")


def coded_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, codes, their offsets and the hashes of the rare words of blocks of coded texts."""
    for first, data, offsets in text_blocks(batch.column(0)):
        rare = next(text_blocks(batch.column(1)[first : first + len(offsets) - 1], 1 << 62))[1]
        yield first, data.view("<i4").astype(np.int64), offsets // 4, rare.view("<u8").astype(np.uint64)


def of_words(values: np.ndarray, codes: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    """The value of each word with a number, and ``other`` for the rest."""
    return np.where(codes >= 0, np.r_[values, 0][np.maximum(codes, 0)], other)


def bigrams(texts: DataFrame, kinds: np.ndarray, size: int, end: int, groups: int | None = None) -> np.ndarray:
    """How often words of each kind follow those of each other one; the start of a text follows an end.

    ``kinds`` has the kind of each numbered word. The kind of a rare one is its spelling group
    after ``groups``; without that, pairs with rare words are left out.
    """
    model = texts.sparkSession.sparkContext.broadcast(kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, codes, _, _ in coded_blocks(batch):
                kind = of_words(model.value, codes, -1 if groups is None else groups - 1 - codes).astype(np.int64)
                before = np.r_[end, kind[:-1]]
                both = (kind >= 0) & (before >= 0)
                total += np.bincount(before[both] * size + kind[both], minlength=size * size)
        pair = np.flatnonzero(total)
        for i in range(0, len(pair), 1 << 16):
            part = pair[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "n"])

    pairs = texts.select("codes", "rare").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    return out.reshape(size, size)


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, by exchange clustering on how often units follow each other."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    n = follows.sum(0)
    order = np.argsort(-n, kind="stable")
    of = np.empty(len(n), np.int64)
    of[order] = np.arange(len(n)) % classes
    member = np.eye(classes)[of]
    both = member.T @ follows @ member
    left, right = both.sum(1), both.sum(0)
    for _ in range(sweeps):
        moved = 0
        for u in order[n[order] > 0]:
            a, own = of[u], follows[u, u]
            after = np.bincount(of, follows[u], classes)
            before = np.bincount(of, follows[:, u], classes)
            after[a] -= own
            before[a] -= own
            both[a] -= after
            both[:, a] -= before
            both[a, a] -= own
            out, into = after.sum() + own, before.sum() + own
            left[a] -= out
            right[a] -= into
            rows, columns = f(both + after) - f(both), f(both + before[:, None]) - f(both)
            corner = np.diag(both)
            gain = rows.sum(1) + columns.sum(0) - np.diag(rows) - np.diag(columns) + f(corner + after + before + own) - f(corner)
            gain -= f(left + out) - f(left) + f(right + into) - f(right)
            b = int(np.argmax(gain))
            moved += b != a
            of[u] = b
            both[b] += after
            both[:, b] += before
            both[b, b] += own
            left[b] += out
            right[b] += into
        if moved < len(n) // 100:
            break
    return of


def fitting_classes(texts: DataFrame, classes: np.ndarray, settled: np.ndarray, groups: np.ndarray, spelt: np.ndarray, both: np.ndarray, end: int, rare: bool) -> DataFrame:
    """(word, class) with the class that fits best between each word's neighbours.

    Places the numbered words that are not ``settled``, or with ``rare`` all others, which
    are then known by their hashes. Rare neighbours tell nothing; a word that has only such
    ones stays in the class of its spelling group, ``spelt``.
    """
    share = (both.sum(0) + 1) / (both.sum() + CLASSES)
    follow = np.log((both + PRIOR * share) / (both.sum(1, keepdims=True) + PRIOR) / share)
    fit = np.r_[follow, follow.T, 1e-6 * np.eye(CLASSES)]  # by class before, class after, and spelling
    model = texts.sparkSession.sparkContext.broadcast((classes, settled, groups, spelt, fit))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, settled, groups, spelt, _ = model.value
        for batch in batches:
            for _, codes, _, hashes in coded_blocks(batch):
                kind = of_words(classes, codes, -1).astype(np.int64)
                at = np.flatnonzero(codes < 0 if rare else of_words(~settled, codes, False))
                found, group = (hashes.view(np.int64), -1 - codes[at]) if rare else (codes[at], groups[codes[at]])
                before, after = np.r_[end, kind[:-1]][at], np.r_[kind[1:], end][at]
                other = 2 * CLASSES + spelt[group]
                word, place = np.unique(found, return_inverse=True)
                code = np.r_[np.where(before < 0, other, before), np.where(after < 0, other, CLASSES + after)]
                pair, n = np.unique(np.r_[place, place] * len(fit) + code, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word[pair // len(fit)]), pa.array(pair % len(fit) + n * len(fit))], ["word", "seen"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = model.value[-1]
        for batch in batches:
            seen = batch.column(1).flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            counts = np.bincount(row * len(fit) + seen % len(fit), seen // len(fit), len(batch) * len(fit)).reshape(-1, len(fit))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((counts @ fit).argmax(1))], ["word", "class"])

    seen = texts.select("codes", "rare").mapInArrow(contexts, "word long, seen long").groupBy("word").agg(F.collect_list("seen").alias("seen"))
    return stored(seen.mapInArrow(choose, "word long, class long"), "language_model")


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text, one row per input row.

    Learns from all texts whose fold is not ``held_out``. Tokens are the words, A-Z in
    lower case, and one end; a null text is empty and has only the end. ``base_score`` is
    that of single words with one added to each count; ``score`` is the model's. Both give
    all words never seen in training together the probability of one word more.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    known = rows.where(remainder(F.col("id"), folds) != held_out)
    counts = stored(word_counts(known), "language_model")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    n, v = totals["n"], totals["v"]
    discount = (totals["once"] + 0.5) / (totals["once"] + 2 * totals["twice"] + 1)
    is_frequent = (F.col("n") * FREQUENT > n) | (F.col("word") == int(END))
    frequent = counts.where(is_frequent).select("word", "group", "n").toPandas()
    frequent["word"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    # Words are numbered from the most frequent one on.
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, numbers, groups = frequent["word"].to_numpy(np.uint64), frequent["n"].to_numpy(float), frequent["group"].to_numpy(np.int64)
    by_hash = np.argsort(words)
    texts = coded(rows.withColumn("known", F.coalesce(remainder(F.col("id"), folds) != held_out, F.lit(True))), words[by_hash], by_hash)
    known = texts.where("known")
    settled = (np.arange(len(words)) < WORDS) | (words == END)
    units = np.where(settled, np.cumsum(settled) - 1, WORDS + 1 + groups)
    last = int(units[words == END][0]) if len(words) else 0
    of = exchange_classes(bigrams(known, units, UNITS, last, WORDS + 1))
    start = int(of[last])

    classes, spelt = of[units], of[WORDS + 1 :]
    both = bigrams(known, classes, CLASSES, start)
    for _ in range(TURNS if not settled.all() else 0):
        moved = fitting_classes(known, classes, settled, groups, spelt, both, start, False).toPandas()
        classes = classes.copy()
        classes[moved["word"].to_numpy(np.int64)] = moved["class"]
        both = bigrams(known, classes, CLASSES, start)
    rare = counts.where(~is_frequent).select("word", "n")
    if v > len(words):
        rare = stored(rare.join(fitting_classes(known, classes, settled, groups, spelt, both, start, True), "word"), "language_model")
    else:
        rare = rare.withColumn("class", F.lit(0).cast("long"))

    # Tokens and distinct words of each class. Rare words follow others as their class does.
    frequent_size = np.bincount(classes, numbers, CLASSES)
    class_size, class_kinds = frequent_size + 1, np.bincount(classes, minlength=CLASSES).astype(float)
    for r in rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_size[r["class"]] += r["n"]
        class_kinds[r["class"]] += r["v"]
    both *= class_size / np.maximum(frequent_size, 1)
    share = class_size / class_size.sum()
    step = np.log10((both + PRIOR * share) / (both.sum(1, keepdims=True) + PRIOR)) - np.log10(class_size)
    unseen = np.log10(discount * class_kinds + 1)
    model = spark.sparkContext.broadcast((numbers, classes, spelt, step))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, classes, spelt, step = model.value
        base_log, own_log = np.log10((numbers + 1) / (n + v + 1)), np.log10(np.maximum(numbers - discount, 1e-9))
        for batch in batches:
            rows_ = batch.column(2).to_numpy()
            for first, codes, offsets, hashes in coded_blocks(batch):
                m = len(offsets) - 1
                text = np.repeat(np.arange(m), np.diff(offsets))
                common, kind = codes >= 0, of_words(classes, codes, -1).astype(np.int64)
                here, ids = rows_[first : first + m], batch.column(3)[first : first + m]
                new = np.zeros(len(codes), bool)
                new[offsets[:-1]] = True
                before = np.where(new, start, np.r_[start, kind[:-1]])
                value = np.where(common & (before >= 0), step[before, kind], 0) + of_words(own_log, codes, 0)
                base = np.bincount(text, of_words(base_log, codes, 0), m)
                none = pa.array(np.full(m, -1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here), ids, pa.array(~here), none, none, none, none, pa.array(np.diff(offsets)), pa.array(np.bincount(text, common, m).astype(np.int64)), pa.array(base), pa.array(np.bincount(text, value, m))], names)
                # Words whose class is joined, with their place and the classes beside them.
                rare = np.flatnonzero(~common)
                after = np.where(np.r_[new[1:], True], -1, np.r_[kind[1:], -1])
                none, zero = pa.array(np.zeros(len(rare), np.int64)), pa.array(np.zeros(len(rare)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here[text[rare]]), pa.nulls(len(rare), ids.type), pa.array(hashes.view(np.int64)), pa.array(rare), pa.array(before[rare]), pa.array(after[rare]), pa.array(spelt[-1 - codes[rare]]), none, none, zero, zero], names)

    names = ["row", "id", "word", "place", "before", "after", "spelt", "n_tokens", "n_known", "base_score", "score"]
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    id_type = rows.schema["id"].dataType.simpleString()
    parts = numbered.select("codes", "rare", "row", "id").mapInArrow(score, f"row long, id {id_type}, word long, place long, before long, after long, spelt long, n_tokens long, n_known long, base_score double, score double")
    parts = parts.join(rare, "word", "left").withColumn("class", F.coalesce("class", "spelt"))
    parts = parts.withColumn("last", F.lag("class").over(Window.partitionBy("row").orderBy("place")))
    is_word, seen = F.col("place") >= 0, F.coalesce("n", F.lit(0))
    at = lambda values, i: F.get(F.array(*map(F.lit, values)), i.cast("int"))
    steps = step.ravel().tolist()
    into = at(steps, F.when(F.col("before") >= 0, F.col("before")).otherwise(F.col("last")) * CLASSES + F.col("class"))
    out = F.when(F.col("after") >= 0, at(steps, F.col("class") * CLASSES + F.col("after"))).otherwise(0.0)
    own = F.when(seen > 0, F.log10(seen - discount)).otherwise(at(unseen.tolist(), F.col("class")))
    sums = parts.groupBy("row").agg(
        F.max("id").alias("id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & (seen > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.when(is_word, F.log10((seen + 1) / F.lit(float(n + v + 1)))).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(is_word, into + out + own).otherwise(0.0)).alias("score"),
    )
    return sums.select(
        F.col("id").alias(id_column), (remainder(F.col("id"), folds) == held_out).alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(table(spark, location, "documents"))
