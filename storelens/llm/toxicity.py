"""Toxicity scores from subword embeddings.

A passage of a few words is the average of the vectors of its words' character
n-grams, so misspelt words share most of their vectors with the words meant. A
linear softmax on that average tells toxic passages; vectors and softmax are trained
jointly. A document is as toxic as its most toxic passage, so a long text hides
nothing. Training first weighs all passages of a labelled document alike, then
follows the one that scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import bounded_sample, remainder, table
from storelens.llm.text import LOWER, spread_pieces, text_blocks

BUCKETS, DIMENSIONS = 1 << 17, 8
LENGTHS = (3, 4, 5)
PASSAGE_WORDS = 6
#: Neutral vectors that join every average, so that a few letters alone decide little.
NEUTRAL = 20
#: The sample that the model is fitted on: documents for each label, and how much is taken of each (in characters).
SAMPLE, SAMPLE_LENGTH = 1200, 3000
WARM_UP, STEPS, RATE = 10, 50, 0.3
THRESHOLD = 0.3

# Letters, digits and all bytes of other characters make words; the rest separates them.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def passages(data: np.ndarray, offsets: np.ndarray, step: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded lower-case bytes (0 between words), and start and text of each passage in them.

    A passage starts at every ``step``-th word of a text.
    """
    texts = len(offsets) - 1
    padded = np.zeros(len(data) + texts + 1, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), np.diff(offsets))
    padded[place] = np.where(_IN_WORD[data], LOWER[data], 0)
    starts = np.flatnonzero((padded[1:] > 0) & (padded[:-1] == 0))  # the gap before each word
    text = np.searchsorted(offsets[:-1] + np.arange(texts), starts, "right") - 1
    first = np.searchsorted(text, np.arange(texts))
    chosen = (np.arange(len(starts)) - first[text]) % step == 0
    return padded, starts[chosen], text[chosen]


def subwords(padded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the bucket of the n-gram at each place, and whether it lies within a word and its gaps."""
    wide = padded.astype(np.uint32)
    gap = np.r_[0, np.cumsum(padded == 0)]
    for n in LENGTHS:
        size = max(0, len(padded) - n + 1)
        code = np.full(size, n, np.uint32)
        for i in range(n):
            code = code * np.uint32(0x01000193) + wide[i : i + size]
        bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(2654435761)) >> np.uint32(32 - 17)
        yield bucket, gap[n - 1 : n - 1 + size] == gap[1 : 1 + size]


def fit_toxicity(texts: list[str], labels: list[int], seed: int = 5) -> tuple[np.ndarray, float]:
    """Each bucket's pull towards the toxic class, and the bias."""
    score = np.zeros(BUCKETS)
    if len(set(labels)) < 2:
        return score, -4.0 if not any(labels) else 4.0
    buckets, owners, of, made = [], [], [], 0
    for row, data, offsets in text_blocks(pa.array(texts)):
        padded, starts, text = passages(data, offsets)
        for bucket, valid in subwords(padded):
            at = np.flatnonzero(valid)
            buckets.append(bucket[at])
            owners.append((np.searchsorted(starts, at, "right") - 1 + made).astype(np.int32))
        of.append(text + row)
        made += len(starts)
    bucket, owner, of = np.concatenate(buckets), np.concatenate(owners), np.concatenate(of)
    sizes = np.bincount(owner, minlength=made) + NEUTRAL
    kept = np.unique(of)
    first = np.searchsorted(of, kept)
    truth = np.asarray(labels, float)[kept]
    per_text = np.diff(np.r_[first, made])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.log(max(truth.mean(), 1e-3) / max(1 - truth.mean(), 1e-3))
    seen, steps = np.full((BUCKETS, 1), 1e-10), np.full(softmax.shape, 1e-10)
    for step in range(STEPS):
        axis = softmax[:, 1] - softmax[:, 0]
        logits = np.bincount(owner, (vectors @ axis)[bucket], made) / sizes
        if step < WARM_UP:
            weight = np.repeat(1 / per_text, per_text)
            logit = np.add.reduceat(logits, first) / per_text
        else:
            logit = np.maximum.reduceat(logits, first)
            weight = (logits == np.repeat(logit, per_text)).astype(float)
        error = 1 / (1 + np.exp(-(logit + bias))) - truth
        pull = np.repeat(error, per_text) * weight / sizes
        used = np.flatnonzero(pull)
        gradient = np.bincount(bucket, pull[owner], BUCKETS)[:, None] if len(used) else np.zeros((BUCKETS, 1))
        seen += gradient**2
        turn = vectors.T @ gradient[:, 0]
        turn = np.stack([-turn, turn], 1)
        steps += turn**2
        vectors -= RATE * gradient / np.sqrt(seen) * axis
        softmax -= 0.1 * RATE * turn / np.sqrt(steps)
        bias -= 2 * RATE * error.mean()
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias)


def toxic_scores(data: np.ndarray, offsets: np.ndarray, pulls: np.ndarray, bias: float) -> np.ndarray:
    """The chance that each text of a block is toxic.

    Passages start at every word, so a phrase counts the same wherever it stands.
    """
    padded, starts, text = passages(data, offsets, 1)
    best = np.full(len(offsets) - 1, -np.inf)
    if len(starts):
        total, number = np.zeros(len(padded)), np.zeros(len(padded), np.int64)
        for bucket, valid in subwords(padded):
            total[: len(bucket)] += np.where(valid, pulls[bucket], 0)
            number[: len(bucket)] += valid
        word, last = np.arange(len(starts)), np.searchsorted(text, text, "right")
        whole = (word + PASSAGE_WORDS <= last) | (word == np.searchsorted(text, text))
        begin, end = starts[whole], np.r_[starts, len(padded)][np.minimum(word + PASSAGE_WORDS, last)[whole]]
        total, number = np.r_[0, np.cumsum(total)], np.r_[0, np.cumsum(number)]
        logits = (total[end] - total[begin]) / (number[end] - number[begin] + NEUTRAL)
        np.maximum.at(best, text[whole], logits)
    best[np.isinf(best)] = min(0.0, float(best[np.isfinite(best)].min(initial=0)))
    return 1 / (1 + np.exp(-np.clip(best + bias, -50, 50)))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score and verdict of every text, one row per input row.

    Learns from labelled documents whose fold is not ``held_out``; null labels and texts
    take no part. A text without words gets the score of a neutral passage.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = bounded_sample(known.where(remainder(F.col("labelled"), folds) != held_out), "toxic", SAMPLE, "labelled")
    sample = rows.where("text is not null").join(F.broadcast(known), F.col("id") == F.col("labelled")).select("id", spread_pieces(F.col("text"), SAMPLE_LENGTH).alias("text"), "toxic").toPandas().sort_values(["id", "text"])
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(sample["text"].tolist(), sample["toxic"].tolist()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0), *(toxic_scores(data, offsets, *model.value) for _, data, offsets in text_blocks(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(score, f"id {kind}, score double")
    return out.select(
        F.col("id").alias(id_column), (remainder(F.col("id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(table(spark, location, "documents"), table(spark, location, "labels"))
