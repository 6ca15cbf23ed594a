"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (one to three bytes of lower-case
UTF-8) that occur in both, whatever their number: a blended-spectrum presence
kernel. A kernel ridge regression for each language against the rest is fitted on a
bounded sample, expressed over a few landmark texts (Nyström). Scoring multiplies
batches of presence vectors with the landmarks' n-grams times their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import bounded_sample, remainder, table
from storelens.llm.text import LOWER, spread_pieces, text_blocks

BUCKETS = 1 << 15
LONGEST = 3
#: Texts scored at once.
BATCH = 64
#: The sample that the model is fitted on: texts for each language, and how much is taken of each (in characters).
SAMPLE, SAMPLE_LENGTH, LANDMARKS = 300, 20_000, 48
RIDGE = 1e-4
#: How fast the score nears 1 as the best language leads.
SHARPNESS = 4.0
NO_LANGUAGE = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with 1 for each n-gram bucket that occurs in it."""
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    flat = out.reshape(-1)
    low = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) * BUCKETS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes up to the text's end
    code = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        code = code[: len(low) - n + 1] * np.uint32(257) + low[n - 1 :] + np.uint32(1)
        bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - 15)
        inside = left[: len(bucket)] >= n
        flat[(row[: len(bucket)] + bucket)[inside]] = 1
    return out


def scaled_presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Presence vectors of unit length, in batches of texts."""
    for _, data, offsets in text_blocks(column):
        for i in range(0, len(offsets) - 1, BATCH):
            part = offsets[i : i + BATCH + 1]
            x = presence(data[part[0] : part[-1]], part - part[0])
            yield x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def fit_languages(texts: list[str], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages, and each n-gram's weight for each of them."""
    names = sorted(set(languages))
    if not names:
        return [], np.zeros((BUCKETS, 0), np.float32)
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == i)[:LANDMARKS] for i in range(len(names))])
    landmarks = np.concatenate(list(scaled_presence(pa.array([texts[i] for i in chosen]))))
    kernel = np.concatenate([x @ landmarks.T for x in scaled_presence(pa.array(texts))]).astype(float)
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    gram = (landmarks @ landmarks.T).astype(float)
    system = kernel.T @ kernel + RIDGE * len(texts) * gram + 1e-8 * np.eye(len(gram))
    return names, landmarks.T @ np.linalg.solve(system, kernel.T @ targets).astype(np.float32)


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The language of every text, one row per input row.

    Learns from documents with a language whose fold is not ``held_out``. A text that is
    null or has no letters is ``und`` with score 0, as is every text if there is nothing
    to learn from. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), docs[lang_column].alias("lang"))
    known = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (remainder(F.col("id"), folds) != held_out))
    sample = bounded_sample(known, "lang", SAMPLE, "id").select(spread_pieces(F.col("text"), SAMPLE_LENGTH).alias("text"), "lang", "id").toPandas().sort_values(["id", "text"])
    names, weights = fit_languages(sample["text"].tolist(), sample["lang"].tolist())
    model = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            letters = np.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], bool)
            margins = np.concatenate([np.zeros((0, len(names)), np.float32), *(x @ model.value for x in scaled_presence(texts))])
            if names:
                odds = np.exp(SHARPNESS * (margins - margins.max(1, keepdims=True)))
                best, sure = margins.argmax(1), odds.max(1) / odds.sum(1)
            else:
                best, sure, letters = np.zeros(len(texts), int), np.zeros(len(texts)), letters & False
            found = [names[i] if ok else NO_LANGUAGE for i, ok in zip(best.tolist(), letters.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(np.where(letters, sure, 0).astype(float))], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.select("id", "text").mapInArrow(score, f"id {kind}, lang_pred string, score double")
    return out.select(F.col("id").alias(id_column), (remainder(F.col("id"), folds) == held_out).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of all documents."""
    return identify_languages(table(spark, location, "documents"))
