"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Pieces are dealt over groups of bounded
size, and each group is packed by itself: every piece first goes where it fits best, then
a local search moves documents out of the emptiest sequence. It moves one document, or
exchanges one or two for one of another sequence, whenever that increases the sum of the
squared fills, until the sequence is empty or no such step is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.packing import WINDOW, word_encoder
from storelens.llm.tables import stored, table

#: Pieces that are packed together, about.
GROUP = 16_384


def best_fit(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, and the fills, when every piece in turn goes where it leaves least room."""
    bins = np.empty(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(WINDOW + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for i, size in enumerate(lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = WINDOW, len(fills)
            fills.append(0)
        fills[at] += size
        bins[i] = at
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins, np.array(fills, np.int64)


def _exchange(lengths: np.ndarray, bins: np.ndarray, fills: np.ndarray, source: int) -> bool:
    """Move as many tokens as one step can from ``source`` to a fuller sequence, if any step can.

    As the other sequence is at least as full, the sum of the squared fills grows.
    """
    room = np.where(fills >= fills[source], WINDOW - fills, 0)
    room[source] = 0
    own = np.flatnonzero(bins == source).tolist()
    singles = {int(lengths[i]): (i,) for i in own}
    for size, given in sorted(singles.items(), reverse=True):
        if room.max(initial=0) >= size:
            target = int(np.argmin(np.where(room >= size, room, WINDOW)))
            bins[given[0]] = target
            fills[target] += size
            fills[source] -= size
            return True
    room_of = room[bins]
    pairs = {int(lengths[i] + lengths[j]): (i, j) for a, i in enumerate(own) for j in own[:a]}
    for offers in (singles, pairs):
        gain = 0
        for size, given in offers.items():
            gains = size - lengths
            gains[(gains > room_of) | (gains < 0)] = 0
            k = int(np.argmax(gains))
            if gains[k] > gain:
                gain, moved, taken = int(gains[k]), given, k
        if gain:
            target = bins[taken]
            bins[list(moved)] = target
            bins[taken] = source
            fills[target] += gain
            fills[source] -= gain
            return True
    return False


def fewest_sequences(lengths: np.ndarray) -> np.ndarray:
    """A sequence number for each piece; the pieces of a sequence have at most 4096 tokens together.

    The search ends when no packing could have fewer sequences, or when every sequence
    was tried and none can be emptied.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    bins, fills = best_fit(lengths)
    fewest = -(-int(lengths.sum()) // WINDOW)
    untried = np.ones(len(fills), bool)
    while untried.any() and np.count_nonzero(fills) > fewest:
        source = int(np.argmin(np.where(untried, fills, WINDOW + 1)))
        untried[source] = False
        while fills[source] and _exchange(lengths, bins, fills, source):
            pass
    out = np.empty_like(bins)
    out[order] = bins
    return out


def offsets_within(sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each piece's offset when the pieces of a sequence follow one another in row order."""
    order = np.argsort(sequences, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(sequences[order]) != 0]
    out = np.empty_like(lengths)
    out[order] = before - before[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return out


PIECE = "piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The documents' token ids cut at every 4096th, as rows with an own number, ``unit``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, unit = word_encoder(tokenizer.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * WINDOW)):
                    part = ids[at : at + 4 * WINDOW]
                    pieces.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            values = np.array(pieces, np.int64).reshape(-1, 5)
            units = unit + np.arange(len(values))
            unit += len(values)
            ids = batch.column(0).take(pa.array(values[:, 0]))
            columns = [ids, pa.array(values[:, 1].astype(np.int32)), *map(pa.array, values[:, 2:].T.copy()), pa.array(units)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "unit"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, {PIECE}, unit long")


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents and their places in as few sequences of at most 4096 tokens as can be found.

    Every document's ids, with ``end_id`` after them, stay together; only longer ones are
    cut, into pieces of 4096 tokens and a shorter last one. ``sequence_id`` and ``offset``
    say where a piece lies. Texts of any length are encoded whole, one at a time. A null
    text counts as empty and gives one piece with ``end_id``. Repeated rows are packed as
    often as they occur, an empty table gives no rows, and other columns, whatever their
    names, are not read.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, end_id, id_column, text_column), "best_fit")
    short = pieces.where(F.col("length") < WINDOW)
    groups = -(-short.count() // GROUP) or 1
    short = short.withColumn("sequence_id", F.pmod(F.xxhash64("unit"), F.lit(groups))).withColumn("offset", F.lit(0).cast("long"))

    def place(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequences = fewest_sequences(lengths)
        placed = [group["sequence_id"].to_numpy() * (1 << 32) + sequences, offsets_within(sequences, lengths)]
        return pa.table([*group.columns[:-2], *map(pa.array, placed)], names=group.column_names)

    placed = short.groupBy("sequence_id").applyInArrow(place, short.schema)
    full = pieces.where(F.col("length") == WINDOW).withColumn("sequence_id", F.col("unit") + F.lit(1 << 62)).withColumn("offset", F.lit(0).cast("long"))
    return placed.unionByName(full).drop("unit").withColumnRenamed("id", id_column)


def documents_in_fewest_sequences(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed whole with the 49k-word BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_whole_documents(table(spark, location, "documents"), os.path.join(folder, "word_bpe_49k.json"))
