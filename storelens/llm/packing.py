"""Packing documents into fixed-length token sequences for training.

Each partition keeps a fixed number of open windows while its documents stream
by. A document's full windows are emitted at once; the rest goes whole into the
open window that it fills best. When none fits, the fullest window is emitted:
as it is if it is nearly full, else topped up with the head of the document. The
windows still open at the end of the partitions are merged in a second step.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import stored, table

WINDOW = 4096
OPEN_WINDOWS = 16
#: Free tokens that an emitted window may keep.
SLACK = WINDOW // 100
#: Partitions whose leftover windows are merged together.
MERGED_PARTITIONS = 64
#: Words, and parts of words, whose ids a worker remembers.
REMEMBERED = 300_000

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level BPE vocabularies write for each byte: printable ones stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()
#: How the tokenizer divides lower-case text before it applies its merges.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}\x09-\x0d\x20\x85\xa0]+")


def token_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class PartEncoder(dict):
    """Token ids, as little-endian bytes, of the parts that merges stay within."""

    def __init__(self, tokenizer):
        super().__init__()
        self.model = tokenizer.model

    def __missing__(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = token_bytes([t.id for t in self.model.tokenize(letters)])
        if len(part) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class WordEncoder(dict):
    """Token ids, as little-endian bytes, of strings without spaces.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words. Rare words share their parts; words outside
    the Latin blocks, or with what could be a special token, go through the tokenizer
    as a whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.parts = PartEncoder(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if "<|" not in word and (word.isascii() or max(word) < "\u0250"):
            lower = word.lower()
            stem = lower.rstrip(".,")
            parts = [stem, lower[len(stem) :]] if stem.isalpha() else PARTS.findall(lower)
            ids = b"".join(map(self.parts.__getitem__, parts))
        else:
            ids = token_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer, kept by the worker process."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


class OpenWindows:
    """A fixed number of partly filled windows, ordered by free space."""

    def __init__(self, limit: int = OPEN_WINDOWS):
        self.limit = limit
        self.free: list[tuple[int, int]] = []  # free tokens, window
        self.held: dict[int, list[tuple]] = {}
        self.made = 0

    def put(self, size: int, piece: tuple) -> None:
        """Put a piece into the window that it fills best; there must be one, or room to open one."""
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            free, window = WINDOW, self.open()
        self.held[window].append((*piece, WINDOW - free))
        insort(self.free, (free - size, window))

    def open(self) -> int:
        self.made += 1
        self.held[self.made] = []
        return self.made

    def fits(self, size: int) -> bool:
        return len(self.free) < self.limit or self.free[-1][0] >= size

    def emit(self) -> tuple[int, list[tuple]]:
        """Close the fullest window."""
        _, window = self.free.pop(0)
        return window, self.held.pop(window)


def pack(documents: Iterable[tuple[object, bytes]], limit: int = OPEN_WINDOWS) -> Iterator[tuple[bool, int, list[tuple]]]:
    """Windows as (left open at the end, number, pieces) from (id, token bytes) pairs.

    A piece is (id, start, length, CRC-32 of its token bytes, the document's tokens, offset).
    """
    windows = OpenWindows(limit)
    for key, ids in documents:
        total, start = len(ids) // 4, 0

        def piece(size: int) -> tuple:
            return key, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), total

        while start < total:
            size = min(WINDOW, total - start)
            if size == WINDOW:
                number = windows.open()
                del windows.held[number]
                yield False, number, [(*piece(size), 0)]
            elif windows.fits(size):
                windows.put(size, piece(size))
            else:
                free = windows.free[0][0]
                if free <= SLACK:
                    yield False, *windows.emit()
                    continue
                size = free
                windows.put(size, piece(size))
                yield False, *windows.emit()
            start += size
    for number, pieces in windows.held.items():
        yield True, number, pieces


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def merge_leftovers(pieces: DataFrame) -> DataFrame:
    """Pack the pieces of windows that partitions left open, without cutting them.

    Groups of a fixed number of partitions are packed apart, so that no task's share
    grows with the table.
    """

    def merge(key, pdf):
        windows = OpenWindows(1 << 62)
        pdf = pdf.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True], kind="stable", ignore_index=True)
        for i, size in enumerate(pdf["length"].tolist()):
            windows.put(size, (i,))
        for number, held in windows.held.items():
            at = [i for i, _ in held]
            pdf.loc[at, "sequence_id"] = (1 << 62) + (int(key[0]) << 32) + number
            pdf.loc[at, "offset"] = [offset for _, offset in held]
        return pdf

    return pieces.groupBy(F.shiftright("sequence_id", 32 + MERGED_PARTITIONS.bit_length() - 1)).applyInPandas(merge, pieces.schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of at most 4096 tokens.

    Every document's ids, with ``end_id`` after them, lie in exactly one piece each:
    ``start`` and ``length`` within the document, ``sequence_id`` and ``offset`` in
    the sequence. A null text counts as empty and gives one piece with ``end_id``.
    Repeated rows are packed as often as they occur; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    end = end_id.to_bytes(4, "little")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = word_encoder(tokenizer.value), TaskContext.get().partitionId() << 32
        kind = []

        def documents():
            for batch in batches:
                kind[:] = [batch.column(0).type]
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield key, encoder.encode(text.as_py() or "") + end

        placed = ((*p[:-1], first + number, p[-1], left) for left, number, pieces in pack(documents()) for p in pieces)
        head = next(placed, None)
        if head is not None:
            names = ["id", *(x.split()[0] for x in PIECE.split(", ")), "left_open"]
            schema = pa.schema(list(zip(names, [kind[0], *[pa.int64()] * 6, pa.bool_()])))
            yield from _batches((x for part in ([head], placed) for x in part), schema)

    kind = rows.schema["id"].dataType.simpleString()
    placed = stored(rows.mapInArrow(place, f"id {kind}, {PIECE}, left_open boolean"), "packing")
    done = placed.where(~F.col("left_open")).drop("left_open")
    merged = merge_leftovers(placed.where("left_open").drop("left_open"))
    return done.unionByName(merged).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed with the 49k-word BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, location, "documents"), os.path.join(folder, "word_bpe_49k.json"))
