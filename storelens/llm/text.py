"""Fast passes over the texts of an Arrow column with numpy.

A column of strings is read as one array of UTF-8 bytes with row offsets, in
blocks of bounded size, so that tasks neither build a Python string per word
nor hold more than one block's working arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z replaced by a-z; all other characters stay as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 4 << 20
#: For steps whose working arrays take many times a block's size.
SMALL_BLOCK_BYTES = 1 << 18

# A fixed odd multiplier and its inverse modulo 2**64, for hashes that can be
# taken of any slice of a text from running sums.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
# One fixed random 64-bit value per byte.
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows as (first row, bytes, offsets); a null text is empty.

    A block holds at most ``max_bytes``, or one row that is longer.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def spread_pieces(text: Column, most: int, pieces: int = 10) -> Column:
    """A text of at most ``most`` characters as it is; of a longer one, pieces from its start to its end."""
    size = most // pieces - 1
    piece = lambda i: F.substr(text, (i * (F.length(text) - size) / (pieces - 1)).cast("int") + 1, F.lit(size))
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), piece), " "))


def word_bounds(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than those ``outside`` (white space by default)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _powers(n: int, step: int) -> np.ndarray:
    out = np.full(n + 1, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def powers(n: int, step: int = _STEP) -> np.ndarray:
    """``step`` to the powers 0 to ``n`` at least, modulo 2**64."""
    if len(_cache.get(step, ())) <= n:
        _cache[step] = _powers(max(n, 2 * len(_cache.get(step, ()))), step)
    return _cache[step]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``, the same for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data))[: len(data)], out=sums[1:])
    inner = (sums[ends] - sums[starts]) * powers(len(data), _BACK)[starts]
    return mix(inner + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values, in order."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(_STEP) + hashes[i : i + n])
    return out
