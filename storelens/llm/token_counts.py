"""Counting a BPE tokenizer's tokens with a deterministic transducer.

The tokenizer's merge rules are compiled into a finite-state transducer over
characters. The last token of an encoded prefix fixes which tokens may follow,
so a state holds, for every unfinished token that could still be completed, the
token before it and how many tokens lie between. Each transition carries the
change in the number of tokens. States are built when a text first reaches them.

A text is cut into chunks that run through the transducer side by side. Most
chunks begin where no token can cross, so their entry state is known. The others
get a state map (entry state to exit state and count) for every state that the
chunk before can end in, and the maps of neighbouring chunks are composed by a
parallel prefix scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.tables import table
from storelens.llm.text import text_blocks

CHUNK = 128
#: Transitions kept by a worker (16 bytes each, in a table four times as large).
MAX_TRANSITIONS = 1 << 21


class TokenTransducer:
    """Counts the tokens of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size()) if not special(i)}
        self.tokens = {p for p in self.score if self.merged(p) == [p]}
        self.prefixes = {p[:i] for p in self.tokens for i in range(1, len(p))}
        # Symbols 1 to 4 stand for characters outside all longer pieces: they cost that many tokens.
        joined = sorted({c for p in self.score if len(p) > 1 for c in p})
        self.letters = [""] * 5 + joined
        cost = np.full(0x110000, 4, np.int32)
        cost[:0x10000], cost[:0x800], cost[:0x80] = 3, 2, 1
        self.symbol = cost
        for p in self.score:
            if len(p) == 1:
                self.symbol[ord(p)] = 1
        for i, c in enumerate(joined, 5):
            self.symbol[ord(c)] = i
        self.symbol[0x20] = self.symbol[0x2581]  # a space is written as this mark
        self.adjacent = np.zeros((len(self.letters),) * 2, bool)
        for p in self.score:
            s = self.symbol[[ord(c) for c in p]]
            self.adjacent[s[:-1], s[1:]] = True
        self.fits: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first two: after a barrier, and at a text's start."""
        self.ids: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.bits, self.used = 16, 0
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.int64)
        self.state((("", "", 0),))
        self.text_start = self.step(0, int(self.symbol[0x20]))[0]

    def merged(self, piece: str) -> list[str]:
        """The tokens of a short string: join the best-scored neighbours until none is left."""
        parts = list(piece)
        score = self.score
        while len(parts) > 1:
            best, at = max((score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` can come right after the token ``before``."""
        if not before:
            return True
        pair = before, token
        if pair not in self.fits:
            if len(self.fits) > MAX_TRANSITIONS:
                self.fits.clear()
            self.fits[pair] = self.merged(before + token) == [before, token]
        return self.fits[pair]

    def state(self, entries: tuple) -> int:
        if entries not in self.ids:
            self.ids[entries] = len(self.states)
            self.states.append(entries)
        return self.ids[entries]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change in the number of tokens."""
        if symbol < 5:
            return 0, symbol
        letter = self.letters[symbol]
        grown = []
        for text, before, tokens in self.states[state]:
            if not text and before and not self.adjacent[self.symbol[ord(before[-1])], symbol]:
                before = ""
            if not text or text + letter in self.prefixes or text + letter in self.tokens:
                grown.append((text + letter, before, tokens))
        last, change = next((t, n + 1) for t, before, n in grown if t in self.tokens and self.follows(before, t) or len(t) == 1 and t not in self.tokens)
        kept = [(t, before, n - change) for t, before, n in grown if t in self.prefixes]
        return self.state((*kept, ("", last, 0))), change

    def place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if (self.used + len(keys)) * 4 > len(self.keys):
            old = self.keys >= 0
            keys, values = np.r_[self.keys[old], keys], np.r_[self.values[old], values]
            while len(keys) * 4 > 1 << self.bits:
                self.bits += 1
            self.keys, self.values, self.used = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64), 0
        for k, v, at in zip(keys.tolist(), values.tolist(), self.place(keys).tolist()):
            while self.keys[at] >= 0:
                at = (at + 1) & (len(self.keys) - 1)
            self.keys[at], self.values[at] = k, v
            self.used += 1

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The transitions of (state, symbol) keys, building those not seen before."""
        at = self.place(keys)
        found = self.keys[at]
        out = self.values[at]
        open_ = np.flatnonzero(found != keys)
        while len(open_):
            new = open_[self.keys[at[open_]] < 0]
            if len(new):
                fresh = np.unique(keys[new])
                made = [self.step(*divmod(k, len(self.letters))) for k in fresh.tolist()]
                self.insert(fresh, np.array([s * 1024 + n + 512 for s, n in made], np.int64))
                out[open_] = self.look_up(keys[open_])
                return out
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            hit = self.keys[at[open_]] == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit]
        return out

    def run(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token count of each chunk, entered in the given state."""
        order = np.argsort(starts - ends, kind="stable")
        at, length, state = starts[order], (ends - starts)[order], entry[order].astype(np.int64)
        count = np.zeros(len(order), np.int64)
        going = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for i, n in enumerate(going.tolist()):
            step = self.look_up(state[:n] * len(self.letters) + symbols[at[:n] + i])
            state[:n] = step >> 10
            count[:n] += (step & 1023) - 512
        out = np.empty((2, len(order)), np.int64)
        out[:, order] = state, count
        return out[0], out[1]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a block of UTF-8 bytes."""
        if self.used > MAX_TRANSITIONS:
            self.reset()
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        before = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=before[1:])
        offsets = before[offsets]
        symbols = self.symbol[points]
        starts, known = chunk_starts(symbols, offsets, self.adjacent)
        ends = np.r_[starts[1:], len(symbols)]
        entry = np.zeros(len(starts), np.int64)
        first = np.isin(starts, offsets[:-1])
        entry[first] = self.text_start
        totals = self.composed(symbols, starts, ends, entry, known)
        row = np.searchsorted(offsets, starts, "right") - 1
        return np.bincount(row, totals, len(offsets) - 1).astype(np.int64) + (np.diff(offsets) > 0)

    def composed(self, symbols, starts, ends, entry, known) -> np.ndarray:
        """Tokens from each chunk with a known entry to the next such chunk; 0 for the others."""
        chunk = np.arange(len(starts))
        states, counts = self.run(symbols, starts, ends, entry)
        nodes = {"chunk": chunk, "entry": entry, "exit": states, "count": counts}
        width = np.int64(1) << 32
        after = np.r_[~known[1:], False]  # the next chunk needs this one's exit state
        fresh = after
        while fresh.any():
            have = nodes["chunk"] * width + nodes["entry"]
            want = np.unique((nodes["chunk"] + 1)[fresh] * width + nodes["exit"][fresh])
            want = want[~np.isin(want, have)]
            c, e = want // width, want % width
            s, n = self.run(symbols, starts[c], ends[c], e)
            fresh = np.r_[np.zeros(len(have), bool), after[c]]
            nodes = {k: np.r_[v, w] for (k, v), w in zip(nodes.items(), (c, e, s, n))}
        if not after.any():
            return counts
        have = nodes["chunk"] * width + nodes["entry"]
        order = np.argsort(have)
        follow = np.searchsorted(have, (nodes["chunk"] + 1) * width + nodes["exit"], sorter=order)
        end = len(have)
        link = np.r_[np.where(after[nodes["chunk"]], order[np.minimum(follow, end - 1)], end), end]
        total = np.r_[nodes["count"], 0]
        while (link != end).any():  # each turn doubles the number of composed maps
            total, link = total + total[link], link[link]
        return np.where(known, total[: len(starts)], 0)


def chunk_starts(symbols: np.ndarray, offsets: np.ndarray, adjacent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk starts, and whether the state there is known because no token crosses it."""
    barrier = np.flatnonzero(~adjacent[symbols[:-1], symbols[1:]]) + 1
    cuts = np.arange(CHUNK, len(symbols), CHUNK)
    text_end = offsets[np.minimum(np.searchsorted(offsets, cuts, "right"), len(offsets) - 1)]
    near = np.r_[barrier, len(symbols)][np.searchsorted(barrier, cuts)]
    near = np.where(near < np.minimum(cuts + CHUNK, text_end), near, cuts)
    firsts = np.unique(offsets[:-1][np.diff(offsets) > 0])
    starts = np.unique(np.r_[near, firsts])
    return starts, np.isin(starts, firsts) | np.isin(starts, barrier)


_transducers: dict[int, TokenTransducer] = {}


def transducer(model: bytes) -> TokenTransducer:
    """The compiled transducer of a model, kept by the worker process."""
    key = hash(model)
    if key not in _transducers:
        _transducers.clear()
        _transducers[key] = TokenTransducer(model)
    return _transducers[key]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows included. A null text counts as empty: 0
    bytes and 0 tokens. Columns other than the id and the text are not read.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model.value)
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_blocks(batch.column(1)):
                n_bytes.append(np.diff(offsets))
                n_tokens.append(machine.counts(data, offsets))
            tokens = np.concatenate(n_tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_bytes)), pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32k-piece BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, location, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
