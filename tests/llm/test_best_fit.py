"""Packing whole documents: every token once, no document cut that fits, few sequences.

The texts are made up for the tests.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from storelens.llm import best_fit
from storelens.llm.packing import WINDOW

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, id string, unit string, length string, sequence_id string"


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_pieces_hold_whole_documents(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(best_fit, "GROUP", 40)
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = {0: None, 1: "", 2: " \n", 3: "word " * 9000, 4: "a " * (WINDOW - 1), 5: "日本 🙂 é", 6: "x" * 30000}
    texts |= {i: f"Tom's {i}.\nsome words, " * (i * 7 % 180) for i in range(7, 120)}
    rows = [(i, t, "x", "y", "z", "w") for i, t in texts.items()]
    rows.append(rows[20])
    got = best_fit.pack_whole_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), file).collect()
    repeats, covered, places = Counter(r[0] for r in rows), Counter(), {}
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.start == r.piece * WINDOW and r.length == min(WINDOW, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        covered[r.doc_id] += r.length / repeats[r.doc_id]
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(ids) > r.start
    assert set(covered) == set(texts)
    for i, n in covered.items():
        assert n == len(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids) + 1
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= WINDOW
    assert len(places) <= sum(r.length for r in got) / WINDOW + 5
    assert best_fit.pack_whole_documents(spark.createDataFrame([], SCHEMA), file).count() == 0


def test_search_empties_sequences_that_best_fit_needs():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1200, 2600, 5000)
    sequences = best_fit.fewest_sequences(lengths)
    assert np.bincount(sequences, lengths).max() <= WINDOW
    start = best_fit.best_fit(np.sort(lengths)[::-1])[1]
    assert -(-lengths.sum() // WINDOW) <= len(np.unique(sequences)) < len(start)


def test_small_cases_reach_the_optimum():
    for lengths, fewest in [([], 0), ([4095], 1), ([2048] * 4, 2), ([2049] * 4, 4), ([3000, 2000, 1900, 1096, 196], 2)]:
        assert len(np.unique(best_fit.fewest_sequences(np.array(lengths, np.int64)))) == fewest
