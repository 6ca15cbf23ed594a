"""The corpus operators on small tables built here, compared with plain Python.

The texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import language_model, languages, mixing, neighbours, packing, personal_data, quality, similarity, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string, id string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def corpus(n: int = 240) -> list[tuple]:
    """Texts with nulls, empty and long ones, repeated rows and clashing column names."""
    rng = random.Random(8)
    words = {"en": [f"the{i}ing" for i in range(300)], "de": [f"der{i}ung" for i in range(300)]}
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, " \n\t", "de", None), (3, "日本 🙂 é", "en", "b"), (4, "Aa " * 6000, "en", "b")]
    for i in range(5, n):
        lang = rng.choice(["en", "de"])
        rows.append((i, " ".join(rng.choices(words[lang], k=rng.choice([3, 60, 200]))).replace(" the7ing", "\n"), lang, rng.choice("abc")))
    rows += [(n + i, rows[10 + i][1].upper() + " end", "en", "c") for i in range(20)]
    rows.append(rows[-1])
    return [(*r, "x", "y", "z") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(5, 240)] + [(3, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same_rows(result, n=len(corpus())):
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in corpus()) and len(rows) == n
    return rows


@needs_tokenizers
def test_token_counts_equal_the_tokenizers(docs, empty):
    import sentencepiece

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {r[0]: r[1] or "" for r in corpus()}
    for r in same_rows(token_counts.count_tokens(docs, file, limit=100)):
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(sp.encode(texts[r.doc_id])))
        assert r.over_limit == (r.n_tokens > 100)
    assert token_counts.count_tokens(empty, file).count() == 0
    machine = token_counts.TokenTransducer(open(file, "rb").read())
    rng = random.Random(1)
    odd = ["a" * 5000, " " * 3000, "=-" * 2000] + ["".join(rng.choices("abet shr \n.é日🙂01", k=rng.randint(1, 500))) for _ in range(200)]
    import pyarrow as pa

    got = np.concatenate([machine.counts(d, o) for _, d, o in token_counts.text_blocks(pa.array(odd))])
    assert got.tolist() == [len(x) for x in sp.encode(odd)]


@needs_tokenizers
def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file).collect()
    texts = {r[0]: r[1] or "" for r in corpus()}
    covered, places = Counter(), {}
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    repeats = Counter(r[0] for r in corpus())
    assert all(covered[r.doc_id] == r.doc_tokens * repeats[r.doc_id] for r in rows) and set(covered) == set(texts)
    for pieces in places.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.WINDOW
    assert packing.pack_documents(empty, file).count() == 0


def test_similar_documents_equal_all_pairs(docs, empty):
    sets = {}
    for i, text, *_ in corpus():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    for r in same_rows(similarity.group_similar(docs)):
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id])
    assert similarity.group_similar(empty).count() == 0


def test_mix_meets_targets_and_limits(docs, empty):
    rows = same_rows(mixing.mix_sources(docs))
    total = {}
    for r in rows:
        t = total.setdefault(r.source, [0, 0, r.target, r.source_size])
        t[0] += r.size
        t[1] += r.taken
        assert r.taken == r.copies * r.size <= 2 * r.size
    assert all(t[0] == t[3] and t[2] <= 2 * t[3] + 1e-6 for t in total.values())
    assert math.isclose(sum(t[2] for t in total.values()), 1.5 * sum(t[3] for t in total.values()))
    assert all(abs(t[1] - t[2]) <= 0.05 * t[2] + 200 for t in total.values())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(300)]
    rows[20:40] = [(i, rows[5][1]) for i in range(20, 40)]  # ties
    bad = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [math.nan] * 16)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10).collect()}
    x = np.array([v for _, v in rows])
    for q in range(0, 300, 20):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(300), d)) if i != q][:10]
        assert [got[q, k + 1][0] for k in range(10)] == best and np.allclose([got[q, k + 1][1] for k in range(10)], d[best])
    assert len(got) == 150 and neighbours.nearest(df.limit(0), df).count() == 0


def test_quality_counts_and_tail(spark, docs, labels, empty):
    texts = {r[0]: r[1] or "" for r in corpus()}
    for r in same_rows(quality.judge_documents(docs, labels)):
        w = WORD.findall(texts[r.doc_id])
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {i + j for i in range(len(w) - 2) if seen[w[i], w[i + 1], w[i + 2]] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and not (r.base_failed and r.kept)
    cases = [(0.0, 200.0), (3.0, 400.0), (40.0, 2000.0), (90.0, 2000.0)]
    tails = spark.createDataFrame(cases, "k double, n double").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.03).alias("p")).collect()
    for r in tails:
        exact = sum(math.comb(int(r.n), i) * 0.03**i * 0.97 ** (int(r.n) - i) for i in range(int(r.k) + 1))
        assert r.p == 1.0 if r.k >= 0.03 * r.n else exact * (1 - 1e-9) <= r.p <= exact * 1.0001
    assert quality.judge_documents(empty, labels).count() == 0
    assert set(quality.good_documents(docs, labels).columns) == set(docs.columns)


def test_quality_cutoffs_of_small_strata(spark):
    # Made-up counts: junk has a symbol for every second word, good documents have none.
    sizes = {"en": 900, "de": 240, "fr": 240, "es": 130, None: 120}
    rows = [(s, i >= 20, 100, 500, 0 if i >= 20 else 50, 10, 0, 0, 5) for s, n in sizes.items() for i in range(n + 20)]
    columns = "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long"
    cutoffs = {r.stratum: r.symbols for r in quality.certified_cutoffs(spark.createDataFrame(rows, columns)).collect()}
    assert set(cutoffs) == set(sizes) and all(x < 0.5 for x in cutoffs.values())
    few = [r for r in rows if r[0] is None]
    assert quality.certified_cutoffs(spark.createDataFrame(few, columns)).count() == 0


def test_language_model_beats_single_words(docs, empty):
    low = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")] + [None]
    counts = Counter(x for i, t, *_ in corpus() if zlib.crc32(str(i).encode()) % 7 != 2 for x in low(t))
    n, v = sum(counts.values()), len(counts)
    texts = {r[0]: low(r[1]) for r in corpus()}
    rows = same_rows(language_model.score_texts(docs))
    for r in rows:
        w = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert language_model.score_texts(empty).count() == 0


@pytest.mark.parametrize("frequent", [1 << 20, 8000])
def test_language_model_places_words_by_context(spark, monkeypatch, frequent):
    # Two kinds of words take turns; all end alike, and most are too rare to be clustered one by one.
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(4)
    pick = lambda kind: f"{kind}{int(1500 * rng.random() ** 2)}xx"
    rows = [(i, " ".join(pick("ab"[j % 2]) for j in range(200))) for i in range(400)]
    held = [r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.2


def test_languages_of_held_out_texts(docs, empty):
    truth = {r[0]: r[2] for r in corpus() if 5 <= r[0] < 240}
    rows = same_rows(languages.identify_languages(docs))
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {0, 1, 2}
    assert languages.identify_languages(empty).count() == 0


def test_texts_of_numbers_and_signs_have_no_language(spark):
    rows = [(i, "the king sings", "en") for i in range(20)] + [(50, "² ½ 7 ☃ _", "en"), (51, "² é", "en")]
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (got[50], got[51]) == ("und", "en")


def test_language_with_only_long_texts_is_learnt(spark):
    words = {"en": "the king sings ", "de": "der Junge schreibt "}
    rows = [(i, words[x] * (2000 if x == "de" else 20), x) for i in range(40) for x in ["en", "de"][i % 2 : i % 2 + 1]]
    got = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: x for i, _, x in rows}


def test_toxic_words_are_found_when_misspelt(spark, labels, empty):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("ser", "lon", "mat", "vir") for b in ("ata", "ine", "oro", "ulu")]
    rows = [(i, " ".join(rng.choices(plain, k=60) + ["horribleword"] * (i % 7 == 0) + rng.choices(plain, k=20))) for i in range(5, 240)]
    rows += [(1000, " ".join(plain * 9 + ["horriblewordd"])), (1001, " ".join(plain * 9)), (1002, None)]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert len(got) == len(rows) and (got[1000].predicted, got[1001].predicted) == (1, 0)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_toxicity_is_learnt_from_long_texts(spark, labels):
    rows = [(i, "serata lonine matoro virulu " * 150 + "horribleword " * 150 * (i % 7 == 0)) for i in range(5, 240)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all(r.predicted == (r.doc_id % 7 == 0) for r in got)


def test_toxic_phrase_counts_the_same_at_every_place():
    pulls = np.random.default_rng(3).normal(0, 1, toxicity.BUCKETS)
    texts = ["plain " * i + "some quite horrible words " + "plain " * (30 - i) for i in range(6, 18)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    assert np.ptp(toxicity.toxic_scores(data, offsets, pulls, 0.0)) < 1e-9


def test_personal_data_by_form_and_context(spark, empty):
    rng = random.Random(5)
    rows = [(i, f"{rng.choice('abcdef')}{i} call me at +1 555 010 {1000 + i} today") for i in range(60)]
    rows += [(100, "write to a.b@mail.example or 10.0.0.7, not 10.0.0.777"), (101, None), (102, "pay 4111 1111 1111 1111 now"), (102, "pay 4111 1111 1111 1111 now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = personal_data.find_personal_data(df).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert by[100].spans == "email:9:25,ip:29:37" and by[101].spans == "" and by[102].spans == "card:4:23"
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(df).collect()}
    assert clean[100] == "write to <email> or <ip>, not 10.0.0.777" and clean[101] is None
    assert personal_data.find_personal_data(empty).count() == 0
