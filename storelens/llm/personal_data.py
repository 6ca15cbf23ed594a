"""Finding personal data by form, and by the contexts in which it appears.

Well-formed e-mail and IP addresses, card and phone numbers are found by their form.
They seed a bootstrapped extraction of identifiers whose form is broken, such as
``ann at host dot example`` or a phone number without its plus sign:

1. The two words before and the two words after each seed are patterns, if several
   different seeds share them. A pattern is as good as the share of its places in all
   texts that hold a known identifier.
2. Whatever stands between a good pattern before it and a good one after it, up to
   ``WIDEST`` words, is a candidate. Its patterns tell most of its score; how common its
   form is among the seeds of that kind tells the rest.
3. Candidates that score high enough count as known wherever they stand between
   patterns. That makes those patterns better, and so finds more, in a few turns.

The seeds always stay; what is learnt is reported beside them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import stored, table
from storelens.llm.text import LOWER, SMALL_BLOCK_BYTES, mix, slice_hashes, text_blocks, word_bounds

KINDS = ("email", "ip", "card", "phone")
#: Turns of scoring, and the score from which a candidate is reported.
TURNS, CONFIDENT = 3, 0.8
#: Different seeds that a pattern needs, and the share of its places that must hold one.
SUPPORT, GOOD = 5, 0.5
#: Most words of an identifier learnt from contexts.
WIDEST = 10
#: Bits of the filter that tells tasks which patterns to look for.
FILTER_BITS = 24

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of dotted numbers is taken up to its fourth part, so that no text is read twice.
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
SPELT_AT = re.compile(r"[\s(\[{<]at[\s)\]}>]")
SPELT_DOT = re.compile(r"[\s(\[{<]dot[\s)\]}>]")
INNER_DOT = re.compile(r"\.[^\W_]")
#: Signs around a word that are no part of an identifier.
AROUND = " \t\n\x0b\x0c\r.,;:!?\"'"
#: Bytes as patterns see them: in lower case, with all digits alike.
PATTERN_BYTES = LOWER.copy()
PATTERN_BYTES[48:58] = 48

SPAN = "struct<kind:int,start:int,stop:int>"
SEED = "struct<kind:int,form:string,instance:long,before:long,after:long>"


def luhn(digits: str) -> bool:
    """Whether the card checksum of a string of digits holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, leftmost first, looking only around each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            free = found.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers of valid form, by kind and start; kinds may overlap."""
    out = [(0, a, b) for a, b in emails(text)]
    numbers = [m for m in DOTTED.finditer(text)]
    if not numbers:
        return out
    out += [(1, m.start(), m.end()) for m in numbers if m[0].count(".") == 3 and all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for m in DIGITS.finditer(text, numbers[0].start()):
        if m.end() - m.start() >= 13 and 13 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            out.append((2, m.start(), m.end()))
    if "+" in text:
        out += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def form(words: str) -> str:
    """The rough form of an identifier, the same for a broken one and a well-formed one."""
    plain = SPELT_DOT.sub(".", SPELT_AT.sub("@", words.lower()))
    at = plain.find("@")
    if at > 0 and INNER_DOT.search(plain, at + 1):
        return "address"
    digits = sum(c in "0123456789" for c in words)
    if digits <= sum(c.isalpha() for c in words):
        return "words"
    return "long number" if digits >= 7 else "short number"


class Words:
    """The words of a block of texts, with hashes of the two words before and after each.

    ``text_blocks`` gives the arguments. Beyond a text's ends the neighbours are none.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.starts, self.ends, self.rows = word_bounds(data, offsets)
        self.hashes = slice_hashes(PATTERN_BYTES[data], self.starts, self.ends)
        self.before = mix(mix(self._near(-2) + np.uint64(1)) + self._near(-1))
        self.after = mix(mix(self._near(2) + np.uint64(2)) + self._near(1))
        # The byte at which each character starts, and each text's first character.
        self.characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.first = np.searchsorted(self.characters, offsets)

    def _near(self, step: int) -> np.ndarray:
        out = np.zeros(len(self.hashes), np.uint64)
        here, there = slice(max(0, -step), min(0, -step) or None), slice(max(0, step), min(0, step) or None)
        out[here] = np.where(self.rows[here] == self.rows[there], self.hashes[there], 0)
        return out

    def instances(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Hashes of the texts from word ``i`` to word ``j``."""
        return slice_hashes(LOWER[self.data], self.starts[i], self.ends[j]).view(np.int64)


def seeds_in_context(column: pa.Array, spans: list[list[tuple[int, int, int]]]) -> list[list[dict]]:
    """For each text, its well-formed identifiers with their forms and patterns."""
    out: list[list[dict]] = [[] for _ in spans]
    holding = [row for row, found in enumerate(spans) if found]
    texts = column.take(pa.array(holding, pa.int64()))
    for first, data, offsets in text_blocks(texts, SMALL_BLOCK_BYTES):
        words = Words(data, offsets)
        places = [(first + r, kind, a, b, words.first[r] + a, words.first[r] + b) for r in range(len(offsets) - 1) for kind, a, b in spans[holding[first + r]]]
        start, stop = (words.characters[[p[k] for p in places]] for k in (4, 5))
        i, j = np.searchsorted(words.starts, start, "right") - 1, np.searchsorted(words.starts, stop - 1, "right") - 1
        columns = words.instances(i, j), words.before[i].view(np.int64), words.after[j].view(np.int64)
        row, text = -1, ""
        for (r, kind, a, b, *_), instance, before, after in zip(places, *(c.tolist() for c in columns)):
            if r != row:
                row, text = r, texts[r].as_py()
            out[holding[r]].append({"kind": kind, "form": form(text[a:b]), "instance": instance, "before": before, "after": after})
    return out


def scan(rows: DataFrame) -> DataFrame:
    """Well-formed identifiers in each text: ``base`` spans, and ``seeds`` with their patterns.

    ``rows`` has ``id``, ``text`` and ``key``, which tells texts apart.
    """
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
    seed = pa.list_(pa.struct([("kind", pa.int32()), ("form", pa.string()), *[(k, pa.int64()) for k in ("instance", "before", "after")]]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [well_formed(value.as_py() or "") for value in batch.column(2)]
            base = [[dict(zip(("kind", "start", "stop"), s)) for s in found] for found in spans]
            seeds = seeds_in_context(batch.column(2), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(base, span), pa.array(seeds, seed)], ["id", "key", "base", "seeds"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "key", "text").mapInArrow(find, f"id {kind}, key long, base array<{SPAN}>, seeds array<{SEED}>")


def pattern_filter(patterns: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at the last bits of every pattern's hash."""
    place = F.col("pattern").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = patterns.select(F.shiftright(place, 6).alias("place"), F.expr("shiftleft(1L, cast(pattern & 63 as int))").alias("bit"))
    held = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[held["place"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    return table


def maybe_pattern(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a pattern's; never false for one that is."""
    place = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (table[place >> 6] >> (place & 63)) & 1 == 1


def pattern_places(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How many places in all texts have each pattern beside them, as ``pattern`` and ``places``."""
    wanted = pattern_filter(patterns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(1), SMALL_BLOCK_BYTES):
                words = Words(data, offsets)
                found = [h[maybe_pattern(wanted, h)] for h in (words.before, words.after)]
                hashes, places = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(places.astype(np.int64))], ["pattern", "places"])

    counts = texts.select("key", "text").mapInArrow(count, "pattern long, places long")
    return counts.groupBy("pattern").agg(F.sum("places").alias("places"))


def candidates(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """What stands between two patterns and overlaps no well-formed identifier."""
    wanted = pattern_filter(patterns)
    fields = pa.schema([*[(k, pa.int64()) for k in ("key", "start", "stop", "instance", "before", "after")], ("form", pa.string())])

    def between(keys: pa.Array, column: pa.Array) -> Iterator[tuple]:
        for first, data, offsets in text_blocks(column, SMALL_BLOCK_BYTES):
            words = Words(data, offsets)
            opens, closes = maybe_pattern(wanted, words.before), np.flatnonzero(maybe_pattern(wanted, words.after))
            pairs = [(closes[closes >= k] - k, closes[closes >= k]) for k in range(WIDEST)]
            i, j = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
            inside = opens[i] & (words.rows[i] == words.rows[j])
            i, j = i[inside], j[inside]
            order = np.argsort(i, kind="stable")
            i, j = i[order], j[order]
            start = np.searchsorted(words.characters, words.starts[i]) - words.first[words.rows[i]]
            stop = np.searchsorted(words.characters, words.ends[j]) - words.first[words.rows[i]]
            columns = words.rows[i], start, stop, words.instances(i, j), words.before[i].view(np.int64), words.after[j].view(np.int64)
            row = -1
            for r, a, b, instance, before, after in zip(*(c.tolist() for c in columns)):
                if r != row:
                    row, text = r, column[first + r].as_py()
                    known = sorted((x, y) for _, x, y in well_formed(text))
                    reach = list(accumulate((y for _, y in known), max))
                near = bisect_left(known, (b, 0))
                if near and reach[near - 1] > a:
                    continue
                inner = text[a:b].strip(AROUND)
                if inner:
                    a += text[a:b].index(inner)
                    yield keys[first + r].as_py(), a, a + len(inner), instance, before, after, form(inner)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(between(batch.column(0), batch.column(1)))
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, r)) for r in rows], fields)

    return texts.select("key", "text").mapInArrow(find, "key long, start long, stop long, instance long, before long, after long, form string")


def learnt(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans that contexts tell, as ``key`` and ``added``, for texts that have any.

    ``seeds`` are those of :func:`scan`, one per row; ``texts`` has ``key`` and ``text``.
    One place without an identifier is added to each pattern's, so that rare ones stay weak.
    """
    sides = F.explode(F.array("before", "after")).alias("pattern")
    known = seeds.select("kind", "instance", sides).groupBy("pattern", "kind", "instance").agg(F.count("*").alias("n"))
    known = known.groupBy("pattern", "kind").agg(F.sum("n").alias("known"), F.count("*").alias("different"))
    known = stored(known.where(F.col("different") >= SUPPORT).drop("different"), "personal_data")
    good = F.col("known") / (F.col("places") + 1)
    known = stored(known.join(pattern_places(texts, known), "pattern").withColumn("good", good).where(F.col("good") >= GOOD), "personal_data")
    forms = seeds.groupBy("kind", "form").agg(F.count("*").alias("n"))
    forms = forms.join(forms.groupBy("kind").agg(F.sum("n").alias("all")), "kind").select("kind", "form", (F.col("n") / F.col("all")).alias("usual"))
    forms = stored(forms, "personal_data")  # one row per kind and form, sixteen at most

    spans = stored(candidates(texts, known), "personal_data")
    frames = stored(spans.groupBy("instance", "form", "before", "after").agg(F.count("*").alias("n")), "personal_data")
    patterns = known
    for turn in range(TURNS):
        side = lambda name: patterns.select(F.col("pattern").alias(name), "kind", F.col("good").alias(f"good_{name}"))
        rated = frames.join(side("before"), "before").join(side("after"), ["after", "kind"]).join(F.broadcast(forms), ["kind", "form"], "left")
        score = (2 * F.col("good_before") + 2 * F.col("good_after") + F.coalesce("usual", F.lit(0.0))) / 5
        sure = rated.groupBy("instance", "kind").agg(F.max(score).alias("score")).where(F.col("score") >= CONFIDENT)
        sure = stored(sure.groupBy("instance").agg(F.max(F.struct("score", -F.col("kind")))["col2"].alias("minus")).select("instance", (-F.col("minus")).alias("kind")), "personal_data")
        if turn < TURNS - 1:
            more = frames.join(sure, "instance").select("kind", "n", sides).groupBy("pattern", "kind").agg(F.sum("n").alias("more"))
            better = (F.col("known") + F.coalesce("more", F.lit(0))) / (F.col("places") + 1)
            patterns = stored(known.join(more, ["pattern", "kind"], "left").withColumn("good", better).drop("more"), "personal_data")
    # Of spans that start alike the shortest is the identifier.
    added = spans.join(sure, "instance").groupBy("key", "start").agg(F.min(F.struct("stop", "kind")).alias("s"))
    span = F.struct(F.col("s.kind").cast("int").alias("kind"), F.col("start").cast("int").alias("start"), F.col("s.stop").cast("int").alias("stop"))
    return stored(added.groupBy("key").agg(F.collect_list(span).alias("added")), "personal_data")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> tuple[Column, Column, Column]:
    key = F.xxhash64(docs[id_column], docs[text_column])
    return docs[id_column].alias("id"), key.alias("key"), docs[text_column].alias("text")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every text, one row per input row.

    Counts of well-formed identifiers by kind, the SHA-256 of their spans, and ``spans``
    with those learnt from contexts as well: ``kind:start:end`` by kind and start, in
    code points, end exclusive. A null text is empty. ``n_added`` counts the learnt ones.
    Texts of any length are read whole, repeated rows each get a row, and other columns
    of ``docs`` are ignored.
    """
    texts = docs.select(*_keyed(docs, id_column, text_column))
    found = stored(scan(texts), "personal_data")
    out = found.select("id", "key", "base").join(learnt(found.select(F.inline("seeds")), texts), "key", "left")
    added = F.coalesce("added", F.array().cast(f"array<{SPAN}>"))
    written = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return out.select(
        F.col("id").alias(id_column), *[number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(F.concat("base", added)).alias("spans"),
        F.size(added).cast("long").alias("n_added"))


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind; of overlapping spans the first one names both."""
    out, free = [], 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= free:
            out += [text[free:start], f"<{KINDS[kind]}>"]
        free = max(free, stop)
    return "".join([*out, text[free:]])


def redact_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind, such as ``<email>``.

    Rows and all other columns stay as they are; a null text stays null.
    """
    texts = docs.select(*_keyed(docs, id_column, text_column))
    added = learnt(stored(scan(texts).select(F.inline("seeds")), "personal_data"), texts)
    rows = docs.select(_keyed(docs, id_column, text_column)[1], F.struct("*").alias("row")).join(added, "key", "left")

    @F.pandas_udf("string")
    def clean(texts, more):
        return texts.combine(more, lambda t, m: t if t is None else redacted(t, well_formed(t) + [(s["kind"], s["start"], s["stop"]) for s in (m if m is not None else [])]))

    text = clean(F.col("row")[text_column], F.col("added"))
    return rows.select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, location, "documents"))
