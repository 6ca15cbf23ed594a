"""Quality rules whose cutoffs are certified on labelled documents.

Each document gets counts of symbols, repeated lines and repeated word windows.
A rule rejects documents whose share of one of them lies above a cutoff. In each
stratum (a language) the cutoffs are tightened step by step, in an order that depends
on the labelled junk alone. A step is certified if an exact binomial test on the
labelled good documents shows that all rules together falsely reject at most the
allowed share. Each step rejects what the one before did, so testing ends by itself at
the first that fails, and only the number of strata needs correction. Of the certified
steps the one that decides most labelled documents rightly is used. Strata with too
few labels for a test of their own are tested together, as one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import maybe_among, stored, table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 50

#: Share of good documents that all rules together may reject, and the chance of exceeding it.
FALSE_REJECTIONS, FAILURE = 0.02, 0.05
#: Cutoffs tried for each rule.
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)
#: Terms of the binomial tail that are added one by one; a bound covers the rest.
TERMS = 2000

#: What each rule measures, in SQL.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_BITS = 28  # of a window's key; the rest is a hash


def with_counts(df: DataFrame, text: str) -> DataFrame:
    """Adds the counts that the rules use; ``df`` must have no columns of these names.

    ``n_repeat_words`` counts the words that lie in a three-word window found twice or
    more in the text. Sorting the windows' hashes brings equal ones together, and only
    those are compared as strings.
    """
    same_hash = lambda a, b: F.shiftright(a, _POSITION_BITS) == F.shiftright(b, _POSITION_BITS)
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn("_words", F.split(F.btrim("_text", F.lit(SPACE)), r"[\x20\x09-\x0D]+"))
    df = df.withColumn("_keys", F.sort_array(F.transform("_words", lambda w, i: F.xxhash64(
        w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(F.lit(-1 << _POSITION_BITS)).bitwiseOR(i.cast("long")))))
    df = df.withColumn("_found", F.filter("_keys", lambda k, i: same_hash(k, F.get("_keys", i - 1)) | same_hash(k, F.get("_keys", i + 1))))
    at = lambda k: k.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
    window = lambda p: F.struct(F.get("_words", p).alias("a"), F.get("_words", p + 1).alias("b"), F.get("_words", p + 2).alias("c"))
    df = df.withColumn("_windows", F.sort_array(F.transform("_found", lambda k: F.struct(window(at(k)).alias("w"), at(k).alias("at")))))
    df = df.withColumn("_twice", F.sort_array(F.transform(
        F.filter("_windows", lambda x, i: (x["w"] == F.get("_windows", i - 1)["w"]) | (x["w"] == F.get("_windows", i + 1)["w"])), lambda x: x["at"])))
    covered = F.aggregate(
        "_twice", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n"), (p + 3).alias("end")), lambda s: s["n"])
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    counts = {
        "word_chars": F.length(F.translate("_text", SPACE, "")),
        "n_words": F.when(F.get("_words", F.lit(0)) == "", 0).otherwise(F.size("_words")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count("_text", F.lit("[A-Z]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
    }
    df = df.withColumns({k: v.cast("long") for k, v in counts.items()})
    return df.drop("_text", "_words", "_keys", "_found", "_windows", "_twice", "_lines")


def base_failed() -> Column:
    """Too few words, or most of them in repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series seven places further on."""
    x = n + 8
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    below = F.lit(0.0)
    for i in range(1, 8):
        below = below + F.log(n + i)
    return series - below


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` draws with chance ``p``, for k < np; else 1.

    The terms are added from ``k`` down. What lies below the last one added is bounded
    by a geometric series, so the result never falls short.
    """
    ratio = lambda j: j / (n - j + 1) * ((1 - p) / p)
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    start = F.struct(F.lit(0.0).alias("sum"), first.alias("term"))
    steps = F.sequence(F.lit(0), F.least(k, F.lit(TERMS)).cast("int"))
    total = F.aggregate(
        steps, start, lambda s, i: F.struct((s["sum"] + s["term"]).alias("sum"), (s["term"] * ratio(k - i)).alias("term")),
        lambda s: s["sum"] + s["term"] / (1 - ratio(F.greatest(k - TERMS, F.lit(0)))))
    return F.when(k < n * p, F.least(total, F.lit(1.0))).otherwise(1.0)


def smallest_stratum(sizes: list[tuple[int, int]], false_rejections: float, failure: float) -> tuple[float, int]:
    """Fewest good labels of a stratum that is tested alone, and the number of tests.

    ``sizes`` has (good labels, strata with so many). The others are tested together, so
    they need enough labels as well; if they have too few, larger strata join them.
    """
    for least in sorted(n for n, _ in sizes):
        alone = sum(strata for n, strata in sizes if n >= least)
        rest = [n * strata for n, strata in sizes if n < least]
        tests = alone + bool(rest)
        if min([least, *([sum(rest)] if rest else [])]) >= math.log(failure / tests) / math.log1p(-false_rejections):
            return least, tests
    return math.inf, 1


def tightened(levels: np.ndarray, good: np.ndarray, junk: np.ndarray) -> list[tuple]:
    """Steps from loose to tight cutoffs: good documents rejected, right decisions, and a cutoff or None for each rule.

    Each row of ``levels`` has the number of cutoffs exceeded for each rule, and stands for
    ``good`` and ``junk`` documents. Cutoffs that reject no further junk are left out.
    """
    steps, cutoffs, rejected = [], [None] * len(RULES), np.zeros(len(levels), bool)
    for i in reversed(range(len(CUTOFFS))):
        for rule in range(len(RULES)):
            more = rejected | (levels[:, rule] > i)
            if junk[more].sum() > junk[rejected].sum():
                rejected, cutoffs[rule] = more, CUTOFFS[i]
                steps.append((float(good[rejected].sum()), int(good[~rejected].sum() + junk[rejected].sum()), *cutoffs))
    return steps


def certified_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, failure: float = FAILURE) -> DataFrame:
    """One row per stratum with a cutoff (or null) for each rule.

    ``labelled`` has ``stratum``, ``good`` and the counts of labelled documents. Strata
    without any certified cutoff have no row.
    """
    exceeded = [sum((F.expr(v) > c).cast("int") for c in CUTOFFS).alias(r) for r, v in RULES.items()]
    cells = stored(labelled.groupBy("stratum", *exceeded).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk")), "quality")
    strata = cells.groupBy("stratum").agg(F.sum("good").alias("n"))
    least, tests = smallest_stratum([tuple(r) for r in strata.groupBy("n").count().collect()], false_rejections, failure)
    # Strata that are tested together share the group 0.
    groups = strata.select(F.col("stratum").alias("_stratum"), F.when(F.col("n") >= least, F.xxhash64("stratum")).otherwise(0).alias("group"))
    grouped = cells.join(groups, F.col("stratum").eqNullSafe(F.col("_stratum"))).groupBy("group", *RULES).agg(F.sum("good").alias("good"), F.sum("junk").alias("junk")).toPandas()
    steps = []
    for group, part in grouped.groupby("group"):
        good, junk = part["good"].to_numpy(), part["junk"].to_numpy()
        steps += [(int(group), i, float(good.sum()), *step) for i, step in enumerate(tightened(part[list(RULES)].to_numpy(), good, junk))]
    kinds = {"group": pa.int64(), "step": pa.int64(), "n": pa.float64(), "k": pa.float64(), "right": pa.int64(), **dict.fromkeys(RULES, pa.float64())}
    made = labelled.sparkSession.createDataFrame(pa.table([pa.array([s[i] for s in steps], kind) for i, kind in enumerate(kinds.values())], list(kinds)))
    passed = made.where(binomial_tail(F.col("k"), F.col("n"), false_rejections) * tests <= failure)
    best = passed.groupBy("group").agg(F.max(F.struct("right", -F.col("step"), *RULES)).alias("best"))
    return groups.join(F.broadcast(best), "group").select(F.col("_stratum").alias("stratum"), *[F.col("best")[r].alias(r) for r in RULES])


def fitted_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs from documents with ``id``, ``stratum`` and counts, and labels with ``doc_id`` and ``quality``.

    Documents that fail the base rules, and null labels, take no part.
    """
    labels = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    known = counted.where(~base_failed()).join(labels, F.col("id") == F.col("labelled"))
    return stored(certified_cutoffs(known), "quality")


def with_verdict(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept``."""
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_cutoffs"))
    df = counted.join(cutoffs, counted["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    rejected = F.lit(False)
    for rule, value in RULES.items():
        rejected = rejected | F.coalesce(F.expr(value) > F.col("_cutoffs")[rule], F.lit(False))
    return df.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_stratum", "_cutoffs")


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Counts and verdict of each document, one row per input row.

    A null text has no words and is rejected, like all texts under 50 words. Documents
    without a stratum are a stratum of their own. Strata without any labelled document
    only use the base rules, as do all if there are too few labels to certify a cutoff.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[stratum_column].alias("stratum"), docs[text_column].alias("text"))
    counted = stored(with_counts(rows, "text").drop("text"), "quality")
    judged = with_verdict(counted, fitted_cutoffs(counted, labels))
    return judged.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    columns = docs[id_column].alias("id"), docs[stratum_column].alias("stratum"), docs[text_column].alias("text")
    known = labels.where("quality is not null").select("doc_id")
    # Only counts are joined to the labels, never texts; those of few other documents are taken along.
    labelled = maybe_among(docs.select(*columns), "id", known).where("_maybe")
    cutoffs = fitted_cutoffs(stored(with_counts(labelled, "text").drop("text"), "quality"), labels)
    counted = with_counts(docs.select(F.struct("*").alias("row"), *columns), "text")
    # The row number keeps the optimizer from repeating all counts inside the filter.
    counted = counted.withColumn("_row", F.monotonically_increasing_id())
    return with_verdict(counted, cutoffs).where(F.col("kept") & (F.col("_row") >= 0)).select("row.*")


def judged_documents(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_documents(table(spark, location, "documents"), table(spark, location, "labels"))
