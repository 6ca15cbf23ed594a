"""Mixing sources to target weights by repeating and sampling documents.

Each source has a target in words. Its rate is the target over its size; every
document is taken floor(rate) times, and once more with a probability equal to the
fraction, by a draw seeded with a hash of the document.

A few long documents can hold much of a source, and independent draws over them would
miss the target. So a hash deals the documents of a source to ``CELLS`` cells, and the
cells draw one after the other, those with most words first. A cell's probability is
what is still wanted over what is still to come, which equals the fraction on average.
All documents of a cell share its draw, whatever their length. Only word counts per cell
are gathered, so that no source lands in one task and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Groups of documents of a source that are drawn together. A source misses its target by
#: about the words of one of the smallest groups.
CELLS = 4096


def draw(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share ``share``
    times all words by weight. No target exceeds ``most`` times its source's size;
    what lies above is shared among the others by weight until none is above. That
    fills sources to their limit in the order of limit over weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    w = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    w = w.withColumn("level", F.col("most") / F.col("weight"))
    upto = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    w = w.withColumn("above", F.coalesce(F.sum("most").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    w = w.withColumn("left", F.sum("weight").over(upto.rowsBetween(0, Window.unboundedFollowing)))
    # The level at which this source and those after it would share what the ones before leave.
    w = w.withColumn("shared", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("above")) / F.col("left"))
    first = F.min(F.when(F.col("shared") <= F.col("level"), F.struct("level", F.col("source").isNull(), "source", "shared")))
    w = w.withColumn("common", first.over(everything)["shared"])
    target = F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most")))
    return w.select("source", "source_size", target.alias("target"))


def sized(docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str) -> list[Column]:
    """Columns ``id``, ``source``, ``size`` and ``cell`` of each document."""
    size = F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long")
    cell = F.floor(draw(seed, docs[id_column]) * CELLS).cast("int")
    return [docs[id_column].alias("id"), docs[source_column].alias("source"), size.alias("size"), cell.alias("cell")]


def decided_sources(rows: DataFrame, seed: int, **targets) -> DataFrame:
    """One row per source with all that decides how often its documents are taken.

    Each gets ``whole`` copies, and those of the cells in ``taken`` one more.
    """
    cells = stored(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")), "mixing")
    sources = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    drawn = F.struct("words", draw(seed + 1, "source", "cell").alias("draw"), "cell")
    drawn = cells.where("words > 0").groupBy(F.col("source").alias("of")).agg(F.sort_array(F.collect_list(drawn), asc=False).alias("cells"))

    def decide(state: Column, cell: Column) -> Column:
        take = cell["draw"] * state["rest"] < state["wanted"]
        return F.struct(
            (state["wanted"] - F.when(take, cell["words"]).otherwise(0)).alias("wanted"),
            (state["rest"] - cell["words"]).alias("rest"),
            F.when(take, F.array_append(state["taken"], cell["cell"])).otherwise(state["taken"]).alias("taken"),
        )

    sources = sources.withColumn("whole", whole).join(drawn, sources["source"].eqNullSafe(drawn["of"]), "left")
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    start = F.struct(wanted.alias("wanted"), F.col("source_size").cast("double").alias("rest"), F.array().cast("array<int>").alias("taken"))
    return stored(sources.select("source", "source_size", "target", "whole", F.aggregate("cells", start, decide)["taken"].alias("cells_taken")), "mixing")


def with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``copies``, and the columns of the document's source, to rows of :func:`sized`."""
    joined = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    once_more = F.coalesce(F.array_contains("cells_taken", F.col("cell")), F.lit(False))
    return joined.withColumn("copies", F.col("whole") + once_more.cast("long"))


def mix_sources(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **targets) -> DataFrame:
    """How often the mix takes each document: one row per input row.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (words, repeats counted). A null text has no words;
    documents without a source form a source of their own. Rows that repeat an id
    within a source share one decision. Reruns take the same documents.
    ``targets`` are options of :func:`source_targets`.
    """
    rows = stored(docs.select(*sized(docs, seed, id_column, text_column, source_column)), "mixing")
    out = with_copies(rows, decided_sources(rows, seed, **targets))
    return out.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_rows(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **targets) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it."""
    columns = sized(docs, seed, id_column, text_column, source_column)
    sources = decided_sources(docs.select(*columns), seed, **targets)
    taken = with_copies(docs.select(F.struct("*").alias("row"), *columns), sources).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """The mix of all documents at 150% of their words."""
    return mix_sources(table(spark, location, "documents"))
