"""Steps that keep or drop whole documents, on rows that the tests make up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.similarity import distinct_documents, group_similar


def test_one_document_of_each_group_stays(spark, monkeypatch):
    """Also when the filter is so small that every row has to be joined."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{text} tail{i % 3}", i) for i in range(40)] + [(i, f"other {i} " + text.replace("w", f"x{i}"), i) for i in range(40, 90)]
    rows += [rows[50], rows[50], rows[3], (None, text, 1), (None, text, 2), (95, None, 3), (96, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long").withColumnRenamed("_id", "id")
    groups = {r.doc_id: r.component_id for r in group_similar(docs).collect()}
    want = {i for i, group in groups.items() if i is not None and i == group}
    for bits in (24, 6):
        monkeypatch.setattr(tables, "FILTER_BITS", bits)
        got = distinct_documents(docs)
        assert got.columns == docs.columns
        kept = Counter(r.doc_id for r in got.collect())
        assert kept.pop(None) == 2 and set(kept) == want and max(kept.values()) == 1


def test_filter_passes_every_wanted_value(spark):
    df = spark.range(5000).withColumn("key", F.when(F.col("id") > 10, F.col("id")))
    marked = tables.maybe_among(df, "key", spark.range(0, 5000, 50).select("id"))
    passed = {r.key for r in marked.where("_maybe").collect()}
    assert passed >= set(range(50, 5000, 50)) and len(passed) < 200 and None not in passed
