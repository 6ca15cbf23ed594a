"""Streaming jobs: split feeds, late and repeated rows, stop and resume.

Each feed is cut from the small bundled tables into several Parquet files
so that later files carry lower ids and copies of earlier rows; the job is
stopped after the first files and resumed from its checkpoint after the rest
arrive. The final tables must equal the batch answer.
"""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from storelens.plans import reference_sql
from storelens.sources import ORDERS, PAGEVIEWS, SESSIONS, read_table
from storelens.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark


def write_part(df, folder: str, name: str) -> None:
    """Write one feed file (a folder of part files moved into the feed as one unit)."""
    tmp = f"{folder}/_staging_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    os.replace(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def split_feed(spark, location: str, table: str, folder: str, parts: int = 3):
    """Cut a table into ``parts`` slices by hash, plus a slice of repeated rows."""
    df = read_table(spark, location, table)
    key = {PAGEVIEWS: "website_pageview_id", SESSIONS: "website_session_id", ORDERS: "order_id"}[table]
    bucket = F.abs(F.xxhash64(key)) % parts
    slices = [df.filter(bucket == i) for i in range(parts)]
    if table == PAGEVIEWS:
        slices[-1] = slices[-1].unionByName(slices[0].filter(F.abs(F.xxhash64(key)) % 7 == 0))
    os.makedirs(folder, exist_ok=True)
    return slices


def expected(location: str, name: str):
    con = duckdb.connect()
    for t in ("website_sessions", "website_pageviews", "website_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    rel = con.execute(reference_sql(name))
    return [tuple(v for v in r) for r in rel.fetchall()]


def norm(rows):
    from tests.compare import _norm

    return [tuple(_norm(v) for v in r) for r in rows]


def test_pageview_dedup_and_landing_upsert_survive_restart(spark, sf0001, scratch_dir):
    feed_dir = f"{scratch_dir}/pageviews"
    slices = split_feed(spark, sf0001, PAGEVIEWS, feed_dir)
    for i, s in enumerate(slices[:2]):
        write_part(s, feed_dir, f"part{i}")
    dedup_out, dedup_ck = f"{scratch_dir}/dedup", f"{scratch_dir}/dedup_ck"
    table = jobs.VersionedTable(spark, f"{scratch_dir}/landing")

    def run():
        src = jobs.feed(spark, feed_dir, PAGEVIEWS, max_files_per_trigger=1)
        q1 = jobs.dedupe_pageviews(src, dedup_out, dedup_ck)
        q2 = jobs.upsert_session_landing(
            jobs.feed(spark, feed_dir, PAGEVIEWS, max_files_per_trigger=1), table, f"{scratch_dir}/landing_ck"
        )
        q1.awaitTermination()
        q2.awaitTermination()

    run()
    write_part(slices[2], feed_dir, "part2")
    run()
    run()  # nothing new: no row may be written twice
    got = spark.read.parquet(dedup_out).select("website_pageview_id", "created_at", "website_session_id", "pageview_url")
    assert_same_rows(rows_of_spark(got), norm(expected(sf0001, "stream_pageview_dedup")))
    landing = table.read().select("website_session_id", "first_pageview_id", "landing_page", "pageviews", "last_seen_at")
    assert_same_rows(rows_of_spark(landing), norm(expected(sf0001, "stream_session_landing_upsert")))


def test_page_activity_counts_survive_restart(spark, sf0001, scratch_dir):
    feed_dir = f"{scratch_dir}/pageviews"
    slices = split_feed(spark, sf0001, PAGEVIEWS, feed_dir)
    write_part(slices[0], feed_dir, "part0")
    table = jobs.VersionedTable(spark, f"{scratch_dir}/funnel")

    def run():
        src = jobs.feed(spark, feed_dir, PAGEVIEWS, max_files_per_trigger=1)
        jobs.page_activity(src, F.to_date, "view_date", jobs.MONITORED_PAGES, "page", table, f"{scratch_dir}/ck").awaitTermination()

    run()
    write_part(slices[1], feed_dir, "part1")
    write_part(slices[2], feed_dir, "part2")
    run()
    assert_same_rows(rows_of_spark(table.rows()), norm(expected(sf0001, "stream_funnel_step_counts")))


def test_orders_before_sessions_join_and_resume(spark, sf0001, scratch_dir):
    s_dir, o_dir = f"{scratch_dir}/sessions", f"{scratch_dir}/orders"
    s_slices = split_feed(spark, sf0001, SESSIONS, s_dir)
    o_slices = split_feed(spark, sf0001, ORDERS, o_dir)
    # All orders arrive first; their sessions follow over two runs.
    for i, o in enumerate(o_slices):
        write_part(o, o_dir, f"part{i}")
    write_part(s_slices[0], s_dir, "part0")
    root = f"{scratch_dir}/conversion"
    att_out, att_ck = f"{scratch_dir}/attributed", f"{scratch_dir}/attributed_ck"

    def run():
        qs = jobs.monthly_conversion(
            jobs.feed(spark, s_dir, SESSIONS, max_files_per_trigger=1),
            jobs.feed(spark, o_dir, ORDERS, max_files_per_trigger=1),
            root,
        )
        qs.append(
            jobs.attribute_orders(
                jobs.feed(spark, o_dir, ORDERS, max_files_per_trigger=1),
                jobs.feed(spark, s_dir, SESSIONS, max_files_per_trigger=1),
                att_out,
                att_ck,
            )
        )
        for q in qs:
            q.awaitTermination()

    run()
    write_part(s_slices[1], s_dir, "part1")
    write_part(s_slices[2], s_dir, "part2")
    run()
    got = jobs.read_monthly_conversion(spark, root)
    assert_same_rows(rows_of_spark(got), norm(expected(sf0001, "stream_monthly_conversion")))
    att = spark.read.parquet(att_out)
    assert_same_rows(rows_of_spark(att), norm(expected(sf0001, "stream_attributed_orders")))
    q = jobs.quarantine_unmatched_orders(spark, o_dir, att_out, f"{scratch_dir}/quarantine")
    assert q.count() + att.count() == read_table(spark, sf0001, ORDERS).count()
    assert q.join(read_table(spark, sf0001, SESSIONS), "website_session_id", "left_semi").count() == 0


def test_versioned_table_replays_a_batch(spark, scratch_dir):
    t = jobs.VersionedTable(spark, f"{scratch_dir}/t")
    merge = jobs.merge_into(t, jobs._combine_counts(["k"], "n"))
    b1 = spark.createDataFrame([("a",), ("b",)], "k string")
    b2 = spark.createDataFrame([("a",)], "k string")
    merge(b1, 0)
    merge(b2, 1)
    merge(b2, 1)  # the same batch again after a failure
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 2), ("b", 1)]


def test_feeds_without_rows_give_empty_tables(spark, scratch_dir):
    for table in (PAGEVIEWS, SESSIONS, ORDERS):
        os.makedirs(f"{scratch_dir}/{table}.parquet")
    for job in (jobs.stream_funnel_step_counts, jobs.stream_billing_exposure_counts, jobs.stream_session_landing_upsert, jobs.stream_monthly_conversion):
        assert job(spark, scratch_dir).count() == 0
