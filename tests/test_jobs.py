"""Jobs that write tables: what they write, and that a rerun replaces it."""

from __future__ import annotations

import pytest

from storelens.plans import billing, catalog, facts, trends
from storelens.sources import load
from tests.compare import duck
from tests.test_plans import plan_text


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_writes_each_report_and_a_rerun_replaces_it(spark, sf0001, scratch_dir):
    for _ in range(2):
        written = facts.refresh_board_reports(spark, sf0001, scratch_dir).collect()
    assert {r.report for r in written} == set(facts.board_reports())
    for r in written:
        alone = rows(facts.board_reports()[r.report](spark, sf0001))
        assert rows(spark.read.parquet(r.path)) == alone and r.rows == len(alone), r.report


def test_written_report_equals_the_report_after_a_rerun(spark, sf0001, scratch_dir):
    for _ in range(2):
        got = facts.write_report(spark, trends.monthly_source_kpis, sf0001, f"{scratch_dir}/kpis")
    assert rows(got) == rows(trends.monthly_source_kpis(spark, sf0001))


def test_session_table_rerun_has_each_session_once(spark, sf0001, scratch_dir):
    tables = load(spark, sf0001)
    for _ in range(2):
        got = facts.write_session_facts(spark, tables, f"{scratch_dir}/facts")
    assert got.count() == tables.sessions.count() == got.select("website_session_id").distinct().count()


@pytest.mark.parametrize("name", ["session_funnel_counts", "funnel_by_landing_and_device", "billing_variant_conversion", "billing_test_significance"])
def test_pages_seen_need_no_distinct_pageviews(spark, sf0001, name):
    assert "keys=[website_pageview_id" not in plan_text(catalog()[name](spark, sf0001))


def test_billing_test_arms_are_sessions_that_saw_one_page_only(spark, odd):
    arms = duck(odd).execute(
        """
        WITH seen AS (
          SELECT s.website_session_id AS id,
                 EXISTS (SELECT 1 FROM website_orders o WHERE o.website_session_id = s.website_session_id) AS ordered,
                 BOOL_OR(v.pageview_url ILIKE '%/billing-2%') AS new,
                 BOOL_OR(v.pageview_url ILIKE '%/billing%' AND v.pageview_url NOT ILIKE '%/billing-2%') AS old
          FROM website_sessions s JOIN website_pageviews v USING (website_session_id)
          WHERE s.created_at >= CAST($launch AS TIMESTAMP) AND s.created_at < CAST($stop AS TIMESTAMP)
          GROUP BY s.website_session_id)
        SELECT COUNT(*) FILTER (old AND NOT new), COUNT(*) FILTER (old AND NOT new AND ordered),
               COUNT(*) FILTER (new AND NOT old), COUNT(*) FILTER (new AND NOT old AND ordered)
        FROM seen
        """,
        {"launch": str(billing.BILLING_LAUNCH), "stop": str(billing.BILLING_TEST_END)},
    ).fetchone()
    got = billing.billing_test_significance(spark, odd).first()
    assert (got.control_sessions, got.control_converted, got.variant_sessions, got.variant_converted) == arms
