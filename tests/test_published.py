"""Tables published in a schema: what readers find there, and that they skip other days."""

from __future__ import annotations

import pytest

from storelens.operators.sessions import segment
from storelens.plans import catalog
from storelens.sources import load
from storelens.sources.ingest import ingest
from storelens.sources.published import publish, published_days, shop_schema_publish
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

DAYS = """
WITH s AS (SELECT * FROM website_sessions),
v AS (SELECT DISTINCT * FROM website_pageviews WHERE website_session_id IN (SELECT website_session_id FROM s)),
o AS (SELECT * FROM website_orders WHERE website_session_id IN (SELECT website_session_id FROM s)),
r AS (SELECT 'website_sessions' AS t, created_at, website_session_id FROM s
      UNION ALL SELECT 'website_pageviews', created_at, website_session_id FROM v
      UNION ALL SELECT 'website_orders', created_at, website_session_id FROM o)
SELECT t AS table_name, CAST(created_at AS DATE) AS day, COUNT(*) AS row_count, COUNT(DISTINCT website_session_id) AS sessions
FROM r GROUP BY ALL
"""


@pytest.fixture(scope="module")
def cleaned(spark, odd, tmp_path_factory):
    """The odd tables, cleaned into a folder and published in a schema."""
    folder = tmp_path_factory.mktemp("published")
    ingest(spark, odd, str(folder / "clean"))
    publish(spark, odd, "shop_test", str(folder / "schema"))
    return str(folder / "clean")


def test_readers_find_the_cleaned_rows_once_after_a_rerun(spark, odd, cleaned):
    want = rows_of_sql(duck(odd), DAYS)[1]
    assert_same_rows(rows_of_spark(published_days(spark, "shop_test")), want)
    assert_same_rows(rows_of_spark(publish(spark, odd, "shop_test")), want)
    assert_same_rows(rows_of_spark(shop_schema_publish(spark, odd)), want)


BOUNDED = [
    "window_first_pageview", "window_landing_page", "funnel_pageview_flags", "funnel_clickthrough", "funnel_by_landing_and_device",
    "lander_test_page_conversion", "billing_variant_conversion", "billing_exposures", "monthly_source_kpis", "weekly_lander_trend",
    "session_order_fanout",
]


@pytest.mark.parametrize("name", BOUNDED)
def test_reports_give_the_same_rows_on_the_schema(spark, cleaned, name):
    report = catalog()[name]
    assert_same_rows(rows_of_spark(report(spark, "schema:shop_test")), rows_of_spark(report(spark, cleaned)))
    assert "day" not in report(spark, "schema:shop_test").columns


def test_reports_bounded_in_time_skip_other_days(spark, cleaned):
    sessions = load(spark, "schema:shop_test").sessions
    plan = segment(sessions, start="2012-06-19", end="2012-06-21", end_inclusive=False)
    days = {f.split("day=")[1][:10] for f in plan.inputFiles()}
    assert days == {"2012-06-19", "2012-06-20"} and len(sessions.inputFiles()) > 50 * len(plan.inputFiles())
