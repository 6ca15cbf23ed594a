"""Tests, intervals, sketches, models and the ingest job against brute-force answers."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from storelens.operators.experiments import bootstrap_rate_difference, two_proportion_test
from storelens.plans import billing, funnel, landing, models, trends
from storelens.sources import SchemaMismatch, check_schema, ingest, load
from tests.compare import duck


def z_test(n1, x1, n2, x2):
    r1, r2 = x1 / n1, x2 / n2
    p = (x1 + x2) / (n1 + n2)
    z = (r2 - r1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    return r1, r2, z, math.erfc(abs(z) / math.sqrt(2))


def arms(spark, rows):
    return spark.createDataFrame(rows, "website_session_id long, arm string, converted boolean")


def test_two_proportion_test_matches_formula(spark):
    # Made-up units: 40 control sessions with 4 orders, 50 variant with 12, two in another arm.
    rows = [(i, "a", i < 4) for i in range(40)] + [(100 + i, "b", i < 12) for i in range(50)]
    rows += [(900, "c", True), (901, None, False)]
    got = two_proportion_test(arms(spark, rows), "arm", "converted", "a", "b").collect()[0]
    r1, r2, z, p = z_test(40, 4, 50, 12)
    assert (got.control_sessions, got.control_converted, got.variant_sessions, got.variant_converted) == (40, 4, 50, 12)
    assert got.control_rate == pytest.approx(r1)
    assert got.variant_rate == pytest.approx(r2)
    assert got.z_score == pytest.approx(z)
    assert got.p_value == pytest.approx(p, rel=1e-9)


def test_two_proportion_test_null_on_empty_arm(spark):
    got = two_proportion_test(arms(spark, [(1, "a", True), (2, "a", False)]), "arm", "converted", "a", "b").collect()[0]
    assert got.variant_sessions == 0 and got.variant_rate is None and got.z_score is None and got.p_value is None


def test_significance_queries_match_counts_from_sql(spark, sf001):
    con = duck(sf001)
    got = landing.lander_test_significance(spark, sf001).collect()[0]
    want = con.execute(
        landing.lander_test_page_conversion.reference_sql.replace(
            "SELECT l.landing_page,", "SELECT l.landing_page, COUNT(DISTINCT CASE WHEN o.order_id IS NOT NULL THEN s.website_session_id END) AS conv,"
        )
    ).fetchall()
    by_page = {r[0]: r for r in want}
    n1, x1 = by_page["/home"][2], by_page["/home"][1]
    n2, x2 = by_page["/lander-1"][2], by_page["/lander-1"][1]
    assert (got.control_sessions, got.control_converted, got.variant_sessions, got.variant_converted) == (n1, x1, n2, x2)
    _, _, z, p = z_test(n1, x1, n2, x2)
    assert got.z_score == pytest.approx(z) and got.p_value == pytest.approx(p)
    b = billing.billing_test_significance(spark, sf001).collect()[0]
    assert 0 < b.control_sessions and 0 < b.variant_sessions
    _, _, z, p = z_test(b.control_sessions, b.control_converted, b.variant_sessions, b.variant_converted)
    assert b.z_score == pytest.approx(z) and b.p_value == pytest.approx(p)


def test_bootstrap_interval_brackets_estimate_and_is_near_normal(spark):
    # Made-up units: 2,000 control sessions converting 5%, 2,000 variant sessions converting 8%.
    rows = [(i, "a", i % 20 == 0) for i in range(2000)] + [(10_000 + i, "b", i % 25 < 2) for i in range(2000)]
    got = bootstrap_rate_difference(arms(spark, rows), "arm", "converted", "a", "b", replicates=400).collect()[0]
    assert got.replicates == 400
    assert got.rate_difference == pytest.approx(0.03)
    se = math.sqrt(0.05 * 0.95 / 2000 + 0.08 * 0.92 / 2000)
    assert got.ci_low < got.rate_difference < got.ci_high
    assert got.ci_low == pytest.approx(0.03 - 1.96 * se, abs=0.006)
    assert got.ci_high == pytest.approx(0.03 + 1.96 * se, abs=0.006)
    again = bootstrap_rate_difference(arms(spark, rows), "arm", "converted", "a", "b", replicates=400).collect()[0]
    assert again == got


def test_approx_monthly_conversion_within_bounds(spark, sf001):
    approx = {r.year_month: r for r in trends.approx_monthly_conversion(spark, sf001).collect()}
    exact = {r.year_month: r for r in trends.year_month_conversion_rate(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for ym, e in exact.items():
        a = approx[ym]
        assert abs(a.approx_sessions - e.sessions) <= 0.05 * e.sessions
        assert abs(a.approx_orders - e.orders) <= 0.05 * max(e.orders, 1)
        if e.orders:
            assert abs(a.approx_cvr - e.orders / e.sessions) <= 0.10 * e.orders / e.sessions


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    con = duck(sf001)
    prices = {}
    for ym, price in con.execute(
        "SELECT strftime(s.created_at, '%Y-%m'), CAST(o.price_usd AS DOUBLE) FROM website_orders o "
        "JOIN website_sessions s ON s.website_session_id = o.website_session_id"
    ).fetchall():
        prices.setdefault(ym, []).append(price)
    got = trends.approx_order_value_quantiles(spark, sf001).collect()
    assert {r.year_month for r in got} == set(prices)
    for r in got:
        ps = sorted(prices[r.year_month])
        n = len(ps)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ps
            lo = sum(p < v for p in ps) + 1
            hi = sum(p <= v for p in ps)
            target = q * n
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_propensity_model_is_calibrated_and_beats_base_rate(spark, sf001):
    scored = models.conversion_propensity_model(spark, sf001)
    assert scored.count() == load(spark, sf001).sessions.count()
    train = scored.filter("split = 'train'").agg(F.avg("propensity"), F.avg("converted")).collect()[0]
    assert train[0] == pytest.approx(train[1], rel=1e-3)
    hold = scored.filter("split = 'holdout'").select("propensity", "converted").toPandas()
    base = hold.converted.mean()
    eps = 1e-12
    ll_model = -(hold.converted * (hold.propensity + eps).map(math.log)
                 + (1 - hold.converted) * (1 - hold.propensity + eps).map(math.log)).mean()
    ll_base = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert ll_model < ll_base


def test_forecast_has_horizon_rows_per_channel(spark, sf001):
    f = models.monthly_sessions_forecast(spark, sf001).collect()
    channels = {r.channel for r in f}
    assert {"gsearch", "bsearch", "organic", "direct"} <= channels
    assert sorted({r.year_month for r in f}) == ["2012-12", "2013-01", "2013-02"]
    assert len(f) == 3 * len(channels)
    assert all(r.forecast_sessions >= 0 and r.forecast_orders >= 0 for r in f)
    g = [r for r in f if r.channel == "gsearch" and r.actual_sessions]
    assert all(abs(r.forecast_sessions - r.actual_sessions) < 0.5 * r.actual_sessions for r in g)


def test_schema_check_fails_on_missing_or_wrong_column(spark):
    good = spark.createDataFrame([(1, "x")], "website_session_id long, utm_source string")
    with pytest.raises(SchemaMismatch, match="created_at is missing"):
        check_schema("website_sessions", good)
    bad = spark.createDataFrame([(1,)], "order_id string")
    with pytest.raises(SchemaMismatch, match="order_id is string"):
        check_schema("website_orders", bad)


def test_ingest_rerun_gives_same_tables_and_laws_hold(spark, odd, scratch_dir):
    out = f"{scratch_dir}/clean"
    first = {r.table_name: r for r in ingest.ingest(spark, odd, out).collect()}
    tables_1 = {t: sorted(map(tuple, spark.read.parquet(f"{out}/{t}.parquet").collect())) for t in first}
    second = {r.table_name: r for r in ingest.ingest(spark, odd, out).collect()}
    tables_2 = {t: sorted(map(tuple, spark.read.parquet(f"{out}/{t}.parquet").collect())) for t in first}
    assert first == second and tables_1 == tables_2
    for r in first.values():
        assert r.rows_written + r.rows_quarantined + r.duplicates_dropped == r.rows_read
    assert first["website_sessions"].duplicates_dropped == 0
    q = spark.read.parquet(f"{out}/quarantine/website_pageviews")
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"unknown session"} | {
        f"null {c}" for c in ("website_pageview_id", "created_at", "website_session_id", "pageview_url")
    }
    con = duckdb.connect()
    clean_ids = con.execute(
        f"SELECT COUNT(DISTINCT website_pageview_id), COUNT(*) FROM read_parquet('{out}/website_pageviews.parquet/*.parquet')"
    ).fetchall()[0]
    assert clean_ids[0] == clean_ids[1]


def test_reports_run_on_cleaned_tables(spark, odd, scratch_dir):
    out = f"{scratch_dir}/clean"
    ingest.ingest(spark, odd, out)
    for report in (funnel.funnel_step_counts, landing.lander_period_comparison):
        assert sorted(map(str, report(spark, out).collect())) == sorted(map(str, report(spark, odd).collect()))


def test_ingest_quarantines_null_and_unknown_rows(spark, scratch_dir):
    from storelens.sources import SCHEMAS

    # Made-up raw tables: one session lacks its device, one pageview repeats, one names no known session.
    import datetime as dt

    t0 = dt.datetime(2012, 5, 1, 10, 0, 0)
    loc = f"{scratch_dir}/raw"
    spark.createDataFrame(
        [(1, t0, "gsearch", "nonbrand", "mobile", None), (2, t0, None, None, None, None)], SCHEMAS["website_sessions"]
    ).write.parquet(f"{loc}/website_sessions.parquet")
    spark.createDataFrame(
        [(11, t0, 1, "/home"), (11, t0, 1, "/home"), (12, t0, 9, "/home"), (13, t0, 2, "/products")],
        SCHEMAS["website_pageviews"],
    ).write.parquet(f"{loc}/website_pageviews.parquet")
    spark.createDataFrame([], SCHEMAS["website_orders"]).write.parquet(f"{loc}/website_orders.parquet")
    rep = {r.table_name: tuple(r)[1:] for r in ingest.ingest(spark, loc, f"{scratch_dir}/out").collect()}
    assert rep["website_sessions"] == (2, 0, 1, 1)
    assert rep["website_pageviews"] == (4, 1, 1, 2)
    assert rep["website_orders"] == (0, 0, 0, 0)
    reasons = {r.website_pageview_id: r.reason for r in spark.read.parquet(f"{scratch_dir}/out/quarantine/website_pageviews").collect()}
    assert reasons == {12: "unknown session"}


def test_erfc_matches_math_erfc(spark):
    from storelens.functions import erfc

    xs = [i / 50 for i in range(-150, 1300)] + [1.9999999, 2.0, 2.0000001, 5.5, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", erfc(F.col("x")).alias("e"))
    for r in df.collect():
        assert r.e == pytest.approx(math.erfc(r.x), rel=1e-12, abs=1e-300)


def test_product_page_pathing_by_hand(spark):
    from decimal import Decimal

    from storelens.plans import funnel
    from storelens.sources import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, WebTables
    from tests.fixture import ts

    # Made-up sessions: 1 goes on to a product, then the cart; 2 leaves from
    # /products; 3 reloads /products (a repeated delivery, then a real second
    # view) and reaches the cart later; 4 never views /products; 5 is in July.
    sessions = [(sid, ts(at), "gsearch", "nonbrand", "desktop", None) for sid, at in
                [(1, "2012-06-01 10:00:00"), (2, "2012-06-02 10:00:00"), (3, "2012-06-03 10:00:00"),
                 (4, "2012-06-04 10:00:00"), (5, "2012-07-01 10:00:00")]]
    views = [
        (1, ts("2012-06-01 10:00:00"), 1, "/home"), (2, ts("2012-06-01 10:01:00"), 1, "/products"),
        (3, ts("2012-06-01 10:02:00"), 1, "/The-Original-Mr-Fuzzy?x=1"), (4, ts("2012-06-01 10:03:00"), 1, "/cart"),
        (5, ts("2012-06-02 10:00:00"), 2, "/products"),
        (6, ts("2012-06-03 10:00:00"), 3, "/products/"), (6, ts("2012-06-03 10:00:00"), 3, "/products/"),
        (7, ts("2012-06-03 10:01:00"), 3, "/products"), (8, ts("2012-06-03 10:02:00"), 3, "/cart"),
        (9, ts("2012-06-04 10:00:00"), 4, "/cart"),
        (10, ts("2012-07-01 10:00:00"), 5, "/lander-1"), (11, ts("2012-07-01 10:01:00"), 5, "/products"),
        (12, ts("2012-07-01 10:02:00"), 5, "/the-original-mr-fuzzy"),
    ]
    orders = [(100, ts("2012-06-01 10:04:00"), 1, 1, Decimal("49.99"), Decimal("19.49"))]
    t = WebTables(
        spark.createDataFrame(sessions, SCHEMAS[SESSIONS]),
        spark.createDataFrame(views, SCHEMAS[PAGEVIEWS]),
        spark.createDataFrame(orders, SCHEMAS[ORDERS]),
    )
    got = sorted((tuple(r) for r in funnel.product_page_pathing.on(t).collect()), key=lambda r: (r[0], r[1] or ""))
    assert got == [
        ("2012-06", None, True, 1, 0, 1 / 3, 0.0),
        ("2012-06", "/products", False, 1, 1, 1 / 3, 1.0),
        ("2012-06", "/the-original-mr-fuzzy", False, 1, 1, 1 / 3, 1.0),
        ("2012-07", "/the-original-mr-fuzzy", False, 1, 0, 1.0, 0.0),
    ]
