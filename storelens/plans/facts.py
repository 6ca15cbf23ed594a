"""Reusable session table and the board refresh job.

:func:`build_session_facts` gives one wide row per session that later
reports can read instead of joining the raw tables again; it is written
partitioned by the session's month so that month-bounded reads prune files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, channel, tag, year_month
from storelens.operators.measures import views
from storelens.plans.base import Query, board_measures
from storelens.plans.params import BILLING, BILLING_2, DEPTH_STEPS
from storelens.runtime import run_dir
from storelens.sources import WebTables, load

SESSION_FACT_COLUMNS = (
    SESSION_ID,
    "created_at",
    "utm_source",
    "utm_campaign",
    "device_type",
    "channel",
    "landing_page",
    "pageviews",
    "max_step",
    "billing_page",
    "orders",
    "revenue",
)


def build_session_facts(t: WebTables) -> DataFrame:
    """One row per session: tags, channel, landing page, depth, billing page, orders, revenue."""
    s = board_measures(t)
    depth = F.lit(0)
    for n, pages in DEPTH_STEPS:
        depth = F.when(views(pages) > 0, F.lit(n)).otherwise(depth)
    b1, b2 = views([BILLING]) > 0, views([BILLING_2]) > 0
    billing_page = F.when(b1 & b2, "both").when(b1, BILLING).when(b2, BILLING_2)
    return s.select(
        SESSION_ID,
        "created_at",
        tag("utm_source").alias("utm_source"),
        tag("utm_campaign").alias("utm_campaign"),
        tag("device_type").alias("device_type"),
        channel().alias("channel"),
        "landing_page",
        F.col("n_views").alias("pageviews"),
        depth.cast("int").alias("max_step"),
        billing_page.alias("billing_page"),
        "orders",
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def write_session_facts(spark: SparkSession, t: WebTables, path: str) -> DataFrame:
    """Write the session table to ``path``, replacing what a previous run wrote there.

    Returns the written table. Overwriting the whole folder means a rerun
    never leaves a session twice.
    """
    facts = build_session_facts(t).withColumn("session_month", year_month("created_at"))
    facts.write.mode("overwrite").partitionBy("session_month").parquet(path)
    return spark.read.parquet(path).select(*SESSION_FACT_COLUMNS)


def session_facts(spark: SparkSession, location: str) -> DataFrame:
    """Build and write the session table of ``location`` in a fresh shared folder."""
    return write_session_facts(spark, load(spark, location), f"{run_dir(spark, 'session_facts')}/session_facts")


def write_report(spark: SparkSession, report: Query, location: str, path: str) -> DataFrame:
    """Write a report of ``location`` to ``path``, replacing an earlier one, and return what was written."""
    report(spark, location).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_source_kpis_table(spark: SparkSession, location: str) -> DataFrame:
    """The monthly source KPIs of ``location``, written in a fresh shared folder."""
    from storelens.plans.trends import monthly_source_kpis

    return write_report(spark, monthly_source_kpis, location, f"{run_dir(spark, 'monthly_source_kpis')}/report")


def board_reports() -> dict[str, Query]:
    """The twelve reports that answer the eight board questions, in question order."""
    from storelens.plans import attribution, billing, funnel, landing, trends

    return {
        q.name: q
        for q in (
            trends.monthly_source_kpis,
            trends.monthly_campaign_trend,
            trends.monthly_campaign_pivot,
            trends.monthly_device_pivot,
            attribution.monthly_source_mix,
            trends.monthly_conversion_rate,
            landing.lander_period_comparison,
            funnel.funnel_step_counts,
            funnel.funnel_clickthrough,
            billing.weekly_billing_revenue,
            billing.billing_period_comparison,
            billing.monthly_billing_sessions,
        )
    }


def refresh_board_reports(spark: SparkSession, location: str, output: str, parallel: int = 4) -> DataFrame:
    """Answer all board questions in one run, each report in its own folder below ``output``.

    The reports are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs, which keeps a large cluster busy while each small
    final stage runs. Returns one row per report: name, folder and rows written.
    """
    from concurrent.futures import ThreadPoolExecutor

    # Every board report reads the same per-session measures; computing them
    # once into a shared table replaces twelve joins of the raw tables, and each
    # report reads only its columns of it.
    stored = f"{run_dir(spark, 'board_measures')}/measures"
    board_measures(load(spark, location)).write.parquet(stored)
    measures = spark.read.parquet(stored)

    def write(item: tuple[str, Query]) -> tuple[str, str, int]:
        name, q = item
        path = f"{output.rstrip('/')}/{name}"
        q.on_measures(measures).coalesce(1).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(write, board_reports().items()))
    return spark.createDataFrame(written, "report string, path string, rows bigint")


def board_report_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the twelve board reports of ``location`` into a fresh shared folder."""
    return refresh_board_reports(spark, location, run_dir(spark, "board_report_refresh"))
