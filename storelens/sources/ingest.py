"""Ingest of the raw shop tables: validate, de-duplicate, quarantine, write.

Each table is read with its declared schema (a missing column or a wrong
type fails the job). Repeated deliveries of the same row are dropped. A row
is quarantined, with a reason, when a never-null column is NULL or, for
pageviews and orders, when its session is not in the session table. The
cleaned tables and the quarantine are written with overwrite, so a rerun over
the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import NEVER_NULL, SESSIONS, TABLE_NAMES, read_table

SESSION_ID = "website_session_id"


def _reason(table: str, known_session: F.Column | None) -> F.Column:
    """First rule a row breaks, or NULL for a good row."""
    r = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"null {c}") for c in NEVER_NULL[table]]
    if known_session is not None:
        checks.append((~known_session, "unknown session"))
    for cond, why in reversed(checks):
        r = F.when(cond, F.lit(why)).otherwise(r)
    return r


def flag_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Distinct rows of ``table`` with ``copies`` (rows read) and ``reason`` (NULL if good)."""
    raw = read_table(spark, location, table)
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    known = None
    if table != SESSIONS:
        ids = read_table(spark, location, SESSIONS).select(SESSION_ID).filter(F.col(SESSION_ID).isNotNull()).distinct()
        distinct = distinct.join(ids.withColumn("_known", F.lit(True)), SESSION_ID, "left")
        known = F.coalesce(F.col("_known"), F.lit(False))
    return distinct.select(*cols, "copies", _reason(table, known).alias("reason"))


def ingest(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Clean the three tables of ``location`` into ``output``; report counts per table.

    Writes ``output/<table>.parquet`` (cleaned rows, values exactly as read), which
    :func:`storelens.sources.load` reads, and
    ``output/quarantine/<table>`` (bad rows with a ``reason``). Checked rows are first
    written to ``output/checked/<table>``, so they are worked out once. The report has
    rows_read, duplicates_dropped, rows_quarantined and rows_written per table.
    """
    reports = []
    for table in TABLE_NAMES:
        staged = f"{output}/checked/{table}"
        flag_rows(spark, location, table).write.mode("overwrite").parquet(staged)
        flagged = spark.read.parquet(staged)
        cols = [c for c in flagged.columns if c not in ("copies", "reason")]
        flagged.filter(F.col("reason").isNull()).select(*cols).write.mode("overwrite").parquet(f"{output}/{table}.parquet")
        flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(
            f"{output}/quarantine/{table}"
        )
        counts = flagged.agg(
            F.sum("copies").alias("rows_read"),
            (F.sum("copies") - F.count(F.lit(1))).alias("duplicates_dropped"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
            F.count_if(F.col("reason").isNull()).alias("rows_written"),
        ).collect()[0]
        reports.append((table, *(int(v or 0) for v in counts)))
    schema = "table_name string, rows_read bigint, duplicates_dropped bigint, rows_quarantined bigint, rows_written bigint"
    return spark.createDataFrame(reports, schema)


def web_tables_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the tables of ``location`` into a fresh folder of the shared checkpoint area."""
    from storelens.runtime import run_dir

    return ingest(spark, location, run_dir(spark, "web_tables_ingest"))


__all__ = ["flag_rows", "ingest", "web_tables_ingest"]
