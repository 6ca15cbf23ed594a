"""Publishing the cleaned tables in a schema of the catalog, split by day.

Reports take ``schema:NAME`` as their location and read the published tables like
those of a folder; a report bounded in time reads only the session files of its days.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID
from storelens.runtime import run_dir
from storelens.sources.ingest import flag_rows
from storelens.sources.tables import DAY, SCHEMA_PREFIX, SCHEMAS, TABLE_NAMES, read_table


def publish(spark: SparkSession, location: str, schema: str, folder: str | None = None) -> DataFrame:
    """Clean the three tables of ``location`` into ``schema`` and report on what a reader finds.

    Repeated rows are written once; rows of unknown sessions, or with a NULL where none may
    be, are left out; all values stay as read. The schema is made if it is missing, in
    ``folder`` if one is named. Tables that it has already are replaced. A day's rows are
    dealt over as many files as their size needs, so a busy day is not one task's work.
    """
    where = f" LOCATION '{folder}'" if folder else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")

    def write(name: str) -> None:
        good = flag_rows(spark, location, name).filter(F.col("reason").isNull()).select(*SCHEMAS[name].fieldNames())
        by_day = good.withColumn(DAY, F.to_date("created_at")).hint("rebalance", DAY)
        by_day.write.mode("overwrite").partitionBy(DAY).format("parquet").saveAsTable(f"{schema}.{name}")

    # The tables are independent; writing them side by side overlaps their many small file moves.
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        list(pool.map(write, TABLE_NAMES))
    return published_days(spark, schema)


def published_days(spark: SparkSession, schema: str) -> DataFrame:
    """Rows and distinct sessions of each published table and day, counted in the tables."""
    tables = [read_table(spark, SCHEMA_PREFIX + schema, name).withColumn("table_name", F.lit(name)) for name in TABLE_NAMES]
    rows = reduce(DataFrame.unionAll, (t.select("table_name", DAY, SESSION_ID) for t in tables))
    per_session = rows.groupBy("table_name", DAY, SESSION_ID).agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("table_name", DAY).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("sessions"))


def shop_schema_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the tables of ``location`` in a schema of its own below the shared folder."""
    return publish(spark, location, f"shop_{uuid.uuid4().hex}", run_dir(spark, "shop_schema_publish"))
