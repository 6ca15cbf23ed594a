"""Structured Streaming jobs over the shop's tracker and order feeds.

Feeds are folders of Parquet files that grow over time (or one file for a
one-off run). Rows may be delivered more than once and arrive late, after
rows with higher ids, so:

* repeated deliveries are removed with streaming ``dropDuplicates`` on the
  pageview id; with no watermark the state keeps every id, which is what
  exactly-once counting under unbounded lateness needs (use the RocksDB state
  store so that state spills to local disk and spreads over the executors);
* no job drops a row for being late;
* every sink is exactly-once across restarts: file sinks through their commit
  log, and tables merged in ``foreachBatch`` through versions named by batch
  id (see :class:`VersionedTable`), so a batch replayed after a failure
  rewrites the same version from the same input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import PAGEVIEW_ID, SESSION_ID, channel, page, tag, year_month
from storelens.plans.params import BILLING_PAGES, MONITORED_PAGES
from storelens.runtime import run_dir
from storelens.sources import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table, with its declared schema.

    ``path`` is a folder that receives new Parquet files, or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


class VersionedTable:
    """A table rewritten per micro-batch as ``<root>/v=<batch id>``.

    A batch reads the newest complete version older than itself and writes
    its own version with overwrite, so replaying a batch after a failure
    gives the same table. Readers take the newest complete version, or no
    rows of ``schema`` while there is none. Versions that this process
    superseded are removed, keeping the last two so that a replayed batch
    still finds its predecessor.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                done = st.getPath().toString() + "/_SUCCESS"
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done)):
                    out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:020d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self._versions() if before is None or v < before]
        return self.spark.read.parquet(self.path(vs[-1])) if vs else None

    def rows(self) -> DataFrame:
        """The newest version; without one, an empty table."""
        found = self.read()
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        for old in [v for v in self._written if v < version][:-1]:
            p, fs = _fs(self.spark, self.path(old))
            fs.delete(p, True)
            self._written.remove(old)


def merge_into(table: VersionedTable, combine: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each batch into ``table``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        table.write(combine(table.read(before=batch_id), batch), batch_id)

    return run


def replace_with(table: VersionedTable):
    """A ``foreachBatch`` function for complete-mode results: each batch is the whole table."""

    def run(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return run


@dataclass
class Trigger:
    """``available_now`` runs until the feed is drained, else every ``interval``."""

    available_now: bool = True
    interval: str = "1 minute"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


def _finish(queries: list[StreamingQuery], trigger: Trigger) -> None:
    if trigger.available_now:
        for q in queries:
            q.awaitTermination()


# --- Exactly-once pageview table -------------------------------------------------


def dedupe_pageviews(pageviews: DataFrame, output: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append each pageview id once to the Parquet table at ``output``."""
    use_rocksdb_state(pageviews.sparkSession)
    q = pageviews.dropDuplicates([PAGEVIEW_ID]).writeStream.format("parquet").outputMode("append")
    q = trigger.apply(q.option("path", output).option("checkpointLocation", checkpoint))
    return q.start()


def stream_pageview_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Drain the pageview feed of ``location`` into an exactly-once table and read it."""
    root = run_dir(spark, "stream_pageview_dedup")
    q = dedupe_pageviews(feed(spark, table_path(location, PAGEVIEWS), PAGEVIEWS), f"{root}/table", f"{root}/checkpoint")
    _finish([q], Trigger())
    return spark.read.parquet(f"{root}/table").select(*SCHEMAS[PAGEVIEWS].fieldNames())


# --- Session landing table, upserted ----------------------------------------------


SESSION_LANDING = (
    f"{SESSION_ID} bigint, first_pageview_id bigint, landing_page string, pageviews bigint, last_seen_at timestamp_ntz"
)


def _combine_sessions(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    part = batch.groupBy(SESSION_ID).agg(
        F.min(PAGEVIEW_ID).alias("first_pageview_id"),
        F.min_by("page", PAGEVIEW_ID).alias("landing_page"),
        F.count(F.lit(1)).alias("pageviews"),
        F.max("created_at").alias("last_seen_at"),
    )
    if prev is None:
        return part
    both = prev.unionByName(part)
    return both.groupBy(SESSION_ID).agg(
        F.min("first_pageview_id").alias("first_pageview_id"),
        F.min_by("landing_page", "first_pageview_id").alias("landing_page"),
        F.sum("pageviews").alias("pageviews"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def upsert_session_landing(
    pageviews: DataFrame, table: VersionedTable, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep one row per session: first pageview, landing page, views and last activity.

    Each distinct pageview reaches the merge once, so counts add up across
    batches; a late view with a lower id moves the landing page of the
    session's existing row.
    """
    use_rocksdb_state(pageviews.sparkSession)
    views = pageviews.withColumn("page", page("pageview_url")).dropDuplicates([PAGEVIEW_ID])
    q = views.writeStream.foreachBatch(merge_into(table, _combine_sessions)).option("checkpointLocation", checkpoint)
    return trigger.apply(q).start()


def stream_session_landing_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Drain the pageview feed of ``location`` into the session landing table and read it."""
    root = run_dir(spark, "stream_session_landing_upsert")
    table = VersionedTable(spark, f"{root}/table", SESSION_LANDING)
    q = upsert_session_landing(feed(spark, table_path(location, PAGEVIEWS), PAGEVIEWS), table, f"{root}/checkpoint")
    _finish([q], Trigger())
    return table.rows().select(SESSION_ID, "first_pageview_id", "landing_page", "pageviews", "last_seen_at")


# --- Page activity counts (funnel steps, billing pages) ---------------------------


def page_activity(
    pageviews: DataFrame,
    grain: Callable[[F.Column], F.Column],
    grain_name: str,
    pages: tuple[str, ...],
    page_name: str,
    table: VersionedTable,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep ``table`` at the distinct views and sessions per (time grain of the view, page).

    Each view counts as itself and as its session. One de-duplication over both keeps the
    first of each, so a single query gives both counts, and every batch writes them as one
    small table: a row per grain and page.
    """
    use_rocksdb_state(pageviews.sparkSession)
    v = pageviews.withColumn(page_name, page("pageview_url")).filter(F.col(page_name).isin(list(pages)))
    what = F.create_map(F.lit("view"), F.col(PAGEVIEW_ID), F.lit("session"), F.col(SESSION_ID))
    seen = v.select(grain(F.col("created_at")).alias(grain_name), page_name, F.explode(what).alias("what", "id"))
    counts = (
        seen.dropDuplicates([grain_name, page_name, "what", "id"])
        .groupBy(grain_name, page_name)
        .agg(F.count_if(F.col("what") == "view").alias("views"), F.count_if(F.col("what") == "session").alias("sessions"))
    )
    w = counts.writeStream.outputMode("complete").foreachBatch(replace_with(table))
    return trigger.apply(w.option("checkpointLocation", checkpoint)).start()


def stream_funnel_step_counts(spark: SparkSession, location: str) -> DataFrame:
    """Daily distinct views and sessions per funnel page, from the pageview feed."""
    root = run_dir(spark, "stream_funnel_step_counts")
    src = feed(spark, table_path(location, PAGEVIEWS), PAGEVIEWS)
    table = VersionedTable(spark, f"{root}/counts", "view_date date, page string, views bigint, sessions bigint")
    _finish([page_activity(src, F.to_date, "view_date", MONITORED_PAGES, "page", table, f"{root}/checkpoint")], Trigger())
    return table.rows()


def stream_billing_exposure_counts(spark: SparkSession, location: str) -> DataFrame:
    """Monthly distinct views and sessions per billing page, from the pageview feed."""
    root = run_dir(spark, "stream_billing_exposure_counts")
    src = feed(spark, table_path(location, PAGEVIEWS), PAGEVIEWS)
    table = VersionedTable(spark, f"{root}/counts", "year_month string, billing_page string, views bigint, sessions bigint")
    _finish([page_activity(src, year_month, "year_month", BILLING_PAGES, "billing_page", table, f"{root}/checkpoint")], Trigger())
    return table.rows()


# --- Orders joined to sessions ------------------------------------------------------


def _session_side(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        SESSION_ID,
        F.col("created_at").alias("session_created_at"),
        channel().alias("channel"),
        tag("device_type").alias("device_type"),
    )


def attribute_orders(
    orders: DataFrame, sessions: DataFrame, output: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Append each order, once its session has arrived, with the session's channel and device.

    A stream-stream inner join: orders wait in state for their session and
    sessions for their orders, whichever comes first, with no time limit.
    """
    use_rocksdb_state(orders.sparkSession)
    o = orders.select("order_id", SESSION_ID, "price_usd")
    joined = o.join(_session_side(sessions), SESSION_ID, "inner").select(
        "order_id", SESSION_ID, "session_created_at", "channel", "device_type", "price_usd"
    )
    w = joined.writeStream.format("parquet").outputMode("append")
    return trigger.apply(w.option("path", output).option("checkpointLocation", checkpoint)).start()


def quarantine_unmatched_orders(spark: SparkSession, orders_path: str, attributed: str, output: str) -> DataFrame:
    """Write the orders that no session has claimed to ``output``; run once the feeds have ended."""
    orders = spark.read.schema(SCHEMAS[ORDERS]).parquet(orders_path)
    done = spark.read.parquet(attributed).select("order_id")
    unmatched = orders.join(done, "order_id", "left_anti").withColumn("reason", F.lit("unknown session"))
    unmatched.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def stream_attributed_orders(spark: SparkSession, location: str) -> DataFrame:
    """Drain the order and session feeds of ``location``; attributed orders, unmatched ones quarantined."""
    root = run_dir(spark, "stream_attributed_orders")
    orders_path = table_path(location, ORDERS)
    q = attribute_orders(
        feed(spark, orders_path, ORDERS),
        feed(spark, table_path(location, SESSIONS), SESSIONS),
        f"{root}/attributed",
        f"{root}/checkpoint",
    )
    _finish([q], Trigger())
    quarantine_unmatched_orders(spark, orders_path, f"{root}/attributed", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/attributed")


def _combine_counts(keys: list[str], value: str):
    def combine(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        part = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(value))
        if prev is None:
            return part
        return prev.unionByName(part).groupBy(*keys).agg(F.sum(value).alias(value))

    return combine


def monthly_conversion(
    sessions: DataFrame, orders: DataFrame, root: str, trigger: Trigger = Trigger()
) -> list[StreamingQuery]:
    """Sessions per month (complete-mode count) and orders per month of their session
    (stream-stream join, counts merged per batch)."""
    spark = sessions.sparkSession
    use_rocksdb_state(spark)
    s = sessions.select(SESSION_ID, year_month("created_at").alias("year_month"))
    per_month = s.groupBy("year_month").agg(F.count(F.lit(1)).alias("sessions"))
    t_sessions = VersionedTable(spark, f"{root}/sessions")
    q1 = per_month.writeStream.outputMode("complete").foreachBatch(replace_with(t_sessions))
    q1 = trigger.apply(q1.option("checkpointLocation", f"{root}/checkpoint_sessions")).start()
    joined = orders.select("order_id", SESSION_ID).join(s, SESSION_ID, "inner").select("year_month", "order_id")
    t_orders = VersionedTable(spark, f"{root}/orders")
    q2 = joined.writeStream.foreachBatch(merge_into(t_orders, _combine_counts(["year_month"], "orders")))
    q2 = trigger.apply(q2.option("checkpointLocation", f"{root}/checkpoint_orders")).start()
    return [q1, q2]


def read_monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = VersionedTable(spark, f"{root}/sessions", "year_month string, sessions bigint").rows()
    o = VersionedTable(spark, f"{root}/orders", "year_month string, orders bigint").rows()
    out = s.join(o, "year_month", "left").withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint")))
    return out.select(
        "year_month",
        "sessions",
        "orders",
        (F.try_divide(F.col("orders").cast("double"), F.col("sessions").cast("double")) * 100).alias(
            "percentage_cvr_rate"
        ),
    )


def stream_monthly_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Drain the session and order feeds of ``location`` into monthly conversion counts."""
    root = run_dir(spark, "stream_monthly_conversion")
    qs = monthly_conversion(
        feed(spark, table_path(location, SESSIONS), SESSIONS), feed(spark, table_path(location, ORDERS), ORDERS), root
    )
    _finish(qs, Trigger())
    return read_monthly_conversion(spark, root)
