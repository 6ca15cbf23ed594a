"""The tables of the shop: declared schemas and loading.

A location is a folder holding ``website_sessions.parquet``,
``website_pageviews.parquet`` and ``website_orders.parquet`` (each a Parquet
file or folder), and for some reports the visitor, order item and refund
tables. Or it is ``schema:NAME``, naming a schema of the catalog that holds the
tables split by day (see :mod:`storelens.sources.published`). Loading is lazy:
nothing is read until an action runs, so Catalyst can prune columns and push
filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "website_orders"
VISITORS = "website_session_visitors"
ITEMS = "website_order_items"
REFUNDS = "website_refunds"
#: The tables that every report may read; the others are loaded where a report names them.
TABLE_NAMES = (SESSIONS, PAGEVIEWS, ORDERS)

#: Start of a location that names a schema of the catalog.
SCHEMA_PREFIX = "schema:"
#: Date of a row's ``created_at``, by which published tables are split.
DAY = "day"

SCHEMAS: dict[str, T.StructType] = {
    SESSIONS: T.StructType(
        [
            T.StructField("website_session_id", T.LongType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("utm_source", T.StringType()),
            T.StructField("utm_campaign", T.StringType()),
            T.StructField("device_type", T.StringType()),
            T.StructField("http_referer", T.StringType()),
        ]
    ),
    PAGEVIEWS: T.StructType(
        [
            T.StructField("website_pageview_id", T.LongType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("website_session_id", T.LongType()),
            T.StructField("pageview_url", T.StringType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("website_session_id", T.LongType()),
            T.StructField("items_purchased", T.IntegerType()),
            T.StructField("price_usd", T.DecimalType(12, 2)),
            T.StructField("cogs_usd", T.DecimalType(12, 2)),
        ]
    ),
    VISITORS: T.StructType(
        [
            T.StructField("website_session_id", T.LongType()),
            T.StructField("visitor_id", T.LongType()),
        ]
    ),
    ITEMS: T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("price_usd", T.DecimalType(12, 2)),
        ]
    ),
    REFUNDS: T.StructType(
        [
            T.StructField("refund_id", T.LongType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("order_item_id", T.LongType()),
            T.StructField("refund_usd", T.DecimalType(12, 2)),
        ]
    ),
}

# Columns that the tracker and the order system always fill.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    SESSIONS: ("website_session_id", "created_at", "device_type"),
    PAGEVIEWS: ("website_pageview_id", "created_at", "website_session_id", "pageview_url"),
    ORDERS: ("order_id", "created_at", "website_session_id", "items_purchased", "price_usd"),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class WebTables:
    """The shop tables as lazy DataFrames; the last three only where a report asks for them."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    visitors: DataFrame | None = None
    items: DataFrame | None = None
    refunds: DataFrame | None = None


#: Field of :class:`WebTables` for each further table.
FURTHER_TABLES = {VISITORS: "visitors", ITEMS: "items", REFUNDS: "refunds"}


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail on a missing declared column or a wrong type; return the declared columns."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{name}.{field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table and check it against its declared schema.

    Tables of a schema keep their ``day`` column, so that time filters can skip days.
    """
    if location.startswith(SCHEMA_PREFIX):
        df = spark.table(f"{location.removeprefix(SCHEMA_PREFIX)}.{name}")
        check_schema(name, df)
        return df.select(*SCHEMAS[name].fieldNames(), *(c for c in df.columns if c == DAY))
    return check_schema(name, spark.read.parquet(table_path(location, name)))


def load(spark: SparkSession, location: str, *further: str) -> WebTables:
    """Load the three main tables of a location and any ``further`` ones, schema-checked."""
    more = {FURTHER_TABLES[n]: read_table(spark, location, n) for n in further}
    return WebTables(*(read_table(spark, location, n) for n in TABLE_NAMES), **more)
