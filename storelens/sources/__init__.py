"""Reading the shop tables, validating them and writing cleaned copies."""

from storelens.sources.tables import (
    ITEMS,
    NEVER_NULL,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SCHEMAS,
    SESSIONS,
    TABLE_NAMES,
    VISITORS,
    SchemaMismatch,
    WebTables,
    check_schema,
    load,
    read_table,
    table_path,
)

__all__ = [
    "ITEMS",
    "NEVER_NULL",
    "ORDERS",
    "PAGEVIEWS",
    "REFUNDS",
    "SCHEMAS",
    "SESSIONS",
    "TABLE_NAMES",
    "VISITORS",
    "SchemaMismatch",
    "WebTables",
    "check_schema",
    "load",
    "read_table",
    "table_path",
]
