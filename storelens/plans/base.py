"""How a named query is declared.

A query is a function of the three shop tables. ``@query`` turns it into a
function of ``(spark, location)`` that loads the tables of a location first;
the table-level function stays reachable as ``.on(tables)`` for callers that
already hold DataFrames. Each query may have a DuckDB statement of what it
returns, stored beside the query code as ``<name>.sql``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from storelens.sources import WebTables, load

SQL_DIR = Path(__file__).parent


class Query:
    """A named report over the shop tables.

    ``on(tables)`` runs it on loaded tables. Reports built on the board's
    session measures also offer ``on_measures(measures)``, so a job running
    several of them can compute the measures once.
    """

    def __init__(
        self,
        fn: Callable[[WebTables], DataFrame],
        on_measures: Callable[[DataFrame], DataFrame] | None = None,
        further: Sequence[str] = (),
    ):
        functools.update_wrapper(self, on_measures or fn)
        self.name = (on_measures or fn).__name__
        self.on = fn
        self.on_measures = on_measures
        self.further = further

    def __call__(self, spark: SparkSession, location: str) -> DataFrame:
        return self.on(load(spark, location, *self.further))

    @property
    def reference_sql(self) -> str | None:
        """DuckDB SQL stating what the query returns, if there is one."""
        return reference_sql(self.name)


def query(fn: Callable[[WebTables], DataFrame]) -> Query:
    return Query(fn)


def query_with(*further: str) -> Callable[[Callable[[WebTables], DataFrame]], Query]:
    """Declare a query that also reads ``further`` tables, such as the visitors."""
    return lambda fn: Query(fn, further=further)


def board_measures(t: WebTables, parts: Sequence[str] | None = None) -> DataFrame:
    """The session measures of the board reports: all sessions, monitored
    pages, and billing views before the report cutoff (all parts by default)."""
    from storelens.operators.measures import PARTS, session_measures
    from storelens.plans.params import BILLING_PAGES, CUTOFF, MONITORED_PAGES

    return session_measures(
        t.sessions, t.pageviews, t.orders, MONITORED_PAGES, BILLING_PAGES, CUTOFF, parts or PARTS
    )


def session_report(*parts: str) -> Callable[[Callable[[DataFrame], DataFrame]], Query]:
    """Declare a report as a function of :func:`board_measures`, reading ``parts`` of it.

    Run alone, the report builds only those parts; given the full measures
    table (``on_measures``) it reads the same columns from it.
    """

    def wrap(fn: Callable[[DataFrame], DataFrame]) -> Query:
        return Query(lambda t: fn(board_measures(t, parts)), on_measures=fn)

    return wrap


def reference_sql(name: str) -> str | None:
    for d in (SQL_DIR, SQL_DIR.parent / "streaming"):
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


SQL_DIRS = (SQL_DIR, SQL_DIR.parent / "streaming")


def reference_sql_all() -> dict[str, str]:
    """Every DuckDB statement of the library, by query name."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
