"""Named reports over the shop tables, each a function of ``(spark, location)``."""

from __future__ import annotations

import importlib

from storelens.plans.base import Query, query, reference_sql, reference_sql_all

MODULES = ("trends", "attribution", "landing", "funnel", "billing", "models", "visitors", "search", "sales")


def catalog() -> dict[str, Query]:
    """Every named batch query of the library, by name."""
    out: dict[str, Query] = {}
    for m in MODULES:
        mod = importlib.import_module(f"storelens.plans.{m}")
        out.update({v.name: v for v in vars(mod).values() if isinstance(v, Query)})
    return out


__all__ = ["MODULES", "Query", "catalog", "query", "reference_sql", "reference_sql_all"]
