"""Keyed upserts of company-year rows into the four base tables.

Parquet has no MERGE, so an upsert is composed: stored rows whose key is not
incoming (a left anti-join), plus the incoming rows. The result is written
as a new snapshot; a path being read is never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.schemas import BASE_TABLE_COLUMNS, PANEL_COLUMNS

KEY = ["ticker", "year"]
BASE_TABLES = tuple(BASE_TABLE_COLUMNS)


def keyed_upsert(stored: DataFrame, incoming: DataFrame, key: list = KEY) -> DataFrame:
    """Incoming rows replace stored rows with the same key as a whole."""
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def refresh_base_tables(stored: dict, panel: DataFrame) -> dict:
    """Upsert panel rows into each stored base table; returns the four tables."""
    return {
        name: keyed_upsert(stored[name], panel.select(*KEY, *BASE_TABLE_COLUMNS[name]))
        for name in BASE_TABLES
    }


def combine_base_tables(tables: dict) -> DataFrame:
    """One row per key present in any table; columns of a table lacking the key are null.

    A union and one aggregation on the key stand in for three full outer joins:
    every column comes from exactly one table, so its max over the key's rows
    is that table's value.
    """
    parts = [
        tables[name].select(*KEY, *BASE_TABLE_COLUMNS[name], F.lit(name).alias("_from"))
        for name in BASE_TABLES
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return union.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("_from") == _owner(c), F.col(c))).alias(c) for c in PANEL_COLUMNS]
    )


def _owner(column: str) -> str:
    return next(name for name, cols in BASE_TABLE_COLUMNS.items() if column in cols)
