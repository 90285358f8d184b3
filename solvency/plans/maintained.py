"""The four base tables, kept current as statement lines and quotes arrive.

Beside the base tables lie the two things they are built from: the current delivery
of each core figure per period, and the latest quote per company. Both are maxima,
so an arrival merges with them in any order, and merging it twice changes nothing.
An arrival then rebuilds the rows of its own companies and writes the buckets that
hold them; the rest of the tables is neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.functions.numeric import zero_fill
from solvency.operators import altman, ingest, upsert
from solvency.schemas import QUOTES, STATEMENT_LINES, base_table_schema
from solvency.sources.buckets import BUCKETS, BucketedTables

BASE_TABLES = upsert.BASE_TABLES


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """``(ticker, quote)`` with each company's latest quote as it was delivered."""
    return quotes.groupBy("ticker").agg(F.max(F.struct("quoted_at", "quote_id", "market_cap")).alias("quote"))


def as_latest_quotes(newest: DataFrame) -> DataFrame:
    return newest.select("ticker", "quote.quote_id", "quote.quoted_at", zero_fill(F.col("quote.market_cap")).alias("market_cap"))


def merged_quotes(*newest: DataFrame) -> DataFrame:
    first, *others = newest
    for other in others:
        first = first.unionByName(other)
    return first.groupBy("ticker").agg(F.max("quote").alias("quote"))


def maintained_schemas(spark: SparkSession) -> dict:
    """Schemas of the maintained tables, as the operators that fill them make them."""
    lines, quotes = (spark.createDataFrame([], s) for s in (STATEMENT_LINES, QUOTES))
    base = {name: base_table_schema(name) for name in BASE_TABLES}
    income, balance, market = (spark.createDataFrame([], base[n]) for n in ("income_statement", "balance_sheet", "market_data"))
    return {
        "period_matrix": ingest.period_matrix(ingest.accepted_lines(lines)).schema,
        "newest_quotes": newest_quotes(quotes).schema,
        "trends": altman.zscore_trend(altman.zscore_table(income, balance, market)).schema,
        **base,
    }


class MaintainedTables:
    """Base tables under ``root`` that start as ``stored`` and take in arrivals.

    With ``with_trends``, the companies' score trends are kept beside them.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict, with_trends: bool = False, buckets: int = BUCKETS):
        self.spark, self.with_trends = spark, with_trends
        self.store = BucketedTables(spark, root, maintained_schemas(spark), buckets)
        if self.store.last_unit() is None:
            change = self.store.change("base")
            written = {name: change.write(name, stored[name]) for name in BASE_TABLES}
            self._write_trends(change, written)
            change.commit()

    def _write_trends(self, change, tables: dict) -> None:
        if self.with_trends:
            z = altman.zscore_table(*(tables[n] for n in ("income_statement", "balance_sheet", "market_data")))
            change.write("trends", altman.zscore_trend(z))

    def apply(self, unit: str, matrix: DataFrame, quotes: DataFrame) -> None:
        """Takes in a partial period matrix and the newest quotes of an arrival, once per ``unit``."""
        if unit in self.store.log.committed():
            return
        arrived = matrix.select("ticker").union(quotes.select("ticker")).distinct()
        change = self.store.change(unit, arrived)
        if not change.touched:
            return
        matrix = change.write("period_matrix", ingest.merge_period_matrices(change.old("period_matrix"), matrix))
        newest = change.write("newest_quotes", merged_quotes(change.old("newest_quotes"), quotes))
        panel = ingest.statement_panel(matrix.join(arrived, "ticker", "left_semi"), as_latest_quotes(newest)).persist()
        refreshed = upsert.refresh_base_tables({name: change.old(name) for name in BASE_TABLES}, panel)
        written = {name: change.write(name, refreshed[name]) for name in BASE_TABLES}
        panel.unpersist()
        self._write_trends(change, written)
        change.commit()

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    def tables(self) -> dict:
        return {name: self.read(name) for name in BASE_TABLES}
