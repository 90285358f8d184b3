"""Zone crossings from a stream of quotes.

Every quote is scored as it lands, with the company's latest statement figures,
and appended to a table by a sink that takes each quote once, also after a restart.
Crossings are read off that table in the order the quotes describe, so a late quote
takes its place and corrects the crossings round it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, AltmanModel
from solvency.operators.altman import ZSCORE_TABLE_SQL, latest_per_ticker, scorable_panel, with_zscore
from solvency.schemas import QUOTES, SCORED_QUOTES
from solvency.sources.tables import new_run_dir, read_or_empty, read_tables, table_path
from solvency.streaming.refresh import read_stream


def scored_quotes(quotes: DataFrame, figures: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Each usable quote with the Z-score it gives its company.

    ``figures`` holds one row of statement figures per ticker. A market value that
    is missing, infinite or not above zero is no quote.
    """
    cap = F.col("market_cap")
    usable = quotes.where((cap > 0) & (cap < float("inf"))).select("quote_id", "ticker", "quoted_at", "market_cap")
    return with_zscore(usable.join(figures.drop("market_cap"), "ticker"), model).select(*SCORED_QUOTES.names)


def zone_crossings(scored: DataFrame) -> DataFrame:
    """Quotes whose zone differs from that of the company's quote just before."""
    before = Window.partitionBy("ticker").orderBy("quoted_at", "quote_id")
    return scored.withColumn("from_zone", F.lag("zone").over(before)).where("from_zone <> zone").select(
        "quote_id", "ticker", "quoted_at", "market_cap", "z_score", "from_zone", F.col("zone").alias("to_zone"))


def market_zone_crossings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every quote so far that moved its company into another zone.

    A call with the ``work_dir`` of an earlier one reads only quotes that landed
    since. Take a new one after the statement tables were refreshed.
    """
    work = work_dir or new_run_dir(spark, "market_zone_crossings")
    figures = latest_per_ticker(scorable_panel(
        *read_tables(spark, tables_dir, "income_statement", "balance_sheet", "market_data")))
    quotes = read_stream(spark, QUOTES, table_path(tables_dir, "quotes"))
    (
        scored_quotes(quotes, figures).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoints")
        .option("path", table_path(work, "scored_quotes"))
        .trigger(availableNow=True).start().awaitTermination()
    )
    return zone_crossings(read_or_empty(spark, work, "scored_quotes"))


# DuckDB statement of the same result, used as a value oracle in tests.
MARKET_ZONE_CROSSINGS_SQL = f"""
WITH z AS (SELECT ticker, total_liabilities, 1.2::DOUBLE * X1 + 1.4::DOUBLE * X2 + 3.3::DOUBLE * X3 AS before_x4, X5
           FROM ({ZSCORE_TABLE_SQL}) JOIN balance_sheet USING (ticker, year)
           QUALIFY year = max(year) OVER (PARTITION BY ticker)),
s AS (SELECT quote_id, ticker, quoted_at, market_cap, before_x4
        + 0.6::DOUBLE * CASE WHEN total_liabilities = 0 THEN 0.0 ELSE market_cap / total_liabilities END + X5 AS z_score
      FROM quotes JOIN z USING (ticker) WHERE market_cap > 0 AND isfinite(market_cap)),
g AS (SELECT *, CASE WHEN z_score > 2.99::DOUBLE THEN 'Safe' WHEN z_score > 1.81::DOUBLE THEN 'Grey' ELSE 'Distress' END AS to_zone FROM s),
f AS (SELECT *, lag(to_zone) OVER (PARTITION BY ticker ORDER BY quoted_at, quote_id) AS from_zone FROM g)
SELECT quote_id, ticker, quoted_at, market_cap, z_score, from_zone, to_zone FROM f WHERE from_zone <> to_zone
"""
