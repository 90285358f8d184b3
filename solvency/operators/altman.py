"""Altman Z-score operators over the company-year base tables.

``zscore_table`` is the core: an inner join of income, balance and market
rows on ``(ticker, year)``, restricted to positive total assets, with the five
ratios, the score and its zone. Everything else here derives from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, GENERAL_ALTMAN, MANUFACTURING_SECTORS, AltmanModel
from solvency.functions import scores
from solvency.functions.numeric import safe_ratio
from solvency.operators.ranking import rank_within

KEY = ["ticker", "year"]


def scorable_panel(income: DataFrame, balance: DataFrame, market: DataFrame) -> DataFrame:
    """Company-years present in all three tables with positive total assets."""
    return (
        income.select("ticker", "year", "revenue", "ebit", "net_income")
        .join(
            balance.where(F.col("total_assets") > 0).select(
                "ticker", "year", "total_assets", "total_liabilities", "working_capital",
                "retained_earnings", "shareholders_equity", "current_assets", "current_liabilities",
            ),
            KEY,
        )
        .join(market.select("ticker", "year", "market_cap"), KEY)
    )


def with_zscore(panel: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    ratios = scores.altman_ratios(
        F.col("working_capital"), F.col("retained_earnings"), F.col("ebit"), F.col("market_cap"),
        F.col("revenue"), F.col("total_assets"), F.col("total_liabilities"),
    )
    z = scores.z_score(*[F.col(k) for k in ratios], model=model)
    return panel.withColumns(ratios).withColumn("z_score", z).withColumn(
        "zone", scores.zone(F.col("z_score"), model)
    )


def zscore_table(income: DataFrame, balance: DataFrame, market: DataFrame,
                 model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """The z_scores table: ratios X1..X5, z_score and zone per scorable company-year."""
    return with_zscore(scorable_panel(income, balance, market), model).select(
        "ticker", "year", "X1", "X2", "X3", "X4", "X5", "z_score", "zone"
    )


def zscore_trend(z: DataFrame, model: AltmanModel = DEFAULT_ALTMAN, *also: str) -> DataFrame:
    """Latest score per ticker with its move against the previous available year.

    Columns named in ``also`` extend the key.
    """
    newest_first = Window.partitionBy("ticker", *also).orderBy(F.col("year").desc())
    return (
        z.select("ticker", *also, "year", "z_score", "zone")
        .withColumn("_rn", F.row_number().over(newest_first))
        .withColumn("previous_year", F.lead("year").over(newest_first))
        .withColumn("_previous_z", F.lead("z_score").over(newest_first))
        .where(F.col("_rn") == 1)
        .withColumn("change", F.col("z_score") - F.col("_previous_z"))
        .withColumn("trend", scores.trend(F.col("change"), F.col("previous_year").isNotNull(), model))
        .select("ticker", *also, "year", "z_score", "zone", "previous_year", "change", "trend")
    )


def zscore_timeline(z: DataFrame) -> DataFrame:
    """Score history by ascending year, with each ticker's latest point flagged."""
    latest = Window.partitionBy("ticker")
    return (
        z.select("ticker", "year", "z_score", "zone")
        .withColumn("is_latest", F.col("year") == F.max("year").over(latest))
        .orderBy("ticker", "year")
    )


def zscore_report(z: DataFrame, places: int = 3) -> DataFrame:
    """Ratios and score rounded half away from zero; zone stays the unrounded one."""
    rounded = [F.round(c, places).alias(c) for c in ("X1", "X2", "X3", "X4", "X5", "z_score")]
    return z.select("ticker", "year", *rounded, "zone").orderBy(
        F.col("ticker").asc(), F.col("year").desc()
    )


def latest_per_ticker(df: DataFrame, order_col: str = "year") -> DataFrame:
    """The whole row with the greatest ``order_col`` for each ticker."""
    newest_first = Window.partitionBy("ticker").orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(newest_first)).where("_rn = 1").drop("_rn")


def zone_upgrade_targets(income: DataFrame, balance: DataFrame, market: DataFrame,
                         model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """For each company below Safe, what each figure alone needs to reach the next zone.

    The score is linear in every figure, so the gap to the zone's threshold,
    divided by the figure's weight, is the rise it takes. Rank 1 is the smallest
    rise in relation to the figure.
    """
    c = F.col
    latest = latest_per_ticker(with_zscore(scorable_panel(income, balance, market), model)).where(
        c("z_score").isNotNull() & ~F.isnan("z_score") & (c("zone") != "Safe"))
    target = F.when(c("zone") == "Distress", F.lit("Grey")).otherwise(F.lit("Safe"))
    gap = F.when(c("zone") == "Distress", model.distress).otherwise(model.safe) - c("z_score")
    over_assets = {"working_capital": model.x1, "retained_earnings": model.x2, "ebit": model.x3, "revenue": model.x5}
    rise = {name: gap * c("total_assets") / weight for name, weight in over_assets.items()}
    # Without liabilities the market value has no weight in the score.
    rise["market_cap"] = F.when(c("total_liabilities") > 0, gap * c("total_liabilities") / model.x4)
    figures = F.array(*[
        F.struct(F.lit(name).alias("metric"), c(name).alias("current_value"), (c(name) + change).alias("needed_value"))
        for name, change in rise.items()])
    rows = latest.select("ticker", "year", "z_score", "zone", target.alias("target_zone"), F.explode(figures).alias("f"))
    rows = rows.select("*", "f.*").drop("f").withColumn("change", c("needed_value") - c("current_value"))
    # try_divide gives null for a figure of zero.
    rows = rows.withColumn("change_pct", F.try_divide(100 * c("change"), F.abs("current_value")))
    order = Window.partitionBy("ticker").orderBy(c("change_pct").asc_nulls_last(), "metric")
    return rows.withColumn("rank", F.row_number().over(order))


def sector_adjusted_scores(income: DataFrame, balance: DataFrame, market: DataFrame, companies: DataFrame,
                           manufacturing: tuple = MANUFACTURING_SECTORS, model: AltmanModel = DEFAULT_ALTMAN,
                           general: AltmanModel = GENERAL_ALTMAN) -> DataFrame:
    """Every scored company-year under the Altman model made for its kind of business."""
    c = F.col
    rows = with_zscore(scorable_panel(income, balance, market), model).join(
        companies.select("ticker", "sector"), "ticker", "left")
    manufactures = c("sector").isNull() | c("sector").isin(*manufacturing)
    book = safe_ratio(c("shareholders_equity"), c("total_liabilities"))
    other = general.x1 * c("X1") + general.x2 * c("X2") + general.x3 * c("X3") + general.x4 * book
    return rows.withColumn("_general", other).select(
        "ticker", "year", "sector",
        F.when(manufactures, "manufacturing").otherwise("general").alias("model"),
        F.when(manufactures, c("z_score")).otherwise(c("_general")).alias("adjusted_z"),
        F.when(manufactures, c("zone")).otherwise(scores.zone(c("_general"), general)).alias("adjusted_zone"),
        "z_score", "zone",
    )


def latest_financials(income: DataFrame, balance: DataFrame, market: DataFrame,
                      model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Each ticker's latest scorable year of figures with its Z-score."""
    scored = with_zscore(scorable_panel(income, balance, market), model)
    return latest_per_ticker(scored).select(
        "ticker", "year", "revenue", "ebit", "net_income", "total_assets", "total_liabilities",
        "working_capital", "retained_earnings", "shareholders_equity", "current_assets",
        "current_liabilities", "market_cap", "z_score",
    ).orderBy("ticker")


def zone_migration(z: DataFrame) -> DataFrame:
    """Counts of companies moving from each zone in year-1 to each zone in year."""
    current = z.select("ticker", "year", F.col("zone").alias("to_zone"))
    previous = z.select("ticker", (F.col("year") + 1).alias("year"), F.col("zone").alias("from_zone"))
    return (
        current.join(previous, KEY)
        .groupBy("year", "from_zone", "to_zone")
        .agg(F.count(F.lit(1)).alias("companies"))
    )


def zscore_year_percentile(z: DataFrame) -> DataFrame:
    """Percentile rank ``(r - 1) / (N - 1)`` of each score within its year.

    Ranked with ``rank_within`` so a year holding most of the rows is still
    spread over many tasks. Null scores take no rank and get a null percentile.
    """
    scored = z.where(F.col("z_score").isNotNull()).select("ticker", "year", "z_score")
    ranked = rank_within(scored, ["year"], ["z_score"], rank_col="_r", total_col="_n")
    ranked = ranked.select(
        "ticker", "year", "z_score",
        F.when(F.col("_n") == 1, F.lit(0.0))
        .otherwise((F.col("_r") - 1) / (F.col("_n") - 1)).alias("percentile"),
    )
    unscored = z.where(F.col("z_score").isNull()).select(
        "ticker", "year", "z_score", F.lit(None).cast("double").alias("percentile")
    )
    return ranked.unionByName(unscored)


def zscore_table_sql(income: str = "income_statement", balance: str = "balance_sheet",
                     market: str = "market_data") -> str:
    """DuckDB statement of the z_scores table over the named base tables."""
    return f"""
WITH r AS (
  SELECT i.ticker, i.year,
    CASE WHEN b.total_assets = 0 THEN 0.0 ELSE b.working_capital / b.total_assets END AS X1,
    CASE WHEN b.total_assets = 0 THEN 0.0 ELSE b.retained_earnings / b.total_assets END AS X2,
    CASE WHEN b.total_assets = 0 THEN 0.0 ELSE i.ebit / b.total_assets END AS X3,
    CASE WHEN b.total_liabilities = 0 THEN 0.0 ELSE m.market_cap / b.total_liabilities END AS X4,
    CASE WHEN b.total_assets = 0 THEN 0.0 ELSE i.revenue / b.total_assets END AS X5
  FROM {income} i
  JOIN {balance} b ON i.ticker = b.ticker AND i.year = b.year
  JOIN {market} m ON i.ticker = m.ticker AND i.year = m.year
  WHERE b.total_assets > 0),
s AS (SELECT *, 1.2::DOUBLE * X1 + 1.4::DOUBLE * X2 + 3.3::DOUBLE * X3 + 0.6::DOUBLE * X4
              + 1.0::DOUBLE * X5 AS z_score FROM r)
SELECT ticker, year, X1, X2, X3, X4, X5, z_score,
  CASE WHEN z_score IS NULL OR isnan(z_score) THEN 'Distress'
       WHEN z_score > 2.99::DOUBLE THEN 'Safe'
       WHEN z_score > 1.81::DOUBLE THEN 'Grey' ELSE 'Distress' END AS zone
FROM s
"""


# DuckDB statements of the Z-score queries, used as value oracles in tests.
ZSCORE_TABLE_SQL = zscore_table_sql()

def zscore_trend_sql(z_sql: str = ZSCORE_TABLE_SQL) -> str:
    """DuckDB statement of the trend per ticker over the z_scores statement ``z_sql``."""
    return f"""
WITH z AS ({z_sql}),
w AS (SELECT ticker, year, z_score, zone,
        row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS rn,
        lead(year) OVER (PARTITION BY ticker ORDER BY year DESC) AS previous_year,
        lead(z_score) OVER (PARTITION BY ticker ORDER BY year DESC) AS previous_z
      FROM z)
SELECT ticker, year, z_score, zone, previous_year, z_score - previous_z AS change,
  CASE WHEN previous_year IS NULL THEN 'N/A'
       WHEN z_score - previous_z > 0.1::DOUBLE THEN 'Improving'
       WHEN z_score - previous_z < -0.1::DOUBLE THEN 'Declining'
       ELSE 'Stable' END AS trend
FROM w WHERE rn = 1
"""


ZSCORE_TREND_SQL = zscore_trend_sql()

ZSCORE_TIMELINE_SQL = f"""
WITH z AS ({ZSCORE_TABLE_SQL})
SELECT ticker, year, z_score, zone, year = max(year) OVER (PARTITION BY ticker) AS is_latest
FROM z ORDER BY ticker, year
"""

ZSCORE_REPORT_SQL = f"""
WITH z AS ({ZSCORE_TABLE_SQL})
SELECT ticker, year, round(X1, 3) AS X1, round(X2, 3) AS X2, round(X3, 3) AS X3,
  round(X4, 3) AS X4, round(X5, 3) AS X5, round(z_score, 3) AS z_score, zone
FROM z ORDER BY ticker, year DESC
"""

LATEST_FINANCIALS_SQL = f"""
WITH z AS ({ZSCORE_TABLE_SQL}),
p AS (
  SELECT i.ticker, i.year, i.revenue, i.ebit, i.net_income, b.total_assets, b.total_liabilities,
    b.working_capital, b.retained_earnings, b.shareholders_equity, b.current_assets,
    b.current_liabilities, m.market_cap, z.z_score,
    row_number() OVER (PARTITION BY i.ticker ORDER BY i.year DESC) AS rn
  FROM income_statement i
  JOIN balance_sheet b ON i.ticker = b.ticker AND i.year = b.year
  JOIN market_data m ON i.ticker = m.ticker AND i.year = m.year
  JOIN z ON i.ticker = z.ticker AND i.year = z.year
  WHERE b.total_assets > 0)
SELECT * EXCLUDE (rn) FROM p WHERE rn = 1 ORDER BY ticker
"""

ZONE_MIGRATION_SQL = f"""
WITH z AS ({ZSCORE_TABLE_SQL})
SELECT c.year, p.zone AS from_zone, c.zone AS to_zone, count(*) AS companies
FROM z c JOIN z p ON c.ticker = p.ticker AND c.year = p.year + 1
GROUP BY 1, 2, 3
"""

ZSCORE_YEAR_PERCENTILE_SQL = f"""
WITH z AS ({ZSCORE_TABLE_SQL}),
s AS (SELECT ticker, year, z_score,
        rank() OVER (PARTITION BY year ORDER BY z_score) AS r,
        count(*) OVER (PARTITION BY year) AS n
      FROM z WHERE z_score IS NOT NULL)
SELECT ticker, year, z_score, CASE WHEN n = 1 THEN 0.0 ELSE (r - 1) / (n - 1) END AS percentile
FROM s
UNION ALL
SELECT ticker, year, z_score, NULL::DOUBLE FROM z WHERE z_score IS NULL
"""

ZONE_UPGRADE_TARGETS_SQL = f"""
WITH z AS (SELECT * FROM ({ZSCORE_TABLE_SQL}) QUALIFY year = max(year) OVER (PARTITION BY ticker)),
w AS (SELECT z.ticker, z.year, z_score, zone, CASE zone WHEN 'Distress' THEN 'Grey' ELSE 'Safe' END AS target_zone,
        CASE zone WHEN 'Distress' THEN 1.81 ELSE 2.99 END::DOUBLE - z_score AS gap,
        total_assets, total_liabilities, working_capital, retained_earnings, ebit, revenue, market_cap
      FROM z JOIN income_statement USING (ticker, year) JOIN balance_sheet USING (ticker, year)
      JOIN market_data USING (ticker, year) WHERE z_score IS NOT NULL AND zone <> 'Safe'),
m AS (SELECT *, 'working_capital' AS metric, working_capital AS current_value, gap * total_assets / 1.2::DOUBLE AS rise FROM w
      UNION ALL SELECT *, 'retained_earnings', retained_earnings, gap * total_assets / 1.4::DOUBLE FROM w
      UNION ALL SELECT *, 'ebit', ebit, gap * total_assets / 3.3::DOUBLE FROM w
      UNION ALL SELECT *, 'revenue', revenue, gap * total_assets FROM w
      UNION ALL SELECT *, 'market_cap', market_cap,
        CASE WHEN total_liabilities > 0 THEN gap * total_liabilities / 0.6::DOUBLE END FROM w),
c AS (SELECT *, CASE WHEN current_value <> 0 THEN 100 * rise / abs(current_value) END AS change_pct FROM m)
SELECT ticker, year, z_score, zone, target_zone, metric, current_value, current_value + rise AS needed_value, rise AS change,
  change_pct, CAST(row_number() OVER (PARTITION BY ticker ORDER BY change_pct NULLS LAST, metric) AS INTEGER) AS rank
FROM c
"""

SECTOR_ADJUSTED_SCORES_SQL = f"""
WITH r AS (SELECT z.*, c.sector, c.sector IS NULL OR c.sector IN {MANUFACTURING_SECTORS} AS makes,
             6.56 * X1 + 3.26 * X2 + 6.72 * X3
             + 1.05 * CASE WHEN total_liabilities = 0 THEN 0.0 ELSE shareholders_equity / total_liabilities END AS general
           FROM ({ZSCORE_TABLE_SQL}) z JOIN balance_sheet USING (ticker, year) LEFT JOIN companies c USING (ticker))
SELECT ticker, year, sector, CASE WHEN makes THEN 'manufacturing' ELSE 'general' END AS model,
  CASE WHEN makes THEN z_score ELSE general END AS adjusted_z,
  CASE WHEN makes THEN zone WHEN general > 2.60 THEN 'Safe' WHEN general > 1.10 THEN 'Grey' ELSE 'Distress' END AS adjusted_zone,
  z_score, zone
FROM r
"""
