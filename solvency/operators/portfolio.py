"""Portfolio views: coverage, universe status, and per-year and per-sector summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import DEFAULT_BANDS, RiskBands
from solvency.functions import scores
from solvency.operators.altman import latest_per_ticker
from solvency.operators.ranking import rank_within

QUANTILE_LEVELS = (0.10, 0.25, 0.50, 0.75, 0.90)


def coverage(income: DataFrame) -> DataFrame:
    """Years of income-statement rows per ticker, zero-filled years included."""
    return (
        income.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("years_of_data"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
        )
        .orderBy("ticker")
    )


def company_history(income: DataFrame, ticker: str) -> DataFrame:
    """One company's revenue and net income in billions, newest year first."""
    return (
        income.where(F.col("ticker") == ticker)
        .select(
            "ticker", "year",
            F.round(F.col("revenue") / 1e9, 2).alias("revenue_billions"),
            F.round(F.col("net_income") / 1e9, 2).alias("net_income_billions"),
        )
        .orderBy(F.col("year").desc())
    )


def universe_status(companies: DataFrame, z: DataFrame) -> DataFrame:
    """Every universe company in list order, with its latest score if it has one."""
    latest = latest_per_ticker(z.select("ticker", "year", "z_score", "zone"))
    return (
        companies.select("ticker", "name", "position")
        .join(latest, "ticker", "left")
        .select(
            "ticker", "name", "position",
            F.col("year").isNotNull().alias("has_data"),
            F.col("year").alias("latest_year"), "z_score", "zone",
        )
        .orderBy("position")
    )


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach the sector by exact ticker; unlisted tickers get a null sector."""
    return df.join(companies.select("ticker", "sector"), "ticker", "left")


def portfolio_year_summary(scored: DataFrame, bands: RiskBands = DEFAULT_BANDS) -> DataFrame:
    rows = scored.select("ticker", "year", "distress_probability", "zone").withColumn("band", scores.risk_band(F.col("distress_probability"), bands))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("distress_probability").alias("mean_probability"),
        n(F.col("zone") == "Safe").alias("safe"),
        n(F.col("zone") == "Grey").alias("grey"),
        n(F.col("zone") == "Distress").alias("distress"),
        n(F.col("band") == "High Risk").alias("high_risk"),
        n(F.col("band") == "Moderate Risk").alias("moderate_risk"),
        n(F.col("band") == "Low Risk").alias("low_risk"),
    )


def sector_year_scores(z: DataFrame, companies: DataFrame) -> DataFrame:
    """Count, mean and exact median of Z-scores per sector and year.

    The exact median comes from distributed ranks rather than a percentile
    aggregate, which would hold every value of a large group in one task.
    """
    rows = with_sector(z.select("ticker", "year", "z_score"), companies)
    summary = rows.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("z_score").alias("scored"),
        F.avg("z_score").alias("mean_z"),
    )
    scored = rows.where(F.col("z_score").isNotNull())
    ranked = rank_within(scored, ["sector", "year"], ["z_score", "ticker"], rank_col="_pos",
                         ties="row_number", total_col="_n")
    middle = (F.col("_pos") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_pos") == F.floor(F.col("_n") / 2) + 1)
    medians = ranked.where(middle).groupBy("sector", "year").agg(F.avg("z_score").alias("median_z"))
    on = [summary["sector"].eqNullSafe(medians["sector"]), summary["year"] == medians["year"]]
    return summary.join(medians, on, "left").select(
        summary["sector"], summary["year"], "companies", "scored", "mean_z", "median_z"
    )


def score_sketches(z: DataFrame, companies: DataFrame, k: int = 800) -> DataFrame:
    """A mergeable sketch of the Z-scores of each sector and year.

    With the default ``k``, a quantile read from sketches is off by under half a
    percent of the companies. A year's sketches are stored once and never made again.
    """
    rows = with_sector(z.select("ticker", "year", "z_score"), companies).where(
        F.col("z_score").isNotNull() & ~F.isnan("z_score"))
    return rows.groupBy("sector", "year").agg(F.count("z_score").alias("scored"), F.kll_sketch_agg_double("z_score", k).alias("sketch"))


def sketched_quantiles(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Z-score quantiles per sector over a range of years, from stored sketches alone."""
    merged = sketches.where(F.col("year").between(first_year, last_year)).groupBy("sector").agg(
        F.sum("scored").alias("scored"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("sector", F.lit(first_year).alias("first_year"), F.lit(last_year).alias("last_year"), "scored", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(level)).alias(f"q{int(round(level * 100))}") for level in QUANTILE_LEVELS])


def zscore_sector_quantiles(z: DataFrame, companies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate Z-score quantiles per sector and year (mergeable sketches)."""
    rows = with_sector(z.select("ticker", "year", "z_score"), companies).where(F.col("z_score").isNotNull())
    q = F.percentile_approx("z_score", list(QUANTILE_LEVELS), accuracy)
    return rows.groupBy("sector", "year").agg(F.count(F.lit(1)).alias("scored"), q.alias("q")).select(
        "sector", "year", "scored",
        *[F.col("q")[i].alias(f"q{int(round(level * 100))}") for i, level in enumerate(QUANTILE_LEVELS)],
    )


def top_distressed_by_sector(scored: DataFrame, companies: DataFrame, k: int = 10) -> DataFrame:
    """The k latest-year rows with the highest distress probability per sector.

    A rank filter over a window, which Spark plans as a group limit applied
    before the shuffle as well as after it, so only k rows per sector leave
    each task.
    """
    rows = with_sector(
        latest_per_ticker(scored.select("ticker", "year", "distress_probability"))
        .where(F.col("distress_probability").isNotNull()),
        companies,
    )
    order = Window.partitionBy("sector").orderBy(F.col("distress_probability").desc(), F.col("ticker").asc())
    return (
        rows.withColumn("sector_rank", F.row_number().over(order))
        .where(F.col("sector_rank") <= k)
        .select("sector", "sector_rank", "ticker", "year", "distress_probability")
    )


def _portfolio_sql():
    from solvency.operators.altman import ZSCORE_TABLE_SQL
    from solvency.operators.composite import COMPOSITE_SQL, DISTRESS_RANKING_SQL

    coverage_sql = """
SELECT ticker, count(*) AS years_of_data, min(year) AS earliest_year, max(year) AS latest_year
FROM income_statement GROUP BY ticker ORDER BY ticker
"""
    history_sql = """
SELECT ticker, year, round(revenue / 1e9, 2) AS revenue_billions,
  round(net_income / 1e9, 2) AS net_income_billions
FROM income_statement
WHERE ticker = 'ZQV9'
ORDER BY year DESC
"""
    universe_sql = f"""
WITH z AS ({ZSCORE_TABLE_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS rn FROM z)
SELECT c.ticker, c.name, c.position, l.year IS NOT NULL AS has_data, l.year AS latest_year,
  l.z_score, l.zone
FROM companies c LEFT JOIN l ON l.ticker = c.ticker AND l.rn = 1
ORDER BY c.position
"""
    year_summary_sql = f"""
WITH c AS ({COMPOSITE_SQL}), z AS ({ZSCORE_TABLE_SQL}),
r AS (SELECT c.year, c.distress_probability, z.zone,
        CASE WHEN c.distress_probability >= 70.0 THEN 'High Risk'
             WHEN c.distress_probability >= 40.0 THEN 'Moderate Risk' ELSE 'Low Risk' END AS band
      FROM c LEFT JOIN z ON c.ticker = z.ticker AND c.year = z.year)
SELECT year, count(*) AS companies, avg(distress_probability) AS mean_probability,
  count(*) FILTER (WHERE zone = 'Safe') AS safe, count(*) FILTER (WHERE zone = 'Grey') AS grey,
  count(*) FILTER (WHERE zone = 'Distress') AS distress,
  count(*) FILTER (WHERE band = 'High Risk') AS high_risk,
  count(*) FILTER (WHERE band = 'Moderate Risk') AS moderate_risk,
  count(*) FILTER (WHERE band = 'Low Risk') AS low_risk
FROM r GROUP BY year
"""
    sector_sql = f"""
WITH z AS ({ZSCORE_TABLE_SQL})
SELECT c.sector, z.year, count(*) AS companies, count(z.z_score) AS scored, avg(z.z_score) AS mean_z,
  median(z.z_score) AS median_z
FROM z LEFT JOIN companies c ON c.ticker = z.ticker
GROUP BY c.sector, z.year
"""
    top_sql = f"""
WITH r AS ({DISTRESS_RANKING_SQL}),
s AS (SELECT c.sector, r.ticker, r.year, r.distress_probability,
        row_number() OVER (PARTITION BY c.sector ORDER BY r.distress_probability DESC, r.ticker) AS sector_rank
      FROM r LEFT JOIN companies c ON c.ticker = r.ticker
      WHERE r.distress_probability IS NOT NULL)
SELECT sector, CAST(sector_rank AS INTEGER) AS sector_rank, ticker, year, distress_probability
FROM s WHERE sector_rank <= 10
"""
    return coverage_sql, history_sql, universe_sql, year_summary_sql, sector_sql, top_sql


# DuckDB statements of the portfolio queries, used as value oracles in tests.
(COVERAGE_SQL, COMPANY_HISTORY_SQL, UNIVERSE_STATUS_SQL, PORTFOLIO_YEAR_SUMMARY_SQL,
 SECTOR_YEAR_SCORES_SQL, TOP_DISTRESSED_BY_SECTOR_SQL) = _portfolio_sql()
