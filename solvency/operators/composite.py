"""Composite score: the Z-score blended with six financial ratios.

Each metric is min-max normalised over every company-year in the panel, so
scores are relative to the whole portfolio and the composite table must be
recomputed in full after any load. The pooled bounds are one small aggregate
row; they are fetched once and applied as literals, the way a fitted scaler
carries its statistics, so the per-row work is a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.config import AS_CODED, DEFAULT_BANDS, DOCUMENTED, CompositeProfile, RiskBands
from solvency.functions import scores
from solvency.functions.numeric import safe_ratio
from solvency.operators.altman import (
    KEY, ZSCORE_TABLE_SQL, latest_per_ticker, scorable_panel, with_zscore, zscore_table_sql,
)
from solvency.operators.ranking import rank_within

# (metric, higher_is_better), in report order.
METRICS = (
    ("z_score", True),
    ("net_profit_margin", True),
    ("return_on_assets", True),
    ("current_ratio", True),
    ("fcf_margin", True),
    ("asset_turnover", True),
    ("debt_to_equity", False),
)

PILLARS = ("altman", "profitability", "liquidity", "efficiency")


def extended_metrics(income: DataFrame, balance: DataFrame, cash_flow: DataFrame,
                     z: DataFrame) -> DataFrame:
    """Six ratios beside the base figures and the Z-score and zone of stored ``z`` rows.

    Cash flow joins on the full key, so one company's free cash flow never
    enters another's margin.
    """
    panel = (
        income.select("ticker", "year", "revenue", "net_income")
        .join(
            balance.where(F.col("total_assets") > 0).select(
                "ticker", "year", "total_assets", "total_liabilities", "shareholders_equity",
                "current_assets", "current_liabilities",
            ),
            KEY,
        )
        .join(cash_flow.select("ticker", "year", "free_cash_flow"), KEY)
        .join(z.select("ticker", "year", "z_score", "zone"), KEY)
    )
    return _with_ratios(panel)


def company_metrics(income: DataFrame, balance: DataFrame, cash_flow: DataFrame, market: DataFrame) -> DataFrame:
    """``extended_metrics`` from the base tables alone: one join feeds score and ratios."""
    panel = scorable_panel(income, balance, market).join(cash_flow.select("ticker", "year", "free_cash_flow"), KEY)
    return _with_ratios(with_zscore(panel))


def _with_ratios(panel: DataFrame) -> DataFrame:
    c = F.col
    return panel.select(
        "ticker", "year", "revenue", "net_income", "total_assets", "total_liabilities",
        "shareholders_equity", "free_cash_flow", "z_score", "zone",
        safe_ratio(c("net_income"), c("revenue")).alias("net_profit_margin"),
        safe_ratio(c("net_income"), c("total_assets")).alias("return_on_assets"),
        safe_ratio(c("current_assets"), c("current_liabilities")).alias("current_ratio"),
        safe_ratio(c("free_cash_flow"), c("revenue")).alias("fcf_margin"),
        safe_ratio(c("revenue"), c("total_assets")).alias("asset_turnover"),
        safe_ratio(c("total_liabilities"), c("shareholders_equity")).alias("debt_to_equity"),
    )


def _bounds_aggregates() -> list:
    out = []
    for m, _ in METRICS:
        out += [F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max"),
                F.count(m).alias(f"{m}__n")]
    return out


def normalization_bounds(metrics: DataFrame) -> DataFrame:
    """One row per metric: pooled min, max and non-null count.

    A single aggregate (partial per task, one final row), then unpivoted.
    """
    wide = metrics.agg(*_bounds_aggregates())
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__min").alias("min_value"),
            F.col(f"{m}__max").alias("max_value"),
            F.col(f"{m}__n").alias("non_null"),
            F.lit(better).alias("higher_is_better"),
            (F.col(f"{m}__min") == F.col(f"{m}__max")).alias("constant"),
        )
        for m, better in METRICS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("b")).select("b.*")


def composite_scores(metrics: DataFrame, profile: CompositeProfile = AS_CODED,
                     bounds: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Pillar scores, composite score and distress probability per company-year.

    ``bounds`` maps metric to ``(min, max)``; by default they are pooled over
    ``metrics`` itself. Columns named in ``keep`` come along.
    """
    if bounds is None:
        bounds = fetch_bounds(metrics)

    def n(metric: str):
        lo, hi = bounds[metric]
        return scores.min_max(F.col(metric), F.lit(lo).cast("double"), F.lit(hi).cast("double"))

    altman = n("z_score")
    profitability = F.lit(0.5) * n("net_profit_margin") + F.lit(0.5) * n("return_on_assets")
    liquidity = F.lit(0.5) * n("current_ratio") + F.lit(0.5) * n("fcf_margin")
    efficiency = (F.lit(profile.turnover_weight) * n("asset_turnover")
                  + F.lit(profile.debt_weight) * (F.lit(100.0) - n("debt_to_equity")))
    pillars = metrics.select(
        "ticker", "year",
        altman.alias("altman_score"), profitability.alias("profitability_score"),
        liquidity.alias("liquidity_score"), efficiency.alias("efficiency_score"), *keep,
    )
    total = scores.composite(
        F.col("altman_score"), F.col("profitability_score"), F.col("liquidity_score"),
        F.col("efficiency_score"), profile,
    )
    return pillars.withColumn("composite_score", total).withColumn(
        "distress_probability",
        scores.distress_probability(F.col("composite_score"), profile.logistic_k,
                                    profile.logistic_midpoint),
    )


def fetch_bounds(metrics: DataFrame) -> dict:
    """Pooled (min, max) of every metric, as one aggregate row on the driver."""
    row = metrics.agg(*_bounds_aggregates()).first()
    return {m: (row[f"{m}__min"], row[f"{m}__max"]) for m, _ in METRICS}


def distress_ranking(scored: DataFrame, bands: RiskBands = DEFAULT_BANDS, keep: tuple = ()) -> DataFrame:
    """Each ticker's latest scored row ranked by distress probability.

    ``scored`` holds composite rows with their zone; columns in ``keep`` come along.

    The global rank is computed with ``rank_within`` over range partitions, so
    no single task sorts the whole universe.
    """
    latest = latest_per_ticker(
        scored.select("ticker", "year", "zone", "composite_score", *keep, "distress_probability"))
    ranked = rank_within(
        latest, [], [F.col("distress_probability").desc_nulls_last(), F.col("ticker").asc()],
        rank_col="rank", ties="row_number",
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "ticker", "year", "zone", "composite_score", *keep, "distress_probability",
        scores.risk_band(F.col("distress_probability"), bands).alias("risk_band"),
    ).orderBy("rank")


def composite_report(composite: DataFrame, places: int = 1) -> DataFrame:
    cols = ("altman_score", "profitability_score", "liquidity_score", "efficiency_score",
            "composite_score", "distress_probability")
    return composite.select("ticker", "year", *[F.round(c, places).alias(c) for c in cols]).orderBy(
        F.col("ticker").asc(), F.col("year").desc()
    )


def pillar_profile(composite: DataFrame) -> DataFrame:
    """Four rows per ticker: its pillar scores in its latest scored year."""
    latest = latest_per_ticker(composite)
    pillars = [F.struct(F.lit(p).alias("pillar"), F.col(f"{p}_score").alias("score")) for p in PILLARS]
    return latest.select("ticker", "year", F.explode(F.array(*pillars)).alias("p")).select(
        "ticker", "year", "p.pillar", "p.score"
    )


def distress_matrix(composite: DataFrame, years: list) -> DataFrame:
    """Ticker-by-year matrix of distress probability; absent cells are null.

    The years are passed explicitly, which fixes the schema and avoids the
    extra job a pivot without values runs to find them.
    """
    return (
        composite.groupBy("ticker")
        .pivot("year", years)
        .agg(F.max("distress_probability"))
        .select("ticker", *[F.col(str(y)).alias(f"y{y}") for y in years])
        .orderBy("ticker")
    )


def metrics_sql(income: str = "income_statement", balance: str = "balance_sheet",
                cash_flow: str = "cash_flow", market: str = "market_data") -> str:
    """DuckDB statement of the extended metrics over the named base tables."""
    return f"""
WITH z AS ({zscore_table_sql(income, balance, market)})
SELECT i.ticker, i.year, i.revenue, i.net_income, b.total_assets, b.total_liabilities,
  b.shareholders_equity, c.free_cash_flow, z.z_score, z.zone,
  CASE WHEN i.revenue = 0 THEN 0.0 ELSE i.net_income / i.revenue END AS net_profit_margin,
  CASE WHEN b.total_assets = 0 THEN 0.0 ELSE i.net_income / b.total_assets END AS return_on_assets,
  CASE WHEN b.current_liabilities = 0 THEN 0.0 ELSE b.current_assets / b.current_liabilities END
    AS current_ratio,
  CASE WHEN i.revenue = 0 THEN 0.0 ELSE c.free_cash_flow / i.revenue END AS fcf_margin,
  CASE WHEN b.total_assets = 0 THEN 0.0 ELSE i.revenue / b.total_assets END AS asset_turnover,
  CASE WHEN b.shareholders_equity = 0 THEN 0.0 ELSE b.total_liabilities / b.shareholders_equity END
    AS debt_to_equity
FROM {income} i
JOIN {balance} b ON i.ticker = b.ticker AND i.year = b.year
JOIN {cash_flow} c ON i.ticker = c.ticker AND i.year = c.year
JOIN z ON i.ticker = z.ticker AND i.year = z.year
WHERE b.total_assets > 0
"""


def composite_sql(profile: CompositeProfile, *tables: str) -> str:
    """DuckDB statement of the composite_scores table under ``profile``.

    ``tables`` optionally names the income, balance, cash-flow and market tables.
    """
    names = [m for m, _ in METRICS]
    bounds = ", ".join(f"min({m}) AS {m}_lo, max({m}) AS {m}_hi" for m in names)
    normed = ", ".join(
        f"CASE WHEN {m}_hi = {m}_lo THEN 50.0 ELSE ({m} - {m}_lo) / ({m}_hi - {m}_lo) * 100.0 END AS n_{m}"
        for m in names
    )
    return f"""
WITH m AS ({metrics_sql(*tables)}),
bnd AS (SELECT {bounds} FROM m),
n AS (SELECT m.ticker, m.year, {normed} FROM m, bnd),
p AS (SELECT ticker, year, n_z_score AS altman_score,
        0.5::DOUBLE * n_net_profit_margin + 0.5::DOUBLE * n_return_on_assets AS profitability_score,
        0.5::DOUBLE * n_current_ratio + 0.5::DOUBLE * n_fcf_margin AS liquidity_score,
        {profile.turnover_weight!r}::DOUBLE * n_asset_turnover
          + {profile.debt_weight!r}::DOUBLE * (100.0 - n_debt_to_equity) AS efficiency_score
      FROM n),
c AS (SELECT *, {profile.altman!r}::DOUBLE * altman_score + {profile.profitability!r}::DOUBLE * profitability_score
        + {profile.liquidity!r}::DOUBLE * liquidity_score + {profile.efficiency!r}::DOUBLE * efficiency_score
        AS composite_score FROM p)
SELECT *, 100.0 / (1.0 + exp({profile.logistic_k!r}::DOUBLE * (composite_score - {profile.logistic_midpoint!r}::DOUBLE)))
  AS distress_probability
FROM c
"""


# DuckDB statements of the scoring queries, used as value oracles in tests.
EXTENDED_METRICS_SQL = metrics_sql()
COMPOSITE_SQL = composite_sql(AS_CODED)
COMPOSITE_DOCUMENTED_SQL = composite_sql(DOCUMENTED)

NORMALIZATION_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, min({m}) AS min_value, max({m}) AS max_value, count({m}) AS non_null, "
    f"{str(better).lower()} AS higher_is_better, min({m}) = max({m}) AS constant FROM m"
    for m, better in METRICS
)
NORMALIZATION_BOUNDS_SQL = f"WITH m AS ({EXTENDED_METRICS_SQL})\n{NORMALIZATION_BOUNDS_SQL}"

_LATEST_COMPOSITE = f"""
WITH c AS ({COMPOSITE_SQL}),
z AS ({ZSCORE_TABLE_SQL}),
l AS (SELECT c.*, z.zone, row_number() OVER (PARTITION BY c.ticker ORDER BY c.year DESC) AS rn
      FROM c LEFT JOIN z ON c.ticker = z.ticker AND c.year = z.year)
"""

DISTRESS_RANKING_SQL = _LATEST_COMPOSITE + """
SELECT CAST(row_number() OVER (ORDER BY distress_probability DESC NULLS LAST, ticker) AS INTEGER) AS rank,
  ticker, year, zone, composite_score, distress_probability,
  CASE WHEN distress_probability >= 70.0 THEN 'High Risk'
       WHEN distress_probability >= 40.0 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_band
FROM l WHERE rn = 1 ORDER BY rank
"""

COMPOSITE_REPORT_SQL = f"""
WITH c AS ({COMPOSITE_SQL})
SELECT ticker, year, round(altman_score, 1) AS altman_score,
  round(profitability_score, 1) AS profitability_score, round(liquidity_score, 1) AS liquidity_score,
  round(efficiency_score, 1) AS efficiency_score, round(composite_score, 1) AS composite_score,
  round(distress_probability, 1) AS distress_probability
FROM c ORDER BY ticker, year DESC
"""

PILLAR_PROFILE_SQL = f"""
WITH c AS ({COMPOSITE_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS rn FROM c)
SELECT ticker, year, 'altman' AS pillar, altman_score AS score FROM l WHERE rn = 1
UNION ALL SELECT ticker, year, 'profitability', profitability_score FROM l WHERE rn = 1
UNION ALL SELECT ticker, year, 'liquidity', liquidity_score FROM l WHERE rn = 1
UNION ALL SELECT ticker, year, 'efficiency', efficiency_score FROM l WHERE rn = 1
"""

MATRIX_YEARS = list(range(2015, 2025))

DISTRESS_MATRIX_SQL = f"""
WITH c AS ({COMPOSITE_SQL})
SELECT ticker, {", ".join(f"max(CASE WHEN year = {y} THEN distress_probability END) AS y{y}" for y in MATRIX_YEARS)}
FROM c GROUP BY ticker ORDER BY ticker
"""
