"""What moved each company's score, and where companies are likely to stand in some years.

Yearly moves between zones give the chance of each move. Chained over several years
they give a forecast (a Markov chain, as in credit migration tables), which stands
beside what companies did after as many years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, AltmanModel
from solvency.operators.altman import ZSCORE_TABLE_SQL

ZONES = ("Distress", "Grey", "Safe")


def score_drivers(z: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """How much each ratio added to a company's latest score change; rank 1 moved it most.

    The change is that from the company's previous scored year, so the five
    contributions add up to it. Companies with one scored year have none.
    """
    c = F.col
    ratios = ("X1", "X2", "X3", "X4", "X5")
    weights = (model.x1, model.x2, model.x3, model.x4, model.x5)
    by_year = Window.partitionBy("ticker").orderBy("year")
    latest = (
        z.where(c("z_score").isNotNull()).select("ticker", "year", F.struct(*ratios).alias("now"))
        .withColumns({"previous_year": F.lag("year").over(by_year), "before": F.lag("now").over(by_year),
                      "later": F.lead("year").over(by_year)})
        .where(c("later").isNull() & c("previous_year").isNotNull()))
    parts = F.array(*[
        F.struct(F.lit(x).alias("ratio"), c(f"before.{x}").alias("previous_value"), c(f"now.{x}").alias("value"),
                 (weight * (c(f"now.{x}") - c(f"before.{x}"))).alias("contribution"))
        for x, weight in zip(ratios, weights, strict=True)])
    order = Window.partitionBy("ticker").orderBy(F.abs("contribution").desc(), "ratio")
    return latest.select("ticker", "year", "previous_year", F.explode(parts).alias("part")).select(
        "ticker", "year", "previous_year", "part.*").withColumn("rank", F.row_number().over(order))


def zone_outlook(z: DataFrame, years: int = 5) -> DataFrame:
    """Per zone and years ahead: the share of companies in each zone by then, as seen and as forecast.

    ``company_years`` counts the company-years that were scored again that many years
    later; without any, the seen share is null. A zone of which no yearly move is known
    counts as lasting in the forecast.
    """
    scored = z.where(F.col("z_score").isNotNull()).select("ticker", "year", "zone")
    later = scored.withColumnRenamed("zone", "to_zone")
    ahead = scored.withColumn("years_ahead", F.explode(F.sequence(F.lit(1), F.lit(years)))).withColumn(
        "year", F.col("year") + F.col("years_ahead"))
    moves = ahead.join(later, ["ticker", "year"]).groupBy("years_ahead", "zone", "to_zone").count()
    seen = np.zeros((years, len(ZONES), len(ZONES)))
    for move in moves.collect():  # at most one row per year ahead and pair of zones
        seen[move["years_ahead"] - 1, ZONES.index(move["zone"]), ZONES.index(move["to_zone"])] = move["count"]

    total = seen.sum(axis=2)
    yearly = np.where(total[0][:, None] > 0, seen[0] / np.maximum(total[0], 1)[:, None], np.eye(len(ZONES)))
    rows = []
    for t in range(years):
        forecast = np.linalg.matrix_power(yearly, t + 1)
        rows += [(a, t + 1, b, int(total[t, i]), float(seen[t, i, j] / total[t, i]) if total[t, i] else None, float(forecast[i, j]))
                 for i, a in enumerate(ZONES) for j, b in enumerate(ZONES)]
    return z.sparkSession.createDataFrame(
        rows, "zone string, years_ahead int, to_zone string, company_years bigint, seen_share double, forecast_share double")


# DuckDB statements of the same results, used as value oracles in tests.
SCORE_DRIVERS_SQL = f"""
WITH z AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS age
           FROM ({ZSCORE_TABLE_SQL}) WHERE z_score IS NOT NULL),
u AS (UNPIVOT (SELECT ticker, year, age, X1, X2, X3, X4, X5 FROM z) ON X1, X2, X3, X4, X5 INTO NAME ratio VALUE value),
k AS (SELECT * FROM (VALUES ('X1', 1.2::DOUBLE), ('X2', 1.4), ('X3', 3.3), ('X4', 0.6), ('X5', 1.0)) AS k(ratio, weight)),
d AS (SELECT n.ticker, n.year, o.year AS previous_year, ratio, o.value AS previous_value, n.value,
        weight * (n.value - o.value) AS contribution
      FROM u n JOIN u o USING (ticker, ratio) JOIN k USING (ratio) WHERE n.age = 1 AND o.age = 2)
SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY abs(contribution) DESC, ratio) AS INTEGER) AS rank FROM d
"""

# Five years ahead.
ZONE_OUTLOOK_SQL = f"""
WITH RECURSIVE z AS (SELECT ticker, year, zone FROM ({ZSCORE_TABLE_SQL}) WHERE z_score IS NOT NULL),
m AS (SELECT b.year - a.year AS t, a.zone, b.zone AS to_zone, count(*) AS n
      FROM z a JOIN z b ON a.ticker = b.ticker AND b.year - a.year BETWEEN 1 AND 5 GROUP BY ALL),
zones AS (SELECT unnest(['Distress', 'Grey', 'Safe']) AS zone),
s AS (SELECT ahead.t, a.zone, b.zone AS to_zone, coalesce(n, 0) AS n,
        coalesce(sum(n) OVER (PARTITION BY ahead.t, a.zone), 0) AS total
      FROM range(1, 6) AS ahead(t) CROSS JOIN zones a CROSS JOIN zones b
      LEFT JOIN m ON m.t = ahead.t AND m.zone = a.zone AND m.to_zone = b.zone),
p AS (SELECT zone, to_zone, CASE WHEN total > 0 THEN n / total WHEN zone = to_zone THEN 1.0 ELSE 0.0 END AS share FROM s WHERE t = 1),
f AS (SELECT 1 AS t, zone, to_zone, share FROM p
      UNION ALL
      SELECT f.t + 1, f.zone, p.to_zone, sum(f.share * p.share) FROM f JOIN p ON p.zone = f.to_zone
      WHERE f.t < 5 GROUP BY f.t, f.zone, p.to_zone)
SELECT zone, CAST(t AS INTEGER) AS years_ahead, to_zone, CAST(total AS BIGINT) AS company_years,
  CASE WHEN total > 0 THEN n / total END AS seen_share, share AS forecast_share
FROM s JOIN f USING (t, zone, to_zone)
"""
