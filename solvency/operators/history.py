"""Scores as they stood at earlier dates, from what had landed by then.

The arrivals of each day or month are reduced to partial period matrices, and a running
maximum over a period's arrivals gives its state after each of them. A company's
scores can only change when something of it arrives, so they are worked out at those
times alone and stand until the next one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS, DEFAULT_ALTMAN, AltmanModel
from solvency.functions.numeric import zero_fill
from solvency.operators import ingest
from solvency.operators.altman import with_zscore, zscore_trend


def arrival_times(matrix: DataFrame, quotes: DataFrame, time: str) -> DataFrame:
    """``(ticker, time, next)``: when something of a company arrived, and when it did next."""
    times = matrix.select("ticker", time).union(quotes.select("ticker", time)).distinct()
    return times.withColumn("next", F.lead(time).over(Window.partitionBy("ticker").orderBy(time)))


def _standing(arrivals: DataFrame, key: list, columns: list, times: DataFrame, time: str) -> DataFrame:
    """The greatest value so far of each column, at every time in ``times`` from the key's first on."""
    in_order = Window.partitionBy(*key).orderBy(time)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrivals.select(*key, F.col(time).alias("since"), *[F.max(c).over(so_far).alias(c) for c in columns],
                             F.lead(time).over(in_order).alias("until"))
    lists = times.groupBy("ticker").agg(F.collect_list(time).alias("times"))
    within = F.filter("times", lambda t: (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    return states.join(lists, "ticker").withColumn(time, F.explode(within)).drop("times", "since", "until")


def scores_at_arrivals(matrix: DataFrame, quotes: DataFrame, times: DataFrame, time: str,
                       model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Scored company-years at each of ``times``.

    ``matrix`` is a period matrix and ``quotes`` the newest quote per company, both per
    value of the column ``time`` in which they arrived.
    """
    columns = ["has_income", *[lab.column for lab in CORE_LABELS]]
    figures = ingest.period_figures(_standing(matrix, ingest.PERIOD_KEY, columns, times, time), time)
    caps = _standing(quotes, ["ticker"], ["quote"], times, time).select(
        "ticker", time, zero_fill(F.col("quote.market_cap")).alias("market_cap"))
    return with_zscore(ingest.company_years(figures, caps, time).where("total_assets > 0"), model)


def newest_by(quotes: DataFrame, time: str) -> DataFrame:
    return quotes.groupBy("ticker", time).agg(F.max(F.struct("quoted_at", "quote_id", "market_cap")).alias("quote"))


def point_in_time_scores(lines: DataFrame, quotes: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Each company's latest Z-score at every month end, from the lines and quotes landed by then."""
    accepted = ingest.accepted_lines(lines).withColumn("month", F.trunc("fetched_at", "month"))
    ends = accepted.agg(F.min("month"), F.max("month")).first()
    first, last = (F.lit(end).cast("date") for end in ends)

    # Quotes from before the first month are known in it.
    landed = quotes.withColumn("month", F.greatest(F.trunc("received_at", "month"), first)).where(F.col("month") <= last)
    matrix, newest = ingest.period_matrix(accepted, "month"), newest_by(landed, "month")
    times = arrival_times(matrix, newest, "month")
    latest = scores_at_arrivals(matrix, newest, times, "month", model).groupBy("ticker", "month").agg(
        F.max(F.struct("year", "market_cap", "z_score", "zone")).alias("s"))
    stop = F.coalesce(F.add_months("next", -1), last)
    ends = F.transform(F.sequence("month", stop, F.expr("INTERVAL 1 MONTH")), F.last_day)
    return latest.join(times, ["ticker", "month"]).select(F.explode(ends).alias("as_of"), "ticker", "s.*")


def declining_alerts(matrix: DataFrame, quotes: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """When each company's score trend turned Declining, and when that ended.

    ``matrix`` and ``quotes`` hold what arrived per ``day``. An alert that still stands
    has no ``withdrawn_on``.
    """
    times = arrival_times(matrix, quotes, "day")
    trends = zscore_trend(scores_at_arrivals(matrix, quotes, times, "day", model), model, "day")
    by_day = Window.partitionBy("ticker").orderBy("day")
    declining = F.coalesce(F.col("trend") == "Declining", F.lit(False))  # a day can also leave no score
    days = times.select("ticker", "day").join(trends, ["ticker", "day"], "left").withColumn("declining", declining)
    turns = days.withColumn("before", F.lag("declining", 1, False).over(by_day)).where("declining <> before")
    return turns.withColumn("withdrawn_on", F.lead("day").over(by_day)).where("declining").select(
        "ticker", F.col("day").alias("raised_on"), "withdrawn_on", "year", "z_score", "change")


def level_breaks(scores: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Cuts each company's month-end scores into levels that last.

    The cuts are those of least total cost: squared deviations from each level's mean,
    plus ``penalty`` per cut. Months without a finite score or market value are left
    out. A company's series has one row a month, so it fits one task.
    """
    usable = scores.where((F.abs("z_score") < float("inf")) & ~F.isnan("z_score") & (F.col("market_cap") > 0))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("as_of")
        values = series["z_score"].to_numpy()
        starts = least_cost_levels(values, penalty)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends, strict=True)]
        dates = series["as_of"].to_numpy()
        return pd.DataFrame({
            "ticker": series["ticker"].iloc[0], "level": np.arange(1, len(starts) + 1), "from_as_of": dates[starts],
            "to_as_of": dates[np.array(ends) - 1], "months": np.diff([*starts, len(values)]), "mean_z": means,
            "change": np.diff(means, prepend=np.nan)})

    found = usable.select("ticker", "as_of", "z_score").groupBy("ticker").applyInPandas(
        cut, "ticker string, level int, from_as_of date, to_as_of date, months int, mean_z double, change double")
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))


def least_cost_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where the levels of the cheapest segmentation start."""
    n = len(values)
    # About the mean, so that the sums of squares keep their digits.
    sums, squares = (np.concatenate([[0.0], np.cumsum((values - values.mean()) ** k)]) for k in (1, 2))
    best, last = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        cost = best[:end] + np.maximum(spread, 0.0) + penalty
        last[end] = int(cost.argmin())
        best[end] = cost[last[end]]
    starts, end = [], n
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


# DuckDB statement of the month-end scores by looking at all lines anew for each month,
# used as a value oracle in tests.
POINT_IN_TIME_SCORES_SQL = f"""
WITH a AS ({ingest.ACCEPTED_SQL}),
ends AS (SELECT CAST(last_day(m) AS DATE) AS as_of FROM (SELECT unnest(generate_series(
  date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS m FROM a)),
f AS (SELECT as_of, ticker, statement, line_item, period_end, {ingest.sql_parse('value')} AS value
      FROM ends JOIN a ON fetched_at < as_of + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY as_of, ticker, statement, line_item, period_end
                                 ORDER BY fetched_at DESC, line_id DESC) = 1),
v AS (SELECT as_of, ticker, period_end, {ingest.PANEL_VALUES_SQL}
      FROM f GROUP BY as_of, ticker, period_end HAVING bool_or(statement = 'income')
      QUALIFY row_number() OVER (PARTITION BY as_of, ticker, year(period_end) ORDER BY period_end DESC) = 1),
q AS (SELECT as_of, ticker, CASE WHEN isnan(market_cap) THEN 0.0 ELSE market_cap END AS market_cap
      FROM ends JOIN quotes ON received_at < as_of + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY as_of, ticker ORDER BY quoted_at DESC, quote_id DESC) = 1),
y AS (SELECT v.*, coalesce(q.market_cap, 0.0) AS market_cap FROM v LEFT JOIN q USING (as_of, ticker) WHERE total_assets > 0
      QUALIFY period_end = max(period_end) OVER (PARTITION BY as_of, ticker)),
z AS (SELECT *, 1.2::DOUBLE * ((current_assets - current_liabilities) / total_assets) + 1.4::DOUBLE * (retained_earnings / total_assets)
        + 3.3::DOUBLE * (ebit / total_assets)
        + 0.6::DOUBLE * CASE WHEN total_liabilities = 0 THEN 0.0 ELSE market_cap / total_liabilities END
        + revenue / total_assets AS z_score FROM y)
SELECT as_of, ticker, CAST(year(period_end) AS INTEGER) AS year, market_cap, z_score,
  CASE WHEN isnan(z_score) THEN 'Distress' WHEN z_score > 2.99::DOUBLE THEN 'Safe'
       WHEN z_score > 1.81::DOUBLE THEN 'Grey' ELSE 'Distress' END AS zone
FROM z
"""
