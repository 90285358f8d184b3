"""Reverse stress: how severe a scenario must become before a company is in distress.

At severity s every shock is s times the scenario's mean. As long as assets stay above
zero, the stressed score is at most the threshold where its numerator

    x1*WC*(1+r) + x2*RE + x3*EBIT*(1+r)*(1-c) + x5*revenue*(1+r) + (x4*X4 - threshold)*assets*(1+a)

is not above zero. With r, c and a in proportion to s this is a quadratic in s, so the
least severity is its least root above zero, without any search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, AltmanModel
from solvency.functions.numeric import safe_ratio


def least_positive_root(square: Column, linear: Column, constant: Column) -> Column:
    """Least s > 0 with ``square*s*s + linear*s + constant = 0``, for a constant above 0; null if there is none."""
    inner = linear * linear - 4.0 * square * constant
    # This sum never cancels, unlike the schoolbook formula's.
    sum_ = -0.5 * (linear + F.when(linear < 0, -1.0).otherwise(1.0) * F.sqrt(F.greatest(inner, F.lit(0.0))))
    roots = [F.try_divide(sum_, square), F.try_divide(constant, sum_)]
    return F.when(inner >= 0, F.least(*[F.when(r > 0, r) for r in roots]))


def reverse_stress(base: DataFrame, scenarios: DataFrame, model: AltmanModel = DEFAULT_ALTMAN) -> DataFrame:
    """Per company and scenario, the least severity that ends in Distress, and the shocks at it.

    Null where no severity does that while revenue and assets stay above zero.
    """
    c = F.col
    pairs = base.where(c("baseline_z").isNotNull()).crossJoin(scenarios)
    revenue, cost, asset = c("revenue_mean"), c("cost_mean"), c("asset_mean")
    moving = model.x1 * c("working_capital") + model.x5 * c("revenue")
    earning = model.x3 * c("ebit")
    rest = (model.x4 * safe_ratio(c("market_cap"), c("total_liabilities")) - model.distress) * c("total_assets")
    root = least_positive_root(
        -earning * revenue * cost, moving * revenue + earning * (revenue - cost) + rest * asset,
        moving + model.x2 * c("retained_earnings") + earning + rest)
    in_range = (1 + root * revenue > 0) & (1 + root * asset > 0)
    severity = F.when(c("baseline_z") <= model.distress, 0.0).when(in_range, root)
    found = pairs.withColumn("severity", severity).withColumn("severity", F.when(~F.isnan("severity"), c("severity")))
    # Adding zero turns a shock of -0.0 into 0.0.
    shocks = {name: c("severity") * mean + 0.0 for name, mean in (("revenue_shock", revenue), ("cost_shock", cost), ("asset_shock", asset))}
    return found.select("ticker", "scenario", "year", "baseline_z", c("severity").alias("breaking_severity"),
                        *[shock.alias(name) for name, shock in shocks.items()])
