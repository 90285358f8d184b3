"""Column expressions of the scoring model: Altman ratios, zones, pillars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvency.config import DEFAULT_ALTMAN, DEFAULT_BANDS, AltmanModel, CompositeProfile, RiskBands
from solvency.functions.numeric import safe_ratio


def altman_ratios(
    working_capital: Column,
    retained_earnings: Column,
    ebit: Column,
    market_cap: Column,
    revenue: Column,
    total_assets: Column,
    total_liabilities: Column,
) -> dict:
    """The five Altman ratios X1..X5, each 0.0 on a zero denominator."""
    return {
        "X1": safe_ratio(working_capital, total_assets),
        "X2": safe_ratio(retained_earnings, total_assets),
        "X3": safe_ratio(ebit, total_assets),
        "X4": safe_ratio(market_cap, total_liabilities),
        "X5": safe_ratio(revenue, total_assets),
    }


def z_score(x1: Column, x2: Column, x3: Column, x4: Column, x5: Column,
            model: AltmanModel = DEFAULT_ALTMAN) -> Column:
    """Weighted sum of the ratios, added left to right; null if any is null."""
    return (
        F.lit(model.x1) * x1 + F.lit(model.x2) * x2 + F.lit(model.x3) * x3
        + F.lit(model.x4) * x4 + F.lit(model.x5) * x5
    )


def zone(z: Column, model: AltmanModel = DEFAULT_ALTMAN) -> Column:
    """Safe above ``safe``, Grey above ``distress``, else Distress.

    A null or NaN score falls to Distress: Spark orders NaN above every
    number, so it is tested before the thresholds.
    """
    return (
        F.when(z.isNull() | F.isnan(z), F.lit("Distress"))
        .when(z > model.safe, F.lit("Safe"))
        .when(z > model.distress, F.lit("Grey"))
        .otherwise(F.lit("Distress"))
    )


def trend(change: Column, has_previous: Column, model: AltmanModel = DEFAULT_ALTMAN) -> Column:
    """Improving or Declining beyond the threshold, else Stable; N/A without history."""
    return (
        F.when(~has_previous, F.lit("N/A"))
        .when(change > model.trend_threshold, F.lit("Improving"))
        .when(change < -model.trend_threshold, F.lit("Declining"))
        .otherwise(F.lit("Stable"))
    )


def min_max(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo) * 100``, or 50.0 when the bounds are equal."""
    return F.when(hi == lo, F.lit(50.0)).otherwise((x - lo) / (hi - lo) * F.lit(100.0))


def composite(altman: Column, profitability: Column, liquidity: Column, efficiency: Column,
              profile: CompositeProfile) -> Column:
    """Weighted sum of the pillar scores, not clamped."""
    return (
        F.lit(profile.altman) * altman + F.lit(profile.profitability) * profitability
        + F.lit(profile.liquidity) * liquidity + F.lit(profile.efficiency) * efficiency
    )


def distress_probability(score: Column, k: float, midpoint: float) -> Column:
    """Logistic map of a composite score to a distress probability in percent."""
    return F.lit(100.0) / (F.lit(1.0) + F.exp(F.lit(k) * (score - F.lit(midpoint))))


def risk_band(probability: Column, bands: RiskBands = DEFAULT_BANDS) -> Column:
    """High, Moderate or Low Risk; a null probability is Low Risk."""
    return (
        F.when(probability >= bands.high, F.lit("High Risk"))
        .when(probability >= bands.moderate, F.lit("Moderate Risk"))
        .otherwise(F.lit("Low Risk"))
    )
