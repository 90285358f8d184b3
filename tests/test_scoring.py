"""Scores of the small golden panel and boundary cases of the scoring formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from golden import EXPECTED, base_tables
from solvency.config import AS_CODED, DOCUMENTED
from solvency.functions import scores
from solvency.operators import altman, composite


@pytest.fixture(scope="module")
def golden(spark):
    t = base_tables(spark)
    z = altman.zscore_table(t["income_statement"], t["balance_sheet"], t["market_data"])
    metrics = composite.extended_metrics(t["income_statement"], t["balance_sheet"], t["cash_flow"], z)
    return t, z, metrics


def test_zscores_and_zones(golden):
    _, z, _ = golden
    got = {(r.ticker, r.year): (r.z_score, r.zone) for r in z.collect()}
    # C 2023 has zero total assets and is not scorable.
    assert set(got) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        assert got[key][0] == pytest.approx(exp[0], abs=1e-4)
        assert got[key][1] == exp[1]


@pytest.mark.parametrize("profile,offset", [(AS_CODED, 0), (DOCUMENTED, 1)])
def test_composite_profiles(golden, profile, offset):
    _, _, metrics = golden
    rows = {(r.ticker, r.year): r for r in composite.composite_scores(metrics, profile).collect()}
    for key, exp in EXPECTED.items():
        r = rows[key]
        assert r.altman_score == pytest.approx(exp[2], abs=1e-4)
        assert r.profitability_score == pytest.approx(exp[3], abs=1e-4)
        assert r.liquidity_score == pytest.approx(exp[4], abs=1e-4)
        if profile is AS_CODED:
            assert r.efficiency_score == pytest.approx(exp[5], abs=1e-4)
        assert r.composite_score == pytest.approx(exp[6 + 2 * offset], abs=1e-4)
        assert r.distress_probability == pytest.approx(exp[7 + 2 * offset], abs=1e-4)


def test_fcf_margin_uses_own_cash_flow(golden):
    _, _, metrics = golden
    got = {r.ticker: r.fcf_margin for r in metrics.where("year = 2024").collect()}
    assert got == {"A": pytest.approx(0.05), "B": 0.0, "C": 0.0}


def test_trend_ranking(spark, golden):
    _, z, metrics = golden
    trends = {r.ticker: r.trend for r in altman.zscore_trend(z).collect()}
    assert trends == {"A": "Declining", "B": "Improving", "C": "N/A"}
    ranking = composite.distress_ranking(composite.composite_scores(metrics, keep=("zone",))).collect()
    assert [(r.rank, r.ticker, r.risk_band) for r in ranking] == [
        (1, "B", "Moderate Risk"), (2, "C", "Low Risk"), (3, "A", "Low Risk")
    ]


def _eval(spark, expr, values, kind="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_zone_thresholds(spark):
    got = _eval(spark, scores.zone, [2.991, 2.99, 1.811, 1.81, float("nan"), None])
    assert got == ["Safe", "Grey", "Grey", "Distress", "Distress", "Distress"]


def test_trend_threshold_is_exclusive(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1000001,), (None,)], "c double")
    got = [r[0] for r in df.select(scores.trend(F.col("c"), F.lit(True))).collect()]
    assert got == ["Stable", "Stable", "Improving", "Stable"]


def test_risk_bands(spark):
    got = _eval(spark, scores.risk_band, [70.0, 69.99, 40.0, 39.99, None])
    assert got == ["High Risk", "Moderate Risk", "Moderate Risk", "Low Risk", "Low Risk"]


def test_distress_probability(spark):
    got = _eval(spark, lambda c: scores.distress_probability(c, 0.1, 50.0), [50.0, 35.1, 40.7, 64.4, 82.3, 90.4, 1e6])
    assert got[0] == 50.0
    assert [round(g, 1) for g in got[1:6]] == pytest.approx([81.6, 71.7, 19.1, 3.8, 1.7], abs=0.11)
    assert got[6] == 0.0


def test_constant_metric_normalises_to_fifty(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    got = [r[0] for r in df.select(scores.min_max(F.col("x"), F.lit(2.0), F.lit(2.0))).collect()]
    assert got == [50.0, 50.0]


def test_safe_ratio_zero_and_null(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (None, 2.0), (-4.0, -2.0)], "n double, d double")
    from solvency.functions.numeric import safe_ratio

    got = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0, None, None, 2.0]


def test_probability_falls_as_composite_rises(golden):
    _, _, metrics = golden
    rows = sorted(composite.composite_scores(metrics).collect(), key=lambda r: r.composite_score)
    probs = [r.distress_probability for r in rows]
    assert all(a >= b for a, b in zip(probs, probs[1:]))
    assert all(0.0 <= p <= 100.0 and not math.isnan(p) for p in probs)
