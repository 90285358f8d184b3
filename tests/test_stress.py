"""Monte Carlo stress: exact zero-spread results, draw statistics, and quantiles
checked against a brute-force simulation of the same stressed-Z law."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from golden import base_tables, scenarios
from solvency.config import StressConfig
from solvency.functions import montecarlo
from solvency.operators import altman, composite, stress

# A recession with every standard deviation 0, and one with spread.
STATIC = ("Recession", "fixed", -0.20, 0.0, 0.10, 0.0, -0.10, 0.0)
SPREAD = ("Slump", "spread", -0.30, 0.08, 0.05, 0.02, -0.15, 0.05)


@pytest.fixture(scope="module")
def base(spark):
    t = base_tables(spark)
    z = altman.zscore_table(t["income_statement"], t["balance_sheet"], t["market_data"])
    metrics = composite.extended_metrics(t["income_statement"], t["balance_sheet"], t["cash_flow"], z)
    comp = composite.composite_scores(metrics)
    return stress.stress_base(t["income_statement"], t["balance_sheet"], t["market_data"], comp).cache()


def test_zero_spread_gives_the_shocked_baseline(spark, base):
    rows = stress.scenario_rows(scenarios(spark, [STATIC]))
    got = {r.ticker: r for r in stress.stress_summary(base, rows).collect()}
    for ticker, value in {"A": 2.416444, "B": 0.582222, "C": 1.108444}.items():
        r = got[ticker]
        assert r.median_z == pytest.approx(value, abs=1e-6)
        assert r.p5_z == r.median_z == r.p1_z
    worst = stress.most_vulnerable(stress.stress_summary(base, rows)).collect()
    assert [(w.ticker, round(w.avg_z_change, 6)) for w in worst] == [("C", -0.101556)]


def test_draw_statistics_and_repeatability(spark, base):
    rows = stress.scenario_rows(scenarios(spark, [SPREAD]))
    n = 10_000
    draws = stress.shock_draws(base, rows, StressConfig(draws=n), partitions=3).toPandas()
    again = stress.shock_draws(base, rows, StressConfig(draws=n), partitions=7).toPandas()
    key = ["ticker", "scenario", "draw_id"]
    a = draws.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b), "draws must not depend on partitioning"
    for _, g in a.groupby("ticker"):
        assert len(g) == n
        for col, mean, std in (("revenue_shock", -0.30, 0.08), ("cost_shock", 0.05, 0.02), ("asset_shock", -0.15, 0.05)):
            assert abs(g[col].mean() - mean) < 5 * std / np.sqrt(n)
            assert abs(g[col].std() / std - 1) < 0.05
        corr = np.corrcoef(g[["revenue_shock", "cost_shock", "asset_shock"]].to_numpy().T)
        assert np.all(np.abs(corr[np.triu_indices(3, 1)]) < 0.05)
    # Stressed figures follow exactly from the shocks.
    row = base.where("ticker = 'A'").first()
    g = a[a.ticker == "A"]
    assert np.allclose(g.stressed_revenue, row.revenue * (1 + g.revenue_shock))
    assert np.allclose(g.stressed_ebit, row.ebit * (1 + g.revenue_shock) * (1 - g.cost_shock))


def _true_quantile_bounds(row, n_true: int, level: float, n: int):
    """Quantiles of the stressed-Z law at level +- 5 s, from a large independent sample."""
    rng = np.random.default_rng(7)
    r = -0.30 + 0.08 * rng.standard_normal(n_true)
    c = 0.05 + 0.02 * rng.standard_normal(n_true)
    a = -0.15 + 0.05 * rng.standard_normal(n_true)
    sa = row.total_assets * (1 + a)
    x4 = row.market_cap / row.total_liabilities if row.total_liabilities else 0.0
    z = (1.2 * row.working_capital * (1 + r) / sa + 1.4 * row.retained_earnings / sa
         + 3.3 * row.ebit * (1 + r) * (1 - c) / sa + 0.6 * x4 + 1.0 * row.revenue * (1 + r) / sa)
    s = np.sqrt(level * (1 - level) / n)
    return np.quantile(z, max(level - 5 * s, 0)), np.quantile(z, min(level + 5 * s, 1))


def test_quantiles_within_the_allowed_error(spark, base):
    rows = stress.scenario_rows(scenarios(spark, [SPREAD]))
    results = {r.ticker: r for r in stress.stress_summary(base, rows).collect()}
    for b in base.collect():
        for level, col in ((0.5, "median_z"), (0.05, "p5_z"), (0.01, "p1_z")):
            lo, hi = _true_quantile_bounds(b, 2_000_000, level, 10_000)
            assert lo <= getattr(results[b.ticker], col) <= hi
        r = results[b.ticker]
        assert r.p1_z <= r.p5_z <= r.median_z


def test_histogram_counts_and_area(spark, base):
    rows = stress.scenario_rows(scenarios(spark, [SPREAD]))
    hist = stress.stress_histogram(base, rows).toPandas()
    for _, g in hist.groupby("ticker"):
        assert list(g.sort_values("bin").bin) == list(range(1, 51))
        assert g["count"].sum() == 10_000
        assert (g.density * (g.bin_high - g.bin_low)).sum() == pytest.approx(1.0)
    rng = stress.stress_range(base, rows).collect()
    summary = {r.ticker: r for r in stress.stress_summary(base, rows).collect()}
    for r in rng:
        assert r.x_min < summary[r.ticker].p1_z < r.x_max
        assert r.overlaps_distress == (r.x_min < 1.81)


def test_null_market_cap_gives_null_quantiles(spark, base):
    rows = stress.scenario_rows(scenarios(spark, [SPREAD]))
    no_cap = base.withColumn("market_cap", F.lit(None).cast("double")).withColumn(
        "baseline_z", F.lit(None).cast("double"))
    got = {r.ticker: r for r in stress.stress_summary(no_cap, rows).collect()}
    # With liabilities, X4 needs the market cap; without them X4 is 0.0 and the score exists.
    for ticker in ("A", "B"):
        r = got[ticker]
        assert r.median_z is None and r.z_change is None and r.zone == "Distress"
    assert got["C"].median_z is not None


@pytest.mark.parametrize("number", [1, 2, 3, 101, 10_000])
def test_percentiles_equal_numpys_to_the_last_bit(number):
    rng = np.random.default_rng(number)
    levels = (0.5, 0.05, 0.01, 0.0, 0.333, 0.75, 0.99, 1.0)
    for values in (rng.standard_normal(number), rng.integers(0, 4, number) / 3, np.full(number, 0.1)):
        assert montecarlo.percentiles(np.sort(values), levels) == np.percentile(values, [100.0 * x for x in levels]).tolist()


@pytest.mark.parametrize("assets", [500.0, 0.0])
def test_scores_follow_from_the_figures_and_leave_shared_draws_alone(assets):
    company = SimpleNamespace(
        revenue=400.0, ebit=60.0, total_assets=assets, working_capital=-30.0, retained_earnings=80.0, x4=1.5,
        revenue_mean=-0.2, revenue_std=0.1, cost_mean=0.1, cost_std=0.05, asset_mean=-0.1, asset_std=0.03)
    draws = np.random.default_rng(4).standard_normal((3, 1_000))
    before = draws.copy()
    score = montecarlo.stressed_scores(company, draws)
    assert (draws == before).all()
    assert score == pytest.approx(montecarlo.stressed_figures(company, draws)["stressed_z"], abs=1e-12)
