"""Correlated shocks and reverse stress against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from solvency.config import StressConfig
from solvency.functions import montecarlo
from solvency.operators import severity, stress
from solvency.plans import jobs
from solvency.sources.tables import read_tables


def test_draws_have_the_wanted_correlations_and_fat_tails():
    wanted = np.array([[1.0, 0.6, -0.3], [0.6, 1.0, 0.2], [-0.3, 0.2, 1.0]])
    factor = np.linalg.cholesky(wanted)
    draws = montecarlo.dependent_draws(np.random.default_rng(1), 1_000_000, tuple(map(tuple, factor)), 5)
    assert np.abs(np.cov(draws) - wanted).max() < 0.03
    # A normal draw passes four deviations once in 16,000, this one some 40 times as often.
    assert (np.abs(draws[0]) > 4).mean() > 0.001


def test_dependent_draws_share_one_scale_and_keep_their_seed():
    factor = ((0.8, 0.6, 0.0), (0.6, 0.8, 0.0), (0.0, 0.0, 1.0))
    draws = montecarlo.dependent_draws(np.random.default_rng(6), 1_000, factor, 5)
    plain = np.random.default_rng(6)
    normals, scale = np.array(factor) @ plain.standard_normal((3, 1_000)), plain.chisquare(5, 1_000)
    assert (draws == normals * np.sqrt(3 / scale)).all()


def test_correlations_of_yearly_changes(spark, sf0001):
    income, balance = read_tables(spark, sf0001, "income_statement", "balance_sheet")
    rows = {}
    for r in income.join(balance, ["ticker", "year"]).collect():
        rows[r.ticker, r.year] = (r.revenue, (r.revenue - r.ebit) / r.revenue if r.revenue else 0.0, r.total_assets)
    changes = [np.log(now) - np.log(rows[t, y - 1]) for (t, y), now in rows.items()
               if (t, y - 1) in rows and min(*now, *rows[t, y - 1]) > 0]
    assert len(changes) > 50
    assert stress.change_correlations(income, balance) == pytest.approx(np.corrcoef(np.array(changes).T), abs=1e-9)
    # Without changes, or with figures that never move, nothing is correlated.
    one = income.limit(1)
    assert (stress.change_correlations(one, balance) == np.eye(3)).all()
    still = [(t, y, 10.0, 5.0) for t in "AB" for y in (2019, 2020, 2021)]
    flat = stress.change_correlations(
        spark.createDataFrame(still, "ticker string, year int, revenue double, ebit double"),
        spark.createDataFrame([r[:3] for r in still], "ticker string, year int, total_assets double"))
    assert (flat == np.eye(3)).all()


def test_independent_thin_tailed_shocks_agree_with_the_plain_stress(spark, sf0001):
    base, rows = jobs._stress_inputs(spark, sf0001)
    config = StressConfig(draws=40_000)
    plain = stress.stress_summary(base, rows, config).toPandas().set_index(["ticker", "scenario"]).sort_index()
    other = stress.correlated_stress(base, rows, np.eye(3), freedom=1_000_000, config=config).toPandas()
    other = other.set_index(["ticker", "scenario"]).sort_index()
    known = plain.median_z.notna()
    spread = (plain.median_z - plain.p1_z)[known]
    for column in ("median_z", "p5_z", "p1_z"):
        assert ((plain[column] - other[column]).abs()[known] <= 0.12 * spread + 1e-9).all()
    still = plain.index.get_level_values("scenario") == "Static Check"
    assert other.median_z[still].tolist() == pytest.approx(plain.median_z[still].tolist(), abs=1e-9, nan_ok=True)


def test_least_severity_that_ends_in_distress(spark):
    figures = "ticker string, year int, revenue double, ebit double, total_assets double, working_capital double, " \
              "retained_earnings double, total_liabilities double, market_cap double, baseline_z double"
    rng = np.random.default_rng(3)
    companies = []
    for i in range(60):
        revenue, ebit, assets, capital, earnings, debt, cap = rng.uniform([20, -10, 50, -30, -20, 0, 0], [200, 60, 100, 40, 60, 80, 300]).tolist()
        debt = 0.0 if i % 9 == 0 else debt
        z = 1.2 * capital / assets + 1.4 * earnings / assets + 3.3 * ebit / assets + 0.6 * (cap / debt if debt else 0) + revenue / assets
        companies.append((f"T{i}", 2020, revenue, ebit, assets, capital, earnings, debt, cap, z))
    scenarios = [("drop", -0.2, 0.1, -0.1), ("odd", 0.3, 0.9, 0.4), ("none", 0.0, 0.0, 0.0), ("assets", 0.0, 0.0, -0.5), ("costs", 0.0, 0.2, 0.0)]
    found = severity.reverse_stress(
        spark.createDataFrame(companies, figures),
        spark.createDataFrame(scenarios, "scenario string, revenue_mean double, cost_mean double, asset_mean double")).collect()
    assert len(found) == len(companies) * len(scenarios)
    by_name, means = {c[0]: c for c in companies}, {s[0]: s[1:] for s in scenarios}
    steps = np.arange(0, 60, 0.001)
    kinds = set()
    for row in found:
        _, _, revenue, ebit, assets, capital, earnings, debt, cap, z = by_name[row.ticker]
        r, c, a = (steps * m for m in means[row.scenario])
        valid = (1 + r > 1e-9) & (1 + a > 1e-9)
        r, c, a, at = r[valid], c[valid], a[valid], steps[valid]
        score = (1.2 * capital * (1 + r) + 1.4 * earnings + 3.3 * ebit * (1 + r) * (1 - c) + revenue * (1 + r)) / (assets * (1 + a))
        low = np.flatnonzero(score + 0.6 * (cap / debt if debt else 0) <= 1.81)
        if len(low):
            assert row.breaking_severity == pytest.approx(at[low[0]], abs=0.0011)
            assert row.revenue_shock == pytest.approx(row.breaking_severity * means[row.scenario][0])
            kinds.add("at once" if row.breaking_severity == 0 else "later")
        else:
            # Beyond the last step tried, or within a step of where assets or revenue end.
            assert row.breaking_severity is None or row.breaking_severity > at[-1] - 0.001
            kinds.add("never" if row.breaking_severity is None else "far")
    assert {"at once", "later", "never"} <= kinds
