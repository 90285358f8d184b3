"""Shared stress and the fits on observed credit events against plain computations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import data_root
from golden import base_tables, scenarios
from solvency.functions.montecarlo import pair_generator
from solvency.operators import composite, events, stress
from solvency.operators.logistic import fit_logistic
from solvency.plans import jobs


def test_joint_stress(spark):
    t = base_tables(spark)
    metrics = composite.company_metrics(*(t[n] for n in ("income_statement", "balance_sheet", "cash_flow", "market_data")))
    base = stress.stress_base(t["income_statement"], t["balance_sheet"], t["market_data"], composite.composite_scores(metrics))
    rows = stress.scenario_rows(scenarios(spark, [
        ("Still", "no spread", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), ("Slump", "wide", -0.2, 0.3, 0.1, 0.1, 0.0, 0.1)]))
    found = {r.scenario: r for r in stress.joint_stress(base, rows).collect()}
    still, slump = found["Still"], found["Slump"]
    assert still.companies == 3 and still.baseline_share == still.mean_share == still.p95_share == still.p99_share == 2 / 3
    r, c, a = (m + s * x for (m, s), x in zip(
        ((-0.2, 0.3), (0.1, 0.1), (0.0, 0.1)), pair_generator(42, "", "Slump").standard_normal((3, 10_000)), strict=True))
    hits = np.zeros(10_000)
    for b in base.collect():
        z = (1.2 * b.working_capital * (1 + r) + 1.4 * b.retained_earnings + 3.3 * b.ebit * (1 + r) * (1 - c)
             + b.revenue * (1 + r)) / (b.total_assets * (1 + a))
        z += 0.6 * b.market_cap / b.total_liabilities if b.total_liabilities else 0
        hits += z <= 1.81
    assert slump.mean_share == pytest.approx(hits.mean() / 3)
    assert slump.p95_share == pytest.approx(np.percentile(hits, 95) / 3)


def test_fit_logistic_reaches_the_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(1 - 2 * x[:, 0] + x[:, 1]))).astype(int)
    rows = spark.createDataFrame([(i % 2, int(y[i]), *map(float, x[i])) for i in range(400)], "fold int, event int, a double, b double")
    for ridge in (0.0, 0.1):
        for fold, b in fit_logistic(rows, ["a", "b"], ridge).items():
            part = np.column_stack([np.ones(200), x[fold::2]])
            slope = part.T @ (1 / (1 + np.exp(-part @ b)) - y[fold::2]) / 200 + 2 * ridge * b * [0, 1, 1]
            assert np.abs(slope).max() < 1e-7


def test_walk_forward_validation(spark):
    tables = os.path.join(data_root(), "sf0.001")
    found = {r.test_year: r for r in jobs.walk_forward_validation(spark, tables).collect()}
    scored, credit = jobs.composite_scores(spark, tables).checkpoint(), jobs._events(spark, tables)
    rows = events.with_event_label(scored.where("composite_score IS NOT NULL"), credit).toPandas()
    years = set(rows.year)
    assert set(found) == {y for y in years if min(years) <= y - 2}
    for year, r in found.items():
        test = rows[rows.year == year]
        assert (r.training_rows, r.test_rows, r.test_events) == ((rows.year <= year - 2).sum(), len(test), test.event.sum())
        hit, clear = (test[test.event == e].composite_score.to_numpy() for e in (1, 0))
        if len(hit) and len(clear):
            better = (hit[:, None] < clear).mean() + (hit[:, None] == clear).mean() / 2
            assert r.auc == pytest.approx(better)
        else:
            assert r.auc is None
    last = found[max(found)]
    fit = events.distress_calibration(scored.where(scored.year <= last.test_year - 2), credit).first()
    assert (last.k, last.midpoint) == pytest.approx((fit.k, fit.midpoint), rel=1e-3)


def test_pillar_weights(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = jobs.pillar_weight_calibration(spark, tables).collect()
    assert [r.term for r in rows] == ["intercept", "altman_score", "profitability_score", "liquidity_score", "efficiency_score"]
    assert sum(r.weight for r in rows[1:]) == pytest.approx(1) and [r.coded_weight for r in rows[1:]] == [0.4, 0.35, 0.2, 0.15]
    none = jobs._events(spark, tables).where("false")
    assert events.pillar_weight_calibration(jobs.composite_scores(spark, tables), none).count() == 0
