"""The logistic calibration against a brute-force Newton fit of the same rows."""

from __future__ import annotations

import os

import numpy as np

from conftest import data_root
from solvency.operators import events
from solvency.plans import jobs


def _newton(x, y, iters=100):
    b = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(hess, grad)
    return b


def test_distress_calibration_matches_newton(spark):
    tables = os.path.join(data_root(), "sf0.001")
    comp = jobs.composite_scores(spark, tables)
    ev = jobs._events(spark, tables)
    fit = events.distress_calibration(comp, ev).first()
    rows = events.with_event_label(comp.where("composite_score IS NOT NULL"), ev).toPandas()
    b0, b1 = _newton(rows.composite_score.to_numpy(), rows.event.to_numpy().astype(float))
    assert fit.rows == len(rows) and fit.events == int(rows.event.sum())
    assert np.isclose(fit.k, -b1, rtol=1e-3)
    assert np.isclose(fit.midpoint, -b0 / b1, rtol=1e-3)
    assert fit.log_loss <= fit.default_log_loss
