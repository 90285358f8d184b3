"""Logistic regressions fitted together, one per fold of a table.

Newton's method: each round is one aggregation that sums the gradient and the
curvature of every fold where the rows lie; only those few sums, whose number
does not depend on the rows, reach the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.sources.tables import checkpoint_root


def softplus(t: Column) -> Column:
    """``log(1 + exp(t))`` without overflow."""
    return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def _sums(rows: DataFrame, features: list, at: dict) -> dict:
    """Per fold: rows, loss, gradient and curvature at its coefficients."""
    size = len(features) + 1
    coefficients = rows.sparkSession.createDataFrame(
        [(fold, b.tolist()) for fold, b in at.items()], "fold int, coefficients array<double>")
    x = [F.lit(1.0), *map(F.col, features)]
    t, y = F.col("t"), F.col("event")
    scored = rows.join(F.broadcast(coefficients), "fold").withColumn("t", reduce(add, (F.col("coefficients")[i] * x[i] for i in range(size))))
    p = 1 / (1 + F.exp(-t))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = scored.groupBy("fold").agg(
        F.count("t").alias("n"), F.sum(softplus(t) - y * t).alias("loss"),
        F.array(*[F.sum((p - y) * x[i]) for i in range(size)]).alias("gradient"),
        F.array(*[F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs]).alias("curvature"),
    ).collect()
    out = {}
    for r in found:
        curvature = np.zeros((size, size))
        for (i, j), value in zip(pairs, r.curvature, strict=True):
            curvature[i, j] = curvature[j, i] = value / r.n
        out[r.fold] = r.loss / r.n, np.array(r.gradient) / r.n, curvature
    return out


def fit_logistic(rows: DataFrame, features: list, ridge: float = 0.0, rounds: int = 60, precise: float = 1e-8) -> dict:
    """Coefficients per fold, intercept first, of ``event`` (0 or 1) on ``features``.

    Each minimises the fold's mean negative log-likelihood plus ``ridge`` times the
    sum of squared coefficients, the intercept apart. Without a ridge, no score
    may part the two labels of a fold, as it then has no optimum.
    """
    checkpoint_root(rows.sparkSession)  # rows read once per round are written there
    names = [f"feature_{i}" for i in range(len(features))]
    rows = rows.select("fold", "event", *[F.col(f).alias(n) for f, n in zip(features, names, strict=True)]).checkpoint()
    penalty = ridge * np.array([0.0] + [1.0] * len(features))
    trial = {r.fold: np.zeros(len(features) + 1) for r in rows.select("fold").distinct().collect()}
    best, done = {}, {}
    for _ in range(rounds):
        if not trial:
            break
        for fold, (loss, gradient, curvature) in _sums(rows, names, trial).items():
            b = trial[fold]
            loss += float(penalty @ b ** 2)
            if fold in best and loss > best[fold][0] + 1e-12:
                trial[fold] = (best[fold][1] + b) / 2  # the step went too far
                continue
            best[fold] = loss, b
            step = np.linalg.solve(curvature + 2 * np.diag(penalty), gradient + 2 * penalty * b)
            trial[fold] = b - step
            if np.abs(step).max() <= precise * (1 + np.abs(b).max()):
                done[fold] = trial.pop(fold)
    return done | {fold: best[fold][1] for fold in trial}
