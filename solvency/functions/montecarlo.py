"""Vectorised Monte Carlo kernel run inside Spark tasks.

Spark pairs companies with scenarios and spreads the pairs over tasks; each
task calls these helpers on its own pairs through ``mapInPandas``. Draws of a
pair come from a generator seeded by ``(seed, ticker, scenario)`` alone, so
they do not depend on partitioning, task order or retries. Drawing, scoring
and reducing a pair's draws happen in one NumPy pass, and the draws never
leave the task unless a caller asks for them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

# Altman coefficients of X1..X5, in order.
DEFAULT_COEFFICIENTS = (1.2, 1.4, 3.3, 0.6, 1.0)


def pair_generator(seed: int, ticker: str, scenario: str) -> np.random.Generator:
    """A PCG64 generator keyed by the seed and the pair's names."""
    digest = hashlib.blake2b(f"{ticker}\x1f{scenario}".encode("utf-8"), digest_size=16).digest()
    words = [int.from_bytes(digest[i:i + 4], "little") for i in range(0, 16, 4)]
    return np.random.Generator(np.random.PCG64(np.random.SeedSequence([seed, *words])))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    out = np.zeros(np.broadcast(numerator, denominator).shape)
    np.divide(numerator, denominator, out=out, where=denominator != 0)
    return out


def dependent_draws(generator: np.random.Generator, n: int, factor: tuple, freedom: int) -> np.ndarray:
    """Three rows of draws of unit variance from a multivariate Student distribution.

    ``factor`` times its transpose is the correlation matrix. All three draws share
    one scale, so that extreme ones come together.
    """
    normals = np.array(factor) @ generator.standard_normal((3, n))
    scale = generator.chisquare(freedom, n)
    np.divide(freedom - 2, scale, out=scale)
    normals *= np.sqrt(scale, out=scale)
    return normals


def pair_draws(row, n: int, seed: int, dependence: tuple | None = None) -> np.ndarray:
    """Three rows of ``n`` draws of unit variance for one pair.

    They are independent and normal, or as ``dependence`` (the arguments of
    ``dependent_draws``) says.
    """
    generator = pair_generator(seed, row.ticker, row.scenario)
    return dependent_draws(generator, n, *dependence) if dependence else generator.standard_normal((3, n))


def shocks(row, normals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Revenue, cost and asset shocks under the scenario's means and deviations."""
    out = row.revenue_std * normals[0], row.cost_std * normals[1], row.asset_std * normals[2]
    for shock, mean in zip(out, (row.revenue_mean, row.cost_mean, row.asset_mean), strict=True):
        shock += mean
    return out


def stressed_scores(row, normals: np.ndarray, coefficients=DEFAULT_COEFFICIENTS) -> np.ndarray:
    """The company's Z-score under each draw.

    ``row`` carries the company's figures, its unshocked ``x4`` ratio (NaN when
    market cap is missing) and the scenario's means and deviations. All terms over
    assets share one division; ``stressed_figures`` gives the figures behind a score.
    """
    k1, k2, k3, k4, k5 = coefficients
    revenue, score, assets = shocks(row, normals)
    # Worked out in place: score = ((fixed + k3*ebit*(1 - c)) * (1 + r) + k2*earnings) / (assets*(1 + a)) + k4*x4.
    np.subtract(1.0, score, out=score)
    score *= k3 * row.ebit
    score += k1 * row.working_capital + k5 * row.revenue
    revenue += 1.0
    score *= revenue
    score += k2 * row.retained_earnings
    assets += 1.0
    assets *= row.total_assets
    if assets.all():
        score /= assets
    else:
        score = _safe_ratio(score, assets)
    score += k4 * row.x4
    return score


def stressed_figures(row, normals: np.ndarray, coefficients=DEFAULT_COEFFICIENTS) -> dict:
    """The shocks, the company's figures under them and the Z-scores these give."""
    n = normals.shape[1]
    r, c, a = shocks(row, normals)
    revenue = row.revenue * (1.0 + r)
    ebit = row.ebit * (1.0 + r) * (1.0 - c)
    assets = row.total_assets * (1.0 + a)
    working_capital = row.working_capital * (1.0 + r)
    x1 = _safe_ratio(working_capital, assets)
    x2 = _safe_ratio(np.full(n, row.retained_earnings), assets)
    x3 = _safe_ratio(ebit, assets)
    x5 = _safe_ratio(revenue, assets)
    k1, k2, k3, k4, k5 = coefficients
    z = k1 * x1 + k2 * x2 + k3 * x3 + k4 * row.x4 + k5 * x5
    return {
        "revenue_shock": r, "cost_shock": c, "asset_shock": a,
        "stressed_revenue": revenue, "stressed_ebit": ebit, "stressed_assets": assets,
        "stressed_working_capital": working_capital, "stressed_z": z,
    }


def percentiles(ordered: np.ndarray, levels: tuple) -> list[float]:
    """Linearly interpolated percentiles of sorted values, the same as NumPy's to the last bit.

    Sorting 10,000 values once takes a fraction of the time that NumPy needs to part them at
    every level.
    """
    out = []
    for level in levels:
        at = (len(ordered) - 1) * (100.0 * level / 100)
        low = int(at)
        a, b, share = float(ordered[low]), float(ordered[min(low + 1, len(ordered) - 1)]), at - low
        out.append(a + (b - a) * share if share < 0.5 else b - (b - a) * (1 - share))
    return out


def quantile_batches(batches, n: int, seed: int, levels: tuple, keep: tuple = (),
                     coefficients=DEFAULT_COEFFICIENTS, dependence: tuple | None = None):
    """Per pair: linearly interpolated percentiles of stressed Z, plus min and max.

    Columns named in ``keep`` pass through from the pair's row. A pair with
    undefined scores (no market cap) gets null statistics.
    """
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            z = stressed_scores(row, pair_draws(row, n, seed, dependence), coefficients)
            z.sort()
            # Undefined scores sort last.
            if np.isnan(z[-1]):
                stats = [None] * (len(levels) + 2)
            else:
                stats = [*percentiles(z, levels), float(z[0]), float(z[-1])]
            out.append([row.ticker, row.scenario, *[getattr(row, k) for k in keep], *stats])
        cols = ["ticker", "scenario", *keep, *[f"q{i}" for i in range(len(levels))], "z_min", "z_max"]
        yield pd.DataFrame(out, columns=cols)


def draw_batches(batches, n: int, seed: int, coefficients=DEFAULT_COEFFICIENTS):
    """Every draw of every pair, one frame per pair."""
    draw_id = np.arange(n, dtype=np.int32)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            sim = stressed_figures(row, pair_draws(row, n, seed), coefficients)
            yield pd.DataFrame({"ticker": row.ticker, "scenario": row.scenario, "draw_id": draw_id, **sim})


def histogram_batches(batches, n: int, seed: int, bins: int, coefficients=DEFAULT_COEFFICIENTS):
    """Per pair: a ``bins``-bin density histogram of stressed Z over its own range.

    Bins are closed below and open above except the last, which also holds
    the maximum; ends too close to be told apart in ``bins`` steps widen by 0.5
    each way. A pair with an undefined or infinite score has no histogram.
    """
    numbers = np.arange(1, bins + 1, dtype=np.int32)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            z = stressed_scores(row, pair_draws(row, n, seed), coefficients)
            if not np.isfinite(z).all():
                continue
            ends = float(z.min()), float(z.max())
            if not (np.diff(np.linspace(*ends, bins + 1)) > 0).all():
                ends = ends[0] - 0.5, ends[1] + 0.5
            counts, edges = np.histogram(z, bins=bins, range=ends)
            width = edges[1:] - edges[:-1]
            yield pd.DataFrame({
                "ticker": row.ticker, "bin": numbers, "bin_low": edges[:-1], "bin_high": edges[1:],
                "count": counts.astype(np.int64), "density": counts / (n * width),
            })


def joint_distress_batches(batches, n: int, seed: int, threshold: float, coefficients=DEFAULT_COEFFICIENTS):
    """Per scenario and draw: how many of the task's companies one shared shock leaves in Distress.

    Rows come ordered by scenario, so only one scenario's draws are held.
    """
    scenario, normals, hits, companies, before = None, None, None, 0, 0

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"scenario": scenario, "draw_id": np.arange(n, dtype=np.int32), "distressed": hits,
                             "companies": companies, "distressed_before": before})

    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if row.scenario != scenario:
                if companies:
                    yield counted()
                # No ticker in the key: every task draws the same shocks.
                scenario, normals = row.scenario, pair_generator(seed, "", row.scenario).standard_normal((3, n))
                hits, companies, before = np.zeros(n, np.int64), 0, 0
            hits += stressed_scores(row, normals, coefficients) <= threshold
            companies += 1
            before += int(row.baseline_z <= threshold)
    if companies:
        yield counted()
