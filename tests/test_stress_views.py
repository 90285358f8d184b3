"""Views over the stress results, checked against pandas over the same rows,
and the approximate sector quantiles against their rank bounds."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from solvency.functions import montecarlo
from solvency.operators import portfolio, stress
from solvency.plans import jobs
from solvency.sources.tables import read_table


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def summary(spark, tables):
    base, rows = jobs._stress_inputs(spark, tables)
    return stress.stress_summary(base, rows).cache()


@pytest.fixture(scope="module")
def results(summary):
    return summary.select(*stress.STRESS_RESULT_COLUMNS)


def test_results_shape(spark, tables, results):
    pdf = results.toPandas()
    scenarios = read_table(spark, tables, "scenarios").count()
    assert not pdf.duplicated(["ticker", "scenario"]).any()
    assert (pdf.groupby("ticker").size() == scenarios).all()
    ok = pdf.dropna(subset=["median_z"])
    assert (ok.p1_z <= ok.p5_z).all() and (ok.p5_z <= ok.median_z).all()
    assert np.allclose(ok.z_change, ok.median_z - ok.baseline_z)


def test_vulnerability_and_worst_scenario(results):
    pdf = results.toPandas()
    got = stress.scenario_vulnerability(results).toPandas()
    exp = pdf.sort_values(["scenario", "z_change", "ticker"], na_position="last").copy()
    exp["rank"] = exp.groupby("scenario").cumcount() + 1
    merged = got.merge(exp, on=["scenario", "ticker"], suffixes=("", "_exp"))
    assert len(merged) == len(pdf) and (merged["rank"] == merged["rank_exp"]).all()
    worst = stress.worst_scenario(results).toPandas().set_index("ticker")
    for ticker, g in pdf.groupby("ticker"):
        g = g.sort_values(["median_z", "scenario"], na_position="last")
        assert worst.loc[ticker, "scenario"] == g.iloc[0].scenario


def test_mean_change_and_most_vulnerable(results):
    pdf = results.toPandas()
    means = stress.mean_stress_change(results).toPandas().set_index("ticker")
    exp = pdf.groupby("ticker").z_change.mean()
    assert np.allclose(means.loc[exp.index, "avg_z_change"].astype(float), exp, equal_nan=True)
    top = stress.most_vulnerable(results).collect()
    best = exp.dropna().reset_index().sort_values(["z_change", "ticker"]).iloc[0]
    assert [(r.ticker, r.avg_z_change) for r in top] == [(best.ticker, pytest.approx(best.z_change))]


def test_zone_shift_and_sector_summary(spark, tables, summary):
    pdf = summary.toPandas()
    shift = stress.stress_zone_shift(summary).toPandas()
    exp = pdf.groupby(["scenario", "baseline_zone", "zone"]).size()
    got = shift.set_index(["scenario", "baseline_zone", "stressed_zone"]).companies
    assert got.sort_index().tolist() == exp.sort_index().tolist()
    companies = read_table(spark, tables, "companies")
    sectors = stress.sector_stress_summary(summary, companies).toPandas()
    with_sector = pdf.merge(companies.select("ticker", "sector").toPandas(), on="ticker", how="left")
    assert sectors.companies.sum() == len(pdf)
    assert sectors.distress_stressed.sum() == (with_sector.zone == "Distress").sum()


def test_comparison_columns(spark, tables, results):
    names = [r.scenario for r in stress.scenario_rows(read_table(spark, tables, "scenarios")).collect()]
    cmp = stress.stress_comparison(results, names).toPandas().set_index("ticker")
    assert list(cmp.columns) == ["baseline_z", *[stress.scenario_column_name(n) for n in names]]
    pdf = results.toPandas()
    for row in pdf.dropna(subset=["median_z"]).itertuples():
        assert cmp.loc[row.ticker, stress.scenario_column_name(row.scenario)] == pytest.approx(row.median_z)


def test_sector_quantiles_within_rank_bounds(spark, tables):
    z = jobs.z_scores(spark, tables)
    companies = read_table(spark, tables, "companies")
    got = portfolio.zscore_sector_quantiles(z, companies).toPandas()
    rows = z.join(companies.select("ticker", "sector"), "ticker", "left").toPandas().dropna(subset=["z_score"])
    for r in got.itertuples():
        values = rows[(rows.sector.isna() if r.sector is None else rows.sector == r.sector) & (rows.year == r.year)]
        v = np.sort(values.z_score.to_numpy())
        n = len(v)
        assert r.scored == n
        previous = -np.inf
        for level, q in zip(portfolio.QUANTILE_LEVELS, (r.q10, r.q25, r.q50, r.q75, r.q90)):
            assert q in set(v)
            at_or_below = np.sum(v <= q)
            assert (level - 0.01) * n <= at_or_below <= (level + 0.01) * n + 1
            assert q >= previous
            previous = q


def test_histogram_of_infinite_and_very_narrow_scores(monkeypatch):
    draws = {"infinite": np.array([1.0, np.inf]), "narrow": np.array([1.0, np.nextafter(1.0, 2)]), "wide": np.array([0.0, 50.0])}
    monkeypatch.setattr(montecarlo, "stressed_scores", lambda row, normals, k: draws[row.ticker])
    pairs = pd.DataFrame({"ticker": list(draws), "scenario": "s"})
    found = pd.concat(montecarlo.histogram_batches([pairs], 2, 42, 50))
    assert sorted(found.ticker.unique()) == ["narrow", "wide"]
    assert (found.groupby("ticker")["count"].sum() == 2).all() and np.isfinite(found.density).all()


def test_stress_tail_by_sector(spark):
    results = spark.createDataFrame(
        [("A", "s", 1.81), ("B", "s", 1.9), ("C", "s", None), ("D", "s", None), ("E", "s", -2.0)],
        "ticker string, scenario string, p1_z double")
    companies = spark.createDataFrame([("A", "Steel"), ("B", "Steel"), ("C", "Steel"), ("D", "Tin"), ("E", None)],
                                      "ticker string, sector string")
    found = {r.sector: tuple(r)[1:] for r in stress.stress_tail_by_sector(results, companies).collect()}
    assert found == {"Steel": ("s", 3, 1, 1, 0.5), "Tin": ("s", 1, 1, 0, None), None: ("s", 1, 0, 1, 1.0)}
