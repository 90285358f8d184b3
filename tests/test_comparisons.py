"""Hand-worked rows for upgrade targets, sector models, calibrated ranks and restatements."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from golden import base_tables
from solvency.functions import scores
from solvency.operators import altman, composite, events
from solvency.plans import jobs, refresh


def test_zone_upgrade_targets(spark):
    t = base_tables(spark)
    rows = altman.zone_upgrade_targets(t["income_statement"], t["balance_sheet"], t["market_data"]).collect()
    assert len(rows) == 15 and {r.ticker for r in rows} == {"A", "B", "C"}
    a = {r.metric: r for r in rows if r.ticker == "A"}
    # A scores 2.505 with assets of 1000 and liabilities of 600: 0.485 short of Safe.
    assert a["revenue"].target_zone == "Safe" and a["revenue"].change == pytest.approx(485)
    assert a["market_cap"].needed_value == pytest.approx(1000 + 0.485 * 600 / 0.6)
    assert a["ebit"].change_pct == pytest.approx(100 * 485 / 3.3 / 50)
    assert sorted(r["rank"] for r in a.values()) == [1, 2, 3, 4, 5] and a["market_cap"]["rank"] == 1
    c = {r.metric: r for r in rows if r.ticker == "C"}
    assert c["market_cap"].needed_value is None and c["market_cap"].change_pct is None
    assert c["revenue"].change_pct is None and c["revenue"].change == pytest.approx(60)


def test_sector_adjusted_scores(spark):
    t = base_tables(spark)
    companies = spark.createDataFrame([("A", "Energy"), ("B", "Materials")], "ticker string, sector string")
    rows = {(r.ticker, r.year): r for r in altman.sector_adjusted_scores(
        t["income_statement"], t["balance_sheet"], t["market_data"], companies).collect()}
    assert {k[0]: r.model for k, r in rows.items()} == {"A": "general", "B": "manufacturing", "C": "manufacturing"}
    first = rows["A", 2023]
    assert first.adjusted_z == pytest.approx(6.56 * 0.2 + 3.26 * 0.3 + 6.72 * 0.1 + 1.05 * 500 / 500)
    assert first.adjusted_zone == "Safe" and rows["B", 2024].adjusted_z == rows["B", 2024].z_score


def test_calibrated_ranking(spark):
    tables = os.path.join(data_root(), "sf0.001")
    found = jobs.calibrated_ranking(spark, tables).collect()
    fit = jobs.distress_calibration(spark, tables).first()
    default = {r.ticker: r.distress_probability for r in jobs.distress_ranking(spark, tables).collect()}
    assert [r["rank"] for r in found] == list(range(1, len(default) + 1))
    assert {r.ticker: r.default_probability for r in found} == default
    one = next(r for r in found if r.composite_score is not None)
    probability = scores.distress_probability
    expected = spark.range(1).select(probability(spark_literal(one.composite_score), fit.k, fit.midpoint)).first()[0]
    assert one.distress_probability == pytest.approx(expected)


def spark_literal(value):
    from pyspark.sql import functions as F

    return F.lit(value)


def test_no_calibration_where_a_cut_parts_the_labels(spark):
    t = base_tables(spark)
    metrics = composite.company_metrics(*(t[n] for n in ("income_statement", "balance_sheet", "cash_flow", "market_data")))
    scored = composite.composite_scores(metrics, keep=("z_score", "zone"))
    credit = spark.createDataFrame([("B", "2025-03-01"), ("B", "2023-03-01")], "ticker string, d string").selectExpr(
        "ticker", "CAST(d AS DATE) event_date")
    found = events.calibrated_ranking(scored, credit).collect()
    assert [r.ticker for r in found] == ["A", "B", "C"] and all(r.distress_probability is None for r in found)


def test_restated_keys(spark):
    before = base_tables(spark)
    after = dict(before)
    after["cash_flow"] = before["cash_flow"].where("NOT (ticker = 'A' AND year = 2023)")
    after["balance_sheet"] = before["balance_sheet"].selectExpr(
        "ticker", "year", *[f"{c} + IF(ticker = 'B' AND year = 2024, 1, 0) AS {c}" for c in before["balance_sheet"].columns[2:]])
    assert {tuple(r) for r in refresh.restated_keys(before, after).collect()} == {("A", 2023), ("B", 2024)}


def test_restatement_moves_only_restated_rows(spark):
    rows = refresh.restatement_impact(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert any(r.restated for r in rows) and len({(r.ticker, r.year) for r in rows}) == len(rows)
    assert all(not r.z_change for r in rows if not r.restated)
