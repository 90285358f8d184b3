"""What moved scores, and the outlook of each zone, on hand-worked rows."""

from __future__ import annotations

import pytest

from golden import base_tables
from solvency.operators import altman, outlook

SCHEMA = "ticker string, year int, X1 double, X2 double, X3 double, X4 double, X5 double, z_score double, zone string"


def scored(spark, rows):
    return spark.createDataFrame([(t, y, 0.0, 0.0, 0.0, 0.0, 0.0, z, zone) for t, y, z, zone in rows], SCHEMA)


def test_contributions_add_up_to_the_change(spark):
    t = base_tables(spark)
    z = altman.zscore_table(t["income_statement"], t["balance_sheet"], t["market_data"])
    found = outlook.score_drivers(z).collect()
    assert {r.ticker for r in found} == {"A", "B"}  # C has one scored year
    for ticker, change, previous in (("A", 2.505 - 3.19, 2023), ("B", 0.68 + 0.025, 2022)):
        rows = {r.ratio: r for r in found if r.ticker == ticker}
        assert sum(r.contribution for r in rows.values()) == pytest.approx(change)
        assert {r.previous_year for r in rows.values()} == {previous}
        assert sorted(r["rank"] for r in rows.values()) == [1, 2, 3, 4, 5]
    # A's market value over liabilities fell from 2 to 1.
    a = min((r for r in found if r.ticker == "A"), key=lambda r: r["rank"])
    assert (a.ratio, a.previous_value) == ("X4", 2.0) and a.contribution == pytest.approx(0.6 * (a.value - 2))


def test_outlook_chains_yearly_moves(spark):
    z = scored(spark, [
        ("A", 2020, 3.5, "Safe"), ("A", 2021, 2.0, "Grey"), ("A", 2022, 1.0, "Distress"),
        ("B", 2020, 3.5, "Safe"), ("B", 2021, 3.5, "Safe"),
        # A gap year gives a move over two years only, and a year without a score none.
        ("C", 2020, 2.0, "Grey"), ("C", 2022, 2.0, "Grey"), ("D", 2020, None, "Distress"), ("D", 2021, 3.5, "Safe")])
    found = {(r.zone, r.years_ahead, r.to_zone): (r.company_years, r.seen_share, r.forecast_share)
             for r in outlook.zone_outlook(z, 2).collect()}
    assert len(found) == 18
    assert found["Safe", 1, "Grey"] == (2, 0.5, 0.5) and found["Grey", 1, "Distress"] == (1, 1.0, 1.0)
    assert found["Safe", 2, "Distress"] == (1, 1.0, 0.5) and found["Safe", 2, "Safe"] == (1, 0.0, 0.25)
    assert found["Grey", 2, "Grey"] == (1, 1.0, 0.0)
    # No company was seen to leave or stay in Distress.
    assert found["Distress", 2, "Distress"] == (0, None, 1.0)


def test_no_scores(spark):
    z = scored(spark, [])
    assert outlook.score_drivers(z).count() == 0
    assert all(r.seen_share is None and r.forecast_share == (r.zone == r.to_zone) for r in outlook.zone_outlook(z).collect())
