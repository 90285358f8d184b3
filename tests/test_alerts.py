"""Streams that restart, alerts that are withdrawn, and lasting moves of a score."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from solvency.operators import history
from solvency.schemas import BASE_TABLE_COLUMNS, TABLES
from solvency.sources.tables import table_path, write_table
from solvency.streaming.alerts import alert_history
from solvency.streaming.refresh import decline_alerts, quote_stream_latest

FIGURES = {"Total Revenue": "income", "Total Assets": "balance", "Total Liabilities Net Minority Interest": "balance"}


def line(number: int, ticker: str, year: int, item: str, value: float, day: int) -> tuple:
    return number, day, ticker, FIGURES[item], item, f"{year}-12-31", str(value), datetime(2025, 3, 1) + timedelta(days=day, hours=number % 24)


# Made-up figures: revenue over assets of 1,000 alone makes the score, beside a market value over debt.
LINES = [
    *[line(i, "A", y, "Total Assets", 1000, 1) for i, y in enumerate((2022, 2023, 2024))],
    line(5, "A", 2022, "Total Revenue", 1500, 1), line(6, "A", 2023, "Total Revenue", 1400, 3),
    line(7, "A", 2023, "Total Revenue", 900, 5), line(8, "A", 2024, "Total Revenue", 2000, 9),
    line(9, "A", 2024, "Total Revenue", 100, 12), line(10, "A", 2024, "Total Revenue", 2500, 12),
    line(11, "A", 2024, "Total Revenue", 100, 15), line(12, "A", 2024, "Total Assets", 0, 20), line(13, "A", 2023, "Total Revenue", 2000, 21),
    line(20, "B", 2023, "Total Revenue", 800, 2), line(21, "B", 2023, "Total Assets", 1000, 2), line(22, "B", 2024, "Total Revenue", 500, 4),
    line(23, "B", 2024, "Total Assets", 1000, 4), line(24, "B", 2024, "Total Liabilities Net Minority Interest", 100, 8),
]


def quote(number: int, ticker: str, day: int, cap: float) -> tuple:
    return number, ticker, datetime(2025, 2, number), datetime(2025, 3, 1) + timedelta(days=day), cap, 1.0, None


QUOTES = [quote(1, "B", 1, 10.0), quote(5, "B", 10, 200.0), quote(4, "B", 14, 1.0), quote(9, "B", 16, 5.0), quote(2, "C", 3, 1.0)]


@pytest.fixture
def landing(spark, tmp_path):
    """Lands rows in the store's stream folders, and returns the store."""
    store = str(tmp_path / "store")
    for name in BASE_TABLE_COLUMNS:
        write_table(spark.createDataFrame([], TABLES[name]), store, name)

    def land(lines: list, quotes: list) -> str:
        for name, rows in (("statement_lines", lines), ("quotes", quotes)):
            spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("append").parquet(table_path(store, name))
        return store

    return land


def plain_alerts(lines: list, quotes: list) -> list:
    """Alerts found by going through the days one by one with all that had landed by then."""
    out, standing = [], {}
    for day in (date(2025, 3, 1) + timedelta(days=i) for i in range(24)):
        facts = {(r[2], int(r[5][:4]), r[4]): float(r[6]) for r in sorted(lines, key=lambda r: (r[7], r[0])) if r[7].date() <= day}
        caps = {r[1]: r[4] for r in sorted(quotes, key=lambda r: (r[2], r[0])) if r[3].date() <= day}
        scores: dict = {}
        for (ticker, year, item), revenue in sorted(facts.items()):
            assets, debt = (facts.get((ticker, year, name), 0.0) for name in list(FIGURES)[1:])
            if item == "Total Revenue" and assets > 0:
                scores.setdefault(ticker, []).append((year, 0.6 * (caps.get(ticker, 0.0) / debt if debt else 0.0) + revenue / assets))
        moves = {t: (own[-1][0], own[-1][1], own[-1][1] - own[-2][1]) for t, own in scores.items() if len(own) > 1}
        declining = {t: move for t, move in moves.items() if move[2] < -0.1}
        for ticker in standing.keys() - declining.keys():
            standing.pop(ticker)[2] = day
        for ticker in declining.keys() - standing.keys():
            standing[ticker] = [ticker, day, None, *declining[ticker]]
            out.append(standing[ticker])
    return sorted(out)


def test_alerts_raised_and_withdrawn_over_restarts(spark, landing, tmp_path):
    work = str(tmp_path / "work")
    # The second landing brings lines that belong before those of the first.
    landed: tuple = ([], [])
    for lines, quotes in ((LINES[::2], QUOTES[1:3]), (LINES[1::2], QUOTES[:1] + QUOTES[3:])):
        store = landing(lines, quotes)
        landed = landed[0] + lines, landed[1] + quotes
        found = alert_history(spark, store, work)
        rows, expected = sorted(tuple(r) for r in found.collect()), plain_alerts(*landed)
        assert [r[:4] for r in rows] == [tuple(e[:4]) for e in expected]
        assert [x for r in rows for x in r[4:]] == pytest.approx([x for e in expected for x in e[4:]])
    alerts = [(r.ticker, r.withdrawn_on is None) for r in found.collect()]
    assert alerts.count(("A", False)) >= 2 and ("B", False) in alerts
    assert sorted(alert_history(spark, store, work).collect()) == sorted(found.collect())


def test_an_alert_of_the_stream_is_withdrawn_after_a_restart(spark, landing, tmp_path):
    work = str(tmp_path / "work")
    declining = [row for row in LINES if row[0] in (0, 1, 5, 7)]
    store = landing(declining, [])
    assert [(r.ticker, r.year, r.previous_year) for r in decline_alerts(spark, store, work).collect()] == [("A", 2023, 2022)]
    # A restated figure ends the decline, and a second company begins one.
    landing([line(30, "A", 2023, "Total Revenue", 1600, 22), *LINES[-5:]], [])
    assert [(r.ticker, r.year) for r in decline_alerts(spark, store, work).collect()] == [("B", 2024)]
    assert len(decline_alerts(spark, store, work).collect()) == 1


def test_the_quote_stream_goes_on_after_a_restart(spark, landing, tmp_path):
    work = str(tmp_path / "work")
    store = landing([], [quote(5, "A", 1, 50.0), quote(2, "B", 1, 20.0)])
    assert {(r.ticker, r.quote_id, r.market_cap) for r in quote_stream_latest(spark, store, work).collect()} == {("A", 5, 50.0), ("B", 2, 20.0)}
    before = {f for _, _, files in os.walk(work) for f in files}
    landing([], [quote(3, "A", 9, 30.0), quote(6, "C", 9, float("nan")), quote(4, "B", 9, 40.0)])
    for _ in range(2):
        assert {(r.ticker, r.quote_id, r.market_cap) for r in quote_stream_latest(spark, store, work).collect()} == {
            ("A", 5, 50.0), ("B", 4, 40.0), ("C", 6, 0.0)}
    assert before < {f for _, _, files in os.walk(work) for f in files}


def test_levels_are_the_cheapest_cuts():
    rng = np.random.default_rng(4)
    for n in [1, 2, 3, *rng.integers(4, 10, 40)]:
        values = np.repeat(rng.normal(0, 0.6, n), rng.integers(1, 4, n))[:n] + rng.normal(0, 0.1, n) + 1000.0

        def cost(starts, values=values):
            return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, starts[1:])) + 0.1 * (len(starts) - 1)

        found = history.least_cost_levels(values, 0.1)
        assert cost(found) == pytest.approx(min(cost([0, *c]) for k in range(n) for c in combinations(range(1, n), k)), abs=1e-9)


def test_levels_of_companies(spark):
    ends = [date(2024, m, 28) for m in range(1, 9)]
    z = {"A": [1.0, 1.1, 1.0, 2.0, 2.1, 2.0, 1.9, None], "B": [3.0, float("nan"), 3.0, float("inf"), 3.1, 3.0, 3.0, 3.0]}
    rows = [(d, t, 2023, 0.0 if (t, i) == ("B", 0) else 5.0, x, "Grey") for t, own in z.items() for i, (d, x) in enumerate(zip(ends, own, strict=True))]
    scores = spark.createDataFrame(rows, "as_of date, ticker string, year int, market_cap double, z_score double, zone string")
    found = sorted(history.level_breaks(scores).collect())
    assert [tuple(r)[:5] for r in found] == [("A", 1, ends[0], ends[2], 3), ("A", 2, ends[3], ends[6], 4), ("B", 1, ends[2], ends[7], 5)]
    assert found[0].change is None and found[1].change == pytest.approx(2.0 - 3.1 / 3)
    assert history.level_breaks(scores.limit(0)).collect() == []
