"""Spells in Distress and time to the first credit event, on rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from solvency.operators import spells

S, G, D = "Safe", "Grey", "Distress"
SCORES = "ticker string, year int, z_score double, zone string"
EVENTS = "ticker string, event_date date, event_type string, source string"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_spells_end_at_gaps_and_count_each_event_once(spark):
    z = spark.createDataFrame([
        ("A", 2016, 2.0, G), ("A", 2017, 1.0, D), ("A", 2018, 0.5, D), ("A", 2019, 3.5, S),
        # 2021 is missing, so two spells; the last one has no next year.
        ("A", 2020, 1.1, D), ("A", 2022, 1.2, D),
        # A year without a score is no year of the spell, nor its next zone.
        ("B", 2017, 1.5, D), ("B", 2018, None, D), ("C", 2017, 4.0, S)], SCORES)
    events = spark.createDataFrame([
        ("A", day("2018-12-31"), "default", "x"), ("A", day("2018-12-31"), "default", "y"),
        ("A", day("2017-01-01"), None, "x"), ("A", day("2017-01-01"), "default", "x"), ("A", day("2017-01-01"), None, "y"),
        ("A", day("2019-05-05"), "default", "x"), ("A", day("2021-05-05"), "default", "x"), ("C", day("2017-05-05"), None, "x")], EVENTS)
    found = sorted((tuple(r) for r in spells.distress_spells(z, events).collect()), key=lambda r: r[:2])
    assert found == [
        ("A", 2017, 2018, 2, 0.5, 3, day("2017-01-01"), S), ("A", 2020, 2020, 1, 1.1, 0, None, None),
        ("A", 2022, 2022, 1, 1.2, 0, None, None), ("B", 2017, 2017, 1, 1.5, 0, None, None)]


def plain_survival(scores: list, events: list, last_year: int) -> dict:
    entries, before = [], {}
    for ticker, year, z, zone in sorted(scores):
        if z is not None:
            if before.get(ticker) != zone:
                entries.append((ticker, year, zone))
            before[ticker] = zone
    out: dict = {}
    for zone in {e[2] for e in entries}:
        survival = 1.0
        for t in range(1, 100):
            at_risk = hit = 0
            for ticker, year, own in entries:
                later = [d.year for who, d, *_ in events if who == ticker and year < d.year <= last_year]
                if own == zone and year + t <= last_year and min(later, default=9999) >= year + t:
                    at_risk += 1
                    hit += min(later, default=9999) == year + t
            if not at_risk:
                break
            survival *= 1 - hit / at_risk
            out[zone, t] = (at_risk, hit, pytest.approx(survival))
    return out


def test_survival_counts_those_still_under_observation(spark):
    scores = [(f"T{i}", 2010 + (i * y) % 9, None if (i + y) % 11 == 0 else 1.0, (S, G, D)[(i * i + y) % 3]) for i in range(40) for y in range(1, 5)]
    scores = list({(s[0], s[1]): s for s in scores}.values())
    events = [(f"T{i % 40}", day(f"{2009 + i % 14}-06-01"), None, "x") for i in range(0, 90, 3)]
    found = spells.event_survival(spark.createDataFrame(scores, SCORES), spark.createDataFrame(events, EVENTS), 2018)
    assert {(r.zone, r.years_since_entry): (r.at_risk, r.events, r.survival) for r in found.collect()} == plain_survival(scores, events, 2018)


def test_no_scores_and_no_events(spark):
    none, events = spark.createDataFrame([], SCORES), spark.createDataFrame([], EVENTS)
    assert spells.distress_spells(none, events).collect() == spells.event_survival(none, events, 2020).collect() == []
    one = spark.createDataFrame([("A", 2018, 1.0, D)], SCORES)
    assert [tuple(r) for r in spells.event_survival(one, events, 2020).orderBy("years_since_entry").collect()] == [
        (D, 1, 1, 0, 1.0), (D, 2, 1, 0, 1.0)]
