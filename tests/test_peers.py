"""Closest companies against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from solvency.functions import neighbours
from solvency.operators import peers, portfolio


@pytest.mark.parametrize("companies", [0, 1, 4, 700])
def test_closest_peers_equal_comparing_all(spark, companies):
    rng = np.random.default_rng(companies)
    # Two ratios move together, and a few companies lie far from the others.
    values = rng.normal(size=(companies, 6))
    values[:, 1] = values[:, 0] + 0.1 * values[:, 1]
    values[:, 3] = np.round(values[:, 3])  # ties
    rows = [(f"T{i:03d}", 2020 + y, *(values[i] * (1 if y else -1)).tolist()) for i in range(companies) for y in (0, 1)]
    metrics = spark.createDataFrame(rows, "ticker string, year int, " + ", ".join(f"{r} double" for r in peers.RATIOS))
    found: dict = {}
    for r in sorted(peers.closest_peers(peers.profiles(metrics)).collect()):
        found.setdefault(r.ticker, []).append((r["rank"], r.peer, r.distance))
    points = np.stack([(values[:, [k]] > values[:, k]).sum(axis=1) / companies for k in range(6)], axis=1) if companies else values
    assert len(found) == (companies if companies > 1 else 0)
    for i in range(companies if companies > 1 else 0):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        nearest = [j for j in np.argsort(distance, kind="stable") if j != i][:5]
        own = found[f"T{i:03d}"]
        assert [rank for rank, _, _ in own] == list(range(1, min(6, companies)))
        assert [d for _, _, d in own] == pytest.approx(distance[nearest].tolist())
        assert [d for _, _, d in own] == pytest.approx([distance[int(p[1:])] for _, p, _ in own])


def test_peers_among_very_many_companies_with_one_profile(spark):
    # Comparing all 30,000 with each other would take 900 million pairs.
    profile = "ticker string, " + ", ".join(f"{r} double" for r in peers.RATIOS)
    rows = [(f"T{i:05d}", *[0.25] * 6) for i in range(30_000)] + [("Z", *[0.75] * 6)]
    found = peers.closest_peers(spark.createDataFrame(rows, profile)).persist()
    assert found.count() == 5 * len(rows)
    near = {t: [r.peer for r in found.where(f"ticker = '{t}'").orderBy("rank").collect()] for t in ("T00002", "T29999", "Z")}
    assert near["T00002"] == ["T00000", "T00001", "T00003", "T00004", "T00005"]
    assert near["T29999"] == near["Z"] == ["T00000", "T00001", "T00002", "T00003", "T00004"]
    assert found.where("distance > 0").select("ticker").distinct().count() == 1


def test_boxes_hold_all_near_points_and_are_few():
    shares = []
    for number in (20_000, 80_000):
        points = np.random.default_rng(number).random((number, 3))
        tree = neighbours.cut_into_boxes(points[::10], 50)
        boxes = neighbours.boxes_of(tree, points)
        assert np.bincount(boxes).max() < 1_000
        asked, radius = points[:300], np.full(300, (20 / number) ** (1 / 3))
        which, reached = neighbours.boxes_within(tree, asked, radius)
        pairs = set(zip(which.tolist(), reached.tolist(), strict=True))
        assert len(pairs) == len(which)
        for i in range(300):
            near = np.sqrt(((points - asked[i]) ** 2).sum(axis=1)) <= radius[i]
            assert {(i, b) for b in boxes[near].tolist()} <= pairs
        shares.append(len(pairs) / 300)
    # Four times the points: each still looks into about as many boxes.
    assert shares[1] < 1.3 * shares[0] < 10


def test_quantiles_of_any_years_from_sketches(spark):
    rng = np.random.default_rng(2)
    rows = [(f"T{i}", int(y), float(z)) for i, (y, z) in enumerate(zip(rng.integers(2015, 2025, 30_000), rng.normal(2, 3, 30_000), strict=True))]
    z = spark.createDataFrame([*rows, ("T1", 1990, None), ("T2", 1990, float("nan"))], "ticker string, year int, z_score double")
    companies = spark.createDataFrame([(f"T{i}", "a" if i % 3 else None) for i in range(30_000)], "ticker string, sector string")
    sketches = portfolio.score_sketches(z, companies).persist()
    assert sketches.count() == 20
    for row in portfolio.sketched_quantiles(sketches, 2018, 2021).collect():
        own = np.sort([s for t, y, s in rows if 2018 <= y <= 2021 and (int(t[1:]) % 3 == 0) == (row.sector is None)])
        assert row.scored == len(own)
        for level in portfolio.QUANTILE_LEVELS:
            rank = np.searchsorted(own, row[f"q{int(round(level * 100))}"]) / len(own)
            assert abs(rank - level) < 0.005
