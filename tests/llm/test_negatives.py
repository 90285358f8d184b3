"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from solvency.llm import negatives


def plain_rule(rows: list, anchors: set) -> list:
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    points = np.floor(256 * np.array([r[1] for r in rows], np.float64))
    out = []
    for i in np.flatnonzero(np.isin(ids, list(anchors))):
        scores = (points @ points[i]).astype(int)
        order = np.lexsort([ids, -scores])
        order = order[ids[order] != ids[i]]
        others = order[labels[order] != labels[i]]
        for p in order[labels[order] == labels[i]][:5]:
            fits = others[(50 * scores[p] <= 100 * scores[others]) & (100 * scores[others] <= 95 * scores[p])][:3]
            out += [(int(ids[i]), int(ids[p]), n + 1, int(ids[c]), int(scores[p]), int(scores[c])) for n, c in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("clusters", [3, 400])
def test_hard_negatives_equal_the_plain_rule(spark, monkeypatch, clusters):
    # Small blocks, so that each anchor meets several of them in several slices.
    monkeypatch.setattr(negatives, "BLOCK_CANDIDATES", 300)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(negatives, "SLICE", 64)
    rng = np.random.default_rng(clusters)
    points = (rng.normal(size=(clusters, 8))[rng.integers(0, clusters, 900)] + rng.normal(0, 0.2, (900, 8))).astype("float32")
    points[500:560] = points[500]  # ties
    points[560:570] = 0
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 6, 900))
    rows = [(i, [float(x) for x in p], int(y)) for i, (p, y) in enumerate(zip(points, labels, strict=True))]
    odd = [(1000, None, 1), (1050, [1.0] * 8, None), (1100, [float("nan")] * 8, 1), (1150, [None] * 8, 1), (1200, [], 1), (1250, [1.0], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, block int")
    found = negatives.hard_negatives(table, table.where("vec_id % 25 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == plain_rule(rows, set(range(0, 900, 25)))


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], "vec_id bigint, embedding array<double>, label int")
    for vectors, anchors in ((table.limit(0), table.limit(0)), (table, table.limit(0)), (table, table)):
        assert negatives.hard_negatives(vectors, anchors).collect() == []


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(2)
    # Anchors close together, and candidates of which few score high.
    anchors = np.floor(256 * (np.ones(6) + rng.normal(0, 0.01, (50, 6))))
    candidates = np.floor(256 * rng.normal(size=(2000, 6)))
    exact = anchors @ candidates.T
    lowest = np.full(50, np.sort(exact[0])[-40])
    scored = 0
    for node, at, scores in negatives.overlapping_scores(
            anchors, negatives.spanning_tree(anchors), candidates, lowest, np.full(50, np.inf)):
        assert (scores == exact[node, at]).all()
        assert set(np.flatnonzero(exact[node] >= lowest[node])) <= set(at)
        scored += len(at)
    assert scored < 0.15 * exact.size
