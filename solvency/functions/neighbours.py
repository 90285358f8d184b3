"""Exact nearest points by boxes of few points each, run inside Spark tasks.

A tree of cuts divides space into boxes. Each cut is ``(axis, cut, below, above)``:
points under ``cut`` lie below. A box is its number. Coordinates lie between 0 and 1.
"""

from __future__ import annotations

from itertools import count

import numpy as np

# Asked points compared at a time, to bound memory.
CHUNK = 512
# Far above the rounding error of a squared distance, far below distances that matter.
SLACK = 1e-12


def cut_into_boxes(points: np.ndarray, most: int) -> tuple | int:
    """A tree of boxes that hold at most ``most`` of the points each, unless they coincide."""
    numbers = count()

    def divided(inside: np.ndarray) -> tuple | int:
        if len(inside) > most:
            axis = int(np.argmax(np.ptp(inside, axis=0)))
            values = np.sort(inside[:, axis])
            # With many equal values the middle one may be the least, and nothing lies under that.
            higher = values[values > values[0]]
            if len(higher):
                cut = float(max(values[len(values) // 2], higher[0]))
                below = inside[:, axis] < cut
                return axis, cut, divided(inside[below]), divided(inside[~below])
        return next(numbers)

    return divided(points)


def boxes_of(tree: tuple | int, points: np.ndarray) -> np.ndarray:
    """The number of the box that each point lies in."""
    boxes = np.zeros(len(points), np.int32)
    left = [(tree, np.arange(len(points)))]
    while left:
        node, which = left.pop()
        if isinstance(node, int):
            boxes[which] = node
        elif len(which):
            axis, cut, below, above = node
            under = points[which, axis] < cut
            left += [(below, which[under]), (above, which[~under])]
    return boxes


def boxes_within(tree: tuple | int, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's index and a box that comes within the point's radius."""
    found = []
    left = [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while left:
        node, which, gaps = left.pop()
        if isinstance(node, int):
            found.append((which, np.full(len(which), node, np.int32)))
            continue
        axis, cut, below, above = node
        over = points[which, axis] - cut
        for side, gap in ((below, over), (above, -over)):
            far = gaps.copy()
            far[:, axis] = np.maximum(far[:, axis], gap)
            near = (far * far).sum(axis=1) <= radius[which] ** 2 + SLACK
            if near.any():
                left.append((side, which[near], far[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, added up axis by axis, so that equal distances come out equal."""
    total = np.zeros(len(a))
    for axis in range(a.shape[1]):
        step = a[:, axis] - b[:, axis]
        total += step * step
    return np.sqrt(total)


def _squares(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All squared distances, but for rounding."""
    out = asked @ (-2.0 * points.T)
    out += (asked * asked).sum(axis=1)[:, None]
    out += (points * points).sum(axis=1)
    return out


def reach(asked: np.ndarray, points: np.ndarray, number: int) -> np.ndarray:
    """For each asked point, a radius that holds ``number`` of the points; infinite if there are fewer."""
    if len(points) < number:
        return np.full(len(asked), np.inf)
    parts = [np.partition(_squares(asked[i:i + CHUNK], points), number - 1, axis=1)[:, number - 1] for i in range(0, len(asked), CHUNK)]
    return np.sqrt(np.maximum(np.concatenate(parts), 0.0) + SLACK)


def nearest(asked: np.ndarray, radius: np.ndarray, points: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``number`` nearest points within each asked point's radius.

    Returns indices of asked points, indices of points and distances. Of equally
    near points the earlier ones come first.
    """
    found = []
    for i in range(0, len(asked), CHUNK):
        within = _squares(asked[i:i + CHUNK], points) <= (radius[i:i + CHUNK] ** 2 + SLACK)[:, None]
        rows, columns = np.nonzero(within)
        away = distances(asked[i + rows], points[columns])
        order = np.lexsort((columns, away, rows))
        rows, columns, away = rows[order], columns[order], away[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < number
        found.append((i + rows[first], columns[first], away[first]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
