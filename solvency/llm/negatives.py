"""Mines hard negatives: rows of another label that score almost as high as a positive.

An anchor's positives are the rows of its own label with the highest inner product;
its hard negatives are the best rows of other labels whose score lies in a window
below a positive's score.

Anchors are tied into a spanning tree of short edges. From a candidate's score at a
parent anchor, the score at a child can differ by no more than the length of the edge
times the candidate's norm. Only candidates whose bounds overlap the window of scores
an anchor still looks for are scored again; the bounds of the others pass on to the
child's children, wider by one edge.

Anchors and candidates are dealt out by hash, and each block of anchors meets each
block of candidates in a task of bounded size, whatever a label's share of the rows.
Only the few best of each block are passed on.

Defined results: rows with a null label or vector, or with a null or non-finite
component, take no part; vectors of different lengths don't meet; ties go to the
smaller id; of rows that share an anchor's id, the least one is the anchor, and none
is its candidate; an empty table gives no rows. Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.llm.frames import staged

# Rows that meet in one task, and candidates whose bounds are held at a time.
BLOCK_ANCHORS, BLOCK_CANDIDATES, SLICE = 2_000, 20_000, 4_096
# Where more than this share of pairs needs its score, all are scored in one product.
MOSTLY = 0.1


def spanning_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shortest tree over ``points`` from point 0 on, level by level.

    Each level holds its points, the place of each one's parent in the level before,
    and the length of the edge to it.
    """
    n = len(points)
    squares = (points ** 2).sum(axis=1)
    parent, depth, place = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = np.full(n, np.inf)
    outside = np.ones(n, bool)
    levels: list[list[int]] = []
    at = 0
    for i in range(n):
        if i:
            at = int(np.where(outside, distance, np.inf).argmin())
            depth[at] = depth[parent[at]] + 1
        outside[at] = False
        if depth[at] == len(levels):
            levels.append([])
        place[at] = len(levels[depth[at]])
        levels[depth[at]].append(at)
        # Rounding can leave a sum of squares just below zero.
        near = squares + squares[at] - 2 * points @ points[at]
        closer = outside & (near < distance)
        distance[closer], parent[closer] = near[closer], at
    return [(nodes := np.array(level), place[parent[nodes]], np.linalg.norm(points[nodes] - points[parent[nodes]], axis=1))
            for level in levels]


def overlapping_scores(anchors: np.ndarray, tree: list, candidates: np.ndarray, lowest: np.ndarray,
                       highest: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor, the candidates whose score can lie between ``lowest`` and ``highest``, and their scores."""
    norms = np.linalg.norm(candidates, axis=1)
    low = high = np.zeros((1, len(candidates)))
    for depth, (nodes, parents, edges) in enumerate(tree):
        # The half covers rounding, as all scores are whole numbers.
        reach = edges[:, None] * norms + 0.5
        low, high = low[parents] - reach, high[parents] + reach
        needed = (high >= lowest[nodes, None]) & (low <= highest[nodes, None])
        if depth == 0 or needed.mean() > MOSTLY:
            low = high = anchors[nodes] @ candidates.T
        for i, node in enumerate(nodes):
            at = np.flatnonzero(needed[i]) if depth else np.arange(len(candidates))
            if low is not high:
                low[i, at] = high[i, at] = candidates[at] @ anchors[node]
            yield int(node), at, low[i, at]


def best_positives(ids: np.ndarray, anchors: np.ndarray, candidate_ids: np.ndarray, candidates: np.ndarray,
                   count: int) -> list[tuple[int, int, int]]:
    """``(anchor, candidate id, score)`` of each anchor's best other candidates."""
    tree = spanning_tree(anchors)
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]
    lowest, highest = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
    for start in range(0, len(candidates), SLICE):
        own = candidate_ids[start: start + SLICE]
        for node, at, scores in overlapping_scores(anchors, tree, candidates[start: start + SLICE], lowest, highest):
            fits = (scores >= lowest[node]) & (own[at] != ids[node])
            found = np.concatenate([best[node][0], own[at][fits]]), np.concatenate([best[node][1], scores[fits]])
            order = np.lexsort([found[0], -found[1]])[:count]
            best[node] = found[0][order], found[1][order]
            if len(order) == count:
                lowest[node] = found[1][order[-1]]
    return [(i, int(c), int(s)) for i, (own, scores) in enumerate(best) for c, s in zip(own, scores, strict=True)]


def best_negatives(labels: np.ndarray, anchors: np.ndarray, wanted: list, candidate_ids: np.ndarray, candidate_labels: np.ndarray,
                   candidates: np.ndarray, count: int, window: tuple) -> list[tuple[int, int, int, int]]:
    """``(anchor, positive's score, candidate id, score)`` of the best candidates below each positive's score.

    ``wanted`` lists the scores of each anchor's positives.
    """
    tree = spanning_tree(anchors)
    # A window holds whole numbers only; below a negative score it is empty.
    spans = [[(-(-window[0] * p // 100), window[1] * p // 100, p) for p in sorted(set(own))] for own in wanted]
    lowest = np.array([min((s[0] for s in own), default=np.inf) for own in spans], float)
    highest = np.array([max((s[1] for s in own), default=-np.inf) for own in spans], float)
    out = []
    for start in range(0, len(candidates), SLICE):
        own_ids, own_labels = candidate_ids[start: start + SLICE], candidate_labels[start: start + SLICE]
        for node, at, scores in overlapping_scores(anchors, tree, candidates[start: start + SLICE], lowest, highest):
            fits = (scores >= lowest[node]) & (scores <= highest[node]) & (own_labels[at] != labels[node])
            at, scores = at[fits], scores[fits]
            order = np.lexsort([own_ids[at], -scores])
            at, scores = at[order], scores[order]
            for low, high, positive in spans[node]:
                first = np.searchsorted(-scores, -high)
                for i in range(first, min(first + count, len(at))):
                    if scores[i] < low:
                        break
                    out.append((node, positive, int(own_ids[at[i]]), int(scores[i])))
    return out


def _whole(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), width)


def _blocks(rows: int, largest: int, parallel: int) -> int:
    """Blocks of at most ``largest`` rows; small tables are cut finer, so that all tasks have work."""
    return max(1, -(-rows // largest), min(parallel, rows // SLICE))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple = (50, 95),
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` are rows of ``vectors``. A negative's score lies between the two
    percentages of the positive's score in ``window``. Components are multiplied by
    ``scale`` and rounded down first.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                            F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0)).withColumn(
            "width", F.size("vector"))

    known = staged(usable(vectors), "negatives")
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "width", "vector")).alias("row")).select("id", "row.*")
    asked = staged(asked, "negatives")
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks, parts = _blocks(known.count(), BLOCK_CANDIDATES, parallel), _blocks(asked.count(), BLOCK_ANCHORS, 1)

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Every row in its own block, once for each block it has to meet."""
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    keys = ["width", "block", "part"]
    candidates = dealt(known, "block", blocks, "part", parts).groupBy(*keys)

    def meet(left: pa.Table, right: pa.Table) -> tuple | None:
        if not len(left) or not len(right):
            return None
        width = left["width"][0].as_py()
        return tuple((t["id"].to_numpy(), t["label"].to_numpy(), _whole(t["vector"], width, scale)) for t in (left, right))

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list = []
        if both := meet(left, right):
            (ids, labels, points), (anchor_ids, anchor_labels, anchor_points) = both
            for label in np.unique(anchor_labels):
                own, of = anchor_labels == label, labels == label
                rows = best_positives(anchor_ids[own], anchor_points[own], ids[of], points[of], positives)
                found += [(int(anchor_ids[own][i]), c, s) for i, c, s in rows]
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "positive_id", "positive_score"])

    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    positive = staged(
        candidates.cogroup(dealt(asked, "part", parts, "block", blocks).groupBy(*keys))
        .applyInArrow(find_positives, "id bigint, positive_id bigint, positive_score bigint")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"), "negatives")
    looking = asked.join(positive.groupBy("id").agg(F.collect_set("positive_score").alias("wanted")), "id")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list = []
        if both := meet(left, right):
            (ids, labels, points), (anchor_ids, anchor_labels, anchor_points) = both
            rows = best_negatives(anchor_labels, anchor_points, right["wanted"].to_pylist(), ids, labels, points, negatives, window)
            found = [(int(anchor_ids[i]), *row) for i, *row in rows]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    negative = (
        candidates.cogroup(dealt(looking, "part", parts, "block", blocks).groupBy(*keys))
        .applyInArrow(find_negatives, "id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives))
    return positive.join(negative, ["id", "positive_score"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
