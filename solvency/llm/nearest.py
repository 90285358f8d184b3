"""Nearest-neighbour search by largest inner product over an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids per half
give a cell for each pair of them. A query visits the pairs in order of summed
distance, kept in a heap, until the cells visited hold the share of vectors that
the wanted recall takes; that share is measured on the sample the centroids are
fitted on. All vectors of those cells are then ranked by their exact inner
product in double precision.

The index is fitted on a bounded sample but holds every vector. Cells are
searched in blocks of bounded size, so a crowded cell is shared by many tasks.

Defined results: vectors that are null, all zero, of another length, or hold a
null or non-finite component take no part; ties go to the smaller id; a repeated
id is one query and as many candidates as rows; with fewer candidates than asked
for, all are returned; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus, staged

BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


@dataclass
class MultiIndex:
    first: np.ndarray  # centroids of the first half
    second: np.ndarray
    share: float = 1.0  # of all vectors that a query has to look at

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return np.stack([_closest(vectors[:, :half], self.first), _closest(vectors[:, half:], self.second)], axis=1)

    def visited(self, query: np.ndarray, held: np.ndarray) -> list[tuple[int, int]]:
        """Cells to search, nearest first; ``held`` counts the vectors of each."""
        half = self.first.shape[1]
        near = -(self.first @ query[:half]), -(self.second @ query[half:])
        order = near[0].argsort(), near[1].argsort()
        wanted, found, out = self.share * held.sum(), 0, []
        heap = [(near[0][order[0][0]] + near[1][order[1][0]], 0, 0)]
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            a, b = order[0][i], order[1][j]
            if held[a, b]:
                out.append((int(a), int(b)))
                found += held[a, b]
            # Each pair is reached once: along its row, or down the first column.
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (near[0][a] + near[1][order[1][j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (near[0][order[0][i + 1]] + near[1][b], i + 1, 0))
        return out


def _closest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def _centroids(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """k-means; a centroid that loses all its vectors keeps its place."""
    found = x[rng.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        at = _closest(x, found)
        for i in np.unique(at):
            found[i] = x[at == i].mean(axis=0)
    return found


def fit_index(sample: np.ndarray, count: int = 16, recall: float = 0.96, nearest: int = 20, tried: int = 200,
              seed: int = 7) -> MultiIndex:
    """Fits the centroids and measures how much a query must visit for ``recall``."""
    rng = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], count, rng), _centroids(sample[:, half:], count, rng))
    cells = index.cells(sample)
    held = np.zeros((len(index.first), len(index.second)), np.int64)
    np.add.at(held, tuple(cells.T), 1)
    needed = []
    for i in rng.permutation(len(sample))[:tried]:
        scores = sample @ sample[i]
        scores[i] = -np.inf
        before, seen = {}, 0
        for cell in index.visited(sample[i], held):
            before[cell] = seen / len(sample)
            seen += held[cell]
        needed += [before[tuple(cells[j])] for j in scores.argsort()[::-1][:nearest] if j != i]
    # A cell is searched whole once anything before it leaves room.
    index.share = min(1.0, float(np.quantile(needed, recall)) + 0.01) if needed else 1.0
    return index


def part_of(query_id: Column, parts: int) -> Column:
    """The block a query belongs to; ids can follow any pattern."""
    return F.pmod(F.xxhash64(query_id), F.lit(parts)).cast("int")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(
        "vector", lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")).where(usable)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, max_sample: int = 10_000,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``.

    A candidate with the query's own id is left out. Both tables have the same
    id and vector columns. At most about ``max_sample`` vectors fit the index.
    """
    spark = vectors.sparkSession
    known, asked = (usable_vectors(t, id_col, vector_col) for t in (vectors, queries))
    total = known.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(min(1.0, max_sample / max(1, total)) * 1_000_000) + 1
    sample = [r[0] for r in known.where(drawn).select("vector").limit(2 * max_sample).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sizes = [len(v) for v in sample]
    width = max(set(sizes), key=lambda n: (sizes.count(n), n))
    known, asked = (t.where(F.size("vector") == width) for t in (known, asked))
    # More vectors are quantised more finely, as far as the sample allows.
    count = int(min(64, max(16, (total / 4_000) ** 0.5)))
    index = fit_index(np.array([v for v in sample if len(v) == width], np.float64), count, nearest=k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column(1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[:, 0]), pa.array(cells[:, 1]), *batch.columns], ["row", "cell", "vec_id", "vector"])

    kind = known.schema["vector"].dataType.simpleString()
    indexed = staged(known.mapInArrow(assign, f"row int, cell int, vec_id bigint, vector {kind}"), "nearest")
    held = np.zeros((len(index.first), len(index.second)), np.int64)
    for row, cell, n in indexed.groupBy("row", "cell").count().collect():  # at most one line per cell
        held[row, cell] = n
    blocks = [max(1, -(-int(n) // BLOCK_VECTORS)) for n in held.sum(axis=1)]
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One line per query, centroid of the first half and block of its vectors."""
        for batch in batches:
            at, keys, cells = [], [], []
            for i, (part, query) in enumerate(zip(batch.column(2).to_pylist(), _matrix(batch.column(1)), strict=True)):
                wanted: dict[int, list] = {}
                for row, cell in index.visited(query, held):
                    wanted.setdefault(row, []).append(cell)
                for row, chosen in wanted.items():
                    for block in range(blocks[row]):
                        at.append(i)
                        keys.append((row, block, part))
                        cells.append(chosen)
            keys = np.array(keys, np.int32).reshape(-1, 3)
            taken = batch.select([0, 1]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(keys[:, i]) for i in range(3)), pa.array(cells, pa.list_(pa.int32())), *taken.columns],
                ["row", "block", "part", "cells", "query_id", "query"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list = [[], [], []]
        if len(left) and len(right):
            ids, cell, vectors = left["vec_id"].to_numpy(), left["cell"].to_numpy(), _matrix(left["vector"])
            asked = _matrix(right["query"])
            for i, (query_id, cells) in enumerate(zip(right["query_id"].to_pylist(), right["cells"].to_pylist(), strict=True)):
                open_cells = np.zeros(len(index.second), bool)
                open_cells[cells] = True
                at = np.flatnonzero(open_cells[cell] & (ids != query_id))
                rough = vectors[at] @ asked[i]
                if len(at) > k:
                    # Keep all that could tie with the k-th.
                    keep = rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())
                    at = at[keep]
                # Summed in the same order for every row, so equal vectors tie exactly.
                score = (vectors[at] * asked[i]).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                out[0].append(np.full(len(best), query_id))
                out[1].append(ids[at][best])
                out[2].append(score[best])
        columns = [np.concatenate(c) if c else [] for c in out]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, blocks)), F.col("row") + 1)).cast("int")
    searched = indexed.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    dealt = asked.dropDuplicates(["vec_id"]).withColumn("part", part_of(F.col("vec_id"), query_blocks))
    visits = dealt.mapInArrow(
        visit, f"row int, block int, part int, cells array<int>, query_id bigint, query {kind}")
    keys = ("row", "block", "part")
    found = searched.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth embedding."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
