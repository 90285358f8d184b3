"""Hashes of any range of a sequence in constant time, and runs over documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text whose hashes one task gathers; they take about as much room.
SLICE_BYTES = 1 << 26
# Items hashed together. Larger arrays leave the processor's cache.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS = _powers(BASE, BLOCK)
INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK)
# A random odd number per byte value, so that close texts get unrelated hashes.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class RangeHashes:
    """Polynomial hashes modulo 2**64 over running sums of at most ``BLOCK`` items."""

    def __init__(self, items: np.ndarray):
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * POWERS[: len(items)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` items."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * INVERSES[:n]) if n else np.zeros(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pieces(ends: np.ndarray, overlap: int, block: int = BLOCK) -> Iterator[list[tuple[int, int, int]]]:
    """Cuts rows with offsets ``ends`` into blocks of ``(row, start, end)`` pieces.

    A row longer than a block is cut with an overlap, so that each window of
    ``overlap + 1`` items lies in exactly one piece.
    """
    held, size = [], 0
    for row, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        while end - start > overlap:
            stop = min(end, start + block)
            if size + stop - start > block:
                yield held
                held, size = [], 0
            held.append((row, start, stop))
            size += stop - start
            if stop == end:
                break
            start = stop - overlap
    if held:
        yield held


def merged_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as sorted ranges that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def slices_of(docs: DataFrame) -> int:
    """Parts of the hash space, so many that what one task gathers of the texts fits its memory."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SLICE_BYTES))


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with arrays of the starts and ends of their runs."""
    grouped = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    grouped = grouped.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends"))
    return docs.join(grouped, "doc_id", "left")
