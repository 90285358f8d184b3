"""Connected components of a graph too large for one machine.

Alternates two star steps until nothing changes: every node's larger
neighbours are tied to its smallest one, then its smaller neighbours are. Each
step needs only a minimum per node, which Spark combines before the shuffle, so
a node with very many links is no burden. Links are contracted inside each
partition first, which saves most of the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency.llm.frames import staged


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the given links with the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            return nodes, nodes[root]
        root = after


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        node, root = spanning_stars(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pd.DataFrame({"a": node, "b": root})[node != root]


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """One star step; ``links`` holds each link once, as ``a`` above ``b``."""
    sides = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        sides = sides.union(links.select("b", "a"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    tied = sides.join(least, "u").select("u", "v", "least")
    if larger:
        out = tied.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("v").alias("a"), F.col("least").alias("b")).union(least.select("u", "least"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` but the smallest of each component.

    ``links`` has two bigint columns; ``component`` is the smallest node reachable.
    A link from a node to itself adds nothing; an empty table gives no rows.
    """
    links = links.toDF("a", "b").where("a <> b").mapInPandas(_contract, "a bigint, b bigint")
    links = staged(links.distinct(), "components")
    before = None
    while True:
        # The same links give the same sum, whatever their order.
        mark = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return links.toDF("node", "component")
        before = mark
        links = staged(_towards_least(_towards_least(links, larger=True), larger=False), "components")
