"""The companies most similar to each company by financial profile.

A profile is a point in the unit cube: for each ratio, the share of companies that have
a lower one. The cube is cut into boxes of about equally many companies. The closest
ones in a company's own box bound how far its peers can lie, and only boxes within that
distance are searched. So the work for one company does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency.functions import neighbours
from solvency.operators.altman import latest_per_ticker
from solvency.operators.composite import EXTENDED_METRICS_SQL
from solvency.operators.ranking import rank_within
from solvency.sources.tables import checkpoint_root

RATIOS = ("net_profit_margin", "return_on_assets", "current_ratio", "fcf_margin", "asset_turnover", "debt_to_equity")
# Companies in a box, and how many of them the sample holds that the cuts are made from.
BOX, SAMPLED = 2048, 32

# Executors need only NumPy and pandas on their path, not this package.
cloudpickle.register_pickle_by_value(neighbours)


def profiles(metrics: DataFrame) -> DataFrame:
    """Each company's latest ratios, as shares of companies with a lower ratio."""
    latest = latest_per_ticker(metrics.select("ticker", "year", *RATIOS)).drop("year")
    long = latest.unpivot("ticker", list(RATIOS), "ratio", "value")
    ranked = rank_within(long, ["ratio"], ["value"], rank_col="place", total_col="companies")
    share = (F.col("place") - 1) / F.col("companies")
    return ranked.groupBy("ticker").agg(*[F.max(F.when(F.col("ratio") == r, share)).alias(r) for r in RATIOS])


def _points(rows: pd.DataFrame) -> np.ndarray:
    return rows[list(RATIOS)].to_numpy(np.float64)


def closest_peers(points: DataFrame, count: int = 5) -> DataFrame:
    """``(ticker, rank, peer, distance)``: every company's ``count`` closest others, or all if there are fewer."""
    spark = points.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Companies with one and the same profile ask once, by the name of the first. Only the first
    # few of them can be anyone's peers; one more than asked for, as a company is not its own peer.
    number = count + 1
    points = points.where("ticker IS NOT NULL").checkpoint()
    members = points.join(points.groupBy(*RATIOS).agg(F.min("ticker").alias("place")), list(RATIOS)).checkpoint()
    first = Window.partitionBy("place").orderBy("ticker")
    offered = members.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= number).drop("_n")
    # The cuts decide how evenly work is spread, not what is found.
    sample = offered.select(*RATIOS).sample(SAMPLED / BOX, seed=1).toPandas()
    tree = neighbours.cut_into_boxes(_points(sample), SAMPLED)
    fields = ", ".join(f"{r} double" for r in RATIOS)

    def boxed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(box=neighbours.boxes_of(tree, _points(rows)))

    def searches(rows: pd.DataFrame) -> pd.DataFrame:
        asking = rows[rows.ticker == rows.place]
        asked = _points(asking)
        radius = neighbours.reach(asked, _points(rows), number)
        which, boxes = neighbours.boxes_within(tree, asked, radius)
        return asking[["place", *RATIOS]].assign(radius=radius).iloc[which].assign(box=boxes)

    def found(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        which, peers, distance = neighbours.nearest(_points(asking), asking.radius.to_numpy(), _points(rows), number)
        return pd.DataFrame({"place": asking.place.to_numpy()[which], "peer": rows.ticker.to_numpy()[peers], "distance": distance})

    # Explicit partition counts, as adaptive execution would merge these small inputs into a few tasks.
    boxes = offered.mapInPandas(boxed, f"{offered.schema.toDDL()}, box int").checkpoint()
    asking = boxes.repartition(partitions, "box").groupBy("box").applyInPandas(searches, f"place string, {fields}, radius double, box int")
    near = asking.repartition(partitions, "box").groupBy("box").cogroup(boxes.repartition(partitions, "box").groupBy("box")).applyInPandas(
        found, "place string, peer string, distance double")
    closest = near.groupBy("place").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "peer"))), 1, number).alias("near"))
    others = F.slice(F.filter("near", lambda x: x.peer != F.col("ticker")), 1, count)
    return members.select("ticker", "place").join(closest, "place").select("ticker", F.posexplode(others).alias("rank", "found")).select(
        "ticker", (F.col("rank") + 1).alias("rank"), "found.peer", "found.distance")


# DuckDB statement of the same result by comparing all pairs, used as a value oracle in tests.
_PLACES_SQL = ", ".join(f"(rank() OVER (ORDER BY {r}) - 1) / count(*) OVER () AS {r}" for r in RATIOS)
_SQUARES_SQL = " + ".join(f"(a.{r} - b.{r}) ** 2" for r in RATIOS)
CLOSEST_PEERS_SQL = f"""
WITH m AS (SELECT * FROM ({EXTENDED_METRICS_SQL}) QUALIFY year = max(year) OVER (PARTITION BY ticker)),
p AS (SELECT ticker, {_PLACES_SQL} FROM m),
d AS (SELECT a.ticker, b.ticker AS peer, sqrt({_SQUARES_SQL}) AS distance FROM p a JOIN p b ON a.ticker <> b.ticker)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY distance, peer) AS INTEGER) AS rank, peer, distance
FROM d QUALIFY rank <= 5
"""
