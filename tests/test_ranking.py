"""Distributed ranks against pandas ranks on data with ties and null groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from solvency.operators.ranking import rank_within


def test_rank_within_matches_pandas(spark):
    rng = np.random.default_rng(3)
    n = 5000
    # One group holds most rows, as a hot key would.
    groups = rng.choice(["hot", "b", "c", None], size=n, p=[0.7, 0.15, 0.1, 0.05])
    values = rng.integers(0, 300, size=n).astype(float)
    pdf = pd.DataFrame({"id": np.arange(n), "g": groups, "v": values})
    df = spark.createDataFrame(pdf, "id long, g string, v double")
    got = rank_within(df, ["g"], ["v"], rank_col="r", total_col="n", partitions=11).toPandas()
    exp = pdf.assign(g=pdf.g.fillna("<null>"))
    exp["r"] = exp.groupby("g")["v"].rank(method="min").astype(int)
    exp["n"] = exp.groupby("g")["v"].transform("size")
    merged = got.assign(g=got.g.fillna("<null>")).merge(exp, on="id", suffixes=("", "_exp"))
    assert len(merged) == n
    assert (merged.r == merged.r_exp).all()
    assert (merged.n == merged.n_exp).all()


def test_global_row_numbers(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = rank_within(df, [], [F.col("v").desc(), "id"], rank_col="r", ties="row_number", partitions=5)
    rows = got.orderBy("r").collect()
    assert [r.r for r in rows] == list(range(1, 1001))
    assert [r.v for r in rows] == sorted((r.v for r in rows), reverse=True)
