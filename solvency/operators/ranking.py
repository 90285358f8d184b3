"""Ranks within large groups without sending a group to one task.

``Window.partitionBy(g).orderBy(v)`` sorts each group inside a single task,
so a group holding a third of all rows (one year, one scenario, or the whole
table for a global rank) becomes one straggler. Here rows are range
partitioned on ``(group, order)`` instead, so a large group spreads over many
partitions. Each row's rank is its rank inside its partition plus the number
of rows of its group in earlier partitions. Equal keys always land in the same
range partition, so ties never straddle a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency.sources.tables import checkpoint_root

_PID, _LOCAL, _OFFSET, _COUNT = "_rank_pid", "_rank_local", "_rank_offset", "_rank_count"


def _order_key(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def rank_within(
    df: DataFrame,
    group_cols: list,
    order_cols: list,
    rank_col: str = "rank",
    ties: str = "rank",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based rank inside each group by ``order_cols``.

    ``ties="rank"`` gives equal keys the lowest shared rank, like SQL RANK;
    ``ties="row_number"`` numbers rows consecutively (use a total order).
    ``total_col``, when given, receives the size of the row's group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # the materialised ranges are written there
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [_order_key(c) for c in order_cols]
    # Materialise the ranged rows once: the counts below and the final
    # ranking must see the same partition contents.
    ranged = (
        df.repartitionByRange(partitions, *keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_key = group_cols + [_PID]
    counts = ranged.groupBy(*part_key).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum(_COUNT).over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop(_COUNT).select(
        *[F.col(c).alias(f"_o_{c}") for c in part_key], _OFFSET, *([total_col] if total_col else [])
    )
    local_window = Window.partitionBy(*part_key).orderBy(*[_order_key(c) for c in order_cols])
    local_rank = F.rank() if ties == "rank" else F.row_number()
    ranked = ranged.withColumn(_LOCAL, local_rank.over(local_window))
    # Null-safe keys: a null group (such as an unknown sector) is a group too.
    on = [ranked[c].eqNullSafe(offsets[f"_o_{c}"]) for c in part_key]
    return (
        ranked.join(offsets, on)
        .withColumn(rank_col, F.col(_OFFSET) + F.col(_LOCAL))
        .drop(_PID, _LOCAL, _OFFSET, *[f"_o_{c}" for c in part_key])
    )
