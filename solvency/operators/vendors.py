"""Statements of two vendors side by side: where they differ, and how one fills the other's gaps.

Both come in the form of landed lines (``ingest.matrix_lines`` brings matrices into it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS
from solvency.functions.numeric import is_readable_amount, parse_amount
from solvency.operators import ingest


def _readable(value: Column) -> Column:
    return F.coalesce(is_readable_amount(value), F.lit(False))


def delivered_figures(lines: DataFrame) -> DataFrame:
    """A vendor's readable core figures, one per label and calendar month of the period end."""
    core = ingest.accepted_lines(lines).where(ingest.is_core_label(F.col("statement"), F.col("line_item")))
    current = core.groupBy(*ingest.FACT_KEY).agg(F.max(F.struct("fetched_at", "line_id", "value")).alias("now"))
    return (
        current.where(_readable(F.col("now.value")))
        .groupBy("ticker", "statement", "line_item", F.date_format("period_end", "yyyy-MM").alias("period_month"))
        .agg(F.max(F.struct("period_end", parse_amount(F.col("now.value")).alias("value")))["value"].alias("value")))


def vendor_reconciliation(lines: DataFrame, other_lines: DataFrame) -> DataFrame:
    """Core figures of companies that both vendors cover, with how the two compare."""
    sides = delivered_figures(lines).withColumn("vendor", F.lit(0)).unionByName(
        delivered_figures(other_lines).withColumn("vendor", F.lit(1)))
    c = F.col
    pairs = sides.groupBy("ticker", "statement", "line_item", "period_month").agg(
        F.max(F.when(c("vendor") == 0, c("value"))).alias("line_value"),
        F.max(F.when(c("vendor") == 1, c("value"))).alias("matrix_value"))
    covered = pairs.groupBy("ticker").agg(F.count("line_value").alias("a"), F.count("matrix_value").alias("b")).where("a > 0 AND b > 0")
    equal = c("line_value") == c("matrix_value")
    return pairs.join(covered.select("ticker"), "ticker", "left_semi").withColumns({
        # Equal infinite figures differ by nothing, too.
        "difference": F.when(equal, 0.0).otherwise(c("matrix_value") - c("line_value")),
        "status": F.when(c("matrix_value").isNull(), "lines_only").when(c("line_value").isNull(), "matrix_only")
        .when(equal, "equal").otherwise("different")})


def pooled_matrix(*vendors: DataFrame) -> DataFrame:
    """One period matrix of several vendors' lines.

    Of a fact's readable current values the one fetched last counts; the vendor named
    first wins ties.
    """
    matrices = []
    for place, lines in enumerate(vendors):
        matrix = ingest.period_matrix(ingest.accepted_lines(lines))
        matrices.append(matrix.withColumns({
            lab.column: F.when(_readable(F.col(f"{lab.column}.value")), F.struct(
                f"{lab.column}.fetched_at", F.lit(-place).alias("preference"), f"{lab.column}.value"))
            for lab in CORE_LABELS}))
    return ingest.merge_period_matrices(*matrices)


# DuckDB statements of the same results, used as value oracles in tests.
_BOTH_VENDORS_SQL = f"""
a AS (SELECT *, 0 AS vendor FROM ({ingest.CURRENT_FACTS_SQL})),
b AS (WITH statement_lines AS ({ingest.MATRIX_LINES_SQL}) SELECT *, 1 AS vendor FROM ({ingest.CURRENT_FACTS_SQL})),
v AS (SELECT *, coalesce({ingest.sql_readable('value_text')}, false) AS readable FROM (FROM a UNION ALL FROM b))
"""

VENDOR_RECONCILIATION_SQL = f"""
WITH {_BOTH_VENDORS_SQL},
r AS (SELECT ticker, statement, line_item, strftime(period_end, '%Y-%m') AS period_month, vendor,
        arg_max({ingest.sql_parse('value_text')}, period_end) AS value
      FROM v WHERE readable AND (statement, line_item) IN ({ingest.CORE_PAIRS_SQL}) GROUP BY ALL),
p AS (SELECT ticker, statement, line_item, period_month,
        max(value) FILTER (vendor = 0) AS line_value, max(value) FILTER (vendor = 1) AS matrix_value
      FROM r GROUP BY ALL)
SELECT *, CASE WHEN line_value = matrix_value THEN 0.0 ELSE matrix_value - line_value END AS difference,
  CASE WHEN matrix_value IS NULL THEN 'lines_only' WHEN line_value IS NULL THEN 'matrix_only'
       WHEN line_value = matrix_value THEN 'equal' ELSE 'different' END AS status
FROM p WHERE ticker IN (SELECT ticker FROM r WHERE vendor = 0) AND ticker IN (SELECT ticker FROM r WHERE vendor = 1)
"""

# Both vendors' facts in the form of landed lines, one per fact.
POOLED_LINES_SQL = f"""
WITH {_BOTH_VENDORS_SQL}
SELECT row_number() OVER () AS line_id, 0 AS batch_id, ticker, statement, line_item,
  CAST(period_end AS VARCHAR) AS period_end, CASE WHEN readable THEN value_text END AS value, fetched_at
FROM v
QUALIFY row_number() OVER (PARTITION BY ticker, statement, line_item, period_end
                           ORDER BY readable DESC, fetched_at DESC, vendor) = 1
"""
