"""Misspelt core labels, whose figures a load misses and fills with zero."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvency.config import CORE_LABELS
from solvency.operators.ingest import CORE_TABLE_SQL, STATEMENT_FACTS_SQL


def simplified(label: Column) -> Column:
    """A label without case, blanks and signs."""
    return F.regexp_replace(F.lower(label), r"[^\p{L}\p{Nd}]", "")


def close_core_labels(statement: Column, line_item: Column, share: float = 0.1) -> Column:
    """The core labels of a statement that a label could stand for, each with its edit distance.

    At most ``share`` of the simplified core label's characters may differ. An exact
    core label stands for itself only.
    """
    label = simplified(line_item)
    close = []
    for core in CORE_LABELS:
        plain = re.sub(r"[\W_]", "", core.line_item.lower())
        # Beyond the threshold the distance is -1, found without comparing whole texts.
        distance = F.levenshtein(label, F.lit(plain), int(share * len(plain)))
        close.append(F.when((statement == core.statement) & (distance >= 0), F.struct(
            F.lit(core.line_item).alias("core_label"), distance.alias("distance"))))
    exact = F.lit(False)
    for core in CORE_LABELS:
        exact = exact | ((statement == core.statement) & (line_item == core.line_item))
    return F.when(~exact, F.array_compact(F.array(*close)))


def label_matches(facts: DataFrame) -> DataFrame:
    """Per misspelt label and core label: the companies and facts, and the gaps it leaves.

    A gap is a fact for whose company and period no fact bears the core label itself.
    """
    marked = facts.select("ticker", "period_end", "statement", "line_item",
                          close_core_labels(F.col("statement"), F.col("line_item")).alias("close"))
    # Exact core labels have no list; labels close to none have an empty one.
    periods = marked.where("close IS NULL OR size(close) > 0").groupBy("ticker", "statement", "period_end").agg(
        F.collect_set(F.when(F.col("close").isNull(), F.col("line_item"))).alias("present"),
        F.collect_list(F.when(F.col("close").isNotNull(), F.struct("line_item", "close"))).alias("found"))
    matches = periods.select("ticker", "statement", "present", F.explode("found").alias("f")).select(
        "ticker", "statement", "present", "f.line_item", F.explode("f.close").alias("core"))
    key = ["statement", "line_item", "core_label", "distance"]
    return (
        matches.select("ticker", "statement", "line_item", "core.*", F.array_contains("present", F.col("core.core_label")).alias("covered"))
        .groupBy(*key, "ticker").agg(F.count("covered").alias("facts"), F.count(F.when(~F.col("covered"), 1)).alias("gaps"))
        .groupBy(*key).agg(F.count("ticker").alias("companies"), F.sum("facts").alias("facts"), F.sum("gaps").alias("gaps")))


# DuckDB statement of the same result, used as a value oracle in tests.
LABEL_MATCHES_SQL = f"""
WITH f AS ({STATEMENT_FACTS_SQL}),
k AS (SELECT statement, line_item AS core_label, regexp_replace(lower(line_item), '[^a-z0-9]', '', 'g') AS core
      FROM ({CORE_TABLE_SQL})),
l AS (SELECT DISTINCT statement, line_item, regexp_replace(lower(line_item), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS plain
      FROM f WHERE (statement, line_item) NOT IN (SELECT (statement, core_label) FROM k)),
m AS (SELECT statement, line_item, core_label, levenshtein(plain, core) AS distance FROM l JOIN k USING (statement)
      WHERE 10 * levenshtein(plain, core) <= length(core))
SELECT m.statement, m.line_item, m.core_label, CAST(m.distance AS INTEGER) AS distance,
  count(DISTINCT f.ticker) AS companies, count(*) AS facts, count(*) FILTER (c.ticker IS NULL) AS gaps
FROM m JOIN f ON f.statement = m.statement AND f.line_item = m.line_item
LEFT JOIN f c ON c.ticker = f.ticker AND c.period_end = f.period_end AND c.statement = f.statement AND c.line_item = m.core_label
GROUP BY ALL
"""
