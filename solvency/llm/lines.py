"""Removes lines that many documents share, such as menus, notices and signatures.

A line found in ``min_docs`` documents stays only in the one of greatest id. All
work is on 128-bit hashes of the lines, kept in sorted runs:

1. Documents are taken in batches, newest ids first. A batch's distinct lines are
   merge-anti-joined with the runs' settled lines, those a run already knows to be
   common: their newest document is known and nothing can change it. The others
   become a sorted run of their own, one row per line with its number of documents.
2. When ``fan_in`` runs of one level have gathered, they are compacted into one run
   of the next level, so a line is rewritten a logarithmic number of times.
3. The last compaction leaves the common lines. Joined with the lines of the
   documents, they say which places of which text to drop.

A line that fills a large share of all texts is combined before each shuffle. In the
last join, lines that make up a ten-thousandth of all are sent to every task: there
can be no more than ten thousand of them. The rest is dealt out evenly.

Defined results: a null or empty text is one empty line; very long texts are split
whole; repeated rows, and rows that share an id, count as one document; documents
without an id count as one and lose nothing; an empty table gives no rows. Only the
id and text columns are read.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus, staged

BLANKS = "\t\n\v\f\r "
# Lines that are more than one in so many rows are few enough to broadcast.
HOT_SHARE = 10_000
KEY = ["a", "b"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, text_hash, line, a, b)`` of every line long enough to be dropped.

    Lines are equal if they are so without blanks at the ends and with A-Z in lower case.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", "text_hash", F.posexplode(split_lines(lowered)).alias("line", "value"))
    key = F.btrim("value", F.lit(BLANKS))
    return lines.select("doc_id", "text_hash", "line", key.alias("key")).where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "line", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


class LineRuns:
    """Sorted runs of line hashes in levels; ``(a, b, docs, places, last)`` per line."""

    def __init__(self, min_docs: int, fan_in: int):
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list) -> DataFrame:
        rows = reduce(DataFrame.union, runs)
        return rows.groupBy(*KEY).agg(
            F.sum("docs").alias("docs"), F.sum("places").alias("places"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of documents, all older than those added before."""
        # Counted by document first, so a line in very many of them is no burden to one task.
        once = lines.groupBy("doc_id", *KEY).agg(F.count("line").alias("places"))
        own = once.groupBy(*KEY).agg(F.count("places").alias("docs"), F.sum("places").alias("places"), F.max("doc_id").alias("last"))
        for run in (run for level in self.levels for run in level):
            own = own.join(run.where(F.col("docs") >= self.min_docs).select(*KEY).hint("merge"), KEY, "left_anti")
        self._put(own, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions(*KEY), "line-runs"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)

    def common(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with the greatest id that holds each."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("docs") >= self.min_docs)


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, fan_in: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept)``: every document without the lines it shares with newer ones."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    parts = [i / batches for i in range(1, batches)]
    edges = docs.select(F.percentile_approx("doc_id", parts, 1000)).first()[0] or [] if parts else []
    # Batch 0 holds the newest documents.
    batch = sum((F.when(F.col("doc_id") > e, 0).otherwise(1) for e in edges), F.lit(0))
    lines = staged(hashed_lines(docs, min_chars).withColumn("batch", batch), "lines", "batch")
    runs = LineRuns(min_docs, fan_in)
    for number in range(len(edges) + 1):
        runs.add(lines.where(F.col("batch") == number))
    common = staged(runs.common(), "line-runs")

    hot = F.col("places") * HOT_SHARE > lines.count()
    few = F.broadcast(common.where(hot).select(*KEY, "last"))
    others = lines.join(few.select(*KEY), KEY, "left_anti").join(common.where(~hot).select(*KEY, "last"), KEY)
    dropped = (
        lines.join(few, KEY).unionByName(others).where("doc_id <> last").groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped")))
    # Split before the join: a split inside the function below would run once per line.
    texts = docs.select("doc_id", "text_hash", split_lines(F.col("text")).alias("lines"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    found = texts.join(dropped, ["doc_id", "text_hash"], "left").select(
        "doc_id", "lines", F.when(F.col("dropped").isNotNull(), F.array_except(places, "dropped")).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    n_dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
    return found.select(
        "doc_id", F.size("lines").cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"), text.alias("kept"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once lines that three documents share stay in the newest only."""
    found = drop_common_lines(read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
