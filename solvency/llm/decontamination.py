"""Finds benchmark passages inside documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words (a shorter item is one window),
and a window into shingles of three words. A document holds a window only if it
holds every shingle of it, so the rarest one is a necessary prefix: windows are
joined to documents on that shingle alone. The shingle's place gives where the
window would start; starts outside the document are dropped, and the rest are
checked shingle by shingle over the whole window.

Everything is DataFrame operations. One pass over the texts keeps the places of
all shingles that any item has, which also count how rare each one is.

Defined results: null texts and texts without words have no words and no hits;
an item without words has no window; very long texts are read whole; rows that
share a document id count as one document; an empty benchmark hits nothing; an
empty table gives no rows. Only the id and text columns are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus, staged

# What parts words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
# Tables of at most this many narrow rows are sent to every executor.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """The table, marked for a broadcast only if its counted size allows one."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _with_following(tokens: DataFrame, *keep: str) -> DataFrame:
    """One row per word with the two words after it; a row without words stays."""
    parts = F.arrays_zip(
        F.col("words").alias("w1"), F.slice("words", F.lit(2), F.size("words")).alias("w2"),
        F.slice("words", F.lit(3), F.size("words")).alias("w3"))
    return tokens.select(*keep, F.posexplode_outer(parts).alias("pos", "s")).select(*keep, "pos", "s.*")


def _key(size: int) -> Column:
    """Hash of the shingle of ``size`` words that starts at a row."""
    return F.xxhash64(F.lit(size), *(f"w{i}" for i in range(1, size + 1)))


def benchmark_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """``(window_id, item_id, length, offset, key)``: each window's shingles in order."""
    items = benchmark.select(F.col(item_col).alias("item_id"), words(F.col(text_col)).alias("words")).distinct()
    # A repeated item id with another text is another item of that name.
    items = items.where(F.size("words") > 0).select(
        "item_id", "words", F.xxhash64("item_id", "words").alias("item"), F.size("words").alias("n"))
    size, length = F.least(F.lit(SHINGLE), F.col("n")), F.least(F.lit(window), F.col("n"))
    key = F.when(F.col("size") == 3, _key(3)).when(F.col("size") == 2, _key(2)).otherwise(_key(1))
    shingles = (
        _with_following(items.withColumns({"size": size, "length": length}), "item_id", "item", "n", "size", "length")
        .where(F.col("pos") <= F.col("n") - F.col("size")).withColumn("key", key)
    )
    # A shingle belongs to each window that starts up to length - size words before it.
    start = F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("pos") - F.col("length") + F.col("size")), F.least("pos", F.col("n") - F.col("length"))))
    return shingles.withColumn("start", start).select(
        F.xxhash64("item", "start").alias("window_id"), "item_id", "length", "size",
        (F.col("pos") - F.col("start")).alias("offset"), "key")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every document with its words, the words inside benchmark windows, and the items found."""
    windows = staged(benchmark_windows(benchmark, window, item_col, item_text_col), "decontamination")
    sizes = [r[0] for r in windows.select("size").distinct().collect()] or [SHINGLE]  # one to three values
    known = broadcast_if_small(windows.select("key").distinct().withColumn("known", F.lit(True)))
    tokens = _with_following(docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words")), "doc_id")
    key = _key(sizes[0]) if len(sizes) == 1 else F.explode(F.array(*map(_key, sizes)))
    # The last word of each document stays too, for the document's length.
    places = staged(
        tokens.select("doc_id", "pos", F.col("w2").isNull().alias("last"), key.alias("key")).join(known, "key", "left")
        .where("known OR last"), "decontamination")
    lengths = places.where("last").groupBy("doc_id").agg(
        F.coalesce(F.max("pos") + 1, F.lit(0)).cast("bigint").alias("n_words"))
    found = places.where("known").select("doc_id", "pos", "key").distinct()

    counts = found.groupBy("key").count()
    prefix = (
        windows.join(counts, "key", "left").groupBy("window_id", "item_id", "length")
        .agg(F.min(F.struct("count", "offset", "key")).alias("rarest"), F.count("count").alias("present"),
             F.count("key").alias("shingles"))
        .where("present = shingles").select("window_id", "length", "shingles", "rarest.offset", "rarest.key")
    )
    candidates = (
        found.join(broadcast_if_small(staged(prefix, "decontamination")), "key")
        .select("doc_id", "window_id", "length", "shingles", (F.col("pos") - F.col("offset")).alias("start"))
        .join(lengths, "doc_id").where("start >= 0 AND start + length <= n_words").drop("n_words")
    )
    parts = broadcast_if_small(windows.select("window_id", "offset", "key").distinct())
    held = (
        candidates.join(parts, "window_id").withColumn("pos", F.col("start") + F.col("offset"))
        .join(found, ["doc_id", "pos", "key"]).groupBy("doc_id", "window_id", "start", "length", "shingles").count()
        .where("count = shingles")
    )
    names = broadcast_if_small(windows.select("window_id", "item_id").distinct())
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w.start, w.start + w.length - 1))))
    hits = held.join(names, "window_id").groupBy("doc_id").agg(
        F.size(covered).cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(*(read_corpus(spark, tables_dir, t) for t in ("documents", "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
