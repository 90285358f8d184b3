"""Turns raw documents into packed training sequences.

Five stages run in order, each on what the one before it kept and wrote:
documents in no known language go, one document of each near-duplicate group
stays, later copies of long strings are cut out, documents that hold benchmark
passages go, and the rest is tokenised and packed. All stages but the last keep
the columns of the documents table.

Of rows with equal id and text one stays. Rows that share an id must share their
text. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm import decontamination, language, packing, simhash, suffixes
from solvency.llm.frames import discard, read_corpus, staged, without_equal_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts whose language is in doubt."""
    return language.keep_identified(docs, language.fitted_on(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of least id of each near-duplicate group, once."""
    docs, _ = without_equal_rows(docs)
    repeats = simhash.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts later copies of 200-byte strings; documents with nothing left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    found = suffixes.remove_repeated_bytes(docs, carry=others, whole_characters=True).where("n_bytes = 0 OR length(kept) > 0")
    cut = found.select("doc_id", F.col("kept").cast("string").alias("text"), *(["carried.*"] if others else []))
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    dropped = staged(found.where(decontamination.is_contaminated()).select("doc_id"), "decontamination")
    return docs.join(decontamination.broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated string removal", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; only the last one's result is kept."""
    docs, before = read_corpus(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        if before is not None:
            discard(before)
        before = docs
    return docs
