"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has a bit for each of 64 places, set when over half of the text's
word shingles have it set in their hash. Two fingerprints with at most
``max_bits`` differing bits are near-duplicates. The fingerprint is cut into so
few segments that one of them differs by a single bit at most; each segment is
indexed once per place with that place blanked out, so such pairs meet in an
equality join and are then checked in full. Documents with equal fingerprints are
joined once, as one.

Defined results: null and empty texts have fingerprint zero and are linked like
any other; a text shorter than a shingle is one shingle; very long texts are read
whole; repeated rows repeat; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.components import connected_components
from solvency.llm.frames import read_corpus, staged

BITS = 64
# Buckets above this size are first split by a byte on which a pair must agree.
SPLIT_ABOVE = 2_000
# Shingles counted at a time; bounds memory for very long texts.
BLOCK = 50_000


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a text's word shingles; only A to Z are lower-cased."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        block = parts[start: min(start + BLOCK, n) + words - 1]
        shingles = zip(*(block[i:] for i in range(words)), strict=False) if len(parts) >= words else [block]
        hashes = np.array([digest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _masks(max_bits: int) -> list[int]:
    """The bits of each segment."""
    count = max_bits // 2 + 1
    ends = [BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:], strict=False)]


def _spanning(values: np.ndarray, mask: int, place: int, max_bits: int) -> tuple[list, list]:
    """Links that join all near pairs of one bucket, without listing every pair.

    A pair counts here only if its segment differs at the blanked place, or
    nowhere and the place is the segment's first: each pair has one such bucket.
    """
    group = np.arange(len(values))
    first = place == (mask & -mask).bit_length() - 1
    a, b = [], []
    for i in range(1, len(values)):
        differing = values[:i] ^ values[i]
        inside = differing & np.uint64(mask)
        near = (np.bitwise_count(differing) <= max_bits) & ((inside == np.uint64(1 << place)) | ((inside == 0) & first))
        if near.any():
            touched, at = np.unique(group[:i][near], return_index=True)
            for j in np.flatnonzero(near)[at]:
                a.append(values[i])
                b.append(values[j])
            group[np.isin(group, touched)] = i
            group[i] = i
    return a, b


def _bucket_links(values: np.ndarray, key: int, masks: list, max_bits: int) -> tuple[list, list]:
    place = key >> 56 & 63
    mask = next(m for m in masks if m >> place & 1)
    if len(values) <= SPLIT_ABOVE:
        return _spanning(values, mask, place, max_bits)
    # Outside the segment, at least one of max_bits + 1 parts is equal.
    others = [i for i in range(BITS) if not mask >> i & 1]
    a, b = [], []
    for part in np.array_split(others, max_bits + 1):
        shared = values & np.uint64(sum(1 << int(i) for i in part))
        order = np.argsort(shared, kind="stable")
        for group in np.split(values[order], np.flatnonzero(np.diff(shared[order])) + 1):
            more = _spanning(group, mask, place, max_bits)
            a += more[0]
            b += more[1]
    return a, b


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` holds each value once.
    """
    masks = _masks(max_bits)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for mask in masks:
                for place in (i for i in range(BITS) if mask >> i & 1):
                    # The key is a mixed hash of what is left of the segment, marked with the place.
                    left = (whole & np.uint64(mask & ~(1 << place))) * np.uint64(0x9E3779B97F4A7C15)
                    left ^= left >> np.uint64(32)
                    left = (left * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((left | np.uint64(place << 56)).view(np.int64)), batch.column(0)], ["key", "value"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = [], []
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
            ends = np.append(starts[1:], len(keys))
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                more = _bucket_links(values[start:end], int(keys[start]), masks, max_bits)
                a += more[0]
                b += more[1]
            return pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            # The last key may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield links(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
        yield links(keys, values)

    keyed = fingerprints.toDF("value").mapInArrow(variants, "key bigint, value bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group."""
    marked = staged(add_fingerprints(docs, words, id_col, text_col), "simhash")
    firsts = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = near_fingerprints(firsts.select("fingerprint"), max_bits)
    for side in ("a", "b"):
        links = links.join(firsts.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id")), side)
    groups = connected_components(links.select("a_id", "b_id"))
    grouped = firsts.join(groups, firsts.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
