"""Removes passages that occur more than once, found through fixed blocks.

Each document is cut into non-overlapping blocks of half a window, so every
window of ``length`` words holds a whole block of its document. The blocks are the
index; every rolling window of a block's size, in all documents, probes it. A block
that is hit anywhere but at its own place is an anchor. Each hit is then extended:
the windows round an anchor are compared in full, and neighbouring ones that
occur elsewhere join into maximal exact repeats.

``keep="first"`` leaves the first copy of a window in place, ``keep="none"`` removes
all of them.

Probes are sent as sorted arrays of short hashes, at most two of a kind from each
batch, so a passage that very many documents share costs no more than others.

Defined results: null texts have no words, and documents shorter than a window
lose nothing; very long texts are cut with an overlap; a repeated row is a copy
like any other, and rows that share an id must share their text; the first copy
is the one of least id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus, staged, text_bytes
from solvency.llm.rolling import BLOCK, BYTE_VALUES, RangeHashes, merged_runs, pieces, slices_of

BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOW = np.uint64(0xFFFFFFFF)

ANCHOR = np.dtype([("hash", "<u4"), ("doc_id", "<i8"), ("start", "<i4")])
WINDOW = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("copied", "?")])


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of the texts in ``data``, and each text's offset among the words."""
    is_word = ~BLANK[data]
    before = np.append(False, is_word[:-1])[: len(data)]
    after = np.append(is_word[1:], False)[: len(data)]
    # Texts lie side by side, so each begins and ends a word.
    filled = np.flatnonzero(np.diff(ends))
    before[ends[:-1][filled]] = False
    after[ends[1:][filled] - 1] = False
    first, last = np.flatnonzero(is_word & ~before), np.flatnonzero(is_word & ~after) + 1
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        j = int(np.searchsorted(last, first[i] + BLOCK, "right"))
        if j == i:  # a single word longer than a block
            out[i] = xxhash.xxh64_intdigest(data[first[i]: last[i]].tobytes())
            i += 1
            continue
        hashes = RangeHashes(BYTE_VALUES[data[first[i]: last[j - 1]]])
        out[i:j] = hashes.of(first[i:j] - first[i], last[i:j] - first[i])
        i = j
    return out, np.searchsorted(first, ends)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, start, hash)`` of every window of ``size`` words, in blocks."""
    for held in pieces(offsets, size - 1):
        text = np.concatenate([words[a:b] for _, a, b in held])
        sizes = np.array([b - a for _, a, b in held])
        begin, windows = np.cumsum(sizes) - sizes, sizes - size + 1
        piece = np.repeat(np.arange(len(held)), windows)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        row, source, _ = (np.array(x) for x in zip(*held, strict=True))
        yield row[piece], within + (source - offsets[row])[piece], RangeHashes(text).windows(size)[begin[piece] + within]


def round_anchors(starts: list | None, n_words: int, length: int) -> np.ndarray:
    """Starts of all windows of a document that hold one of its anchors."""
    block = (length + 1) // 2
    around = np.array(starts or [], np.int64)[:, None] - np.arange(length - block + 1)[None, :]
    around = np.unique(around)
    return around[(around >= 0) & (around <= n_words - length)]


def find_anchors(docs: DataFrame, length: int, slices: int) -> DataFrame:
    """``(doc_id, anchors)``: the starts of the blocks that occur elsewhere too."""
    block = (length + 1) // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(*text_bytes(batch.column(1)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            long_enough = np.diff(offsets) >= length
            probes, index = [], []
            for row, start, hashes in window_hashes(words, offsets, block):
                chosen = long_enough[row]
                row, start, hashes = row[chosen], start[chosen], hashes[chosen]
                keys = (hashes >> np.uint64(32)) % np.uint64(slices) << np.uint64(32) | hashes & LOW
                probes.append(keys)
                fixed = start % block == 0
                index.append((keys[fixed], ids[row[fixed]], start[fixed]))
            if not probes:
                continue
            probes = np.sort(np.concatenate(probes))
            probes = probes[np.append([True, True], probes[2:] != probes[:-2])[: len(probes)]]
            keys, doc_id, start = (np.concatenate(x) for x in zip(*index, strict=True))
            order = np.argsort(keys)
            records = np.empty(len(keys), ANCHOR)
            records["hash"], records["doc_id"], records["start"] = keys[order] & LOW, doc_id[order], start[order]
            edges = np.arange(slices + 1, dtype=np.uint64) << np.uint64(32)
            in_probes, in_index = np.searchsorted(probes, edges), np.searchsorted(keys[order], edges)
            short = (probes & LOW).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(slices, dtype=np.int32)),
                 pa.array([short[a:b].tobytes() for a, b in zip(in_probes, in_probes[1:], strict=False)], pa.binary()),
                 pa.array([records[a:b].tobytes() for a, b in zip(in_index, in_index[1:], strict=False)], pa.binary())],
                ["slice", "probes", "index"])

    def match(table: pa.Table) -> pa.Table:
        probes = np.sort(np.frombuffer(b"".join(table["probes"].to_pylist()), "<u4"))
        twice = probes[1:][probes[1:] == probes[:-1]]
        index = np.frombuffer(b"".join(table["index"].to_pylist()), ANCHOR)
        hit = index[np.isin(index["hash"], twice)]
        return pa.table([np.ascontiguousarray(hit["doc_id"]), np.ascontiguousarray(hit["start"])], ["doc_id", "start"])

    hits = docs.mapInArrow(probe, "slice int, probes binary, index binary").groupBy("slice").applyInArrow(
        match, "doc_id bigint, start int")
    return staged(hits.groupBy("doc_id").agg(F.collect_list("start").alias("anchors")), "passages")


def windows_to_leave(docs: DataFrame, anchors: DataFrame, length: int, keep: str, slices: int) -> DataFrame:
    """``(doc_id, left)``: windows round anchors that occur nowhere else, or first here."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(*text_bytes(batch.column(1)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            wanted = np.zeros(len(words) + 1, bool)
            for row, starts in enumerate(batch.column(2).to_pylist()):
                wanted[offsets[row] + round_anchors(starts, int(offsets[row + 1] - offsets[row]), length)] = True
            found = []
            for row, start, hashes in window_hashes(words, offsets, length):
                chosen = wanted[offsets[row] + start]
                records = np.zeros(int(chosen.sum()), WINDOW)
                records["hash"], records["doc_id"], records["start"] = hashes[chosen], ids[row[chosen]], start[chosen]
                found.append(records)
            if not found:
                continue
            records = first_of_equal(np.concatenate(found))
            part = (records["hash"] % np.uint64(slices)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(slices + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(slices, dtype=np.int32)),
                 pa.array([records[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                ["slice", "windows"])

    def settle(table: pa.Table) -> pa.Table:
        left = first_of_equal(np.frombuffer(b"".join(table["windows"].to_pylist()), WINDOW))
        if keep == "none":
            left = left[~left["copied"]]
        return pa.table([np.ascontiguousarray(left["doc_id"]), np.ascontiguousarray(left["start"])], ["doc_id", "start"])

    left = docs.join(anchors, "doc_id").mapInArrow(extend, "slice int, windows binary").groupBy("slice").applyInArrow(
        settle, "doc_id bigint, start int")
    return staged(left.groupBy("doc_id").agg(F.collect_list("start").alias("left")), "passages")


def first_of_equal(windows: np.ndarray) -> np.ndarray:
    """The first of each set of equal windows, marked if it has copies."""
    if not len(windows):
        return windows
    windows = windows[np.lexsort([windows["start"], windows["doc_id"], windows["hash"]])]
    first = np.flatnonzero(np.append(True, windows["hash"][1:] != windows["hash"][:-1]))
    count = np.diff(np.append(first, len(windows)))
    copied = np.logical_or.reduceat(windows["copied"], first) | (count > 1)
    windows = windows[first]
    windows["copied"] = copied
    return windows


def remove_repeated_passages(docs: DataFrame, length: int = 35, keep: str = "first", id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages of ``length`` words or more.

    ``kept`` joins the remaining words by single spaces; ``starts`` and ``ends`` are
    the removed spans, in words.
    """
    if length < 2 or keep not in ("first", "none"):
        raise ValueError("length must be 2 or more, and keep be 'first' or 'none'")
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    slices = slices_of(docs)
    anchors = find_anchors(docs, length, slices)
    left = windows_to_leave(docs, anchors, length, keep, slices)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list = [[], [], [], []]
            for text, own, untouched in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                words = (text or b"").split()
                starts = ends = np.zeros(0, np.int64)
                if own:
                    starts = np.setdiff1d(round_anchors(own, len(words), length), np.array(untouched or [], np.int64))
                    starts, ends = merged_runs(starts, starts + length)
                    edges = zip([0, *ends.tolist()], [*starts.tolist(), len(words)], strict=True)
                    kept = b" ".join([w for a, b in edges for w in words[a:b]])
                else:
                    kept = b" ".join(words)
                for column, value in zip(out, (len(words), kept, starts, ends), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(c, t) for c, t in zip(out, types, strict=True)]
            columns[1] = columns[1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "kept", "starts", "ends"])

    joined = docs.join(anchors.join(left, "doc_id", "left"), "doc_id", "left")
    return joined.mapInArrow(remove, "doc_id bigint, n_words bigint, kept string, starts array<bigint>, ends array<bigint>")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when no passage of 35 words occurs twice."""
    found = remove_repeated_passages(read_corpus(spark, tables_dir, "documents"), keep="none")
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
