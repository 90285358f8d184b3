"""Removes long repeated byte strings with suffix arrays.

A string of ``length`` bytes that occurs twice puts two suffixes next to each
other in suffix order. In that order, the previous and next smaller text
positions of a suffix give the earlier texts it shares most with: its longest
previous factor. Where that factor has ``length`` bytes or more, the string is a
later copy and is removed, while its first occurrence stays (``keep="first"``);
``keep="none"`` removes the first one too.

No machine could sort the suffixes of a whole corpus, so they are first dealt out
such that equal strings meet:

1. Every window of ``length`` bytes is assigned to an anchor, the substring of
   ``ANCHOR`` bytes with the least hash inside it. Equal windows have equal
   anchors. Neighbouring windows share theirs, and together they are a context.
2. Contexts are gathered by anchor. A context alone with its anchor has no copy at
   all. Of contexts with equal hashes, the first two go on and stand for the others:
   these are copies if the second one is.
3. Suffix arrays over the texts of the contexts decide window by window. An anchor
   with more contexts than one array holds (a line that very many texts share) has
   its windows compared by hash instead.

Defined results: null texts are empty, and texts shorter than ``length`` lose
nothing; very long texts are cut with an overlap; a repeated row is a copy like
any other, and rows that share an id must share their text; the first copy is
the one of least id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvency.llm.frames import discard, read_corpus, staged, text_bytes, without_equal_rows
from solvency.llm.rolling import BYTE_VALUES, RangeHashes, merged_runs, pieces, slices_of, with_runs

ANCHOR = 64
# A suffix array packs two ranks and a position into 64 bits.
RANK_BITS = 21
ARRAY_BYTES = 1 << RANK_BITS
# Contexts of one anchor that surely fit one array together.
GATHERED = 2_000

CONTEXT = np.dtype([("anchor", "<u8"), ("context", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")])
RUN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, by doubling."""
    step, least = 1, values
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - step: width - step + n])


def find_contexts(data: np.ndarray, held: list, ids: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The contexts of one block of text pieces."""
    text = np.concatenate([data[start:end] for _, start, end in held])
    sizes = np.array([end - start for _, start, end in held])
    begin = np.cumsum(sizes) - sizes
    hashes = RangeHashes(BYTE_VALUES[text])
    places = np.uint64((1 << 20) - 1)
    anchors = hashes.windows(ANCHOR)
    # The place in the low bits makes the first of equal anchors the least.
    least = least_in_windows((anchors & ~places) | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
    at = (least & places).astype(np.int64)
    windows = sizes - length + 1
    piece = np.repeat(np.arange(len(held)), windows)
    starts = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows) + begin[piece]
    new = np.flatnonzero(np.append(True, (np.diff(at[starts]) != 0) | (np.diff(piece) != 0)))
    found = np.empty(len(new), CONTEXT)
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    found["anchor"] = anchors[at[first]]
    found["context"] = hashes.of(first, first + count + length - 1)
    row, source, _ = (np.array(x) for x in zip(*held, strict=True))
    own = piece[new]
    found["doc_id"] = ids[row[own]]
    found["start"] = first - begin[own] + source[own] - offsets[row[own]]
    found["windows"] = count
    return found


def as_runs(contexts: np.ndarray) -> np.ndarray:
    return contexts[["doc_id", "start", "windows"]].astype(RUN)


def collapse(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two of equal contexts, ordered by anchor, and the runs of all others."""
    contexts = contexts[np.lexsort([contexts[n] for n in ("start", "doc_id", "context", "anchor")])]
    equal = np.zeros(len(contexts), bool)
    equal[1:] = (contexts["anchor"][1:] == contexts["anchor"][:-1]) & (contexts["context"][1:] == contexts["context"][:-1])
    others = equal.copy()
    others[1:] &= equal[:-1]
    return contexts[~others], as_runs(contexts[others])


def order_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffix array of ``text`` by the first ``length`` bytes, and the suffixes' ranks on the way there.

    Prefix doubling: ranks by the first h bytes, taken in pairs h apart, give ranks
    by the first 2h. Suffixes that agree for ``length`` bytes share a rank and keep
    text order.
    """
    n = len(text)
    place = np.arange(n, dtype=np.uint64)
    mask = np.uint64(ARRAY_BYTES - 1)
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    key, depth = np.zeros(n, np.uint64), min(5, length)
    for i in range(depth):
        key = key << np.uint64(8) | padded[i: i + n]
    ranks = []
    while True:
        packed = np.sort(key << np.uint64(RANK_BITS) | place)
        order = (packed & mask).astype(np.int64)
        rank = np.zeros(n, np.uint64)
        rank[order[1:]] = np.cumsum(packed[1:] >> np.uint64(RANK_BITS) != packed[:-1] >> np.uint64(RANK_BITS))
        ranks.append((depth, rank.astype(np.int32)))
        if depth == length:
            return order, ranks
        step = min(depth, length - depth)
        following = np.zeros(n, np.uint64)
        following[: max(0, n - step)] = rank[step:] + np.uint64(1)  # the end of the text comes first
        key, depth = rank << np.uint64(RANK_BITS) | following, depth + step


def common_prefixes(ranks: list, left: np.ndarray, right: np.ndarray, length: int, least: int = 0) -> np.ndarray:
    """How many bytes the suffixes at ``left`` and ``right`` share, in steps of the least depth ranked.

    Each suffix has ``length`` bytes or more, and no more are counted. Where not even
    the first depth ranked beyond ``least`` is shared, the count is 0.
    """
    whole = ranks[-1][1]
    shared = np.where(whole[left] == whole[right], length, 0)
    first = next(rank for depth, rank in ranks if depth >= min(least, length))
    open_ones = np.flatnonzero((shared == 0) & (first[left] == first[right]))
    left, right, count = left[open_ones], right[open_ones], np.zeros(len(open_ones), np.int64)
    for depth, rank in reversed(ranks[:-1]):
        at = np.flatnonzero(count + depth <= length)
        same = rank[left[at] + count[at]] == rank[right[at] + count[at]]
        count[at[same]] += depth
    shared[open_ones] = count
    return shared


def longest_previous_factors(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in ``order``, the longest prefix that also starts at a smaller position.

    ``shared[i]`` is what suffixes i and i + 1 share. The factor is shared with the
    nearest suffix of smaller position on either side. To reach it, a suffix goes
    from neighbour to neighbour, and on along the ways that those have gone by then.
    Factors shorter than ``least`` are not followed up and count as 0.
    """
    longest = np.zeros(len(order), np.int64)
    for turned in (False, True):
        # The last place stands for the end of the order, with which nothing is shared.
        position = np.append(order[::-1] if turned else order, -1)
        reach = np.concatenate([[0], shared[::-1] if turned else shared, [0]])[: len(position)]
        reach[-1] = 0
        towards = np.arange(len(position)) - 1
        moving = np.flatnonzero((position[towards] > position) & (reach >= least))
        while len(moving):
            over = towards[moving]
            reach[moving], towards[moving] = np.minimum(reach[moving], reach[over]), towards[over]
            moving = moving[(position[towards[moving]] > position[moving]) & (reach[moving] >= least)]
        found = np.where(reach >= least, reach, 0)[:-1]
        longest = np.maximum(longest, found[::-1] if turned else found)
    return longest


def copied_suffixes(text: np.ndarray, starts: np.ndarray, length: int, keep: str) -> np.ndarray:
    """Which of the suffixes at ``starts`` have a factor of ``length`` bytes elsewhere."""
    order, ranks = order_suffixes(text, length)
    chosen = np.zeros(len(text), bool)
    chosen[starts] = True
    order = order[chosen[order]]
    shared = common_prefixes(ranks, order[:-1], order[1:], length, ANCHOR)
    copied = np.zeros(len(text), bool)
    copied[order[longest_previous_factors(order, shared, ANCHOR) >= length]] = True
    if keep == "none":
        # The first of all copies stands right before the second.
        copied[order[:-1][shared >= length]] = True
    return copied[starts]


def repeated_runs(docs: DataFrame, length: int, keep: str) -> DataFrame:
    """``(doc_id, start, end)`` in bytes, covering all that is to be removed."""
    slices = slices_of(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [find_contexts(data, held, ids, offsets, length) for held in pieces(offsets, length - 1)]
            if not found:
                continue
            kept, runs = collapse(np.concatenate(found))
            part = (kept["anchor"] % np.uint64(slices)).astype(np.int64)
            kept, part = kept[np.argsort(part, kind="stable")], np.sort(part)
            cuts = np.flatnonzero(np.diff(part)) + 1
            shares = np.array_split(runs, len(cuts) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[np.append(0, cuts)], pa.int32()), pa.array([x.tobytes() for x in np.split(kept, cuts)]),
                 pa.array([x.tobytes() for x in shares])], ["slice", "contexts", "runs"])

    def count(table: pa.Table) -> pa.Table:
        kept, more = collapse(np.frombuffer(b"".join(table["contexts"].to_pylist()), CONTEXT))
        begins = np.append(True, kept["anchor"][1:] != kept["anchor"][:-1])[: len(kept)]
        group = np.cumsum(begins) - 1
        size = np.bincount(group)[group]
        open_ones, size = kept[size > 1], size[size > 1]
        runs = np.concatenate([np.frombuffer(b"".join(table["runs"].to_pylist()), RUN), more])
        columns = [np.concatenate([runs[n], open_ones[n]]) for n in ("doc_id", "start", "windows")]
        unset = np.zeros(len(runs), np.int64)
        return pa.table([*columns, np.concatenate([unset, open_ones["anchor"].view(np.int64)]),
                         np.concatenate([unset, size])], ["doc_id", "start", "windows", "anchor", "contexts"])

    spans = staged(
        docs.mapInArrow(deal, "slice int, contexts binary, runs binary").groupBy("slice").applyInArrow(
            count, "doc_id bigint, start int, windows int, anchor bigint, contexts bigint"), "suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc_id", "start", "text", "hash"]
        for batch in batches:
            for doc_id, text, asked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole, hot = [], []
                for span in asked:
                    (whole if span["contexts"] <= GATHERED else hot).append(span)
                parts = [text[s["start"]: s["start"] + s["windows"] + length - 1] for s in whole]
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s["anchor"] for s in whole]), pa.array([doc_id] * len(whole), pa.int64()),
                         pa.array([s["start"] for s in whole], pa.int32()), pa.array(parts, pa.binary()),
                         pa.nulls(len(whole), pa.int64())], names)
                for span in hot:
                    n = span["windows"]
                    part = np.frombuffer(text, np.uint8)[span["start"]: span["start"] + n + length - 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, span["anchor"])), pa.array([doc_id] * n, pa.int64()),
                         pa.array(np.arange(span["start"], span["start"] + n, dtype=np.int32)), pa.nulls(n, pa.binary()),
                         pa.array(RangeHashes(BYTE_VALUES[part]).windows(length).view(np.int64))], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def decide(rows: list) -> pa.RecordBatch:
            sizes = np.array([len(r[3]) for r in rows])
            begin = np.cumsum(sizes) - sizes
            windows = sizes - length + 1
            row = np.repeat(np.arange(len(rows)), windows)
            within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            text = np.frombuffer(b"".join([r[3] for r in rows]), np.uint8)
            copied = copied_suffixes(text, begin[row] + within, length, keep)
            row, within = row[copied], within[copied]
            new = np.append(True, (np.diff(row) != 0) | (np.diff(within) != 1)) if len(row) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            ids, starts = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
            start = starts[row[first]] + within[first]
            end = start + np.diff(np.append(first, len(row))) + length - 1
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[row[first]], pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                ["doc_id", "start", "end"])

        size = last = 0
        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                # Contexts of one anchor stay together; they fit as GATHERED bounds their number.
                if line[0] != last and size > ARRAY_BYTES // 2:
                    yield decide(held)
                    held, size = [], 0
                held.append(line)
                size, last = size + len(line[3]), line[0]
        if held:
            yield decide(held)

    asked = spans.where("contexts > 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "contexts")).alias("spans"))
    contexts = staged(
        docs.select("doc_id", F.col("text").cast("binary")).join(asked, "doc_id")
        .mapInArrow(cut, "anchor bigint, doc_id bigint, start int, text binary, hash bigint"), "suffixes")
    sorted_out = (
        contexts.where("text IS NOT NULL").select("anchor", "doc_id", "start", "text").repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(sort, "doc_id bigint, start int, end int"))
    shared = contexts.where("hash IS NOT NULL")
    firsts = shared.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("start").alias("n")).where("n > 1")
    by_hash = shared.join(firsts, "hash")
    if keep == "first":
        by_hash = by_hash.where(F.struct("doc_id", "start") != F.col("first"))
    ends = (F.col("start") + length).alias("end")
    known = spans.where("contexts = 0").select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    runs = staged(known.union(sorted_out).union(by_hash.select("doc_id", "start", ends)), "suffixes")
    # The texts of the contexts take as much room as the copies in the corpus.
    discard(contexts)
    return runs


def remove_repeated_bytes(docs: DataFrame, length: int = 200, keep: str = "first", id_col: str = "doc_id",
                          text_col: str = "text", carry: tuple = (), whole_characters: bool = False) -> DataFrame:
    """Every document without its repeated strings of ``length`` bytes.

    ``kept`` holds the remaining bytes; ``starts`` and ``ends`` are the removed spans. A
    span can begin or end inside a character, unless ``whole_characters`` widens it. The columns named in ``carry``
    come along in the struct ``carried``.
    """
    if length <= ANCHOR or keep not in ("first", "none"):
        raise ValueError(f"length must exceed {ANCHOR}, and keep be 'first' or 'none'")
    carried = F.struct(*carry) if carry else F.struct(F.lit(0).alias("none"))
    docs = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), carried.alias("carried"))
    # Runs are known by document id, so of equal rows only the first takes part in the search.
    docs, later = without_equal_rows(docs) if keep == "first" else (docs, None)
    texts = docs.select("doc_id", "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list = [[], [], [], []]
            for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4)), strict=True):
                text = text or b""
                starts, ends = np.array(starts or [], np.int64), np.array(ends or [], np.int64)
                if whole_characters and len(starts):
                    # All bytes of a character but the first look like 10xxxxxx.
                    first = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))
                    starts, ends = first[np.searchsorted(first, starts, "right") - 1], first[np.searchsorted(first, ends)]
                starts, ends = merged_runs(starts, ends)
                edges = zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)
                for column, value in zip(out, (len(text), b"".join([text[a:b] for a, b in edges]), starts, ends), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(out, types, strict=True)), batch.column(2)],
                ["doc_id", "n_bytes", "kept", "starts", "ends", "carried"])

    joined = with_runs(docs.withColumn("text", F.col("text").cast("binary")), repeated_runs(texts, length, keep))
    if later is not None:
        size = F.octet_length("text")
        joined = joined.unionByName(later.select(
            "doc_id", F.col("text").cast("binary").alias("text"), "carried",
            F.when(size >= length, F.array(F.lit(0))).alias("starts"), F.when(size >= length, F.array(size)).alias("ends")))
    schema = T.StructType.fromDDL(
        "doc_id bigint, n_bytes bigint, kept binary, starts array<bigint>, ends array<bigint>").add(docs.schema["carried"])
    found = joined.select("doc_id", "text", "carried", "starts", "ends").mapInArrow(remove, schema)
    return found if carry else found.drop("carried")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when no string of 200 bytes occurs twice."""
    found = remove_repeated_bytes(read_corpus(spark, tables_dir, "documents"), keep="none")
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
