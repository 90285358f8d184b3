"""Packs documents into training sequences of several lengths.

Each document is cut into full windows of the longest length and one rest.
Rests are routed to the shortest tier that holds them (128, 256, 512 or 1024
tokens). Tiers are packed from the longest down: a window's gap is filled with
whole pieces of shorter tiers, then with a cut one, so windows leave full.
Every window belongs to a step group of ``group_tokens`` tokens, so training steps cost
the same whatever the tier. Groups are filled within an input partition, so the last
one of each tier and partition can hold fewer.

Packing runs inside each input partition, without a shuffle; at most one
sequence per partition stays short of its tier.

Defined results: a null or empty text is one separator token; a very long text
is cut; repeated rows are packed again; an empty table gives no pieces. Only
the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus
from solvency.llm.tokens import encoder

TIERS = (128, 256, 512, 1024)
SEPARATOR = np.zeros(1, "<u4").tobytes()
VOCABULARY = "byte_bpe_50k.json"
# Sequence ids of different partitions start this far apart.
PARTITION_STRIDE = 1 << 36
# Tokens packed together at a time; bounds a worker's memory.
BUFFER_TOKENS = 4_000_000

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, tier int, step_group bigint"
)


def fill_windows(rests: list, tiers: tuple = TIERS) -> Iterator[tuple[int, list]]:
    """Packs ``(document, start, length)`` rests; yields ``(tier, pieces)``.

    All windows are full but for at most one, the last, which is cut into
    full windows of shorter tiers as far as it goes.
    """
    pools: dict[int, list] = {t: [] for t in tiers}

    def put(piece: tuple) -> None:
        pools[next(t for t in tiers if piece[2] <= t)].append(piece)

    for rest in rests:
        put(rest)
    for tier in reversed(tiers):
        while pools[tier]:
            window, gap = [pools[tier].pop()], 0
            gap = tier - window[0][2]
            while gap:
                # Pieces of a tier no longer than the gap fit whole.
                pool = next((pools[t] for t in reversed(tiers) if t <= gap and pools[t]), None)
                pool = pool or next((pools[t] for t in tiers if pools[t]), None)
                if not pool:
                    break
                doc, start, length = pool.pop()
                taken = min(length, gap)
                window.append((doc, start, taken))
                gap -= taken
                if taken < length:
                    put((doc, start + taken, length - taken))
            if not gap:
                yield tier, window
                continue
            # Nothing is left to fill this window: cut it into shorter full ones.
            for size in [*reversed(tiers[: tiers.index(tier)]), 0]:
                while window and (size == 0 or sum(p[2] for p in window) >= size):
                    part, need = [], size or tiers[-1]
                    while window and need:
                        doc, start, length = window.pop(0)
                        taken = min(length, need)
                        part.append((doc, start, taken))
                        need -= taken
                        if taken < length:
                            window.insert(0, (doc, start + taken, length - taken))
                    yield size or tiers[0], part


def pack_documents(docs: DataFrame, tokenizer_file: str, tiers: tuple = TIERS, group_tokens: int = 16 * 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``offset`` is the
    piece's place in sequence ``sequence_id``; ``tier`` is that sequence's
    window length and ``step_group`` the batch it is trained in, unique per
    tier.
    """
    longest = tiers[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        base = TaskContext.get().partitionId() * PARTITION_STRIDE
        serial, in_tier = 0, dict.fromkeys(tiers, 0)

        def emit(held: list) -> pa.RecordBatch:
            nonlocal serial
            rows: list = [[] for _ in range(9)]

            def add(tier: int, window: list) -> None:
                nonlocal serial
                offset, group = 0, base + in_tier[tier] * tier // group_tokens
                for at, start, length in window:
                    doc_id, ids = held[at]
                    values = (doc_id, start, length, ids[4 * start: 4 * (start + length)], len(ids) // 4,
                              base + serial, offset, tier, group)
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
                    offset += length
                serial += 1
                in_tier[tier] += 1

            rests = []
            for at, (_, ids) in enumerate(held):
                total = len(ids) // 4
                full = total - total % longest
                for start in range(0, full, longest):
                    add(longest, [(at, start, longest)])
                if total > full:
                    rests.append((at, full, total - full))
            for tier, window in fill_windows(rests, tiers):
                add(tier, window)
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

        held: list = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + SEPARATOR
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BUFFER_TOKENS:
                    yield emit(held)
                    held, size = [], 0
        if held:
            yield emit(held)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(pack, PIECE_SCHEMA)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    pieces = pack_documents(read_corpus(spark, tables_dir, "documents"), default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "tier", "step_group",
    )
