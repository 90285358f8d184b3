"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed three-byte subwords,
followed by a linear softmax; both layers are trained by stochastic gradient
descent in numpy on a bounded sample of labelled documents. A temperature
fitted on a held-back part of that sample calibrates the scores, and the
rejection threshold is set there too, so that hardly any document of a known
language is rejected.

Defined results: a null text and a text without letters get ``und``, score 0.0
and are rejected; very long texts are read whole; ties go to the first label in
order; repeated rows repeat; an empty table gives no rows. Without any labelled
text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import held_out, learning_rows, read_corpus, text_bytes

UNKNOWN = "und"
BUCKETS = 4096
SUBWORD = 3
# Bytes scored at a time; bounds a worker's memory.
BLOCK_BYTES = 4_000_000
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True


def subword_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the subword that starts at each byte but the last two."""
    low = LOWER[data]
    mixed = (low[:-2] * np.uint32(65_599) + low[1:-1]) * np.uint32(65_599) + low[2:]
    return (mixed * np.uint32(2_654_435_769)) >> np.uint32(32 - 12)


@dataclass
class LanguageModel:
    labels: list
    logits: np.ndarray  # what each subword bucket adds to each label's logit
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, averaged: np.ndarray) -> np.ndarray:
        """Calibrated probabilities from averaged logits."""
        z = (averaged + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _shares(texts: list) -> np.ndarray:
    """Share of each subword bucket per text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer(text, np.uint8)
        if len(data) >= SUBWORD:
            row += np.bincount(subword_buckets(data), minlength=BUCKETS)
            row /= len(data) - SUBWORD + 1
    return out


def fit_language_model(texts: list, labels: list, segment: int = 400, max_segments: int = 8_000, width: int = 16,
                       epochs: int = 12, rate: float = 20.0, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Trains on every text in segments of about ``segment`` bytes.

    Segments make short texts familiar; ``max_segments`` bounds memory, drawn
    evenly from all texts.
    """
    names = sorted(set(labels))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    pieces, truth = [], []
    for text, label in zip(texts, labels, strict=True):
        data = text.encode()
        size = int(rng.integers(segment // 8, 2 * segment))
        for start in range(0, max(1, len(data)), size):
            pieces.append(data[start: start + size])
            truth.append(names.index(label))
    chosen = rng.permutation(len(pieces))[:max_segments]
    shares, truth = _shares([pieces[i] for i in chosen]), np.array(truth)[chosen]
    train = max(1, len(chosen) * 4 // 5)
    embedding = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights = rng.normal(0, 0.1, (width, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(train)
        for start in range(0, train, 32):
            at = order[start: start + 32]
            x = shares[at]
            hidden = x @ embedding
            z = hidden @ weights + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(at)), truth[at]] -= 1
            p /= len(at)
            back = p @ weights.T
            weights -= step / 20 * (hidden.T @ p)
            bias -= step / 200 * p.sum(axis=0)
            embedding -= step * (x.T @ back)
    model = LanguageModel(names, (embedding @ weights).astype(np.float32), bias)
    if len(chosen) > train:
        averaged, known = shares[train:] @ model.logits, truth[train:]
        at = np.arange(len(known))

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return float(-np.log(model.scores(averaged)[at, known] + 1e-12).mean())

        model.temperature = min((0.1 * 1.25 ** k for k in range(25)), key=loss)
        p = model.scores(averaged)
        right = p.argmax(axis=1) == known
        if right.any():
            model.threshold = min(0.4, float(np.quantile(p[right].max(axis=1), rejected)))
    return model


def sample_labelled(docs: DataFrame, label_col: str, max_docs: int, id_col: str, text_col: str) -> list:
    """About ``max_docs`` labelled rows, spread evenly by a hash of the id."""
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    total = labelled.select(id_col).count()
    share = min(1.0, max_docs / max(1, total))
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    return drawn.select(text_col, label_col).limit(2 * max_docs).collect()


def predict(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, calibrated score and rejection of each text in a column."""
    data, ends = text_bytes(column)
    n = len(ends) - 1
    averaged, letters, row = np.zeros((n, len(model.labels))), np.zeros(n, bool), 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        _score_rows(data, ends, row, last, averaged, letters, model.logits)
        row = last
    for i in np.flatnonzero(~letters):
        letters[i] = any(map(str.isalpha, data[ends[i]: ends[i + 1]].tobytes().decode("utf-8", "replace")))
    names, top = np.full(n, UNKNOWN, object), np.zeros(n)
    if model.labels:
        p = model.scores(averaged)
        best = p.argmax(axis=1)
        names[letters] = np.array(model.labels, object)[best[letters]]
        top[letters] = p[letters, best[letters]]
    return names, top, ~letters | (top < model.threshold)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predicted language, calibrated score and rejection of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, top, rejected = predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(top), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~predict(batch.column(at), model)[2]))

    return docs.mapInArrow(run, docs.schema)


def _score_rows(data: np.ndarray, ends: np.ndarray, first: int, last: int, averaged: np.ndarray, letters: np.ndarray,
                logits: np.ndarray) -> None:
    """Fills rows ``first`` to ``last`` with mean logits and whether ASCII letters occur."""
    for start in range(int(ends[first]), int(ends[last]), BLOCK_BYTES):
        stop = min(int(ends[last]), start + BLOCK_BYTES)
        block = data[start: min(stop + SUBWORD - 1, int(ends[last]))]
        buckets = subword_buckets(block) if len(block) >= SUBWORD else np.zeros(0, np.int64)
        # Running sums give each row its total; subwords that cross rows are left out.
        low = np.clip(ends[first:last] - start, 0, len(buckets))
        high = np.clip(np.minimum(ends[first + 1: last + 1] - SUBWORD + 1, stop) - start, low, len(buckets))
        size = np.maximum(ends[first + 1: last + 1] - ends[first:last] - SUBWORD + 1, 1)
        for label in range(logits.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(logits[:, label][buckets], dtype=np.float64)])
            averaged[first:last, label] += (sums[high] - sums[low]) / size
        seen = np.concatenate([[0], np.cumsum(IS_LETTER[data[start:stop]])])
        low = np.clip(ends[first:last] - start, 0, stop - start)
        high = np.clip(ends[first + 1: last + 1] - start, 0, stop - start)
        letters[first:last] |= seen[high] > seen[low]


def fitted_on(docs: DataFrame, max_docs: int = 3_000) -> LanguageModel:
    """A model learnt from at most about ``max_docs`` labelled learning rows."""
    rows = sample_labelled(docs.where(learning_rows(F.col("doc_id"))), "lang", max_docs, "doc_id", "text")
    return fit_language_model([r[0] for r in rows], [r[1] for r in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language each document is written in, judged by its text alone."""
    docs = read_corpus(spark, tables_dir, "documents")
    found = identify_languages(docs, fitted_on(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
