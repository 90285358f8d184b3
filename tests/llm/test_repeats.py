"""Byte and passage deduplication against plain versions of the same rule."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pytest
from brute import covered, made_up_texts

from solvency.llm import passages, suffixes


def documents(spark, texts):
    # The extra columns bear names that the operators use inside.
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int")


@pytest.mark.parametrize("keep", ["first", "none"])
def test_byte_dedup_equals_the_plain_rule(spark, keep):
    texts = made_up_texts(1)
    found = suffixes.remove_repeated_bytes(documents(spark, texts), keep=keep).collect()
    expected = covered(lambda t: (t or "").encode(), 200, texts, keep == "first")
    assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(map(bytes, expected)))


def test_contexts_too_many_for_one_array_are_compared_by_hash(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "GATHERED", 1)
    texts = made_up_texts(2)
    for keep in ("first", "none"):
        found = suffixes.remove_repeated_bytes(documents(spark, texts), keep=keep).collect()
        expected = covered(lambda t: (t or "").encode(), 200, texts, keep == "first")
        assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(map(bytes, expected)))


def test_suffix_array_is_in_order():
    text = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order, _ = suffixes.order_suffixes(text, 200)
    whole = text.tobytes()
    # Texts that end count as followed by the least byte.
    assert order.tolist() == sorted(range(len(whole)), key=lambda i: (whole[i:].ljust(200, b"\0"), i))


def test_longest_previous_factors():
    rng = np.random.default_rng(5)
    for _ in range(30):
        text = rng.integers(97, 99, rng.integers(20, 300)).astype(np.uint8)
        text[40:] = np.where(rng.random(len(text[40:])) < 0.9, text[: len(text[40:])], text[40:])
        length = int(rng.integers(6, 20))
        whole, starts = text.tobytes(), np.arange(len(text) - length + 1)
        order, ranks = suffixes.order_suffixes(text, length)
        order = order[order < len(starts)]
        shared = np.array([next((k for k in range(length) if text[a + k] != text[b + k]), length) for a, b in zip(order, order[1:])], int)
        # Ranks tell common prefixes in steps of five bytes, and exactly at the full length.
        coarse = suffixes.common_prefixes(ranks, order[:-1], order[1:], length)
        assert ((coarse <= shared) & (shared - coarse < 5) & ((coarse == length) == (shared == length))).all()
        found = dict(zip(order.tolist(), suffixes.longest_previous_factors(order, shared, 3).tolist(), strict=True))
        for at in starts:
            longest = max((k for k in range(3, length + 1) if whole.find(whole[at: at + k]) < at), default=0)
            assert found[at] == longest


@pytest.mark.parametrize("keep", ["first", "none"])
def test_passage_dedup_equals_the_plain_rule(spark, keep):
    texts = made_up_texts(3)
    found = passages.remove_repeated_passages(documents(spark, texts), keep=keep).collect()
    expected = covered(lambda t: (t or "").encode().split(), 35, texts, keep == "first")
    assert {r.doc_id: r.kept.encode() for r in found} == {i: b" ".join(w) for i, w in enumerate(expected)}


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(80))
    twice = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id bigint, text string")
    assert {r.kept for r in passages.remove_repeated_passages(twice, keep="none").collect()} == {"", "short"}
    assert {bytes(r.kept) for r in suffixes.remove_repeated_bytes(twice, keep="none").collect()} == {b"", b"short"}
    assert passages.remove_repeated_passages(twice.limit(0)).collect() == []
    assert suffixes.remove_repeated_bytes(twice.limit(0)).collect() == []


def test_the_first_of_equal_rows_keeps_its_text(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (1, text), (1, text), (2, "short"), (2, "short"), (3, text + " and more")]
    found = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == [
        (1, b""), (1, b""), (1, text.encode()), (2, b"short"), (2, b"short"), (3, b" and more")]


def test_cut_texts_keep_their_other_characters(spark):
    # The copies begin and end inside characters that differ in their first or last byte.
    shared = "".join(f"é{i}" for i in range(80))
    texts = [f"\ufffd one ä{shared}ö \ufffd end", f"\ufffd two ß{shared}÷ \ufffd end", "\ufffd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert found[0] == texts[0] and found[2] == texts[2]
    assert found[1].startswith("\ufffd two ") and found[1].endswith("\ufffd end") and len(found[1]) < 22


def test_a_document_loaded_twice_passes_the_deduplication_stages_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("apple", "stone")] + ["a short text"]
    rows = [(i, t, len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] + rows[2:], "doc_id bigint, text string, n_chars bigint")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_strings):
        docs = stage(spark, docs, "")
    assert sorted(tuple(r) for r in docs.collect()) == rows
