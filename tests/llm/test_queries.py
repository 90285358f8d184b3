"""The ready-made queries over a small store made up for the test, every column against a plain version."""

from __future__ import annotations

import hashlib
import os
import re
import zlib


import corpus_pipeline
import numpy as np
import pytest
from brute import covered, made_up_texts
from test_groups import plain_fingerprint
from test_lines import plain_rule
from tokenizers import Tokenizer

from solvency.llm import (
    decontamination,
    language,
    lines,
    nearest,
    packing,
    passages,
    simhash,
    suffixes,
    toxicity,
    webpages,
)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()



@pytest.fixture(scope="module")
def texts() -> list:
    found = made_up_texts(11)
    return [*found, "\n".join(["a line in many texts, long enough"] * 2), *[f"a line in many texts, long enough\nown {i}" for i in range(3)]]


@pytest.fixture(scope="module")
def store(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("store"))

    def write(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(i, t, ("en", "de", None)[i % 3], "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
    write("labels", [(i, 1, int(i % 4 == 0)) for i in range(0, len(texts), 2)], "doc_id bigint, quality int, toxic int")
    words = (texts[0] or "").split()
    write("benchmark", [("b1", " ".join(words[:15])), ("a2", words[3]), ("none", "...")], "item_id string, text string")
    rng = np.random.default_rng(1)
    write("embeddings", [(i, [float(x) for x in rng.normal(size=6)], i % 3) for i in range(90)], "vec_id bigint, embedding array<float>, label int")
    write("pages", [(1, "u", "<p>One long sentence of text that nobody could take for a menu.</p>"), (2, None, None)], "page_id bigint, url string, html string")
    return folder


def rows_by_id(table) -> dict:
    return {r[0]: tuple(r)[1:] for r in table.collect()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_and_languages(spark, store, texts):
    for row in (found := toxicity.document_toxicity(spark, store).collect()):
        assert row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for row in (found := language.document_languages(spark, store).collect()):
        lettered = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.lang_pred in ("en", "de") if lettered else row.lang_pred == "und"
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))


def test_repeated_strings_and_passages(spark, store, texts):
    # Each item with its place, so that the runs that were removed can be counted.
    kept = covered(lambda t: (t or "").encode(), 200, texts, False)
    found = rows_by_id(suffixes.documents_without_repeats(spark, store))
    for i, (text, left) in enumerate(zip(texts, map(bytes, kept), strict=True)):
        size = len((text or "").encode())
        assert found[i][:2] == (size, size - len(left)) and found[i][3] == sha(left)
        assert (found[i][2] > 0) == (len(left) < size) and found[i][2] <= (size - len(left)) // 200
    kept = covered(lambda t: (t or "").encode().split(), 35, texts, False)
    assert rows_by_id(passages.documents_without_passages(spark, store)) == {
        i: (n := len((t or "").encode().split()), n - len(left), sha(b" ".join(left))) for i, (t, left) in enumerate(zip(texts, kept, strict=True))}


def test_shared_lines(spark, store, texts):
    assert rows_by_id(lines.documents_without_common_lines(spark, store)) == {
        i: (n, dropped, sha(left.encode())) for i, n, dropped, left in plain_rule(list(enumerate(texts)))}


def test_benchmark_text(spark, store, texts):
    def split(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    first = split(texts[0])
    windows = {("b1", tuple(split(" ".join((texts[0] or "").split()[:15]))[i: i + 13])) for i in range(3)}
    windows |= {("a2", tuple(split((texts[0] or "").split()[3])))}
    found = rows_by_id(decontamination.contaminated_documents(spark, store))
    assert found[0][1] >= 13 and len(first) == found[0][0]
    for i, text in enumerate(texts):
        own, hit, items = split(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at: at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    items.add(item)
        assert found[i] == (len(own), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit) and 20 * len(hit) >= len(own))


def test_groups(spark, store, texts):
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert rows_by_id(simhash.document_groups(spark, store)) == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}


def test_packed_pieces(spark, store, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.packed_documents(spark, store).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start: p.start + p.length].tobytes()) for p in own]


def test_pages_and_neighbours(spark, store):
    text = "One long sentence of text that nobody could take for a menu."
    assert rows_by_id(webpages.page_texts(spark, store)) == {1: ("u", text, len(text)), 2: (None, "", 0)}
    vectors = np.array([r.embedding for r in spark.read.parquet(f"{store}/embeddings.parquet").orderBy("vec_id").collect()])
    found = nearest.embedding_neighbours(spark, store).collect()
    assert len(found) == 5 * 20 and {r.query_id for r in found} == set(range(0, 90, 20))
    assert all(r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) and r.vec_id != r.query_id for r in found)


def test_queries_are_dealt_evenly_whatever_their_ids(spark):
    parts = spark.range(0, 2_000_000, 20).select(nearest.part_of(nearest.F.col("id"), 20).alias("part")).groupBy("part").count().collect()
    assert len(parts) == 20 and max(r["count"] for r in parts) < 5_500


@pytest.mark.parametrize("odd", ["null and repeated rows", "no rows", "only ids and texts"])
def test_the_corpus_pipeline(spark, store, texts, tmp_path, odd):
    docs = spark.read.parquet(f"{store}/documents.parquet")
    if odd == "null and repeated rows":
        docs = docs.union(docs.where("doc_id < 9")).selectExpr("*", "1 AS runs", "'x' AS component_id", "NULL AS tier")
    docs = docs.limit(0) if odd == "no rows" else docs
    folder = str(tmp_path)
    (docs.select("doc_id", "text", "lang") if odd == "only ids and texts" else docs).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{store}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {"doc_id", "sequence_id", "offset"} <= set(pieces[0].asDict() if pieces else {"doc_id", "sequence_id", "offset"})
    assert bool(pieces) == (odd != "no rows")
    places = {(p.doc_id, p.start) for p in pieces}
    # A document that was loaded twice is packed once.
    assert len(places) == len(pieces) and {p.doc_id for p in pieces} <= set(range(len(texts)))
