"""The manifest's tree against one built by hand."""

from __future__ import annotations

import hashlib

import pytest
from brute import ODD
from pyspark.sql import functions as F

from solvency.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The top of a tree and, per leaf, the siblings before and after it at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 3 * 3: a // 3 * 3 + 3]
            paths[i].append(("".join(run[: a % 3]), "".join(run[a % 3 + 1:])))
        nodes = [digest(*nodes[i: i + 3]) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0], paths


def made_up_rows():
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 9, "web": 31}
    rows = [(source, i) for source, n in sizes.items() for i in range(n)]
    texts = [*ODD, "two\nlines", "more\n\nlines\n"]
    return [(n * 37 % 101, source, None if n % 5 == 0 else "en", n if n % 3 else None, texts[n % len(texts)])
            for n, (source, _) in enumerate(rows)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_paths_lead_to_the_root(spark, monkeypatch, levels):
    # Fewer levels per pass put the same tree together from more passes.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "CHUNK", 3 ** levels)
    rows = made_up_rows()
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, path int, place string"
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], schema)
    found = {r.id: r for r in manifest.build_manifest(docs).collect()}
    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf_of(r) for r in groups[s]]) for s in order]
    root, above = plain_tree([top for top, _ in trees])
    assert len(found) == len(rows)
    for source, (subroot, paths), upper in zip(order, trees, above, strict=True):
        for row, path in zip(groups[source], paths, strict=True):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf_of(row), subroot, root)
            assert [tuple(s) for s in got.path] == path + upper


def test_changed_missing_and_repeated_documents(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    rows = [(i, "s", "en", 1, f"text {i}") for i in range(7)] + [(3, "s", "en", 1, "text 3"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    held = docs.where("doc_id IS NULL OR doc_id <> 5").withColumn("text", F.when(F.col("doc_id") == 2, "").otherwise(F.col("text")))
    found = manifest.verify_documents(manifest.build_manifest(docs), held).collect()
    assert sorted(((r.id, r.verified) for r in found), key=str) == sorted(
        [(0, True), (1, True), (2, False), (3, True), (3, True), (4, True), (5, None), (6, True), (None, True)], key=str)


def test_one_document_and_none(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    only = manifest.build_manifest(spark.createDataFrame([(1, "s", "en", 1, "x")], schema)).first()
    assert only.path == [] and only.leaf == only.subroot == only.root == leaf_of((1, "s", "en", 1, "x"))
    assert manifest.build_manifest(spark.createDataFrame([], schema)).collect() == []
