"""Shared lines against a plain version of the same rule."""

from __future__ import annotations

import random
import string

import pytest
from brute import ODD

from solvency.llm import lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_rule(rows: list, min_docs: int = 3, min_chars: int = 20) -> list:
    def key(line):
        return line.strip(lines.BLANKS).translate(LOWER)

    held: dict = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if not (
            doc_id is not None and len(key(x)) >= min_chars and len(held[key(x)]) >= min_docs
            and max(i for i in held[key(x)] if i is not None) != doc_id)]
        out.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def shared_lines(seed: int) -> list:
    rng = random.Random(seed)
    menu = [f"{c * 5} menu line number {i}" for i, c in enumerate("abcdeÄß")] + ["short", "", "\x0b", "exactly 20 character"]
    texts = []
    for i in range(60):
        own = [rng.choice(menu) if rng.random() < 0.5 else f"only in text {i}, line {n}" for n in range(rng.randint(1, 12))]
        own += [own[0], "a line that every text holds"]
        texts.append("\n".join(rng.choice([str, str.upper])(x) + rng.choice(["", " ", "\t\r"]) for x in own))
    return texts + ODD + ["\n\n", "\n" * 3000]


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_shared_lines_stay_in_the_newest_document(spark, batches):
    rows = [(i * 7 % 97, t) for i, t in enumerate(shared_lines(1))]
    # Repeated rows, an id with two texts, and rows without an id.
    rows += [rows[3], rows[3], (rows[4][0], rows[5][1]), (None, rows[6][1]), (None, rows[7][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, line int, lines string")
    found = sorted((tuple(r) for r in lines.drop_common_lines(docs, batches=batches).collect()), key=str)
    assert found == plain_rule(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert lines.drop_common_lines(docs).collect() == []


def test_settled_lines_are_not_added_again(spark):
    runs = lines.LineRuns(min_docs=2, fan_in=3)
    schema = "doc_id bigint, line int, a bigint, b bigint"
    runs.add(spark.createDataFrame([(9, 0, 1, 1), (8, 0, 1, 1), (8, 1, 2, 2)], schema))
    runs.add(spark.createDataFrame([(7, 0, 1, 1), (7, 1, 2, 2), (7, 2, 3, 3)], schema))
    assert [r.a for r in runs.levels[0][1].orderBy("a").collect()] == [2, 3]
    assert {(r.a, r.last) for r in runs.common().collect()} == {(1, 9), (2, 8)}
    runs.add(spark.createDataFrame([(6, 0, 3, 3)], schema))
    # Three runs were compacted into one of the next level.
    assert [len(level) for level in runs.levels] == [0, 1]
    assert {(r.a, r.last) for r in runs.common().collect()} == {(1, 9), (2, 8), (3, 7)}
