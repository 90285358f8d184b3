"""Small texts made up for the tests, and plain versions of the jobs to compare with."""

from __future__ import annotations

import random

# Odd texts that every operator has to take.
ODD = [None, "", " \t\n", "a", "42 %", "ÜBER Ärger naïve", "\x00\x1f", "word " * 3000, "x" * 5000]


def made_up_texts(seed: int, count: int = 60, words: int = 120) -> list:
    """Random texts, some of which copy passages of others or themselves."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 2 * words))) for _ in range(count)]
    for _ in range(count):
        parts = rng.choice(texts).split(" ")
        start = rng.randrange(len(parts))
        other = rng.randrange(count)
        texts[other] += rng.choice([" ", "\n"]) + " ".join(parts[start: start + rng.randint(5, 90)])
    return texts + ODD + [texts[0], texts[1], texts[1]]


def covered(items, length: int, texts: list, first_stays: bool) -> list:
    """Per text, which items lie in a window of ``length`` that occurs elsewhere."""
    seen, out = {}, []
    rows = [items(t) for t in texts]
    for i, row in enumerate(rows):
        for j in range(len(row) - length + 1):
            seen.setdefault(tuple(row[j: j + length]), []).append((i, j))
    for i, row in enumerate(rows):
        gone = [False] * len(row)
        for j in range(len(row) - length + 1):
            places = seen[tuple(row[j: j + length])]
            if len(places) > 1 and (not first_stays or places[0] != (i, j)):
                gone[j: j + length] = [True] * length
        out.append([x for x, g in zip(row, gone, strict=True) if not g])
    return out
