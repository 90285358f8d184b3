"""SimHash groups, components, benchmark passages and nearest neighbours against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from brute import ODD, made_up_texts

from solvency.llm import components, decontamination, nearest, simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    texts = made_up_texts(4, words=300)
    # Near copies: one word changed.
    texts += [t.replace(" ", " changed ", 1) for t in texts[:40] if t]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, value int")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


def test_crowded_buckets_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT_ABOVE", 10)
    rng = random.Random(5)
    values = np.unique(np.array([sum(1 << 40 + b for b in rng.sample(range(12), rng.randint(0, 4))) for _ in range(300)], np.uint64))
    mask = simhash._masks(3)[0]
    a, b = simhash._bucket_links(values, 0, [mask], 3)
    assert all((int(x) ^ int(y)).bit_count() <= 3 for x, y in zip(a, b, strict=True))
    nodes, roots = components.spanning_stars(np.array(a), np.array(b))
    assert len(nodes) == len(values) and len(set(roots)) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 90)] + [(200, i) for i in range(201, 400)] + [(7, 7), (500, 501)]
    random.Random(1).shuffle(links)
    table = spark.createDataFrame(links, "x bigint, y bigint").repartition(13)
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    assert found == {i: 0 for i in range(1, 91)} | {i: 200 for i in range(201, 400)} | {501: 500}


def test_benchmark_passages(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 12, 13, 14, 40, 40)] + ["", None, "Über-Maß 7"]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(40)] + ODD
    texts += [f"{texts[i]}; {items[i % 8].upper()}!" for i in range(16)] + [items[6], "über maß 7", "Über Maß 7"]
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[3])], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, benchmark).collect()}

    def split(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        own, hit, names = split(text), set(), set()
        for item_id, item in enumerate(items):
            parts = split(item)
            for start in range(max(1, len(parts) - 12) if parts else 0):
                window = parts[start: start + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at: at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item_id))
        assert found[i] == (len(own), len(hit), sorted(names)), text
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(8)
    points = (rng.normal(size=(30, 12))[rng.integers(0, 30, 1500)] + rng.normal(0, 0.3, (1500, 12))).astype("float32")
    points[900:1000] = points[900]  # one vector repeated a hundred times
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    rows += [(5000, None, 0), (5001, [0.0] * 12, 0), (5002, [float("nan")] * 12, 0), (5003, [None] * 12, 0), (5004, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect()
    exact = points.astype(float) @ points.astype(float).T
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert np.allclose([r.score for r in own], exact[query, [r.vec_id for r in own]], rtol=1e-13)
        others = sorted((i for i in range(1500) if i != query), key=lambda i: (-exact[query, i], i))
        hits += len({r.vec_id for r in own} & set(others[:10]))
    assert hits / 750 >= 0.9 and len(found) == 750
    assert nearest.nearest_vectors(table.limit(0), table).collect() == []
