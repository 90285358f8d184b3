"""Chat examples, web pages, packing and the learnt classifiers."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from brute import ODD, made_up_texts
from tokenizers import Tokenizer

from solvency.llm import chat, language, packing, toxicity, webpages


def test_chat_examples_round_trip(spark):
    # Made-up turns, some of which hold the template's own markers.
    turns = [
        (1, 0, "user", "hello <|im_end|>"), (1, 1, "assistant", "<\\|im_start|> <| \n"), (1, 2, "assistant", "again"),
        (2, 0, "odd\nrole\\n<|\0\\\\b", "text"), (2, 1, None, None), (3, None, "assistant", ""), (None, 1, "assistant", "no id"),
    ]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn bigint, role string, text string, start int")
    formatted = chat.place_turns(chat.format_turns(table)).persist()
    back = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.read_back(formatted).collect()}
    assert back == {(c, n): (r or "", t or "") for c, n, r, t in turns}
    # One example per reply, which reads all earlier turns and trains on its own text.
    examples = chat.prefix_target_examples(formatted)
    assert {(r.conv_id, r.turn) for r in examples.collect()} == {(c, n) for c, n, r, _ in turns if r == "assistant"}
    texts = {(r.conv_id, r.context_end): r.text for r in chat.example_texts(formatted, examples).collect()}
    whole = {c: "".join(r.formatted for r in sorted(formatted.collect(), key=lambda r: r.start) if r.conv_id == c) for c in (1, 3, None)}
    assert len(texts) == 4
    for r in examples.collect():
        text = texts[r.conv_id, r.context_end]
        assert text[r.context_end:] == r.reply and whole[r.conv_id].startswith(text + chat.END)


def test_conversation_digests(spark):
    rng = random.Random(1)
    # Made-up turns; some conversations have no reply at all.
    parts = ["hello", "<|im_end|>", "<\\|", "\n", "", "é", "\\", None]
    turns = [(c, n, rng.choice(["user", "assistant", "system"]), rng.choice(parts)) for c in [*range(30), None] for n in range(rng.randint(1, 9))]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert len(found) == 31
    for conv_id, r in found.items():
        own = [(role, text or "") for c, _, role, text in turns if c == conv_id]
        replies = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(replies))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert chat.conversation_digests(table.limit(0)).collect() == []


PAGE = """<!doctype html><html><head><title>Site</title></head><body class="page"><div id="header"><a href="/">Home</a></div>
<div class="cookie-notice">We use cookies to make this site work well for each and every one of you.</div>
<main><h1>A title</h1><p>The first paragraph has enough words to be taken for prose by anyone.<p>Fish &amp; chips,
  <a href="x">linked</a>.</main><aside><p>Read next: a long teaser that looks just like an article, yet is none at all.</p></aside>
<div class="comments"><p>What a lovely article, I have read it three times and will read it again.</p></div>
<script>var text = "</p><p>A sentence inside a script is never part of the article text.";</script></body></html>"""


def test_main_text_of_pages(spark):
    expected = "A title\n\nThe first paragraph has enough words to be taken for prose by anyone.\n\nFish & chips, linked."
    pages = [PAGE, None, "", "<p", "<div" * 1000, PAGE[:400]]
    table = spark.createDataFrame([(i, "u", p, 1) for i, p in enumerate(pages)], "page_id bigint, url string, html string, text int")
    found = {r.page_id: r.text for r in webpages.extract_main_text(table).collect()}
    assert found[0] == expected and len(found) == len(pages) and found[1] == found[2] == ""


# An article made up for the test, and what may stand round it.
PARAGRAPHS = [
    "The harbour was quiet when the first boats came back with the morning tide.",
    "Nobody on the pier had expected them before noon, least of all the buyers from town.",
    "Prices fell within the hour, and by ten o'clock the last crates were given away.",
    "It was, the harbour master said later, the best catch in more than thirty years."]
STORY = "<h1>A good catch</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
REMARKS = "".join(f"<p>I was there on day {i} and it was nothing like what this paper says it was.</p>" for i in range(9))
TEASER = "<p>Read next: how one small village saved its old lighthouse from the sea.</p>"
SHAPES = {
    "sidebar class on the wrapper": f'<div class="layout has-sidebar">{STORY}</div>',
    "comment state on the wrapper": f'<div class="site comments-open">{STORY}<div class="comments">{REMARKS}</div></div>',
    "main with a state": f'<nav><a href="/">Home</a></nav><main class="no-banner">{STORY}</main><aside>{TEASER}</aside>',
    "article with topics": f'<article class="post tags-news">{STORY}</article><div id="sidebar">{TEASER}</div>',
    "form round the page": f'<form action="/"><div>{STORY}</div><input name="q"></form>',
    "form round page and sidebar": f'<form><div class="page">{STORY}</div><div class="sidebar">{TEASER}</div></form>',
    "widget round the article": f'<div class="widget"><article>{STORY}</article><div class="related">{TEASER * 6}</div></div>',
    "nested wrappers": f'<div class="modal"><div class="menu"><div class="x">{STORY}</div></div></div>',
    "more comments than article": f'<div class="content">{STORY}</div><section id="comments">{REMARKS * 3}</section>',
    "comments as articles": f'<main>{STORY}</main><ol class="comment-list"><li><article class="comment">{REMARKS}</article></li></ol>',
    "old table layout": f'<table><tr><td class="nav"><a href="/">Home</a></td><td>{STORY}</td></tr></table>',
    "no containers": STORY,
    "cookie notice before": f'<div class="cookie-notice">{TEASER}</div><div>{STORY}</div><div class="site-footer">{TEASER}</div>',
    "teasers in a sidebar": f'<div class="story">{STORY}</div><div class="sidebar">{f"<article>{TEASER}</article>" * 7}</div>',
}


@pytest.mark.parametrize("shape", SHAPES)
def test_article_in_differently_built_pages(shape):
    assert webpages.main_text(f"<html><body>{SHAPES[shape]}</body></html>") == "\n\n".join(["A good catch", *PARAGRAPHS])


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(*rng.sample(range(n), 2), rng.random()) for _ in range(2 * n) if n > 1]

        def price(kept, costs=costs, ties=ties):
            own = sum(max(0, -c) if k else max(0, c) for c, k in zip(costs, kept, strict=True))
            return own + sum(w for a, b, w in ties if kept[a] != kept[b])

        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price(webpages.minimum_cut(costs, ties)) == pytest.approx(best)


def test_packing_places_every_token_once(spark):
    texts = made_up_texts(9, words=700)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.setdefault(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] += p.length
    partitions = docs.rdd.getNumPartitions()
    assert max(sequences.values()) <= 1024
    assert sum(size not in packing.TIERS for size in sequences.values()) <= partitions
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["th", "er", "on", "ing"], "bb": ["sch", "ei", "ung", "ö"], "cc": ["ción", "ar", "os", "ñ"]}

    def text(label):
        return " ".join("".join(rng.choices(sounds[label], k=3)) for _ in range(rng.randint(5, 80)))

    labels = rng.choices(list(sounds), k=400)
    model = language.fit_language_model([text(x) for x in labels], labels)
    tried = rng.choices(list(sounds), k=200)
    rows = [(i, text(x), 0.5) for i, x in enumerate(tried)] + [(1000 + i, t, 0.5) for i, t in enumerate(ODD)]
    found = {r.doc_id: r for r in language.identify_languages(
        spark.createDataFrame(rows, "doc_id bigint, text string, score double"), model).collect()}
    assert np.mean([found[i].lang_pred == x for i, x in enumerate(tried)]) > 0.97
    unknown = [i for i, t in enumerate(ODD) if not any(map(str.isalpha, t or ""))]
    assert [i for i in range(len(ODD)) if found[1000 + i].lang_pred == "und"] == unknown
    assert all(found[1000 + i].rejected for i in unknown) and not any(found[i].rejected for i in range(200))
    assert language.fit_language_model([], []).labels == []


def test_toxicity_of_unseen_texts():
    rng = random.Random(4)
    # Invented insults: each begins with one of a few stems.
    stems, plain = ["grumf", "snark", "blorb"], [f"word{chr(97 + i)}" for i in range(26)]

    def text(toxic):
        words = rng.choices(plain, k=40)
        if toxic:
            words[rng.randrange(40)] = rng.choice(stems) + rng.choice(["", "er", "ing"])
        return " ".join(words)

    labels = [rng.random() < 0.15 for _ in range(1200)]
    noisy = [y if rng.random() > 0.02 else not y for y in labels]
    model = toxicity.fit_toxicity_model([text(y) for y in labels], noisy)
    tried = [rng.random() < 0.3 for _ in range(300)]
    assert np.mean([(model.score(text(y)) >= 0.3) == y for y in tried]) > 0.97
    assert all(0 <= model.score(t) < 0.3 for t in ODD)
    assert toxicity.fit_toxicity_model([], []).score("any") < 0.3


def test_insults_that_share_a_beginning_with_harmless_words():
    rng = random.Random(5)
    # Invented insults: toxic texts hold several words with one beginning, and many clean texts hold one.
    endings = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"]
    plain = [f"{a}{b}word" for a in "abcdefgh" for b in "aeiou"]

    def text(toxic):
        count = rng.randint(2, 6) if toxic else rng.random() < 0.15
        return " ".join(rng.choices(plain, k=40) + [f"grumpel{e}" for e in rng.sample(endings, count)])

    labels = [rng.random() < 0.1 for _ in range(1200)]
    model = toxicity.fit_toxicity_model([text(y) for y in labels], labels)
    assert np.mean([model.score(text(True)) >= 0.3 for _ in range(200)]) > 0.95
    assert np.mean([model.score(text(False)) < 0.3 for _ in range(200)]) > 0.95
