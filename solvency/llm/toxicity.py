"""Toxicity scores learnt by weak supervision.

Many weak voters look at a text: words and word beginnings that labelled toxic
documents share, beginnings that several different words of a text have in
common, and patterns such as shouting. A generative model estimates
from their votes how accurate each voter is and which voters repeat each other,
and turns the votes into a posterior label per sampled document. A linear
classifier trained on those posteriors scores every text.

Defined results: a null or empty text scores as one in which no voter fires;
very long texts are read whole; repeated rows repeat; an empty table gives no
rows. Without a labelled toxic document every score is the prior.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import held_out, learning_rows, read_corpus

WORD = re.compile(r"[^\W\d_]+")
# A voter is a whole word, or the first letters of words followed by a star for each
# different word of the text that begins with them; the most stars mean as many or more.
STEMS = (4, 5, 6)
MOST_STARS = 3
PATTERNS = {
    "exclaims": re.compile(r"!!"),
    "shouts": re.compile(r"[A-ZÀ-Þ]{4,}[^a-zß-ÿ]+[A-ZÀ-Þ]{4,}"),
    "masks letters": re.compile(r"\w[*#$%@]+\w"),
}


def terms(words: set) -> set:
    """All that a voter can look for in a text of these words."""
    begun = Counter(w[:k] for k in STEMS for w in words if len(w) >= k)
    return words | {b + "*" * min(count, MOST_STARS) for b, count in begun.items()}


def beginnings(term: str) -> list:
    """The beginnings that all words meant by ``term`` share, but for its own."""
    begin = term.rstrip("*")
    return [begin[:k] for k in STEMS if k < len(begin) or (k == len(begin) and begin == term)]


@dataclass
class ToxicityModel:
    voters: list
    weights: np.ndarray
    bias: float
    heads: set = field(default_factory=set)

    def __post_init__(self) -> None:
        self.at = {v: i for i, v in enumerate(self.voters)}
        # First letters shared by all voters on a word; most texts have none.
        self.heads = {v.rstrip("*")[:STEMS[0]] for v in self.voters}

    def votes(self, text: str) -> np.ndarray:
        out = np.zeros(len(self.voters) + len(PATTERNS), np.float32)
        words = {w for w in set(WORD.findall(text.lower())) if w[:STEMS[0]] in self.heads}
        out[[self.at[t] for t in terms(words) if t in self.at]] = 1
        out[len(self.voters):] = [bool(p.search(text)) for p in PATTERNS.values()]
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.votes(text or "") @ self.weights + self.bias))))


def find_voters(texts: list, toxic: list, least: int = 3) -> list:
    """Terms that toxic texts hold more often than chance explains, at every count seen.

    How much a term tells is left to the label model. Only terms whose surplus could
    be the luck of one among so many candidates are left out, by a likelihood ratio test.
    """
    bad, fine = Counter(), Counter()
    for text, is_toxic in zip(texts, toxic, strict=True):
        if is_toxic:
            bad.update(terms(set(WORD.findall(text.lower()))))
    common = sorted(t for t, n in bad.items() if n >= least)
    known = set(common)
    for text, is_toxic in zip(texts, toxic, strict=True):
        if not is_toxic:
            fine.update(known & terms(set(WORD.findall(text.lower()))))
    if not common:
        return []
    size = np.array([[sum(toxic)], [len(toxic) - sum(toxic)]], np.float64)
    held = np.array([[bad[t] for t in common], [fine[t] for t in common]], np.float64)
    share = held.sum(axis=0) / size.sum()
    surprise = np.zeros(len(common))
    for seen, expected in ((held, size * share), (size - held, size * (1 - share))):
        surprise += 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    telling = (held[0] > size[0] * share) & (surprise > 2 * np.log(len(common)))
    found = {t: x for t, x, tells in zip(common, surprise, telling, strict=True) if tells}
    widest: dict[str, float] = {}
    for term, x in found.items():
        if term.endswith("*"):
            widest[term.rstrip("*")] = max(x, widest.get(term.rstrip("*"), 0))
    # One word has one say: a beginning that tells more speaks for the words it begins.
    voters = [t for t, x in found.items() if all(widest.get(b, 0) < x for b in beginnings(t))]
    # A beginning that tells at one count of words is weighed at every count.
    counts = {t.rstrip("*") + "*" * n for t in voters if t.endswith("*") for n in range(1, MOST_STARS + 1)}
    return sorted((counts & bad.keys()).union(voters))


def label_posteriors(votes: np.ndarray, given: np.ndarray, trust: float = 0.95, rounds: int = 15) -> np.ndarray:
    """Posterior labels under a generative model of correlated voters.

    Expectation-maximisation over the votes, in which the annotators' labels
    ``given`` take part as one voter of accuracy ``trust``. A voter that does not
    fire abstains. Voters that agree beyond what the label explains share one
    vote between them.
    """
    annotators = np.where(given, 1, -1) * np.log(trust / (1 - trust))
    posterior = np.where(given, trust, 1 - trust)
    for _ in range(rounds):
        on, off = posterior.sum(), (1 - posterior).sum()
        prior = np.clip(on / (on + off), 1e-3, 0.999)
        hit = np.clip((votes.T @ posterior + 0.1) / (on + 0.2), 1e-4, 0.9999)
        false = np.clip((votes.T @ (1 - posterior) + 0.1) / (off + 0.2), 1e-4, 0.9999)
        rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, false)
        scale = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        together = np.abs(rest.T @ rest / len(votes) / np.outer(scale, scale))
        share = 1 / np.where(together > 0.2, together, 0).sum(axis=1).clip(1)
        odds = np.log(prior / (1 - prior)) + annotators + votes @ (share * np.log(hit / false))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_toxicity_model(texts: list, toxic: list, rounds: int = 500, rate: float = 0.5) -> ToxicityModel:
    """Finds voters, models their votes and trains the classifier on posteriors."""
    model = ToxicityModel(find_voters(texts, toxic), np.zeros(0), 0.0)
    width = len(model.voters) + len(PATTERNS)
    model.weights = np.zeros(width)
    if not texts or not any(toxic):
        model.bias = -4.0
        return model
    votes = np.array([model.votes(t) for t in texts], np.float64)
    target = label_posteriors(votes, np.array(toxic, bool))
    model.bias = float(np.log(max(target.mean(), 1e-3) / (1 - min(target.mean(), 0.999))))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(votes @ model.weights + model.bias)))
        # Voters differ in frequency, so each weight has a step of its own.
        model.weights -= rate * ((p - target) @ votes + 0.05 * model.weights) / (0.05 + 0.25 * votes.sum(axis=0))
        model.bias -= rate * (p - target).sum() / (0.25 * len(p))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its probability of being toxic."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.iloc[:, 0], "score": [model.score(t) for t in batch.iloc[:, 1]]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(score, f"doc_id {kind}, score double")


def fitted_on(docs: DataFrame, labels: DataFrame, max_docs: int = 5_000) -> ToxicityModel:
    """A model learnt from at most about ``max_docs`` labelled learning rows."""
    known = labels.where(F.col("toxic").isNotNull() & learning_rows(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, max_docs / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    # At most 2 * max_docs ids and labels, so the sample's join needs no shuffle.
    known = F.broadcast(known.where(drawn).limit(2 * max_docs))
    rows = docs.where(drawn).select("doc_id", "text").join(known, "doc_id").select("text", "toxic").collect()
    return fit_toxicity_model([r[0] or "" for r in rows], [bool(r[1]) for r in rows])


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic, and the decision at ``threshold``."""
    docs = read_corpus(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fitted_on(docs, read_corpus(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
