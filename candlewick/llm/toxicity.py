"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the probabilities of the
earlier categories. A model's predictions on rows it was trained on are too sure of themselves, so
later models learn from out-of-fold predictions, which are made for each fold by a model that has not
seen it. The same predictions set the threshold of each category.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.words import term_numbers

FOLDS = 3
# About so many labelled rows are used at most, chosen by a hash of doc_id. They fit in the driver.
MAX_ROWS = 8_000
TERMS = 1 << 20
# Insults are often compounds or inflected, so the first bytes of words count as terms too.
BEGINNINGS = (4, 6, 8)
# Terms that a model weighs: those that tell its category best.
CHOSEN = 300
STEPS = 150


@dataclass(frozen=True)
class Link:
    """One category's linear model: a weight for each term, for each earlier probability and for all
    rows, and the probability from which the category holds."""

    category: str
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float = 0.5

    def probability(self, terms: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        own = np.array([self.weights[t].sum() for t in terms], float)
        return 1 / (1 + np.exp(-(own + earlier @ self.earlier + self.bias)))


def fit_link(category: str, terms: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> Link:
    """Logistic regression with a squared penalty, by accelerated gradient steps, over the terms whose
    share among the labelled rows differs most from chance."""
    rate = labels.mean() if len(labels) else 0.0
    seen, hits = np.zeros(TERMS), np.zeros(TERMS)
    for own, label in zip(terms, labels):  # row by row, as an array of all terms takes much memory
        seen[own] += 1
        hits[own] += label
    chosen = np.argsort(-np.abs(hits - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1), kind="stable")[:CHOSEN]
    column = np.full(TERMS, -1)
    column[chosen] = np.arange(len(chosen))
    table = np.zeros((len(terms), len(chosen) + earlier.shape[1] + 1), np.float32)
    for row, own in zip(table, terms):
        here = column[own]
        row[here[here >= 0]] = 1
    table[:, len(chosen):-1], table[:, -1] = earlier, 1

    weights = ahead = np.zeros(table.shape[1], np.float32)
    longest = np.linalg.norm(table, axis=0)
    probe = longest / max(np.linalg.norm(longest), 1e-9)
    for _ in range(20):
        probe = table.T @ (table @ probe)
        size = max(float(np.linalg.norm(probe)), 1e-9)
        probe = probe / size
    step = 1 / (size / 4 / max(1, len(labels)) * 1.1 + penalty)
    for i in range(STEPS):
        wrong = 1 / (1 + np.exp(-(table @ ahead))) - labels
        new = (ahead - step * (table.T @ wrong / max(1, len(labels)) + penalty * ahead)).astype(np.float32)
        ahead, weights = new + i / (i + 3) * (new - weights), new
    spread = np.zeros(TERMS, np.float32)
    spread[chosen] = weights[:len(chosen)]
    return Link(category, spread, weights[len(chosen):-1].astype(float), float(weights[-1]))


def best_threshold(probability: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which the category holds so that precision and recall balance best (F1)."""
    if not labels.any():
        return 1.0
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())))
    following = probability[order[min(best + 1, len(labels) - 1)]]
    return float((probability[order[best]] + following) / 2)


def _terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: term_numbers(text, BEGINNINGS, TERMS))


def _packed_terms(texts: pd.Series) -> pd.Series:
    return _terms(texts).map(lambda terms: terms.astype(np.int32).tobytes())


def train_chain(labelled: DataFrame, categories: Sequence[str]) -> list[Link]:
    """Train on ``labelled``: doc_id, text and a column of 0 or 1 for each of ``categories``, in the
    order of the chain. Rows with a null label are left out, and a null text is empty."""
    known = labelled.select("doc_id", "text", *[F.col(c).cast("double").alias(c) for c in categories]).dropna(subset=[*categories])
    share = min(1.0, MAX_ROWS / max(1, known.count()))
    numbers = F.pandas_udf(_packed_terms, "binary")
    rows = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
            .select(F.xxhash64(F.lit("order"), "doc_id", "text").alias("order"), numbers("text").alias("terms"), *categories)
            .toPandas().sort_values("order", kind="stable"))
    terms, fold = [np.frombuffer(t, np.int32) for t in rows["terms"]], np.arange(len(rows)) % FOLDS
    earlier, chain = np.zeros((len(rows), 0)), []
    for category in categories:
        labels, probability = rows[category].to_numpy(), np.zeros(len(rows))
        for f in range(FOLDS):
            seen, unseen = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            link = fit_link(category, [terms[i] for i in seen], earlier[seen], labels[seen])
            probability[unseen] = link.probability([terms[i] for i in unseen], earlier[unseen])
        link = fit_link(category, terms, earlier, labels)
        chain.append(Link(category, link.weights, link.earlier, link.bias, best_threshold(probability, labels)))
        earlier = np.column_stack([earlier, probability])
    return chain


def score_toxicity(docs: DataFrame, chain: Sequence[Link]) -> DataFrame:
    """Apply the chain to the whole ``text`` of every row of ``docs``.

    Adds a struct column ``scores``, replacing one of that name, with a probability ``p_<category>``
    and a decision ``<category>`` for each category. A null text is empty. Repeated rows get equal
    scores, and an empty table gives an empty result.
    """
    models = docs.sparkSession.sparkContext.broadcast([*chain])

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            terms, earlier, found = list(_terms(texts)), np.zeros((len(texts), 0)), {}
            for link in models.value:
                probability = link.probability(terms, earlier)
                found |= {f"p_{link.category}": probability, link.category: probability >= link.threshold}
                earlier = np.column_stack([earlier, probability])
            yield pd.DataFrame(found)

    fields = ", ".join(f"p_{link.category} double, {link.category} boolean" for link in chain)
    return docs.withColumn("scores", F.pandas_udf(score, fields)("text"))
