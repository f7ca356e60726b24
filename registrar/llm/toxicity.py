"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize


@dataclass(frozen=True)
class CategoryChain:
    """Linear models, one per category in the order of the chain.

    ``weights[i]`` has one value per word, then one per earlier category's
    probability, then the intercept.
    """

    categories: tuple[str, ...]
    words: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]


def distinct_words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\P{L}+"))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights and intercept of a logistic regression with a small ridge, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = predict(features, weights)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 10_000,
                words_per_category: int = 100, folds: int = 5) -> CategoryChain:
    """Fit the chain on labelled documents.

    ``labels`` has a 0/1 column for each of ``categories``.  At most ``sample``
    labelled documents are used, chosen by a hash of their id.  The features
    are whether a document has each of the words that differ most between the
    documents with and without a category.  Each category after the first also
    sees the probabilities of those before it; in training these come from
    models fitted without the document itself, as they will for new documents.
    Rows without a label for every category are left out; without any labelled
    document every probability is 0.5.
    """
    chosen = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(sample)
    rows = materialize(docs.select("doc_id", distinct_words("text").alias("words")).join(F.broadcast(chosen), "doc_id"))
    size = rows.count()
    if not size:
        return CategoryChain(tuple(categories), (), tuple((0.0,) * (i + 1) for i in range(len(categories))))
    shares = rows.agg(*[F.avg(c).alias(c) for c in categories]).first()
    counts = materialize(rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5 and word != ''"))
    words: set[str] = set()
    for c in categories:
        spread = F.col("n") * shares[c] * (1 - shares[c]) * (1 - F.col("n") / F.lit(size)) + 1e-9
        score = F.abs(F.col(c) - F.col("n") * shares[c]) / F.sqrt(spread)
        words |= {r.word for r in counts.where(score > 4).orderBy(score.desc(), "word").limit(words_per_category).collect()}
    vocabulary = sorted(words)
    place = {w: i for i, w in enumerate(vocabulary)}
    found = rows.select("doc_id", *categories, F.array_intersect("words", F.lit(vocabulary).cast("array<string>")).alias("words")).orderBy(
        F.xxhash64("doc_id")).collect()
    features = np.zeros((len(found), len(vocabulary)))
    for i, row in enumerate(found):
        features[i, [place[w] for w in row.words]] = 1
    fold, weights = np.arange(len(found)) % folds, []
    for c in categories:
        target = np.array([row[c] for row in found], dtype=float)
        held_out = np.empty(len(found))
        for k in range(folds):
            held_out[fold == k] = predict(features[fold == k], fit_logistic(features[fold != k], target[fold != k]))
        weights.append(tuple(fit_logistic(features, target).tolist()))
        features = np.hstack([features, held_out[:, None]])
    return CategoryChain(tuple(categories), tuple(vocabulary), tuple(weights))


def score_categories(docs: DataFrame, chain: CategoryChain) -> DataFrame:
    """Add ``<category>_probability`` for every category of the chain.

    Null and empty texts have no words and get the base probability.
    """
    known = F.lit(list(chain.words)).cast("array<string>")
    docs = docs.withColumn("_known", F.array_intersect(distinct_words("text"), known))
    before: list[str] = []
    for category, weights in zip(chain.categories, chain.weights):
        by_word = F.from_json(F.lit(json.dumps(dict(zip(chain.words, weights)))), "map<string,double>")
        score = F.aggregate("_known", F.lit(weights[-1]), lambda total, word: total + F.element_at(by_word, word))
        for name, weight in zip(before, weights[len(chain.words):]):
            score = score + F.col(name) * weight
        before.append(f"{category}_probability")
        docs = docs.withColumn(before[-1], 1 / (1 + F.exp(-score)))
    return docs.drop("_known")
