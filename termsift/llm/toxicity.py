"""Toxicity by a chain of linear classifiers.

The features are hashed character n-grams of every word, so that a rare word is known by what it shares with others.
Each n-gram has a level per category: how far its documents depart from chance.  A text is described by how many of
its n-grams have each level.

Categories are predicted one after another.  A later model also sees the earlier categories' probabilities; in
training those are out-of-fold predictions, so it learns from probabilities as good as it will get when scoring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm import hashing
from termsift.llm.samples import bounded_sample

_GAP = re.compile(r"\W+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Characters of an n-gram; the space on either side of a word counts.
SIZES = range(4, 9)
BITS = 20
#: Standard deviations from the expected number of documents that part the levels.
EDGES = np.array([-3, -2, -1, 1, 2, 3, 4, 5, 6, 8, 11, 16])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def apply_linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1])


def word_grams(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct character n-grams of a text's words, in any letter case."""
    spaced = f" {_GAP.sub(' ', (text or '').lower())} "
    codes = np.frombuffer(spaced.encode("utf-32-le", "replace"), np.uint32)
    gaps = np.cumsum(codes == 32, dtype=np.int32)
    hashes, found = np.zeros(len(codes), np.uint64), [np.zeros(0, np.uint64)]
    for n in range(1, min(SIZES[-1], len(codes)) + 1):
        hashes = (hashes[:len(codes) - n + 1] + codes[n - 1:]) * _MULTIPLIER
        if n in SIZES:
            within = gaps[n - 2:-1] == gaps[:len(codes) - n + 1]
            found.append(hashing.mix(hashes[within]) >> np.uint64(64 - BITS))
    return np.unique(np.concatenate(found).astype(np.int32))


def _level_counts(rows: list[np.ndarray], levels: np.ndarray) -> np.ndarray:
    """Square roots of how many n-grams of each text have each level."""
    return np.sqrt([np.bincount(levels[r], minlength=len(EDGES) + 1) for r in rows]).reshape(len(rows), -1)


def learn_levels(rows: list[np.ndarray], y: np.ndarray, folds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The level of every n-gram for one category, and the level counts of the training texts.

    A training text is described by levels learned without it, as a new text will be.  Texts with the same lowest
    hashes are taken for copies: they share a fold and together count as one document.
    """
    _, copy, size = np.unique([r[:4].tobytes().ljust(16, b"\xff") for r in rows], return_inverse=True, return_counts=True)
    fold, weight = copy % folds, 1 / size[copy]

    def count(chosen: np.ndarray) -> np.ndarray:
        total = np.zeros(1 << BITS)
        for i in np.flatnonzero(chosen):
            total[rows[i]] += weight[i]
        return total

    def levels(n: np.ndarray, hits: np.ndarray, used: np.ndarray) -> np.ndarray:
        expected = n * ((weight * y)[used].sum() / max(1e-9, weight[used].sum()))
        return np.searchsorted(EDGES, (hits - expected) / np.sqrt(np.maximum(0, expected) + 1)).astype(np.uint8)

    n, hits = count(fold >= 0), count(y > 0)
    x = np.zeros((len(rows), len(EDGES) + 1))
    for k in range(folds):
        held = fold == k
        if held.any():
            without = levels(n - count(held), hits - count(held & (y > 0)), ~held)
            x[held] = _level_counts([rows[i] for i in np.flatnonzero(held)], without)
    return levels(n, hits, fold >= 0), x


@dataclass
class Chain:
    """The level of each n-gram per category, and one linear model per category in chain order."""

    categories: list[str]
    levels: list[np.ndarray]
    models: list[np.ndarray]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        rows = [word_grams(t) for t in texts]
        x = np.column_stack([_level_counts(rows, v) for v in self.levels])
        for model in self.models:
            x = np.column_stack([x, apply_linear(x, model)])
        return x[:, -len(self.models):]


def fit_chain(x: np.ndarray, y: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """One model per column of ``y``; each sees ``x`` and out-of-fold probabilities of the columns before it."""
    models = []
    fold = np.arange(len(x)) % folds
    for category in y.T:
        models.append(fit_linear(x, category))
        held = np.empty(len(x))
        for k in range(folds):
            rest = fold != k
            held[~rest] = apply_linear(x[~rest], fit_linear(x[rest], category[rest]))
        x = np.column_stack([x, held])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: list[str], max_docs: int = 10_000) -> Chain:
    """Fit a chain on at most ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category; a null counts as 0.
    """
    names = [f"_{k}" for k in range(len(categories))]
    marks = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(n) for c, n in zip(categories, names)]
    sample = bounded_sample(docs, labels.select("doc_id", *marks), max_docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([word_grams(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), grams, *batch.columns[2:]], names=["doc_id", "x", *names])

    found = (sample.select(F.col("doc_id").cast("long"), "text", *names)
             .mapInArrow(features, "doc_id long, x binary, " + ", ".join(f"{c} double" for c in names))
             .toArrow())
    if not found.num_rows:
        width = len(categories) * (len(EDGES) + 1)
        return Chain(categories, [np.zeros(1 << BITS, np.uint8)] * len(categories),
                     [np.zeros(width + 1 + k) for k in range(len(categories))])
    order = np.argsort(found["doc_id"].to_numpy())
    rows = [np.frombuffer(x.as_buffer(), np.int32) for x in found["x"]]
    rows, y = [rows[i] for i in order], np.array([found[c].to_numpy()[order] for c in names]).T
    levels, x = zip(*[learn_levels(rows, category) for category in y.T])
    return Chain(categories, list(levels), fit_chain(np.column_stack(x), y))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and one probability per category, named as the category.

    One pass over whole texts without a shuffle.  Null and empty texts hold no words and get the base
    probabilities; repeated rows are scored alike; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                p = chain.probabilities(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), *[pa.array(c) for c in p.T]],
                                      names=["doc_id", *chain.categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"`{c}` double" for c in chain.categories))
