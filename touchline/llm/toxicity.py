"""Toxicity categories predicted by a chain of linear classifiers over words."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function

#: Words of lower-cased UTF-8: digits, a-z and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Hash buckets for words.
BUCKETS = 1 << 18

#: Standard errors by which a word's log-odds must differ from 0 to be a feature.
SIGNIFICANCE = 3.0

#: Word features of one model at most, those of clearest log-odds first.
MOST_FEATURES = 400

#: Penalty on squared weights, and steps of the solver.
PENALTY, STEPS = 0.1, 25


@dataclass(frozen=True)
class LinearModel:
    """Log-odds of one category: word buckets, then earlier categories' probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_word_values(docs, self.buckets) @ self.weights + earlier @ self.earlier + self.bias)


@dataclass(frozen=True)
class ToxicityChain:
    """Categories in the order they are predicted, and a model for each."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...] = field(default=())

    def predict(self, docs: list[np.ndarray]) -> np.ndarray:
        """Probabilities, one row per document and one column per category."""
        known = np.zeros((len(docs), 0))
        for model in self.models:
            known = np.column_stack([known, model.probabilities(docs, known)])
        return known


def word_buckets(text: bytes | None) -> np.ndarray:
    """Sorted distinct hash buckets of a text's words, A-Z lower-cased."""
    words = set(WORD.findall(text.lower())) if text else ()
    return np.unique(np.fromiter((crc32(w) & BUCKETS - 1 for w in words), np.int32, len(words)))


def fit_chain(docs: list[np.ndarray], labels: np.ndarray, categories: tuple[str, ...],
              folds: int = 3) -> ToxicityChain:
    """Fit the categories in order; ``labels`` has one 0/1 column for each.

    A later model is trained on earlier categories' probabilities for documents
    that the model behind them has not seen: each comes from a fit on the other
    folds. Document i belongs to fold i modulo ``folds``.
    """
    fold = np.arange(len(docs)) % folds
    known = np.zeros((len(docs), 0))
    models = []
    for c in range(len(categories)):
        unseen = np.zeros(len(docs))
        if c + 1 < len(categories):
            for f in range(folds):
                train, test = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                model = fit_linear([docs[i] for i in train], known[train], labels[train, c])
                unseen[test] = model.probabilities([docs[i] for i in test], known[test])
        models.append(fit_linear(docs, known, labels[:, c]))
        known = np.column_stack([known, unseen])
    return ToxicityChain(tuple(categories), tuple(models))


def fit_linear(docs: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> LinearModel:
    """Logistic regression by Newton steps on the words that tell the classes apart."""
    y = np.asarray(y, float)
    # Counts start at what a word seen once would add by chance, so that a word
    # that was never seen has log-odds of 0.
    sizes = [(y == c).sum() + 1 for c in (1, 0)]
    seen = [np.bincount(np.concatenate([np.zeros(0, int), *(docs[i] for i in np.flatnonzero(y == c))]),
                        minlength=BUCKETS) + size / sum(sizes) for c, size in zip((1, 0), sizes, strict=True)]
    odds = np.log(seen[0] / sizes[0]) - np.log(seen[1] / sizes[1])
    certainty = np.abs(odds) / np.sqrt(1 / seen[0] + 1 / seen[1])
    telling = np.argsort(-certainty, kind="stable")[:MOST_FEATURES]
    telling = np.sort(telling[certainty[telling] > SIGNIFICANCE])
    x = np.column_stack([_word_values(docs, telling), earlier, np.ones(len(y))])
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(penalty), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    words = len(telling)
    return LinearModel(telling, w[:words], w[words:-1], float(w[-1]))


def _word_values(docs: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """1 where a document (row) has a word of the bucket (column)."""
    values = np.zeros((len(docs), len(buckets)))
    column = np.full(BUCKETS, -1, np.int32)
    column[buckets] = np.arange(len(buckets))
    for row, own in enumerate(docs):
        found = column[own]
        values[row, found[found >= 0]] = 1
    return values


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                   max_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityChain:
    """Train on labelled documents, at most about ``max_rows`` of them.

    ``labels`` has the id and a 0/1 column per category; rows with a NULL label
    are left out. The sample is drawn by a hash of the id, so it does not depend
    on the order or number of files. Without labelled documents every
    probability is 0.5.
    """
    known = labels.select(id_col, *categories).dropna().dropDuplicates([id_col])
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    buckets = arrow_function("array<int>", lambda: lambda texts: pa.array(
        [word_buckets(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int32())))
    # The sample's ids are bounded by max_rows, so no text has to be shuffled.
    texts = docs.select(id_col, F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), id_col).select(id_col, buckets("_text").alias("words"), *categories).toArrow().sort_by(id_col)
    targets = np.column_stack([rows[c].to_numpy() for c in categories]) if rows.num_rows else \
        np.zeros((0, len(categories)))
    return fit_chain([np.asarray(w, np.int32) for w in rows["words"].to_pylist()], targets, tuple(categories))


def toxicity(text: Column | str, chain: ToxicityChain) -> Column:
    """A struct with the probability of every category, from the whole text.

    NULL and empty texts have no words; what remains is each model's base rate.
    """
    def prepare():
        def evaluate(texts: pa.Array) -> pa.Array:
            found = chain.predict([word_buckets(t) for t in texts.cast(pa.binary()).to_pylist()])
            return pa.StructArray.from_arrays([pa.array(p, pa.float64()) for p in found.T],
                                              names=list(chain.categories))
        return evaluate

    return arrow_function(", ".join(f"`{c}` double" for c in chain.categories), prepare)(text)
