"""Document quality by a factorisation machine over hashed words, structure and length.

Every text becomes sparse features: its hashed words, weighted so that their squares sum to
one, and one-hot levels of structure statistics (capitals, digits, marks, repetition, word and
line lengths) and of the stored character count.  The model adds a low-rank weight for every
pair of features; the pair sum is half of (sum of v x) squared minus the sum of (v x) squared,
for every factor, so scoring takes time linear in the number of features.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from propspark.session import ship_by_value

WORD_BUCKETS = 1 << 14
LEVELS = 12
STATISTICS = 12
FEATURES = WORD_BUCKETS + STATISTICS * LEVELS
FACTORS = 8
# Documents that a model is fitted on at most; beyond it, those with the smallest hashes of their ids.
FIT_ROWS = 8000

_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_MARKS = b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~"


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: "Sparse") -> np.ndarray:
        """Log odds of good quality, one per document."""
        return self.bias + _interactions(self, x)[0]


@dataclass
class Sparse:
    """Features of several documents: row numbers, feature numbers and values."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    n: int


def _sums(x: Sparse, values: np.ndarray) -> np.ndarray:
    return np.bincount(x.rows, values, x.n)


def _interactions(model: Model, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """Linear and pairwise part of every document, and the factor sums behind the latter."""
    total = _sums(x, model.weights[x.ids] * x.values)
    sums = np.empty((x.n, FACTORS))
    for f in range(FACTORS):
        part = model.factors[x.ids, f] * x.values
        sums[:, f] = _sums(x, part)
        total += (sums[:, f] ** 2 - _sums(x, part**2)) / 2
    return total, sums


def _level(share: float) -> int:
    """Levels that double: 0 for none, then from under 1/512 up to a half and more."""
    return 0 if share <= 0 else int(min(LEVELS - 1, max(1, 10 + np.log2(share))))


def _structure(data: bytes, words: list[bytes], distinct: int, n_chars: float) -> list[int]:
    """A level for each statistic of one text."""
    size, count = max(1, len(data)), max(1, len(words))
    lines = data.split(b"\n")
    share = lambda chars: _level((len(data) - len(data.translate(None, chars))) / size)
    scale = lambda value: int(min(LEVELS - 1, np.log2(1 + max(0.0, value))))
    return [
        share(_CAPITALS),
        share(_DIGITS),
        share(_STOPS),
        share(_MARKS),
        _level(1 - distinct / count),
        _level(1 - len(set(lines)) / len(lines)),
        _level(sum(map(bytes.__eq__, words, words[1:])) / count),
        _level(sum(map(bytes.isupper, words)) / count),
        scale(len(data) / count),
        scale(count / len(lines)),
        scale(count),
        0 if n_chars != n_chars else scale(n_chars),
    ]


def features(texts: list[str | None], n_chars: list[float]) -> Sparse:
    """Features of whole texts; a null text counts as empty, a null length has a level of its own."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    words = [d.split() for d in data]
    counts = np.array([*map(len, words)], dtype=np.int64)
    flat = np.array([*itertools.chain.from_iterable(words), b""], dtype=object)[:-1]
    buckets = (pd.util.hash_array(flat, categorize=False) % np.uint64(WORD_BUCKETS)).astype(np.int64) if len(flat) else np.empty(0, np.int64)
    keys, times = np.unique(np.repeat(np.arange(len(data)), counts) * WORD_BUCKETS + buckets, return_counts=True)
    rows, ids = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    norms = np.sqrt(np.bincount(rows, times.astype(float) ** 2, len(data)))
    levels = np.array([_structure(d, w, len(set(w)), c) for d, w, c in zip(data, words, n_chars)], dtype=np.int64).reshape(-1, STATISTICS)
    levels += WORD_BUCKETS + np.arange(STATISTICS) * LEVELS
    return Sparse(
        np.r_[rows, np.repeat(np.arange(len(data)), STATISTICS)],
        np.r_[ids, levels.ravel()],
        np.r_[times / norms[rows], np.full(levels.size, 0.5)],
        len(data),
    )


def fit(x: Sparse, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, seed: int = 7) -> Model:
    """Fit by Adam on the logistic loss with a small weight decay; ``x`` has its rows in order."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.02, 0.98)
    model = Model(float(np.log(share / (1 - share))), np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, FACTORS)))
    table = np.column_stack([model.weights, model.factors])
    ids, values = x.ids, x.values
    starts = np.searchsorted(x.rows, np.arange(x.n + 1))
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        shuffled = rng.permutation(x.n)
        for at in range(0, x.n, batch):
            docs = shuffled[at : at + batch]
            sizes = starts[docs + 1] - starts[docs]
            take = np.repeat(starts[docs] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            part = Sparse(np.repeat(np.arange(len(docs)), sizes), ids[take], values[take], len(docs))
            model.weights, model.factors = table[:, 0], table[:, 1:]
            margin, sums = _interactions(model, part)
            error = (1 / (1 + np.exp(-(model.bias + margin))) - labels[docs]) / len(docs)
            slope = error[part.rows] * part.values
            grad = 1e-5 * table
            grad[:, 0] += np.bincount(part.ids, slope, FEATURES)
            for f in range(FACTORS):
                pull = slope * (sums[part.rows, f] - model.factors[part.ids, f] * part.values)
                grad[:, f + 1] += np.bincount(part.ids, pull, FEATURES)
            step += 1
            first += 0.1 * (grad - first)
            second += 0.001 * (grad**2 - second)
            table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model.bias -= rate * error.sum()
    model.weights, model.factors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def fit_on(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> Model:
    """Fit on documents (doc_id, text, n_chars) that ``labels`` (doc_id, label 0 or 1) covers.

    At most ``max_rows`` labelled documents are used.  Their features are made where the
    texts lie; only those reach the driver.  Without any label every document scores 0.5.
    """
    ship_by_value(__name__)
    chosen = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars")).join(F.broadcast(chosen), "doc_id")

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = features(part["text"].tolist(), part["n_chars"].tolist())
            at = np.searchsorted(np.sort(x.rows), np.arange(1, x.n))
            order = np.argsort(x.rows, kind="stable")
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "ids": np.split(x.ids[order], at), "vals": np.split(x.values[order], at)})

    made = sample.mapInPandas(rows, "doc_id bigint, label int, ids array<int>, vals array<float>").toPandas().sort_values("doc_id")
    if made.empty:
        return Model(0.0, np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    sizes = made["ids"].map(len).to_numpy()
    x = Sparse(np.repeat(np.arange(len(made)), sizes), np.concatenate(made["ids"].tolist()), np.concatenate(made["vals"].tolist()), len(made))
    return fit(x, made["label"].to_numpy(float))


def score(model: Model) -> Callable[[Column, Column], Column]:
    """A column function of (text, n_chars as double): the probability of good quality, from 0 to 1."""
    ship_by_value(__name__)

    @pandas_udf("double")
    def probability(texts: pd.Series, n_chars: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 1000):
            x = features(texts.iloc[at : at + 1000].tolist(), n_chars.iloc[at : at + 1000].tolist())
            out.append(1 / (1 + np.exp(-np.clip(model.margins(x), -500, 500))))
        return pd.Series(np.concatenate([*out, np.empty(0)]))

    return probability
