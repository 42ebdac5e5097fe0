"""Quality classifier: boosted trees over document statistics.

``fit`` learns from a bounded sample of labelled documents. Features are
binned into histograms, each tree is grown level by level from the histograms'
gradient sums, and the finished trees are flat arrays, so a batch of documents
walks all trees with numpy indexing. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.session import bound_arrow_batches, ship_package

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
SPACE = b" \t\n\r\v\f"
PUNCTUATION = b".,;:!?'\"()-"
FEATURES = ("log_bytes", "log_words", "word_length", "upper_share", "digit_share", "symbol_share",
            "punctuation_share", "odd_quarter", "distinct_words", "top_word", "adjacent_repeats",
            "distinct_pairs", "log_line_length", "distinct_lines", "exclaimed_words", "sentence_words")


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def statistics(data: bytes | None) -> list[float]:
    """The values of ``FEATURES`` for one whole UTF-8 text; null counts as empty."""
    data = data or b""
    words = data.split()
    size, n = len(data), len(words)
    if not n:
        return [math.log1p(size)] + [0.0] * (len(FEATURES) - 1)
    inked = size - _count(data, SPACE)
    plain = LETTERS + DIGITS + SPACE + PUNCTUATION
    symbols = len(data.translate(None, plain))
    quarter = -(-size // 4)
    odd = max(len(part.translate(None, plain)) / len(part)
              for part in (data[i:i + quarter] for i in range(0, size, quarter)))
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        math.log1p(size), math.log1p(n), inked / n, _count(data, UPPER) / max(_count(data, LETTERS), 1),
        _count(data, DIGITS) / inked, symbols / inked, _count(data, PUNCTUATION) / inked, odd,
        len(counts) / n, max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / max(n - 1, 1), math.log1p(size / len(lines)),
        len(set(lines)) / len(lines), data.count(b"!") / n, data.count(b".") / n]


@dataclass
class BoostedTrees:
    """Trees as arrays of shape (trees, nodes) in heap order: node i's children are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += leaf[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
          rate: float = 0.15, smooth: float = 5.0) -> BoostedTrees:
    """Fit logistic boosting on histograms of ``bins`` quantile bins per feature.

    Without rows the model answers 0.5, with one class that class's smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, width = 2 ** depth - 1, rows.shape[1]
    model = BoostedTrees(math.log(share / (1 - share)), np.zeros((trees, inner), dtype=np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), depth)
    if len(labels) == 0:
        return model
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(width)], axis=1)
    total = np.full(len(rows), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            local = node - first
            best = np.full(many, 1e-9)
            for j in range(width):
                cell = local * bins + binned[:, j]
                g = np.bincount(cell, grad, many * bins).reshape(many, bins).cumsum(axis=1)
                h = np.bincount(cell, hess, many * bins).reshape(many, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth)
                        - g_all ** 2 / (h_all + smooth))[:, :len(edges[j])]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(many), cut] > best
                best = np.where(better, gain[np.arange(many), cut], best)
                model.feature[t, first:first + many][better] = j
                model.threshold[t, first:first + many][better] = edges[j][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + smooth)
        total += model.leaf[t, leaf]
    return model


def _statistics_of(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def udf(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)
    return udf(text.cast("binary"))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Learn ``labels(doc_id, quality)`` from the text of ``documents(doc_id, text)``.

    At most ``max_rows`` labelled rows are used, those with the smallest hash
    of their id; that bound is what lets the labels be broadcast and the
    features be fitted in one place. Labels that are null or have no document
    are ignored.
    """
    ship_package(documents.sparkSession)
    bound_arrow_batches(documents.sparkSession)
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label"))
              .where("_id is not null and _label is not null")
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    found = (documents.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(chosen), "_id")
             .select(_statistics_of(F.col("text")).alias("x"), "_label").toPandas())
    rows = np.array(found["x"].tolist(), dtype=float).reshape(len(found), len(FEATURES))
    # the arrival order of rows must not matter to sums of floats
    order = np.lexsort(np.column_stack([rows, found["_label"]]).T)
    return boost(rows[order], (found["_label"].to_numpy() > 0).astype(float)[order])


def score(text: Column, model: BoostedTrees) -> Column:
    """Probability from 0 to 1 that a document's label is 1; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def udf(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(x) for x in texts], dtype=float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.predict(rows))
    return udf(text.cast("binary"))
