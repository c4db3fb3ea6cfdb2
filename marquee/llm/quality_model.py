"""Score document quality with histogram gradient-boosted trees over document statistics.

The trees are complete and flattened into arrays, level by level, so that all
documents of a batch walk down a tree together in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import add_columns, byte_texts

# Groups of bytes whose shares of the text describe it.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t", b".", b",;:", b"!",
               b"?", b"#*$%&", b"|", b"<>{}[]=", bytes(range(128, 256))]
GROUP_OF = np.array([[b in group for b in range(256)] for group in BYTE_GROUPS], float).T
SIZES = 5


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of numbers per text; an empty text has zeros."""
    table = np.zeros((len(texts), len(BYTE_GROUPS) + SIZES))
    for row, text in zip(table, texts):
        words = text.split()
        if not words:
            continue
        lines = [line for line in text.split(b"\n") if line]
        row[:-SIZES] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ GROUP_OF / len(text)
        row[-SIZES:] = (np.log1p(len(words)), len(text) / len(words), len(set(words)) / len(words),
                        len(words) / len(lines), len(set(lines)) / len(lines))
    return table


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: inner nodes' features and limits, leaves' values, one row per tree."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, table: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        rows, total = np.arange(len(table)), np.full(len(table), self.start)
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (table[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(table: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least_weight: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; each split is the best between histogram bins.

    With no rows every score is 0.5; with one label only, close to that label.
    """
    inner = 2 ** depth - 1
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(label):
        return model
    edges = np.quantile(table, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges.T, table.T)], 1)
    cell = binned + np.arange(table.shape[1]) * bins
    total = np.full(len(label), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = label - chance, chance * (1 - chance)
        node = np.zeros(len(label), np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            sums = [np.bincount(cell[own].ravel(), np.repeat(x[own], table.shape[1]), table.shape[1] * bins)
                    .reshape(-1, bins).cumsum(1) for x in (slope, curve)]
            (left, weight), (all_left, all_weight) = sums, (s[:, -1:] for s in sums)
            gain = left ** 2 / (weight + 1) + (all_left - left) ** 2 / (all_weight - weight + 1) - all_left ** 2 / (all_weight + 1)
            gain[(weight < least_weight) | (all_weight - weight < least_weight)] = 0
            feature, cut = np.unravel_index(gain[:, :-1].argmax(), (table.shape[1], bins - 1))
            if gain[feature, cut] > 1e-9:
                model.feature[tree, at], model.limit[tree, at] = feature, edges[cut, feature]
            node[own] = 2 * at + 1 + (table[own, model.feature[tree, at]] > model.limit[tree, at])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += model.value[tree][leaf]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Fit on labelled documents: ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).

    Fits on a bounded sample, the first ``sample_rows`` labels in the order of
    their ids' hashes; only their statistics reach the driver. Null labels are left out.
    """
    sample = (labels.select("doc_id", "quality").filter("quality is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    # The sample's size is bounded by sample_rows.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = add_columns(chosen, "numbers array<double>", lambda batch: [list(statistics(byte_texts(batch.column("text"))))])
    data = rows.select("doc_id", "quality", "numbers").toPandas().sort_values(["doc_id", "quality"])
    table = np.array(data["numbers"].tolist(), float).reshape(len(data), len(BYTE_GROUPS) + SIZES)
    return fit_trees(table, data["quality"].to_numpy(float))


def add_quality(docs: DataFrame, model: Trees, least_score: float = 0.3) -> DataFrame:
    """Every row with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``least_score`` on).

    Null texts score as empty ones. Columns of these names in the input are replaced.
    """

    def describe(batch):
        score = model.score(statistics(byte_texts(batch.column("text"))))
        return [score, (score >= least_score).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", describe)
