"""Quality rules: fixed limits on a text's counts, then boosted trees.

The trees learn from labelled documents which mixtures of document statistics
make text poor. Where more of a statistic can only be worse, such as signs or
repeated words, the score is held monotone in it. For scoring, the trees are
flattened into arrays of nodes, and all documents of a batch walk down a tree
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.labelled import labelled_sample
from plumbline.llm.text_stats import COUNTS, FEATURES, text_rows

# Labelled documents to learn from.
SAMPLE_ROWS = 12_000
TREES = 40
DEPTH = 4
BINS = 32
LEARNING_RATE = 0.2
LEAF_ROWS = 20
LEAF_PENALTY = 1.0
# A text is dropped if good quality is less likely than this.
THRESHOLD = 0.3
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
FALLING = ("symbols", "exclamations", "repeated_words", "repeated_lines", "commonest_word", "bare_signs")
SLOPES = np.array([-1 if name in FALLING else 0 for name in FEATURES])


class Forest(NamedTuple):
    """Trees of equal depth, a row of nodes each; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(x), int)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += values[node - len(features)]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def _grow(binned: np.ndarray, edges: np.ndarray, gradient: np.ndarray, weight: np.ndarray, slopes: np.ndarray):
    """One tree, level by level. Bounds passed down keep constrained splits in order below them too."""
    n_features, inner = binned.shape[1], 2**DEPTH - 1
    features, limits = np.zeros(inner, int), np.full(inner, np.inf)
    cuts = np.full(inner, BINS)  # a node that isn't split sends all rows left
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), int)
    step = lambda g, h: g / (h + LEAF_PENALTY)
    for level in range(DEPTH):
        first, width = 2**level - 1, 2**level
        cells = ((node - first)[:, None] * n_features + np.arange(n_features)) * BINS + binned
        shape, size = (width, n_features, BINS), width * n_features * BINS
        g, h, n = (
            np.bincount(cells.ravel(), np.repeat(v, n_features), size).reshape(shape).cumsum(2)
            for v in (gradient, weight, np.ones(len(binned)))
        )
        g_all, h_all, n_all = g[..., -1:], h[..., -1:], n[..., -1:]
        bounds = low[first : first + width, None, None], high[first : first + width, None, None]
        left, right = np.clip(step(g, h), *bounds), np.clip(step(g_all - g, h_all - h), *bounds)
        gain = g * left - (h + LEAF_PENALTY) * left**2 / 2 + (g_all - g) * right - (h_all - h + LEAF_PENALTY) * right**2 / 2
        whole = np.clip(step(g_all, h_all), *bounds)
        gain -= g_all * whole - (h_all + LEAF_PENALTY) * whole**2 / 2
        gain[(n < LEAF_ROWS) | (n_all - n < LEAF_ROWS) | ((right - left) * slopes[:, None] < 0)] = 0
        best = gain.reshape(width, -1).argmax(1)
        for i, (feature, cut) in enumerate(zip(best // BINS, best % BINS)):
            at = first + i
            low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
            if gain[i, feature, cut] > 1e-6:
                features[at], limits[at], cuts[at] = feature, edges[feature, cut], cut
                if slopes[feature]:
                    middle = (left[i, feature, cut] + right[i, feature, cut]) / 2
                    (high if slopes[feature] > 0 else low)[2 * at + 1] = middle
                    (low if slopes[feature] > 0 else high)[2 * at + 2] = middle
        node = 2 * node + 1 + (binned[np.arange(len(binned)), features[node]] > cuts[node])
    leaves = np.clip(
        step(np.bincount(node - inner, gradient, inner + 1), np.bincount(node - inner, weight, inner + 1)), low[inner:], high[inner:]
    )
    return features, limits, leaves * LEARNING_RATE, node - inner


def train_forest(x: np.ndarray, labels: np.ndarray, slopes: np.ndarray = SLOPES) -> Forest:
    """Boosted trees for the likelihood of label 1; ``slopes`` says where it may only rise (1) or fall (-1)."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    # A row goes left if its value is at most the limit; the last bin has none.
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:], axis=0).T
    binned = np.column_stack([np.searchsorted(e[:-1], v) for e, v in zip(edges, x.T)])
    margin, trees = np.full(len(x), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        *tree, leaf = _grow(binned, edges, labels - p, p * (1 - p), slopes)
        margin = margin + tree[2][leaf]
        trees.append(tree)
    return Forest(base, *(np.stack(part) for part in zip(*trees)))


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with a struct ``rules`` of each text's counts and verdict.

    It holds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one, blank ones aside),
    ``n_repeat_words`` (words in three-word windows that the text repeats),
    ``base_failed`` (too few words, or too many repeated ones), ``score`` (how
    likely the trees find good quality) and ``kept``. NULL and empty texts fail.
    The trees learn from at most ``SAMPLE_ROWS`` labelled documents; without any,
    the fixed limits decide alone.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, id_col, text_col)

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_rows(texts)[1]))

    learned = sample.select(stats("text").alias("stats"), "label").toPandas()
    forest = train_forest(np.stack(learned["stats"]), learned["label"].to_numpy(float)) if len(learned) else None
    fields = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{fields}, base_failed boolean, score double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts, features = text_rows(texts)
            out = pd.DataFrame(counts, columns=COUNTS)
            repeated = 100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"]
            out["base_failed"] = (out["n_words"] < FEWEST_WORDS) | repeated
            out["score"] = forest.scores(features) if forest else 1.0
            out["kept"] = ~out["base_failed"] & (out["score"] >= THRESHOLD)
            yield out

    return docs.withColumn("rules", judge(F.col(f"`{text_col}`")))
