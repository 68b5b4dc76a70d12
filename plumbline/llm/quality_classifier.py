"""Text quality by kernel ridge regression on document statistics.

Random Fourier features turn a document's statistics into cosines whose inner
products approximate a Gaussian kernel. Every partition of the labelled
documents sums its part of the normal equations, so only small matrices
travel. Their ridge solution scores documents, and an isotonic curve, fitted
on labelled documents that the equations left out, makes scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.labelled import in_fold, labelled_sample
from plumbline.llm.storage import stored
from plumbline.llm.text_stats import text_rows

# Labelled documents to learn from; every fourth fits the isotonic curve.
SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 12
COSINES = 256
RIDGE = 1e-3
THRESHOLD = 0.3


class FourierFeatures(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        cosines = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(x))])


def fourier_features(mean: np.ndarray, spread: np.ndarray, cosines: int = COSINES, seed: int = 7) -> FourierFeatures:
    """Waves drawn for a kernel as wide as standardised rows are usually apart."""
    draw = np.random.default_rng(seed)
    waves = draw.normal(size=(len(mean), cosines)) / np.sqrt(2 * len(mean))
    return FourierFeatures(mean, np.where(spread > 1e-9, spread, 1.0), waves, draw.uniform(0, 2 * np.pi, cosines))


def isotonic_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score levels and the non-decreasing share of label 1 at each (pool adjacent violators)."""
    levels, at = np.unique(scores, return_inverse=True)
    blocks: list[list[float]] = []  # sum of labels, rows, levels
    for total, rows in zip(np.bincount(at, labels), np.bincount(at)):
        blocks.append([total, rows, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    # One row of either label is added to each block, in the base rate's proportion.
    base = labels.mean() if len(labels) else 0.5
    shares = [(total + base) / (rows + 1) for total, rows, _ in blocks]
    return levels, np.maximum.accumulate(np.repeat(shares, [int(b[2]) for b in blocks]))


class QualityModel(NamedTuple):
    features: FourierFeatures
    weights: np.ndarray
    levels: np.ndarray
    shares: np.ndarray

    def scores(self, texts) -> np.ndarray:
        return np.interp(self.features(text_rows(texts)[1]) @ self.weights, self.levels, self.shares)


def _normal_equations(features: FourierFeatures):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(features.phases) + 1
        gram = np.zeros((size, size + 1))
        for batch in batches:
            x = features(np.stack(batch["stats"]))
            gram += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"gram": [gram.tobytes()]})

    return run


def fit_quality(sample: DataFrame) -> QualityModel | None:
    """Fits ``id, text, label`` rows, a bounded sample; ``None`` for an empty one."""

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_rows(texts)[1]))

    rows = stored(
        sample.repartition(SAMPLE_PARTS, "id").select(
            stats("text").alias("stats"), "label", in_fold("id", 4, 1).alias("calibrates")
        ),
        "quality-sample",
    )
    each = rows.select(F.posexplode("stats").alias("feature", "value")).groupBy("feature")
    spread = each.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")).orderBy("feature").collect()
    if not spread:
        return None
    features = fourier_features(np.array([r["mean"] for r in spread]), np.array([r["spread"] for r in spread]))
    size = COSINES + 1
    # One matrix per partition of the sample, at most SAMPLE_PARTS of half a megabyte.
    parts = rows.where("not calibrates").mapInPandas(_normal_equations(features), "gram binary").collect()
    gram = sum((np.frombuffer(p["gram"]).reshape(size, size + 1) for p in parts), np.zeros((size, size + 1)))
    ridge = RIDGE * max(gram[-1, -2], 1.0) * np.eye(size)
    ridge[-1, -1] = 1e-9
    weights = np.linalg.solve(gram[:, :-1] + ridge, gram[:, -1])
    held = rows.where("calibrates").toPandas()
    if held.empty:
        return QualityModel(features, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    curve = isotonic_curve(features(np.stack(held["stats"])) @ weights, held["label"].to_numpy(float))
    return QualityModel(features, weights, *curve)


def quality_scores(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely a text has label 1.

    Learns from a sample of at most ``SAMPLE_ROWS`` labelled documents. NULL
    and empty texts are scored as texts without words. Without any label every
    score is 0.5.
    """
    model = fit_quality(labelled_sample(docs, labels, label, SAMPLE_ROWS, id_col, text_col))
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts), dtype=float)

    return docs.withColumn("score", score(F.col(f"`{text_col}`")))
