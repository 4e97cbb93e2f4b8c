"""What the text classifiers share: learning rows, Adam and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: int = 0) -> Column:
    """Documents kept for evaluation: a fifth, by a checksum of doc_id.  A
    null doc_id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents that are
    not held out, picked by a hash of doc_id.  The picked labels are at most
    ``most`` short rows, so they may be broadcast."""
    picked = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


class Adam:
    """Adam over a dict of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = {"w": np.zeros(x.shape[1])}
    adam = Adam(weights, 0.05)
    for _ in range(steps if len(x) else 0):
        adam.step({"w": x.T @ (sigmoid(x @ weights["w"]) - labels) / len(x) + 1e-4 * weights["w"]})
    return weights["w"]
