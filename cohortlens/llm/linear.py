"""A small logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.02, steps: int = 30, counts: np.ndarray | float = 1.0
) -> np.ndarray:
    """Weights, the intercept last, by damped Newton steps; targets may be probabilities, and ``counts`` says how often each row stands."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        guess = sigmoid(design @ weights)
        slope = design.T @ ((guess - targets) * counts) + ridge * weights
        curve = (design * ((guess * (1 - guess) + 1e-6) * counts)[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 10 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def hash_share(column, share: float):
    """Whether a row is among about ``share`` (below 1) of all values of ``column``, picked by a 64-bit hash."""
    from pyspark.sql import functions as F

    return F.xxhash64(column, F.lit(5)) < int((share - 0.5) * 2**64)


def labelled_sample(docs, labels, label_col: str, id_col: str, limit: int, usable=None):
    """At most about ``limit`` documents with their label, picked by a hash of the id.

    The ids are picked before the texts are read, so the join sends a bounded table to
    the tasks.  Labels of a repeated id are averaged; NULL labels are left out.
    """
    from pyspark.sql import functions as F

    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("label")).dropna()
    if usable is not None:
        known = known.filter(usable(F.col("__id")))
    known = known.groupBy("__id").agg(F.avg("label").alias("label"))
    share = limit / max(known.count(), 1)
    if share < 1:
        known = known.filter(hash_share("__id", share))
    return docs.join(F.broadcast(known), F.col(id_col) == F.col("__id")).select("label", *docs.columns)
