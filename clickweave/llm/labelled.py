"""Labelled training rows: a bounded, repeatable sample of them, and a
logistic curve that turns raw scores into probabilities."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row, 0 to folds - 1, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """doc_id, text and label of at most per_class documents for each of 0 and 1.

    Ids are taken in hash order, so the sample repeats and does not depend on
    how rows are stored. The chosen ids, 2 * per_class at most, are broadcast:
    documents are scanned once and never shuffled.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
                   .groupBy("doc_id").agg(F.max(label).alias("label")))
    picks = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for v in (0, 1)]
    chosen = F.broadcast(reduce(DataFrame.unionAll, picks))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def label_share(labels: DataFrame, label: str) -> float:
    """Share of label 1 among all labelled rows; one half without any."""
    ones, rows = labels.where(F.col(label).isin(0, 1)).agg(F.sum(label), F.count(label)).first()
    return (ones + 0.5) / (rows + 1) if rows else 0.5


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 1e-2) -> np.ndarray:
    """Weights, intercept last, of a logistic regression by Newton steps.

    Rows are weighted so that label 1 makes up ``share`` of the total, whatever
    the sample's own mix. Without both classes only the intercept is set.
    """
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log(share / (1 - share))
    if not len(y) or y.min() == y.max():
        return w
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-9
    for _ in range(50):
        p = logistic(x @ w)
        slope = x.T @ (weight * (y - p)) - penalty * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
