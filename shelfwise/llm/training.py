"""Training samples for the text classifiers, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 20_000


def held_out(folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """True for the rows kept for evaluation: crc32 of the id as text, modulo `folds`, is `fold`.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                   max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """A training sample (text, label) of at most `max_docs` documents with distinct texts.

    `docs` has doc_id and text, `labels` doc_id and the column `label`; `usable` is a
    condition on doc_id. Rows without label or id are not used; of repeated label rows the
    largest label counts, of repeated documents the smallest text, and copies of one
    text count once, with the largest label. Documents are chosen by a hash of their id.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return (docs.filter(usable).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
            .groupBy("text").agg(F.max("label").alias("label")))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model; the last one is the intercept.

    With labels of one kind only, or none, the model answers with their smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.zeros(features.shape[1] + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
