"""Labelled texts for fitting classifiers: a held-out fold and a bounded training sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned (null ids included)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most `limit` labelled documents outside the held-out fold.

    The sample is the smallest hashes of the ids, so it is uniform and repeatable. Ids with a null
    label, or with two different ones, are left out. Only the chosen ids (at most `limit`) are
    broadcast, so the texts are read once and never shuffled.
    """
    ids = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_line(margin: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels; the ridge keeps separable samples finite."""
    unit = float(np.abs(margin).mean()) or 1.0
    x = np.column_stack([margin / unit, np.ones_like(margin)])
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag([ridge, 1e-3])
        step = np.linalg.solve(hess, x.T @ (label - p) - np.array([ridge, 1e-3]) * w)
        w = w + step / max(1.0, float(np.abs(step).max()))
    return max(float(w[0]), 1e-3) / unit, float(w[1])
