"""Text quality by positive-unlabelled learning.

Trusted good texts and plain unlabelled web text are enough to learn from: the classifier
minimises the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_web[loss(-)] - prior * E_good[loss(-)])

where `prior` is the estimated share of good texts on the web. The second term estimates the risk
on bad texts without ever seeing one marked as bad; keeping it from going below zero stops the
model from overfitting. With the squared loss, the risk of a linear model depends on the web only
through the means and products of its features. These are summed over all documents in one pass,
as whole numbers, so the model is the same however the documents are partitioned.

A text is described by how its kinds of characters follow each other (letters, digits, separators,
symbols), by its length and by how much it repeats itself, so the features work in any language and
have a fixed size.

Labels of bad texts serve two ends outside the risk: the prior is the share of good texts among the
labelled ones, which were not picked for their quality, and the final line turns margins into
probabilities.

Null texts count as empty; an empty text gets a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.llm.labels import fit_line, sigmoid, training_texts

#: Labelled texts that a model is fitted on at most.
SAMPLE = 20_000

KINDS = 16
#: The kind of each byte: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 line break, 5 sentence
#: end, 6 comma, 7 other ASCII sign, 8 to 13 single signs that markup and spam repeat, 14 first
#: and 15 further bytes of other characters.
_KIND = np.full(256, 7, np.uint8)
for _codes, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2),
                      (b" \t", 3), (b"\r\n", 4), (b".?;:", 5), (b",", 6), (b"!", 8), (b"|", 9), (b"*", 10),
                      (b"#$%&", 11), (b"<>{}[]=/\\", 12), (b"_-~+", 13)):
    _KIND[list(_codes)] = _kind
_KIND[0xC0:] = 14
_KIND[0x80:0xC0] = 15
_KIND_TABLE = _KIND.tobytes()
WIDTH = KINDS * KINDS + 5


def features(texts: list[str]) -> np.ndarray:
    """One row per text: square-rooted shares of adjacent character kinds, then length and repetition."""
    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = text.encode("utf-8", "replace")
        if len(raw) > 1:
            kinds = np.frombuffer(raw.translate(_KIND_TABLE), np.uint8)
            pairs = np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
            row[: KINDS * KINDS] = np.sqrt(pairs / (len(raw) - 1))
        words = raw.split()
        lines = raw.splitlines()
        row[-5] = sum(map(eq, words, words[1:])) / max(1, len(words))
        row[-4] = np.log1p(len(words)) / 10
        row[-3] = len(set(words)) / max(1, len(words))
        row[-2] = len(set(lines)) / max(1, len(lines))
        row[-1] = min(1.0, len(raw) / max(1, len(words)) / 20)
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features, and the line that turns its output into a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.margins(features(texts)) + self.offset)


#: Features are rounded to this part of one before they are multiplied and summed.
GRAIN = 4096
#: Texts whose features are held at a time.
BATCH = 4096
_UPPER = np.triu_indices(WIDTH + 1)


@dataclass(frozen=True)
class Moments:
    """Means of texts' features and of the products of each two."""

    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        return cls(x.mean(0), x.T @ x / len(x))

    def standardised(self, mean: np.ndarray, scale: np.ndarray) -> Moments:
        shift = np.outer(self.mean, mean)
        return Moments((self.mean - mean) / scale, (self.products - shift - shift.T + np.outer(mean, mean)) / np.outer(scale, scale))

    def risk(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """(Q, q) of the mean loss (side - output)^2 / 4 over the texts; side is 1 for calling them good, -1 for bad.

        For the model v (weights, then bias) it is v'Qv / 2 - q'v + 1/4.
        """
        mean = np.append(self.mean, 1.0)
        return np.vstack([np.column_stack([self.products, self.mean]), mean]) / 2, side * mean / 2


def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of each two features of the column `text`; a constant feature gives the plain sums and the count."""
    total = np.zeros((WIDTH + 1, WIDTH + 1))
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            texts = [text or "" for text in batch.column("text").slice(start, BATCH).to_pylist()]
            # Whole numbers in doubles: exact, and fast to multiply.
            x = np.column_stack([np.rint(features(texts).astype(float) * GRAIN), np.ones(len(texts))])
            total += x.T @ x
    sums = total[_UPPER].astype(np.int64)
    seen = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["cell", "total"])


def web_moments(docs: DataFrame) -> Moments | None:
    """The moments of all texts; None if there are none."""
    cells = docs.select("text").mapInArrow(sum_products, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    upper = np.zeros(len(_UPPER[0]))
    for row in cells.collect():
        upper[row.cell] = row.total
    if not upper[-1]:
        return None
    full = np.zeros((WIDTH + 1, WIDTH + 1))
    full[_UPPER] = upper / upper[-1]
    return Moments(full[:-1, -1] / GRAIN, (full + np.triu(full, 1).T)[:-1, :-1] / GRAIN**2)


def fit_non_negative_risk(good: Moments, web: Moments, prior: float, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias with the smallest non-negative risk.

    max(0, bad) is the largest share * bad for a share from 0 to 1. For each share the risk is a convex
    quadratic, solved directly; the sought share is 1, or else the one whose solution has no risk on bad texts.
    """
    (good_q, good_plus), (_, good_minus) = good.risk(1), good.risk(-1)
    web_q, web_minus = web.risk(-1)
    bad_q, bad_line, bad_fixed = web_q - prior * good_q, web_minus - prior * good_minus, (1 - prior) / 4
    ridge = decay * np.eye(len(good_plus))

    def solve(share: float) -> tuple[np.ndarray, float]:
        v = np.linalg.solve(prior * good_q + share * bad_q + ridge, prior * good_plus + share * bad_line)
        return v, v @ bad_q @ v / 2 - bad_line @ v + bad_fixed

    v, bad = solve(1.0)
    low, high = 0.0, 1.0
    while bad < 0 and high - low > 1e-9:
        middle = (low + high) / 2
        v, risk = solve(middle)
        low, high = (middle, high) if risk > 0 else (low, middle)
    return v[:-1], float(v[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on all texts as the web, and on at most `sample` labelled ones outside the held-out fold.

    Without labels of both kinds the model scores every text alike.
    """
    marked = training_texts(docs, labels, "quality", sample).select("label", _features_of("text").alias("x")).collect()
    label = np.array([row.label for row in marked], float)
    web = web_moments(docs) if 0 < label.sum() < len(label) else None
    if web is None:
        flat = np.zeros(WIDTH)
        return QualityModel(flat, flat + 1, flat, 0.0, 1.0, 0.0)
    x = np.array([np.frombuffer(row.x, np.float32) for row in marked]).astype(float)
    mean = web.mean
    scale = np.sqrt(np.maximum(np.diag(web.products) - mean**2, 0)) + 1e-2
    x = (x - mean) / scale
    weights, bias = fit_non_negative_risk(Moments.of(x[label > 0]), web.standardised(mean, scale), float(label.mean()))
    slope, offset = fit_line(x @ weights + bias, label)
    return QualityModel(mean, scale, weights, bias, slope, offset)


@F.pandas_udf(T.BinaryType())
def _features_of(texts: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for row in features(list(texts.fillna("")))], dtype=object)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that the text is good."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts.fillna(""))), dtype="float64")

    return score(F.col(text))
