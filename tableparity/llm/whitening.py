"""Whitening of embeddings: principal directions of a corpus, scaled to variance one.

The vectors hold whole numbers, so that their covariance can be summed up exactly on the executors, around a
whole number near each mean. Its eigenvectors are first found in single precision and then corrected in extended
precision by the matrix-multiplication iteration of Ogita and Aishima, which doubles the correct digits each time.
Where eigenvalues lie so close together that the iteration can't tell them apart, the small problem within their
cluster is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableparity.session import materialize

#: Corrections at most; from single precision, three reach the last digit.
STEPS = 12
#: Corrections below this are rounding.
DONE = 1e-17
#: Share of the largest eigenvalue below which a direction has no variance.
FLAT = 1e-14


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """Whole numbers whose results stay below `largest`: as they are if that fits 64 bits, else without a limit."""
    return x if largest < 1 << 62 else x.astype(object)


def _entries(values: np.ndarray) -> pa.RecordBatch:
    """A matrix as rows: its upper half with rows and columns, and numbers as text, which has no limit."""
    i, j = np.triu_indices(*values.shape[:1], m=values.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(list(map(str, values[i, j].tolist())))], names=["i", "j", "value"])


def _sum_entries(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], width: int, kind: str, shape: tuple[int, int]) -> np.ndarray:
    """The sum of a matrix that `partial` makes of many vectors at a time; only its entries are collected."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(_matrix(batch.column("vector"), width)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield _entries(total)

    entries = vectors.select("vector").mapInArrow(sums, "i long, j long, value string")
    out = np.zeros(shape, object)
    for i, j, value in entries.groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect():
        out[i, j] = value if kind == "double" else int(value)
        if i < shape[1] and j < shape[0]:
            out[j, i] = out[i, j]
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    matrix = matrix.astype(np.longdouble)
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    for _ in range(STEPS):
        off = one - x.T @ x
        inner = x.T @ matrix @ x
        # Rounding that isn't symmetric would be divided by small gaps and bend the vectors apart.
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(off))
        # Eigenvalues that lie closer than this can't be told apart by the current vectors.
        unclear = 2 * (_norm(inner - np.diag(values)) + _norm(matrix) * (_norm(off) + DONE))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= unclear
        change = np.where(close, off / 2, (inner + off * values[None, :]) / np.where(close, 1, gaps))
        x = x + x @ change
        if np.abs(change).max(initial=0) < DONE:
            break
        order = np.argsort(values)
        starts = np.flatnonzero(np.diff(values[order], prepend=-np.inf) > unclear)
        for cluster in np.split(order, starts[1:]):
            if len(cluster) > 1:
                x[:, cluster] = _solve_cluster(matrix, _orthogonal(x[:, cluster]), values[cluster].mean())
    values = np.diag(x.T @ matrix @ x)
    order = np.argsort(-values)
    return values[order], x[:, order]


def _norm(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix**2).sum()))


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit vectors made exactly so."""
    for _ in range(3):
        x = x @ (3 * np.eye(x.shape[1], dtype=x.dtype) - x.T @ x) / 2
    return x


def _solve_cluster(matrix: np.ndarray, x: np.ndarray, centre: np.longdouble) -> np.ndarray:
    """Turn the vectors of close eigenvalues within their span, so that each follows one eigenvalue's direction."""
    small = x.T @ (matrix @ x - centre * x)
    size = np.abs(small).max()
    # What is left of a multiple eigenvalue is rounding, and any of its vectors will do.
    if size <= DONE * max(abs(centre), 1e-300):
        return x
    return _orthogonal(x @ np.linalg.eigh((small / size).astype(float))[1].astype(np.longdouble))


def whiten(rows: DataFrame, most: int = 16, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The whitened form of each row's vector of whole numbers: at most `most` numbers, by falling variance.

    Each distinct vector counts once for means and variances. Rows have the columns `vec_id`, `whitened` and
    `deviation` (the exact sum over dimensions of the squares of n * entry - total), and what is the same for all: `n`
    distinct vectors, `explained`, each component's share of the total variance, and `identity_error`, by how much
    the distinct vectors' whitened covariance differs from the identity at most.

    Rows with a null or unusable vector are left out, shorter vectors filled up with zeros. Directions
    without variance give no component, so equal vectors have none. Null ids and repeated rows are kept; other columns play no part.
    """
    usable_rows = rows.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    fitted = materialize(usable_rows.select("vector").distinct(), "whitening")
    n, width = fitted.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    totals = _sum_entries(fitted, lambda x: _exact(x, len(x) * int(np.abs(x).max(initial=0))).sum(0, keepdims=True), width, "decimal(38,0)", (1, width))[0]
    centre = np.array([int(t) // max(n, 1) for t in totals], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        x = _exact(x, len(x) * int(np.abs(x).max(initial=0)) ** 2)
        return x.T @ x

    left = np.array([int(t) - n * int(c) for t, c in zip(totals, centre, strict=True)], object)
    squares = _sum_entries(fitted, products, width, "decimal(38,0)", (width, width))
    # Exact up to here: n * n times the covariance.
    covariance = (n * squares - np.outer(left, left)).astype(np.longdouble) / (np.longdouble(n or 1) ** 2)
    values, vectors = eigenvectors(covariance)
    kept = int((values[:most] > FLAT * max(values.max(initial=0), 0)).sum())
    turn = (vectors[:, :kept] / np.sqrt(values[:kept])).astype(float)
    mean = (left.astype(np.longdouble) / (n or 1)).astype(float)
    explained = [float(v / np.trace(covariance)) for v in values[:kept]]

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean) @ turn

    covered = _sum_entries(fitted, lambda x: whitened(x).T @ whitened(x), width, "double", (kept, kept)).astype(float) / (n or 1)
    error = float(np.abs(covered - np.eye(kept)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            far = x - centre
            far = _exact(far, width * (n * (int(np.abs(far).max(initial=0)) + 1)) ** 2)
            deviation = ((far * n - left.astype(far.dtype)) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(list(whitened(x)), pa.list_(pa.float64())), pa.array(list(map(str, deviation.tolist())), pa.string())],
                names=["vec_id", "whitened", "deviation"])

    schema = f"vec_id {usable_rows.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation string"
    return usable_rows.mapInArrow(project, schema).select(
        "vec_id", "whitened", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.lit(n).cast("long").alias("n"),
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
