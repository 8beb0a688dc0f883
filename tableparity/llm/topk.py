"""Exact top-k search by inner product, with vectors grouped by length.

Candidates lie in buckets of similar length, longest first; those of equal length are divided by their ids. What a query still needs (the score of
its k-th best find so far), divided by its own length and the longest in the bucket, is the least cosine
that a candidate must have: its local threshold. Above one, the query skips the bucket. If it is high, few
directions will do, and the query's largest coordinate rules out most candidates; if it is low,
only short candidates can be left out. Products of what remains are computed exactly.

Queries come in blocks of bounded size, each sent to all candidates; the candidates stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableparity.session import materialize

#: Queries in a block, candidates in a bucket, and longest candidates that give the first thresholds.
QUERY_BLOCK, BUCKET, LEADERS = 8192, 2048, 2048
#: Local cosine threshold from which a query prunes by coordinate rather than by length.
BY_COORDINATE = 0.7
#: Room for rounding in bounds; products themselves are exact up to 2^53.
SLACK = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


@dataclass
class Finds:
    """The best finds so far of each query: flat arrays by query number, best first."""

    query: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def none(cls) -> Finds:
        return cls(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> Finds:
        q, s, v = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((v, -s, q))
        q, s, v = q[order], s[order], v[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        return Finds(q[keep], s[keep], v[keep])

    def needed(self, n: int, k: int) -> np.ndarray:
        """The k-th best score of each query, minus infinity for those with fewer finds."""
        out = np.full(n, -np.inf)
        full = np.flatnonzero(np.arange(len(self.query)) - np.searchsorted(self.query, self.query) == k - 1)
        out[self.query[full]] = self.score[full]
        return out


def search_bucket(ids: np.ndarray, queries: np.ndarray, needed: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, vec_id) of all products in a bucket that reach what their query needs, its own row left out."""
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    lengths, vectors, vec_ids = lengths[order], vectors[order], vec_ids[order]
    own = np.sqrt((queries**2).sum(1))
    reach = own * lengths[0]
    local = np.divide(needed, reach, out=np.where(needed > 0, np.inf, -np.inf), where=reach > 0)
    found = []
    for q in np.flatnonzero((local >= BY_COORDINATE) & (local <= 1 + SLACK)):
        # Two directions whose cosines with an axis are a and b have a cosine of ab + sqrt((1 - aa)(1 - bb)) at most.
        axis = np.argmax(np.abs(queries[q]))
        a, b = queries[q, axis] / own[q], vectors[:, axis] / np.maximum(lengths, SLACK)
        most = a * b + np.sqrt(np.maximum(0, 1 - a * a) * np.maximum(0, 1 - b * b))
        left = np.flatnonzero(most * lengths * own[q] >= needed[q] * (1 - SLACK) - SLACK)
        scores = vectors[left] @ queries[q]
        good = scores >= needed[q]
        found.append((np.full(good.sum(), q), scores[good], vec_ids[left[good]]))
    rest = np.flatnonzero(local < BY_COORDINATE)
    if len(rest):
        least = np.divide(needed[rest], own[rest], out=np.full(len(rest), -np.inf), where=own[rest] > 0).min()
        near = np.searchsorted(-lengths, -(least * (1 - SLACK) - SLACK) if least > 0 else np.inf, side="right")
        scores = queries[rest] @ vectors[:near].T
        row, col = np.nonzero(scores >= needed[rest, None])
        found.append((rest[row], scores[row, col], vec_ids[col]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    q, s, v = (np.concatenate(x) for x in zip(*found, strict=True))
    other = ids[q] != v
    return q[other], s[other], v[other]


def top_products(vectors: DataFrame, is_query: Column, k: int, vector: str = "vector", vec_id: str = "vec_id") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's `k` highest inner products with other rows; ties go to smaller ids.

    `vector` holds whole numbers. Rows without an id or with an unusable vector take no part. Shorter
    vectors are filled up with zeros. A row is a query's own if it has its id; a repeated query id counts once, with its smallest vector.
    A query with fewer than `k` candidates gets them all.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(vec_id).isNotNull() & usable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = materialize(rows.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id"), "topk")
    asked = materialize(rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "topk")
    count, width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, buckets.agg(F.max(F.size("vector"))).first()[0] or 0)
    leaders = buckets.orderBy(F.desc("length"), "vec_id").limit(LEADERS).select("vec_id", "vector").collect()
    blocks = max(1, -(-count // (QUERY_BLOCK // 2)))
    answers = None
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        found = materialize(_search(buckets, chosen, leaders, width, k), "topk")
        answers = found if answers is None else answers.union(found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(buckets: DataFrame, chosen: list, leaders: list, width: int, k: int) -> DataFrame:
    ids = np.array([r.vec_id for r in chosen], np.int64)
    queries = _matrix([r.vector for r in chosen], width)
    first = np.full(len(ids), -np.inf)
    if len(ids) and leaders:
        lead = search_bucket(ids, queries, first, np.array([r.vec_id for r in leaders]), _matrix([r.vector for r in leaders], width))
        first = Finds.none().add(*lead, k).needed(len(ids), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finds, needed = Finds.none(), first
        for batch in batches:
            for at in range(0, batch.num_rows if len(ids) else 0, BUCKET):
                part = batch.slice(at, BUCKET)
                vec_ids = part.column("vec_id").to_numpy()
                reached = search_bucket(ids, queries, needed, vec_ids, _matrix(part.column("vector").to_pylist(), width))
                finds = finds.add(*reached, k)
                needed = np.maximum(first, finds.needed(len(ids), k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[finds.query]), pa.array(finds.vec_id), pa.array(finds.score.astype(np.int64))],
            names=["query_id", "vec_id", "score"])

    return buckets.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
