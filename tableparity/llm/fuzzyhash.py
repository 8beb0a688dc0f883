"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last eight bytes decides where a text is cut, so an edit moves only the
cuts near it. Each chunk adds one mark, of two characters, to the signature. The block size (the mean chunk length, a power of two) follows the
text's length, to give about 32 to 64 chunks; a second signature at twice the block size makes texts comparable
whose lengths differ by up to a factor of about two. Repeated lines may hold no cut at all at these sizes, so
signatures at smaller ones follow until most of the text is cut. Surplus chunks, of which repeated lines have many, are merged over equal
stretches of the text, so no signature is long.

Two fingerprints are compared by the edit distance of their signatures at the block sizes that both have.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Chunks that the block size aims at, and marks of a signature, at most.
LENGTH, LONGEST = 64, 128
#: A text is cut well enough if chunks of at most this share of it make up so much of it.
SMALL, COVERED = 1 / 8, 0.75
#: Marks in a row that two signatures must share to count as alike at all; fewer in short ones.
COMMON = 6
#: Chunks below which signatures say nothing, unless each is a single byte.
FEW = 4
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_TABLE = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
_FACTOR = 0x9E3779B1


def _rolling(raw: bytes) -> np.ndarray:
    """A hash of the eight bytes up to each position, from sums over two, four and eight of them."""
    out = _TABLE[np.frombuffer(raw, np.uint8)]
    factor = _FACTOR
    for step in (1, 2, 4):
        out[step:] = out[step:] + out[:-step] * np.uint32(factor)
        factor = factor * factor % 2**32
    return out ^ (out >> np.uint32(15))


def _signature(raw: bytes, cuts: list[int]) -> str:
    chunks = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    if len(chunks) > LONGEST:
        # What repeats gives the same mark however many times a stretch holds it.
        stretches: dict[int, set[int]] = {}
        for start, chunk in zip(cuts, chunks, strict=False):
            stretches.setdefault(start * LONGEST // len(raw), set()).add(chunk)
        chunks = [chunk if len(held) == 1 else zlib.crc32(repr(sorted(held)).encode()) for held in stretches.values() for chunk in [min(held)]]
    return "".join(_ALPHABET[c & 63] + _ALPHABET[c >> 6 & 63] for c in chunks)


def fingerprint(text: str | None) -> str:
    """The text's length in bytes, its largest block size in bits, and its signatures from that size down, joined by colons."""
    raw = (text or "").encode("utf-8", "replace")
    top = (len(raw) // LENGTH).bit_length() + 1
    rolled, signatures = _rolling(raw), []
    for bits in range(top, -1, -1):
        ends = np.flatnonzero((rolled & np.uint32((1 << bits) - 1)) == (1 << bits) - 1) + 1
        cuts = np.unique(np.concatenate([[0], ends, [len(raw)]]))
        signatures.append(_signature(raw, cuts.tolist()))
        sizes = np.diff(cuts)
        if bits < top and sizes[sizes <= max(1, SMALL * len(raw))].sum() >= COVERED * len(raw):
            break
    return ":".join([str(len(raw)), str(top), *signatures])


def _common_length(a: Sequence[str], b: Sequence[str]) -> int:
    """Length of the longest common subsequence, one machine word per row of the usual table."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _alike(one: str, two: str, size_a: int, size_b: int) -> float:
    """Likeness of two texts of the given sizes, whose signatures' marks stand for equal shares of them."""
    a, b = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (one, two))
    run = max(1, min(COMMON, len(a) // 4, len(b) // 4))
    runs = {tuple(a[i : i + run]) for i in range(len(a) - run + 1)}
    if not any(tuple(b[i : i + run]) in runs for i in range(len(b) - run + 1)):
        return 0.0
    # Insertions and deletions cost one each: the distance is what lies outside the common subsequence.
    shared = _common_length(a, b) * min(size_a / len(a), size_b / len(b))
    return min(1.0, 2 * shared / (size_a + size_b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if no block size is common to both."""
    if a == b:
        return 1.0
    (size_a, top_a, *own), (size_b, top_b, *others) = a.split(":"), b.split(":")
    of_b = dict(zip(range(int(top_b), -1, -1), others, strict=False))
    pairs = [(bits, x, of_b[bits]) for bits, x in zip(range(int(top_a), -1, -1), own, strict=False) if bits in of_b]
    # A few large chunks may agree by chance; single bytes don't.
    telling = [(x, y) for bits, x, y in pairs if min(len(x), len(y)) >= 2 * (FEW if bits else 1)]
    return max((_alike(x, y, int(size_a), int(size_b)) for x, y in telling), default=0.0)


def fingerprint_column(text: str = "text") -> Column:
    """The fingerprint of each text; a null text counts as empty."""

    @F.pandas_udf(T.StringType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x) for x in texts], dtype=object)

    return prints(F.col(text))


def with_next_text(docs: DataFrame, visit, schema: str) -> DataFrame:
    """Run `visit` over pairs of neighbours in descending order of `doc_id` (null ids last; after the last, the first).

    `visit` gets an iterator of (doc_id, text, next text) and yields rows of `schema` as tuples. The
    texts move once: ranges of ids go to one partition each, and the first document of a range also
    goes to the range before it. Only the range limits and first ids are collected, one each per partition.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    limits = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []))

    @F.pandas_udf(T.IntegerType())
    def range_of(ids: pd.Series) -> pd.Series:
        # Ranges count up as ids go down; null ids share the last one with the smallest.
        return pd.Series([len(limits) - (0 if i != i or i is None else bisect_left(limits, i)) for i in ids.tolist()], dtype="int32")

    placed = rows.withColumn("range", range_of("doc_id"))
    firsts = rows.select("doc_id", range_of("doc_id").alias("range")).groupBy("range").agg(F.max("doc_id").alias("first"))
    heads = sorted((r.range, r.first) for r in firsts.collect())
    # The first document of each range is the last neighbour of the range before; the very first, of the last.
    guests = [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)]
    visits = spark.createDataFrame(guests, "guest long, host int")
    lent = rows.join(F.broadcast(visits), F.col("doc_id").eqNullSafe(F.col("guest"))).select(
        "doc_id", "text", F.col("host").alias("range"), F.lit(1).alias("lent"))
    together = placed.select("doc_id", "text", "range", F.lit(0).alias("lent")).union(lent)
    ordered = together.repartitionById(len(limits) + 1, F.col("range")).sortWithinPartitions(
        "range", "lent", F.desc_nulls_last("doc_id"), "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        held = None
        for batch in batches:
            for doc_id, text, place, borrowed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[2] == place:
                    yield held[0], held[1], text
                held = None if borrowed else (doc_id, text, place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for row in visit(pairs(batches)):
            found.append(row)
            if len(found) == 1000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    names = [f.split()[0] for f in schema.split(", ")]

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)

    return ordered.mapInArrow(run, schema)


def replace_second_half(text: str, other: str) -> str:
    """`text` with its last half (rounded down) replaced by as much of the start of `other`, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]
