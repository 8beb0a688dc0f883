"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in more than half of the hashes of the text's
word shingles. Two documents are linked if their fingerprints differ in at most two bits, and
linked documents form a component.

Candidates come from pigeonring filtering. Cut a fingerprint into five segments in a ring. If two
fingerprints differ in at most two bits, some run of consecutive segments keeps within its share
of that budget at every length: two differences over five segments allow none in its first two
segments, and at most one in its first four. So the first two segments are equal, and so is the third
or the fourth. That makes ten keys of 38 or 39 equal bits, against 21 bits for plain pigeonhole
keys, and the few candidates left get the full comparison.

Equal fingerprints count once. Where many different fingerprints share a key, pairs within the
group would grow with its square. There each fingerprint is written down with all versions of it that have one bit
flipped: two fingerprints differ in at most two bits exactly if they have such a version (or one of
themselves) in common, and no version belongs to more than 65 fingerprints.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.llm.components import connected_components
from tableparity.session import materialize

BITS = 64
SEED = 42
#: Widths of the ring's segments, lowest bits first.
SEGMENTS = (13, 13, 13, 13, 12)
#: Different fingerprints under one key beyond which links are found by flipped bits, not in pairs.
CROWD = 64

_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_SLOT = np.arange(8, dtype=np.int64) * 256
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text: 0 if it has no words, from all its words if fewer than a shingle has."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))) or [b" ".join(words)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(grams), _CHUNK):
        part = grams[at : at + _CHUNK]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), "<u8", len(part))
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(), minlength=2048)
        ones += (counts.reshape(8, 256) @ _BIT_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(grams), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", shingle: int = 3) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return prints(F.col(text))


def _mask(*segments: int) -> int:
    bits = 0
    for s in segments:
        bits |= ((1 << SEGMENTS[s]) - 1) << sum(SEGMENTS[:s])
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ring_keys() -> list[int]:
    """Bit masks such that fingerprints with at most two differing bits are equal under one of them."""
    n = len(SEGMENTS)
    return [_mask(i, (i + 1) % n, (i + far) % n) for i in range(n) for far in (2, 3)]


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the different values of the long column `fp` that reach each other within `max_bits` bits.

    `max_bits` may be 0, 1 or 2. In crowded groups a link runs to one member of those that share a
    flipped version, which keeps every component whole.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("v"))
                               for i, m in enumerate(ring_keys())])).alias("key")
    keyed = prints.select("fp").where("fp is not null").distinct().select("fp", keys).select("fp", "key.i", "key.v")
    shared = keyed.groupBy("i", "v").agg(F.count("*").alias("n")).where("n > 1")
    grouped = materialize(keyed.join(shared, ["i", "v"]), "simhash")
    pairs = grouped.where(F.col("n") <= CROWD)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = (
        pairs.select("i", "v", F.col("fp").alias("a"))
        .join(pairs.select("i", "v", F.col("fp").alias("b")), ["i", "v"])
        .where((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )
    versions = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_bit(b))) for b in range(BITS)])
    members = (
        grouped.where(F.col("n") > CROWD).select("fp").distinct()
        .select("fp", F.explode(versions).alias("version"))
        .groupBy("version").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    )
    if max_bits == 2:
        ends = members.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    else:
        # Within one bit, one of the two is itself the shared version.
        ends = members.where(F.array_contains("fps", F.col("version"))).select(
            F.col("version").alias("a"), F.explode("fps").alias("b"))
    return near.union(ends.where((F.col("a") != F.col("b")) & (apart <= max_bits)))


def _bit(b: int) -> int:
    return -(1 << (BITS - 1)) if b == BITS - 1 else 1 << b


def near_duplicates(prints: DataFrame, id_column: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """`prints` with `component_id`: the smallest id that each row reaches through links, its own included.

    `prints` holds `fp` and the id; every row comes back. A null id links others but is never the
    smallest; a component of null ids alone has a null `component_id`.
    """
    firsts = materialize(prints.groupBy("fp").agg(F.min(id_column).alias("first")), "simhash")
    roots = connected_components(link_fingerprints(firsts, max_bits))
    placed = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(by_print, "fp")
