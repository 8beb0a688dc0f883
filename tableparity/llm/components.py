"""Connected components of an undirected graph, as repeated joins of its edge table.

Every round points each node's larger neighbours, then its smaller ones, at the smallest node near
it (the alternating star method), so even a long chain of links shrinks to stars in a logarithmic
number of rounds. A node with very many neighbours only meets a minimum, which is combined before
the shuffle, and a join that adaptive execution can split. Each round is a table in the shared
checkpoint folder, so a lost executor costs no more than the round that it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.session import materialize

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b) but the roots: the smallest node of its component.

    Edges from a node to itself and edges with a null end are ignored; repeats are harmless.
    """
    pairs = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    pairs = materialize(pairs.where("hi > lo").distinct(), "components")
    before = None
    for _ in range(MAX_ROUNDS):
        state = pairs.agg(F.count("*"), F.sum(F.hash("hi", "lo").cast("long"))).first()
        if state[0] == 0 or state == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = state
        both = pairs.select(F.col("hi").alias("v"), F.col("lo").alias("u")).union(pairs.select("lo", "hi"))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("hi"), F.col("m").alias("lo")).distinct()
        near = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(near, "hi").select(F.greatest("lo", "m").alias("hi"), F.least("lo", "m").alias("lo"))
        pairs = materialize(small.where("hi > lo").union(near).distinct(), "components")
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
