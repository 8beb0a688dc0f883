"""Mix sources to target weights, as a tree of budgets (domain, then language, then source).

A token budget flows from the root to the leaves. At each node the children share it by weight, but
none gets more than its subtree can give; what one child cannot use goes to its siblings, and
only what all siblings together cannot use goes back up, to the siblings of their parent. A leaf then gives whole epochs of its documents
and, for the rest, a prefix of the next epoch, whose order is drawn from the seed.

All of this is DataFrame code. A prefix needs no global sort: the epoch's order is cut into ranges
of equal width, their token sums show in which range a leaf's budget ends, and only documents of
that range are ordered. A source with a third of all rows is summed up before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableparity.session import materialize

LEVELS = ("domain", "lang", "source")
#: Ranges that an epoch's order is cut into.
RANGE_BITS = 12
#: Leaves up to which the plan is small enough to be sent to every executor.
BROADCAST_LEAVES = 20_000


def words(text: str = "text") -> Column:
    """Number of words of a text, 0 if null: the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def form(text: str = "text") -> Column:
    """A document's domain by its length: note (under 100 words), article, or longform (2,000 words and more)."""
    n = words(text)
    return F.when(n < 100, "note").when(n < 2000, "article").otherwise("longform")


def leaf_budgets(leaves: DataFrame, budget: float, max_epochs: int, temper: float,
                 weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """`leaves` (the levels and `tokens`) with `budget`, the tokens that each leaf is to give."""
    spark = leaves.sparkSession
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(LEVELS):
        above, here = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        children = nodes.groupBy(*here).agg(F.sum("tokens").alias("have"), F.first("budget").alias("given"))
        known = [(*path, float(w)) for path, w in weights.items() if len(path) == depth + 1]
        weight = F.pow(F.col("have").cast("double"), F.lit(temper))
        if known:
            stated = spark.createDataFrame(known, ", ".join(f"`{c}` string" for c in here) + ", stated double")
            children = children.join(F.broadcast(stated), here, "left")
            # Stated siblings get their share as it is; the others divide what is left of the whole.
            siblings, others = Window.partitionBy(*above), F.when(F.col("stated").isNull(), weight)
            left = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("stated").over(siblings), F.lit(0.0)))
            weight = F.coalesce(F.col("stated"), F.try_divide(left * others, F.sum(others).over(siblings)))
        children = children.withColumn("weight", weight).withColumn("can", F.col("have") * F.lit(float(max_epochs)))
        # Pour the budget in: children whose share would exceed what they can give are filled first, and
        # the level that the others reach is the largest one seen in this order.
        order = Window.partitionBy(*above).orderBy(F.col("can") / F.col("weight"), *here)
        filled = F.coalesce(F.sum("can").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        poured = (
            children.where("weight > 0 and can > 0")
            .withColumn("level", (F.col("given") - filled) / open_weight)
            .withColumn("level", F.max("level").over(Window.partitionBy(*above)))
            .select(*here, F.least("can", F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))).alias("budget"))
        )
        nodes = nodes.drop("budget").join(poured, here, "left").fillna(0.0, ["budget"])
    return nodes


def mix(docs: DataFrame, share: float = 1.0, max_epochs: int = 4, temper: float = 0.7, seed: int = 0,
        weights: Mapping[tuple[str, ...], float] | None = None, domain: Column | None = None,
        tokens: Column | None = None) -> DataFrame:
    """`docs` as often as the mixture takes them: their columns, then `mix_domain`, `mix_tokens` and `mix_epoch` (from 0).

    The budget is `share` of all tokens. `weights` states the shares of tree nodes by their path, such
    as ("article", "en"), in what their parent gets; their siblings divide the rest by their tokens to the
    power `temper`, which favours small sources. Stated shares of one or more together leave the other siblings
    nothing, and count in proportion to each other. No leaf gives more than `max_epochs` epochs, or more
    than its budget. Null languages and sources form leaves of their own. Documents without tokens
    cost nothing and go with each epoch that is taken whole. `docs` needs `doc_id`, `text`, `lang` and
    `source`; its own columns of the added names, if any, are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("mix_domain", "mix_tokens", "mix_epoch")]
    # A null is spelled as a character that no name has, so that joins keep its leaf.
    leaf = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for n, c in
            zip(LEVELS, (form() if domain is None else domain, docs["lang"], docs["source"]), strict=True)]
    keyed = docs.select(F.struct(*(docs[c] for c in own)).alias("doc"), *leaf,
                        (words() if tokens is None else tokens).cast("long").alias("tokens"))
    leaves = materialize(keyed.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mixing")
    count, total = leaves.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9))).otherwise(F.lit(1))
    plan = (
        leaf_budgets(leaves, math.floor(share * total), max_epochs, temper, weights or {})
        .withColumn("epochs", epochs.cast("int"))
        .select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest"))
    )
    plan = materialize(plan, "mixing")
    small = F.broadcast if count <= BROADCAST_LEAVES else (lambda df: df)

    order = F.xxhash64(F.lit(seed), "epochs", "doc.doc_id", "doc.text")
    drawn = keyed.join(small(plan), list(LEVELS)).withColumn("order", order)
    drawn = drawn.withColumn("range", F.shiftrightunsigned("order", 64 - RANGE_BITS))
    sums = materialize(drawn.where("rest >= 1").groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("n")), "mixing")
    upto = Window.partitionBy(*LEVELS).orderBy("range")
    last = (
        sums.withColumn("reached", F.sum("n").over(upto)).where("reached > rest")
        .groupBy(*LEVELS).agg(F.min(F.struct("range", (F.col("rest") - F.col("reached") + F.col("n")).alias("left"))).alias("last"))
        .select(*LEVELS, F.col("last.range").alias("last_range"), F.col("last.left").alias("left"))
    )
    drawn = drawn.join(small(last), list(LEVELS), "left")
    out = [*(F.col("doc")[c].alias(c) for c in own), F.col("domain").alias("mix_domain"), F.col("tokens").alias("mix_tokens")]
    # Whole epochs, and one more for documents in ranges before the one where the budget ends.
    copies = F.col("epochs") + F.when((F.col("rest") >= 1) & (F.col("range") < F.col("last_range")), 1).otherwise(0)
    whole = drawn.where(copies > 0).select(*out, F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_epoch"))
    within = Window.partitionBy(*LEVELS).orderBy("order", "doc.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    part = (
        drawn.where("range = last_range").withColumn("spent", F.sum("tokens").over(within)).where("spent <= left")
        .select(*out, F.col("epochs").alias("mix_epoch"))
    )
    return whole.union(part)
