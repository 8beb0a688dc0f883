"""The keys in which two tables differ, found from small sketches instead of an exchange of all keys.

Each table is summed up in a sketch (an invertible Bloom lookup table): every row adds its key's number to
three cells. Subtracting one sketch from the other cancels all keys that both tables hold equally often. A cell that
only one differing key is left in names that key; taking it out of its other cells uncovers further ones.

Keys are dealt to groups with cells of their own. A group with more differences than its cells can tell apart is
compared key by key, so the result is exact whatever the number of differences; only the cost depends on it. The
sketch of a table that lives elsewhere can be saved there and sent over, as it doesn't grow with the table.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.functions.values import q
from tableparity.operators.reconcile import key_reconcile

#: Cells that each third of a key's number is dealt to, and differing keys that a group should get on average.
CELLS, PER_GROUP = 40, 45
#: A key's number has three parts of this many bits. Sums of them stay exact for 2^42 rows in a cell.
BITS = 21
#: A prime just below 2^21, for the number that tells a single key from a sum of several.
PRIME = 2_097_143

SUMS = ["n", "a", "b", "c", "mix"]


def groups_for(expected: int) -> int:
    """Groups that a sketch needs to tell apart the expected number of differing keys."""
    return max(1, math.ceil(expected / PER_GROUP))


def _numbered(df: DataFrame, key: str, groups: int) -> DataFrame:
    """The key with its number and group. A NULL key counts as a key."""
    number = F.xxhash64(F.col(q(key)).cast("string")).bitwiseAND(F.lit(2**63 - 1))
    return df.select(q(key), number.alias("number")).withColumn("slot_group", F.pmod(F.xxhash64("number"), F.lit(groups)))


def key_sketch(df: DataFrame, key: str, groups: int) -> DataFrame:
    """The sketch of a table's keys: at most 120 rows a group, summed up in each task before they are exchanged."""
    mask = 2**BITS - 1
    parts = _numbered(df, key, groups).selectExpr(
        "slot_group", f"shiftright(number, {2 * BITS}) AS a", f"shiftright(number, {BITS}) & {mask} AS b", f"number & {mask} AS c")
    cells = parts.selectExpr(
        "slot_group", f"explode(array(a % {CELLS}, {CELLS} + b % {CELLS}, {2 * CELLS} + c % {CELLS})) AS cell",
        "1L AS n", "a", "b", "c", f"(a * b + b * c + c * a) % {PRIME} AS mix")
    return cells.groupBy("slot_group", "cell").agg(*(F.sum(s).alias(s) for s in SUMS))


def peel(group: pd.DataFrame) -> pd.DataFrame:
    """The numbers of one group's differing keys; a single row without a number if they can't be told apart."""
    cells = defaultdict(lambda: [0] * len(SUMS))
    cells.update({row[0]: list(row[1:]) for row in group[["cell", *SUMS]].itertuples(index=False)})
    waiting, found, tries = list(cells), set(), 50 * CELLS
    while waiting and tries:
        place = waiting.pop()
        n, *sums = cells[place]
        if not n or any(s % n for s in sums):
            continue
        a, b, c, mix = (s // n for s in sums)
        places = (a % CELLS, CELLS + b % CELLS, 2 * CELLS + c % CELLS)
        if place not in places or not all(0 <= x < 2**BITS for x in (a, b, c)) or mix != (a * b + b * c + c * a) % PRIME:
            continue
        tries -= 1
        found ^= {a << 2 * BITS | b << BITS | c}
        for other in places:
            cells[other] = [have - n * one for have, one in zip(cells[other], (1, a, b, c, mix), strict=True)]
        waiting += places
    told_apart = not any(map(any, cells.values()))
    numbers = pd.array(sorted(found) if told_apart else [None], dtype="Int64")
    return pd.DataFrame({"slot_group": int(group["slot_group"].iloc[0]), "number": numbers})


def differing_numbers(prod_sketch: DataFrame, qa_sketch: DataFrame) -> DataFrame:
    """(slot_group, number) of the keys in which two sketches differ; a NULL number stands for all keys of its group."""
    negative = qa_sketch.select("slot_group", "cell", *((-F.col(s)).alias(s) for s in SUMS))
    rest = prod_sketch.select(negative.columns).unionByName(negative).groupBy("slot_group", "cell").agg(*(F.sum(s).alias(s) for s in SUMS))
    rest = rest.where(" OR ".join(f"{s} != 0" for s in SUMS))
    return rest.groupBy("slot_group").applyInPandas(peel, "slot_group long, number long")


def rows_of_numbers(df: DataFrame, key: str, groups: int, numbers: DataFrame) -> DataFrame:
    """The keys of the rows that `differing_numbers` points to."""
    rows = _numbered(df, key, groups)
    single = rows.join(numbers.where("number IS NOT NULL").select("number"), "number", "left_semi")
    whole = rows.join(numbers.where("number IS NULL").select("slot_group"), "slot_group", "left_semi")
    return single.select(q(key)).unionByName(whole.select(q(key)))


def differing_keys(prod: DataFrame, qa: DataFrame, key: str, groups: int, numbers: DataFrame) -> DataFrame:
    """Keys whose row counts differ, with both counts, from the numbers in which the tables' sketches differ.

    The keys found are counted again in both tables, so keys that only share a number with a differing one are left out.
    """
    return key_reconcile(rows_of_numbers(prod, key, groups, numbers), rows_of_numbers(qa, key, groups, numbers), key)
