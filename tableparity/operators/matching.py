"""Which column of a migrated table holds which column of the original, by content.

For each key that both tables have, a column's content is its set of values, held as one digest. Two columns agree in a
key if their contents do. Partners are chosen so that their agreements add up to the most.

Rows are moved once, to the task of their key, with eight bytes for each value. There they are compared, and only the
numbers of agreements go on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.functions.values import DEFAULT_PRECISION, normalize_float_sql, q
from tableparity.operators.reconcile import EXACT_JSON_SQL
from tableparity.sources.columns import FLOAT, NUMBER, schema_columns, type_label

#: Rows that meet in one task, few enough for their values to fit in its memory.
TOGETHER = 100_000


def _value_sql(df: DataFrame, column: str, precision: int) -> str:
    """A value as text that equals another column's text exactly if both hold the same: by value for numbers, else within one type."""
    spec = next((s for s in schema_columns(df) if s.field == column), None)
    x = q(column)
    if spec is not None and spec.family in (NUMBER, FLOAT):
        number = normalize_float_sql(x, precision) if spec.family == FLOAT else f"round({x}, {precision})"
        return f"concat('number ', coalesce(CAST(try_cast({number} AS DECIMAL(38,{precision})) AS STRING), CAST({number} AS STRING)))"
    kind = type_label(df.schema[column].dataType) or df.schema[column].dataType.simpleString()
    return f"CASE WHEN {x} IS NOT NULL THEN concat('{kind} ', to_json(named_struct('v', {x}), {EXACT_JSON_SQL})) END"


def _agreeing_keys(prod: DataFrame, qa: DataFrame, key: str, precision: int) -> tuple[list[str], list[str], DataFrame]:
    """Columns of both tables but the key, and for each pair (`i`, `j`) in how many keys they are the `same` or either has values."""
    spark = prod.sparkSession
    sides, names = [], []
    for side, df in enumerate((prod, qa)):
        columns = [c for c in df.columns if c != key]
        values = ", ".join(f"CASE WHEN {q(c)} IS NOT NULL THEN xxhash64({_value_sql(df, c, precision)}) END" for c in columns)
        names.append(columns)
        sides.append(df.where(F.col(q(key)).isNotNull()).selectExpr(f"{q(key)} AS k", f"{side} AS side", f"array({values}) AS v"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (prod.count() + qa.count()) // TOGETHER + 1)
    rows = sides[0].union(sides[1]).repartition(tasks, "k")
    # Repeated values count once; combining the rest gives a digest of the set in any order.
    values = rows.select("k", "side", F.posexplode("v").alias("c", "v")).distinct()
    contents = values.groupBy("k", "side", "c").agg(F.bit_xor("v").alias("v"))
    of_side = lambda side: F.collect_list(F.when(F.col("side") == side, F.struct("c", "v")))
    # At most one entry for each column; an empty set has no digest.
    keys = contents.groupBy("k").agg(of_side(0).alias("p"), of_side(1).alias("q")).where("size(p) > 0 AND size(q) > 0").selectExpr(
        "filter(p, x -> x.v IS NOT NULL) AS p", "filter(q, x -> x.v IS NOT NULL) AS q")
    # Whether one of two columns has values depends only on which columns have any, so equal patterns of these are counted first.
    pairs = "flatten(transform(p, x -> transform(filter(q, y -> y.v = x.v), y -> named_struct('same', true, 'p', array(x.c), 'q', array(y.c)))))"
    pattern = "named_struct('same', false, 'p', array_sort(transform(p, x -> x.c)), 'q', array_sort(transform(q, x -> x.c)))"
    found = keys.selectExpr(f"inline(concat({pairs}, array({pattern})))").groupBy("same", "p", "q").agg(F.count("*").alias("n"))
    every = [f"sequence(0, {len(columns) - 1})" for columns in names]
    either = (f"flatten(transform({every[0]}, i -> transform(filter({every[1]}, j -> array_contains(p, i) OR array_contains(q, j)), "
              "j -> named_struct('i', i, 'j', j))))")
    counts = found.selectExpr("same", "n", f"inline(CASE WHEN same THEN array(named_struct('i', p[0], 'j', q[0])) ELSE {either} END)")
    return names[0], names[1], counts.groupBy("same", "i", "j").agg(F.sum("n").alias("n"))


def agreements(prod: DataFrame, qa: DataFrame, key: str, precision: int = DEFAULT_PRECISION) -> tuple[list[str], list[str], np.ndarray]:
    """Columns of both tables but the key, and the agreement (0 to 1) of each PROD (row) with each QA column.

    It is the number of keys in which both have the same values, over those in which one has any. NULL is no value.
    """
    left, right, counts = _agreeing_keys(prod, qa, key, precision)
    same, filled = np.zeros((2, len(left), len(right)))
    for row in counts.collect():
        (same if row.same else filled)[row.i, row.j] = row.n
    return left, right, np.divide(same, filled, out=np.zeros_like(same), where=filled > 0)


def best_partners(weights: np.ndarray) -> dict[int, int]:
    """Rows and columns paired one to one so that their weights add up to the most; weights of zero pair nothing.

    Each step finds the change with the highest gain that pairs one more row: a row takes a column, whose former row takes
    another one, and so on.
    """
    row_of: dict[int, int] = {}
    while True:
        paired = {r: c for c, r in row_of.items()}
        # The best gain with which each column can be freed for a path that starts at an unpaired row.
        gain = {c: (-np.inf, -1) for c in range(weights.shape[1])}
        for r in range(weights.shape[0]):
            if r not in paired:
                for c in gain:
                    gain[c] = max(gain[c], (weights[r, c], r))
        for _ in range(len(row_of)):
            for c, r in row_of.items():
                for other in gain:
                    moved = gain[c][0] - weights[r, c] + weights[r, other]
                    if other != c and moved > gain[other][0] + 1e-12:
                        gain[other] = (moved, r)
        free = [(g, c) for c, (g, _) in gain.items() if c not in row_of]
        if not free or max(free)[0] <= 0:
            return {r: c for c, r in row_of.items() if weights[r, c] > 0}
        c = max(free)[1]
        while True:
            r = gain[c][1]
            row_of[c] = r
            if r not in paired:
                break
            c = paired[r]


def match_columns(prod: DataFrame, qa: DataFrame, key: str, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """(prod_column, qa_column, agreement) in upper case: one row for each pair of partners and each column left over."""
    left, right, weights = agreements(prod, qa, key, precision)
    partners = best_partners(weights)
    rows = [(left[p].upper(), right[c].upper(), float(weights[p, c])) for p, c in partners.items()]
    rows += [(name.upper(), None, None) for p, name in enumerate(left) if p not in partners]
    rows += [(None, name.upper(), None) for c, name in enumerate(right) if c not in partners.values()]
    return prod.sparkSession.createDataFrame(rows, "prod_column string, qa_column string, agreement double")
