"""Row filters that set differing keys apart from sound ones, for finding what went wrong with a migration.

Rows are put into slices by one or two of their attributes. For each differing column, the slice is sought that
holds most of the differing keys and fewest of the others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.functions.values import q
from tableparity.session import materialize


def condition_sql(column: str, dtype: T.DataType) -> str:
    """SQL for the text of the condition that a row meets: the column's value, its month for a date, or NULL."""
    x, name = q(column), q(column) if not column.isidentifier() else column
    if isinstance(dtype, T.DateType):
        text = f"concat('{name} BETWEEN DATE ''', date_format(trunc({x}, 'MM'), 'yyyy-MM-dd'), ''' AND DATE ''', last_day({x}), '''')"
    elif isinstance(dtype, T.StringType):
        text = f"concat('{name} = ''', replace(replace({x}, '\\\\', '\\\\\\\\'), '''', ''''''), '''')"
    else:
        text = f"concat('{name} = ', CAST({x} AS STRING))"
    return f"CASE WHEN {x} IS NULL THEN '{name} IS NULL' ELSE {text} END"


def faulty_slices(rows: DataFrame, differing: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """For each `column_name` of `differing` (key, column_name), the filter of `rows` that best catches its keys.

    A filter sets one of the `attributes`, or two, to a value and catches a key if one of its rows meets it. `score` is
    the share of the column's differing keys caught, less the share of the other keys caught. Of equal scores the
    shortest filter wins, then the first in alphabetical order. Differing keys must occur in `rows`.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    conditions = [f"{condition_sql(a, types[a])} AS c{i}" for i, a in enumerate(attributes)]
    slices = [f"c{i}" for i in range(len(attributes))] + [f"concat(c{i}, ' AND ', c{j})" for i, j in combinations(range(len(attributes)), 2)]
    filters = F.expr(f"explode(array({', '.join(slices)}))").alias("table_filter")
    kinds = rows.selectExpr(f"{q(key)} AS k", *conditions).distinct()
    # Most keys have rows of one kind only and need no search for repeats among their slices.
    row = F.struct(*[f"c{i}" for i in range(len(attributes))])
    ranges = materialize(kinds.groupBy("k").agg(F.min(row).alias("kind"), F.max(row).alias("last")), "kinds-of-rows")
    several = kinds.join(ranges.where("kind <> last").select("k"), "k", "left_semi")
    caught = ranges.where("kind = last").select("k", "kind.*").select("k", filters).union(several.select("k", filters).distinct())

    counts = caught.groupBy("table_filter").agg(F.count("*").alias("all_caught"))
    faults = differing.select(F.col(key).alias("k"), "column_name").distinct()
    hits = faults.join(caught, "k").groupBy("column_name", "table_filter").agg(F.count("*").alias("caught"))
    totals = faults.groupBy("column_name").agg(F.count("*").alias("differing"))
    keys = ranges.agg(F.count("*").alias("keys"))
    others = F.when(F.col("keys") > F.col("differing"), (F.col("all_caught") - F.col("caught")) / (F.col("keys") - F.col("differing"))).otherwise(0.0)
    scored = hits.join(counts, "table_filter").join(F.broadcast(totals.join(keys)), "column_name").withColumn(
        "score", F.col("caught") / F.col("differing") - others)
    order = F.struct("score", -F.length("table_filter"))
    top = scored.groupBy("column_name").agg(F.max(order).alias("top"))
    return scored.join(top, "column_name").where(order == F.col("top")).groupBy("column_name", "differing").agg(
        F.min("table_filter").alias("table_filter"), F.min_by("caught", "table_filter").alias("caught"), F.max("score").alias("score"))
