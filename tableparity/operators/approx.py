"""Approximate measures for very large tables: one pass, bounded memory, no shuffle of rows.

Theta sketches for distinct counts and Greenwald-Khanna quantile summaries are mergeable sketches, so
they aggregate partially in every task like a sum does. Values are taken in the profiler's forms
(normalized floats), so an estimate is comparable with the exact measure it stands in for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.functions.values import DEFAULT_PRECISION, distinct_estimate_sql, normalize_float_sql, q
from tableparity.operators.cells import value_counts
from tableparity.operators.measures import per_column
from tableparity.sources.columns import FLOAT, NUMBER, ColumnSpec

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Rank error bound of the quantile summaries: n / accuracy.
QUANTILE_ACCURACY = 10000


def _value_sql(spec: ColumnSpec, precision: int) -> str:
    x = q(spec.field)
    if spec.family == FLOAT:
        return normalize_float_sql(x, precision)
    if spec.data_type == "VARIANT":
        return f"to_json({x})"
    return x


def approx_distinct(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Estimated distinct non-NULL values per column (floats normalized), order-independent.

    One global aggregate holds a sketch per column, so a task sends on its sketches and no rows.
    """
    aggs = ["1 AS __one"] + [f"{distinct_estimate_sql(_value_sql(s, precision))} AS __d{s.ordinal}" for s in specs]
    wide = df.agg(*[F.expr(a) for a in aggs])
    return per_column(wide, specs, {"approx_distinct": lambda s: f"CAST(coalesce(__d{s.ordinal}, 0) AS BIGINT)"},
                      "column_name string, ordinal_position long, approx_distinct long")


def approx_medians(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """A value of each numeric column whose rank is within n/accuracy of the middle; NULL without values."""
    numeric = [s for s in specs if s.family in (NUMBER, FLOAT)]
    aggs = ["1 AS __one"] + [
        f"percentile_approx(CAST({_value_sql(s, precision)} AS DOUBLE), 0.5, {accuracy}) AS __m{s.ordinal}"
        for s in numeric
    ]
    wide = df.agg(*[F.expr(a) for a in aggs])
    return per_column(wide, numeric, {"approx_median": lambda s: f"CAST(__m{s.ordinal} AS DOUBLE)"},
                      "column_name string, ordinal_position long, approx_median double")


def grouped_quantiles(df: DataFrame, group: str, columns: list[str], quantiles: list[float] = QUANTILES,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each column per group (NULL and NaN skipped; NULL groups kept)."""
    qs = f"array({', '.join(f'CAST({x} AS DOUBLE)' for x in quantiles)})"
    aggs = [
        F.expr(f"percentile_approx(CASE WHEN NOT isnan(CAST({q(c)} AS DOUBLE)) THEN CAST({q(c)} AS DOUBLE) END, "
               f"{qs}, {accuracy}) AS __q_{c}")
        for c in columns
    ]
    per_group = df.groupBy(group).agg(*aggs)
    parts = [
        per_group.where(F.col(f"__q_{c}").isNotNull()).selectExpr(
            q(group), f"'{c}' AS column_name", f"inline(arrays_zip({qs}, __q_{c})) AS (q, value)")
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sampled_counts(df: DataFrame, specs: list[ColumnSpec], fraction: float, seed: int = 17,
                   precision: int = DEFAULT_PRECISION) -> DataFrame:
    """A quick first look: row, NULL and distinct counts of a Bernoulli sample, scaled to the table.

    Row and NULL counts scale by 1/fraction (unbiased). Values seen several times in the sample are
    taken as seen in full; only those seen once stand for others that the sample missed, and scale.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    counted = value_counts(sample, specs, precision)
    per_ord = counted.groupBy("ord").agg(
        F.sum("cnt").alias("n"), F.expr("sum(CASE WHEN isnull THEN cnt ELSE 0 END)").alias("z"),
        F.expr("count_if(NOT isnull)").alias("d"), F.expr("count_if(NOT isnull AND cnt = 1)").alias("once"),
    )
    desc = df.sparkSession.createDataFrame([(s.ordinal, s.column_name) for s in specs], "ord int, column_name string")
    whole = lambda x: F.round(F.coalesce(x, F.lit(0)) / fraction).cast("long")
    return desc.join(per_ord, "ord", "left").select(
        "column_name", F.col("ord").cast("long").alias("ordinal_position"),
        F.coalesce("n", F.lit(0)).cast("long").alias("sample_rows"),
        whole(F.col("n")).alias("est_row_count"), whole(F.col("z")).alias("est_null_count"),
        F.coalesce("d", F.lit(0)).alias("sample_distinct"),
        (F.coalesce(F.col("d") - F.col("once"), F.lit(0)) + whole(F.col("once"))).alias("est_distinct_count"),
        F.lit(float(fraction)).alias("sample_fraction"),
    )
