"""Profiles put together from saved parts, and profiles taken while a table is written.

A part is the mergeable state behind a profile: per column, counts, exact sums, extremes and the hash sum of the
fingerprint, a sketch of the distinct values, and the values at evenly spaced ranks. Parts of any groups of rows can be
merged in any order, so a table that only grows is read once, load by load, and any span of loads is profiled from
the parts alone. The same aggregates can watch a table on its way to storage, which saves the second scan.

Everything but distinct counts and medians equals the exact profile. Distinct counts are exact for up to
8,192 values and within about 1% beyond; a median's rank is within 1% of the middle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tableparity.functions.values import DEFAULT_PRECISION, session_zone
from tableparity.operators.cells import slots_of
from tableparity.operators.profile import (
    column_struct_sql,
    descriptor_frame,
    finish_all,
    split_path,
    store_rows,
    totals_sql,
    value_columns,
)
from tableparity.session import materialize
from tableparity.sources.columns import FLOAT, NUMBER, ColumnSpec, schema_columns

SKETCH_LOG2 = 13
#: Values kept of each numeric column: those in the middle of as many equal shares of its rows.
RANKS = 256
MIDDLES = ", ".join(f"{(i + 0.5) / RANKS}D" for i in range(RANKS))
DAY_MICROS = 86_400_000_000


def _part_sql(df: DataFrame, specs: list[ColumnSpec], precision: int) -> tuple[list[str], str]:
    """Aggregates over a table with its value columns, and the rows that they turn into: one per column."""
    zone, slots = session_zone(df.sparkSession), slots_of(specs)
    aggs, rows = ["count(1) AS n"], []
    for s in specs:
        v = f"v{s.ordinal}"
        measures = totals_sql(s, precision, zone, slots) | {
            "sketch": (f"theta_sketch_agg(CASE WHEN {v} IS NOT NULL THEN xxhash64({v}) END, {SKETCH_LOG2})", "BINARY"),
            "ranks": (f"percentile_approx(CAST({v} AS DOUBLE), array({MIDDLES}), 10000)" if s.family in (NUMBER, FLOAT) else None, "ARRAY<DOUBLE>"),
        }
        aggs += [f"{sql} AS {name}_{s.ordinal}" for name, (sql, _) in measures.items() if sql]
        rows.append(column_struct_sql(s, measures))
    return aggs, f"inline(array({', '.join(rows)}))"


def profile_parts(df: DataFrame, specs: list[ColumnSpec], by: dict[str, Column], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """The state of each column for each group of rows that agree in the columns `by`, in one pass."""
    aggs, rows = _part_sql(df, specs, precision)
    valued = df.select(*[c.alias(name) for name, c in by.items()], *map(F.expr, value_columns(specs, precision)))
    return valued.groupBy(*by).agg(*map(F.expr, aggs)).selectExpr(*by, rows)


def merge_parts(parts: DataFrame, by: list[str]) -> DataFrame:
    """Parts merged to one for each column and group of `by`."""
    keys = [*by, "ord"]
    extremes = [(F.max if "max" in c else F.min)(c).alias(c) for c in parts.columns if c.startswith(("min_", "max_", "fmin", "fmax"))]
    # A part whose sum did not fit has none although it has values; then the whole has none.
    lost = "count_if(su IS NULL AND nn > coalesce(inf_rows, 0))"
    merged = parts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n", "nn", "inf_rows", "fp")], *extremes,
        F.expr(f"CASE WHEN {lost} = 0 THEN try_sum(su) END").alias("su"), F.expr(f"theta_union_agg(sketch, {SKETCH_LOG2})").alias("sketch"))
    # Each kept value stands for an equal share of its part's rows. The merged values are again those in the
    # middle of equal shares of all rows; in whole numbers, a value fills the shares whose middles it reaches.
    points = parts.where(F.col("nn") > 0).select(*keys, "nn", F.explode("ranks").alias("value"))
    group = Window.partitionBy(*keys)
    reached = F.sum("nn").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = points.withColumn("reached", reached).withColumn("whole", F.sum("nn").over(group))
    shares = f"CAST((2 * {{}} * {RANKS} + whole) DIV (2 * whole) AS INT)"
    copies = F.expr(f"{shares.format('reached')} - {shares.format('(reached - nn)')}")
    ranks = placed.withColumn("copies", copies).where("copies > 0").groupBy(*keys).agg(
        F.array_sort(F.flatten(F.collect_list(F.expr("array_repeat(value, copies)")))).alias("ranks"))
    return merged.join(ranks, keys, "left")


def finish_parts(parts: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION, by: tuple[str, ...] = ()) -> DataFrame:
    """The ten measures of each column from its part, for each group of `by`."""
    spark = parts.sparkSession
    totals = descriptor_frame(spark, specs, precision).join(parts, "ord").withColumns({
        "distinct": F.expr("theta_sketch_estimate(sketch)"),
        "median_value": F.expr(f"try_cast(element_at(ranks, {RANKS // 2}) / CASE slot WHEN 'u' THEN power(10D, scale) ELSE 1D END AS DECIMAL(38,10))"),
    })
    return finish_all(materialize(totals.drop("sketch", "ranks"), "part-totals"), specs, precision, spark, by)


def _unsaved(stamp: str, days: list[dt.date]) -> Column:
    """Rows outside the saved days, as ranges of time that a Parquet scan can skip by."""
    numbers = sorted(day.toordinal() - dt.date(1970, 1, 1).toordinal() for day in days)
    starts = [n for n in numbers if n - 1 not in set(numbers)]
    ends = [n + 1 for n in numbers if n + 1 not in set(numbers)]
    at = lambda day: F.timestamp_micros(F.lit(day * DAY_MICROS))
    outside = [(F.col(stamp) < at(start)) | (F.col(stamp) >= at(end)) for start, end in zip(starts, ends)]
    return reduce(Column.__and__, outside, F.lit(True))


def save_daily_parts(df: DataFrame, stamp: str, folder: str, specs: list[ColumnSpec] | None = None,
                     precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Save a part for each UTC day of `stamp` that has none in `folder` yet; all saved parts, by `load_day`.

    Only rows of days without a part are read. A day counts as finished once it is saved: remove its
    `load_day=...` folder to have it read again. Rows without a stamp belong to no day.
    """
    spark = df.sparkSession
    specs = schema_columns(df) if specs is None else specs
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    saved = [r[0] for r in spark.read.parquet(folder).select("load_day").distinct().collect()] if exists else []
    new = df.where(F.col(stamp).isNotNull() & _unsaved(stamp, saved))
    day = F.date_from_unix_date(F.floor(F.unix_micros(stamp) / DAY_MICROS).cast("int"))
    # One file for each day, so that an interrupted write leaves whole days only.
    parts = profile_parts(new, specs, {"load_day": day}, precision).repartition("load_day")
    parts.write.mode("append").partitionBy("load_day").parquet(folder)
    return spark.read.schema(f"{parts.drop('load_day')._jdf.schema().toDDL()}, load_day DATE").parquet(folder)


def profile_month_spans(parts: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Profiles of all spans of months (`from_month` to `to_month`), from daily parts alone."""
    months = materialize(merge_parts(parts.withColumn("month", F.trunc("load_day", "month")), ["month"]), "month-parts")
    named = months.select("month").distinct()
    spans = named.select(F.col("month").alias("from_month")).join(named.select(F.col("month").alias("to_month")), F.expr("from_month <= to_month"))
    within = months.join(F.broadcast(spans), F.expr("month BETWEEN from_month AND to_month"))
    return finish_parts(merge_parts(within, ["from_month", "to_month"]), specs, precision, ("from_month", "to_month"))


def write_profiled(df: DataFrame, path: str, table_path: str, precision: int = DEFAULT_PRECISION, run_id: int = 0,
                   job_name: str | None = None, profiled_at: dt.datetime | None = None) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and profile it on the way: its rows for the profile store.

    The aggregates run inside the tasks that write. If tasks were repeated after a loss, they may have been counted
    twice; then the row count differs from that of the files, and the profile is taken from these instead.
    """
    spark = df.sparkSession
    specs = schema_columns(df)
    aggs, rows = _part_sql(df, specs, precision)
    watch = Observation()
    valued = df.select("*", *map(F.expr, value_columns(specs, precision)))
    valued.observe(watch, *map(F.expr, aggs)).select(*[df[c] for c in df.columns]).write.parquet(path)
    written = spark.read.parquet(path)
    counted = valued.groupBy().agg(*map(F.expr, aggs))
    seen = watch.get
    if seen["n"] == written.count():
        totals = spark.createDataFrame([tuple(seen[c] for c in counted.columns)], counted.schema)
    else:
        totals = written.select("*", *map(F.expr, value_columns(specs, precision))).groupBy().agg(*map(F.expr, aggs))
    measured = finish_parts(totals.selectExpr(rows), specs, precision)
    database, schema, table = split_path(table_path)
    named = measured.select("*", F.lit(database).alias("table_database"), F.lit(schema).alias("table_schema"),
                            F.lit(table).alias("table_name"), F.lit("").alias("table_filter"))
    return store_rows(named, precision, run_id, job_name, profiled_at)
