"""The column profiler: one row of measures per profiled column of a table.

Plan: stack the columns into cells and count values (one scan, one shuffle with map-side
combining), reduce the counts per column (a second, tiny shuffle), and left-join the result to the
column descriptors so that an empty table still yields one row per column. Text extremes are a
global aggregate over the text columns, so that long texts stay where they are read. Medians come
from the counts of the numeric columns (see `median`). Several tables go through one such plan
together: their cells are counted side by side. No source row reaches Python.

Measures by family, at float precision p:
- all: row count n (repeats included), NULL count (NaN and '' are values), exact distinct count of
  non-NULL values, NULL and distinct ratios over n (0 when n is 0; 10 places, the FLOAT distinct
  ratio at p places), and a fingerprint of the value multiset ('0' for no rows);
- NUMBER: extremes as plain digits ('0' without values), exact mean and median to 10 places;
- FLOAT: r = NaN as 0, rounded to p; distinct count, mean (rounded again to p), median and
  fingerprint use r; extremes use raw values, NaN largest; NULL mean or median when infinities
  make them unrepresentable;
- others: extremes in native order as one-line text ('' without values), mean and median 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.functions.exact import add_exact_ratios, plain_number_text_sql, unscaled_ratio
from tableparity.functions.values import (
    DATE_TEXT,
    DEFAULT_PRECISION,
    TIMESTAMP_TEXT,
    distinct_estimate_sql,
    float_unscaled_sql,
    q,
    session_zone,
    single_line_sql,
    text_key_hash_sql,
    utc_timestamp_text_sql,
    value_hash_sql,
)
from tableparity.operators.cells import (
    SLOT_SQL_TYPES,
    count_cells,
    flag_names,
    flag_rows,
    slot_value_sql,
    slots_of,
    split_by_filter,
    stack_cells,
)
from tableparity.operators.median import medians_from_counts
from tableparity.schema import DEC10, PROFILE_COLUMNS, conform
from tableparity.session import materialize, work_tables
from tableparity.sources.columns import FLOAT, NUMBER, ColumnSpec, schema_columns

MEASURE_COLUMNS = [
    "minimum_value",
    "maximum_value",
    "average_value",
    "median_value",
    "total_tbl_row_count",
    "distinct_values_count",
    "distinct_values_percent",
    "null_count",
    "null_count_percent",
    "hash_agg",
]


def by_column_sql(specs: list[ColumnSpec], key: Callable[[ColumnSpec], object], build: Callable[[ColumnSpec], str],
                  default: str = "NULL") -> str:
    """A per-column SQL expression over rows keyed by `ord`, built once per group of alike columns."""
    groups: dict[object, list[ColumnSpec]] = {}
    for s in specs:
        groups.setdefault(key(s), []).append(s)
    if len(groups) == 1:
        return build(next(iter(groups.values()))[0])
    cases = " ".join(
        f"WHEN ord IN ({', '.join(str(m.ordinal) for m in members)}) THEN {build(members[0])}"
        for members in groups.values()
    )
    return f"CASE {cases} ELSE {default} END"


def slot_text_sql(slot: str, value: str, precision: int, zone: str, scale: int | str = 0) -> str:
    """Canonical text of a value in `slot` (used for fingerprints and extremes)."""
    if slot == "u":
        return plain_number_text_sql(value, scale)
    if slot == "r":
        return f"coalesce(CAST(try_cast({value} AS DECIMAL(38,{precision})) AS STRING), CAST({value} AS STRING))"
    if slot == "b":
        return f"CAST({value} AS STRING)"
    if slot == "dt":
        return f"date_format({value}, '{DATE_TEXT}')"
    if slot == "ntz":
        return f"date_format({value}, '{TIMESTAMP_TEXT}')"
    if slot == "ltz":
        return utc_timestamp_text_sql(value, zone)
    return value


def descriptor_frame(spark: SparkSession, specs: list[ColumnSpec], precision: int) -> DataFrame:
    """One small row per column: descriptors plus how its values are measured (family, slot, scales)."""
    return spark.createDataFrame(
        [(s.ordinal, s.column_name, s.ordinal, s.column_default, s.is_nullable, s.data_type, s.family, s.slot,
          s.scale if s.family == NUMBER else (precision if s.family == FLOAT else 0),
          precision if s.family == FLOAT else 10)
         for s in specs],
        "ord int, column_name string, ordinal_position long, column_default string, is_nullable string, "
        "data_type string, family string, slot string, scale int, places int",
    )


def text_extremes(df: DataFrame, specs: list[ColumnSpec], precision: int) -> DataFrame:
    """(ord, min_s, max_s) of the text columns among `specs`, in one pass without a shuffle of texts."""
    texts = [s for s in specs if s.slot == "s"]
    if not texts:
        return df.sparkSession.createDataFrame([], "ord int, min_s string, max_s string")
    wide = df.agg(*[F.expr(f"{f}({slot_value_sql(s, precision)})").alias(f"{f}{s.ordinal}") for s in texts for f in ("min", "max")])
    rows = [f"named_struct('ord', {s.ordinal}, 'min_s', min{s.ordinal}, 'max_s', max{s.ordinal})" for s in texts]
    return wide.selectExpr(f"inline(array({', '.join(rows)}))")


def column_aggregates(vc: DataFrame, specs: list[ColumnSpec], precision: int, filters: int = 1, step: int = 0) -> DataFrame:
    """Per-column totals from the value counts: n, nn, distinct, slot extremes (but texts'), exact sums, hash.

    A value is hashed once, whatever the number of filters that it is counted under.
    """
    zone = session_zone(vc.sparkSession)
    slots = slots_of(specs)
    has_float = any(s.family == FLOAT for s in specs)
    has_numeric = any(s.family in (NUMBER, FLOAT) for s in specs)
    hashed = by_column_sql(specs, lambda s: (s.slot, s.scale), lambda s: text_key_hash_sql("s") if s.slot == "s" else
                           value_hash_sql(slot_text_sql(s.slot, s.slot, precision, zone, s.scale)))
    cols = ["ord", "isnull", f"{hashed} AS h", *slots, *(c for c in vc.columns if c.startswith(("cnt", "raw_")))]
    if has_numeric:
        uu = "u" if "u" in slots else "CAST(NULL AS DECIMAL(38,0))"
        if "r" in slots:
            uu = f"coalesce({uu}, {float_unscaled_sql('r', precision)})"
        cols.append(f"{uu} AS uu")
    aggs = [
        "sum(cnt) AS n",
        "sum(CASE WHEN NOT isnull THEN cnt END) AS nn",
        "count(CASE WHEN NOT isnull THEN 1 END) AS distinct",
        "sum(h * cnt) AS fp",
    ]
    aggs += [f"{f}({k}) AS {f}_{k}" for k in slots if k not in ("r", "s") for f in ("min", "max")]
    if has_float:
        aggs += ["min(raw_min) AS fmin", "max(raw_max) AS fmax",
                 "sum(CASE WHEN r IS NOT NULL AND uu IS NULL THEN cnt END) AS inf_rows"]
    if has_numeric:
        aggs.append("try_sum(try_multiply(uu, CAST(cnt AS DECIMAL(38,0)))) AS su")
    return split_by_filter(vc.selectExpr(*cols), filters, step).groupBy("ord").agg(*[F.expr(a) for a in aggs])


def measure_rows(tables: list[tuple[DataFrame, list[ColumnSpec], list[str | None]]], precision: int = DEFAULT_PRECISION,
                 with_median: bool = True) -> DataFrame:
    """Descriptors plus the ten measures, one row per spec and row filter, keyed by `ord`.

    Takes tables with their columns, whose ordinals differ between tables too, and their row filters. Each next
    filter of a table adds the highest ordinal of all to `ord`. A table is counted once for all its filters.
    """
    spark = tables[0][0].sparkSession
    columns = [s for _, own, _ in tables for s in own]
    step, filters = max((s.ordinal for s in columns), default=0), max(len(given) for *_, given in tables)
    apart = [(apply_filter(df, f), [replace(s, ordinal=s.ordinal + i * step) for s in own])
             for df, own, given in tables for i, f in enumerate(given) if own]
    specs = [s for _, own in apart for s in own]
    desc = descriptor_frame(spark, specs, precision)
    if not specs:
        return desc

    def together(parts: list[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    if filters == 1:
        cells = [stack_cells(df, own, precision) for df, own in apart]
    else:
        cells = [stack_cells(flag_rows(df, [strip_where(f) for f in given], filters), own, precision, flag_names(filters))
                 for df, own, given in tables if own]
    # The value counts feed every other measure: keeping them counts the source once.
    with work_tables(spark) as keep:
        vc = keep(count_cells(together(cells), columns, filters), "value-counts")
        rows = desc.join(column_aggregates(vc, columns, precision, filters, step), "ord", "left")
        if any(s.slot == "s" for s in specs):
            rows = rows.join(together([text_extremes(df, own, precision) for df, own in apart]), "ord", "left")
        numeric = [s for s in specs if s.family in (NUMBER, FLOAT)]
        if with_median and numeric:
            keys = [k for k in ("u", "r") if any(s.slot == k for s in numeric)]
            counted = vc.where(F.col("ord").isin([s.ordinal for s in columns if s.family in (NUMBER, FLOAT)]) & ~F.col("isnull"))
            counted = split_by_filter(counted.select("ord", *keys, *(c for c in vc.columns if c.startswith("cnt"))), filters, step)
            rows = rows.join(medians_from_counts(counted, numeric, precision), "ord", "left")
        else:
            rows = rows.withColumn("median_value", F.lit(None).cast(DEC10))
        # One small row per column: writing it keeps the finishing plan short to analyze.
        totals = materialize(rows, "column-totals")
    return finish_all(totals, specs, precision, spark)


def value_columns(specs: list[ColumnSpec], precision: int) -> list[str]:
    """What `totals_sql` aggregates: each column's value as measured (`v<ordinal>`), and floats as they are (`raw<ordinal>`)."""
    return [f"{slot_value_sql(s, precision)} AS v{s.ordinal}" for s in specs] + [
        f"CAST({q(s.field)} AS DOUBLE) AS raw{s.ordinal}" for s in specs if s.family == FLOAT]


def totals_sql(s: ColumnSpec, precision: int, zone: str, slots: list[str]) -> dict[str, tuple[str | None, str]]:
    """Aggregates over the rows, with their types, that give a column's exact totals; None where one doesn't apply."""
    v, floating = f"v{s.ordinal}", s.family == FLOAT
    total = {"u": v, "r": float_unscaled_sql(v, precision)}.get(s.slot)
    measures = {
        "nn": (f"count({v})", "BIGINT"),
        "fp": (f"sum({value_hash_sql(slot_text_sql(s.slot, v, precision, zone, s.scale))})", "DECIMAL(38,0)"),
        "su": (f"try_sum({total})" if total else None, "DECIMAL(38,0)"),
        "fmin": (f"min(raw{s.ordinal})" if floating else None, "DOUBLE"),
        "fmax": (f"max(raw{s.ordinal})" if floating else None, "DOUBLE"),
        "inf_rows": (f"count_if({v} IS NOT NULL AND {total} IS NULL)" if floating else None, "BIGINT"),
    }
    for k in slots:
        if k != "r":
            measures |= {f"{f}_{k}": (f"{f}({v})" if k == s.slot else None, SLOT_SQL_TYPES[k]) for f in ("min", "max")}
    return measures


def column_struct_sql(s: ColumnSpec, measures: dict[str, tuple[str | None, str]]) -> str:
    """One column's aggregates (named with its ordinal) as a struct that all columns share."""
    row = [f"'{name}', CAST({f'{name}_{s.ordinal}' if sql else 'NULL'} AS {kind})" for name, (sql, kind) in measures.items()]
    return f"named_struct('ord', {s.ordinal}, 'n', n, {', '.join(row)})"


def fast_measure_rows(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Like `measure_rows`, in one scan with no shuffle of rows: distinct counts and medians are
    sketch estimates (theta sketches and quantile summaries), every other measure is exact.

    All measures of all columns are one global aggregate, so each task sends on a single row.
    """
    spark = df.sparkSession
    zone = session_zone(spark)
    slots = slots_of(specs)
    aggs, fields = ["count(1) AS n"], []
    for s in specs:
        v = f"v{s.ordinal}"
        unit = float(10**s.scale) if s.slot == "u" else 1.0
        measures = totals_sql(s, precision, zone, slots) | {
            "distinct": (distinct_estimate_sql(v), "BIGINT"),
            "median_value": (f"try_cast(percentile_approx(CAST({v} AS DOUBLE), 0.5, 10000) / {unit}D AS DECIMAL(38,10))"
                             if s.family in (NUMBER, FLOAT) else None, "DECIMAL(38,10)"),
        }
        aggs += [f"{sql} AS {name}_{s.ordinal}" for name, (sql, _) in measures.items() if sql]
        fields.append(column_struct_sql(s, measures))
    if not specs:
        return descriptor_frame(spark, specs, precision)
    wide = materialize(df.selectExpr(*value_columns(specs, precision)).agg(*[F.expr(a) for a in aggs]), "column-totals")
    per_col = wide.selectExpr(f"inline(array({', '.join(fields)}))")
    rows = descriptor_frame(spark, specs, precision).join(per_col, "ord", "left")
    return finish_all(materialize(rows, "column-totals"), specs, precision, spark)


def finish_all(rows: DataFrame, specs: list[ColumnSpec], precision: int, spark: SparkSession,
               by: tuple[str, ...] = ()) -> DataFrame:
    """The ten measures from per-column totals, all columns in one chain of projections.

    With `by`, each column has totals for each group of these columns, which are kept.

    `rows` holds the descriptor frame joined with the totals (n, nn, distinct, slot extremes,
    fmin/fmax, su, inf_rows, fp) and median_value. Per-column parameters are data, so the plan
    does not grow with the number of column types.
    """
    zone = session_zone(spark)
    slots = slots_of(specs)
    exact = "family IN ('NUMBER', 'FLOAT')"

    def extreme(which: str) -> str:
        parts = []
        if "u" in slots:
            parts.append(f"CASE WHEN slot = 'u' THEN {plain_number_text_sql(f'{which}_u', 'scale')} END")
        if "r" in slots:
            parts.append(f"CASE WHEN slot = 'r' THEN CAST({'fmin' if which == 'min' else 'fmax'} AS STRING) END")
        for k in ("s", "b", "dt", "ntz", "ltz"):
            if k in slots:
                parts.append(f"CASE WHEN slot = '{k}' THEN {slot_text_sql(k, f'{which}_{k}', precision, zone)} END")
        t = f"coalesce({', '.join(parts)})" if len(parts) > 1 else (parts[0] if parts else "CAST(NULL AS STRING)")
        return (f"CASE WHEN {exact} THEN (CASE WHEN nn > 0 THEN {t} ELSE '0' END) "
                f"ELSE coalesce({single_line_sql(t)}, '') END")

    def present(name: str, sql_type: str) -> str:
        return f"CAST({name if name in rows.columns else 'NULL'} AS {sql_type}) AS {name}"

    base = rows.selectExpr(
        *by, "ord", "column_name", "ordinal_position", "column_default", "is_nullable", "data_type", "family", "slot",
        "scale", "places", "CAST(coalesce(n, 0) AS BIGINT) AS n", "CAST(coalesce(nn, 0) AS BIGINT) AS nn",
        "CAST(coalesce(distinct, 0) AS BIGINT) AS distinct",
        "CAST(coalesce(n, 0) - coalesce(nn, 0) AS BIGINT) AS nulls",
        present("su", "DECIMAL(38,0)"), present("inf_rows", "BIGINT"), present("median_value", "DECIMAL(38,10)"),
        present("fp", "DECIMAL(38,0)"), present("fmin", "DOUBLE"), present("fmax", "DOUBLE"),
        *[c for c in rows.columns if c.startswith(("min_", "max_"))],
    )
    base = base.selectExpr("*", f"{extreme('min')} AS minimum_value", f"{extreme('max')} AS maximum_value")
    staged = add_exact_ratios(base, {
        "distinct_ratio": ("distinct", "n", "places"),
        "null_ratio": ("nulls", "n", 10),
        "mean": unscaled_ratio("su", "nn", "scale", "places"),
    })
    zero = "CAST(0 AS DECIMAL(38,10))"
    return staged.selectExpr(
        *by, "ord", "column_name", "ordinal_position", "column_default", "is_nullable", "data_type",
        "minimum_value", "maximum_value",
        f"CAST(CASE WHEN NOT ({exact}) OR nn = 0 THEN {zero} WHEN family = 'FLOAT' AND coalesce(inf_rows, 0) > 0 "
        f"THEN NULL ELSE mean END AS DECIMAL(38,10)) AS average_value",
        f"CAST(CASE WHEN NOT ({exact}) OR nn = 0 THEN {zero} ELSE median_value END AS DECIMAL(38,10)) AS median_value",
        "n AS total_tbl_row_count",
        "distinct AS distinct_values_count",
        f"CAST(CASE WHEN n = 0 THEN {zero} ELSE distinct_ratio END AS DECIMAL(38,10)) AS distinct_values_percent",
        "nulls AS null_count",
        f"CAST(CASE WHEN n = 0 THEN {zero} ELSE null_ratio END AS DECIMAL(38,10)) AS null_count_percent",
        "CASE WHEN n = 0 THEN '0' ELSE CAST(fp AS STRING) END AS hash_agg",
    )


def strip_where(table_filter: str | None) -> str | None:
    """The predicate of a row filter: NULL or blank means none; a leading WHERE is dropped."""
    if table_filter is None or not table_filter.strip():
        return None
    text = table_filter.strip()
    if text[:5].upper() == "WHERE" and (len(text) == 5 or not (text[5].isalnum() or text[5] == "_")):
        text = text[5:].strip()
    return text or None


def apply_filter(df: DataFrame, table_filter: str | None) -> DataFrame:
    """Keep the rows a filter selects (rows where it is NULL are dropped)."""
    predicate = strip_where(table_filter)
    return df if predicate is None else df.where(F.expr(predicate))


def split_path(path: str) -> tuple[str, str, str]:
    """Upper-case database, schema and table of 'db.schema.table'; raises on an incomplete path."""
    parts = path.strip().upper().split(".")
    if len(parts) != 3 or any(not p for p in parts):
        raise ValueError(f"unable to parse table name {path!r}: specify the full path db.schema.table")
    return parts[0], parts[1], parts[2]


@dataclass(frozen=True)
class ProfileInput:
    """A table to profile: its rows, its path, and optionally its column descriptors and a row filter."""

    df: DataFrame
    path: str
    specs: list[ColumnSpec] | None = None
    table_filter: str | None = None


def profile_table(
    df: DataFrame,
    table_path: str,
    specs: list[ColumnSpec] | None = None,
    table_filter: str | None = None,
    float_precision: int | None = DEFAULT_PRECISION,
    run_id: int = 0,
    job_name: str | None = None,
    profiled_at: dt.datetime | None = None,
    with_median: bool = True,
    fast: bool = False,
) -> DataFrame:
    """Profile every eligible column of `df` into store rows (the 25-column layout).

    `specs` are the column descriptors (from the catalog or `schema_columns`); `table_filter`
    restricts the rows every measure sees; `profiled_at` pins the stamps (default: now); `fast`
    estimates distinct counts and medians with sketches in a single pass.
    """
    precision = DEFAULT_PRECISION if float_precision is None else int(float_precision)
    specs = schema_columns(df) if specs is None else specs
    if fast:
        rows = fast_measure_rows(apply_filter(df, table_filter), specs, precision)
    else:
        rows = measure_rows([(df, specs, [table_filter])], precision, with_median=with_median)
    database, schema, table = split_path(table_path)
    named = rows.select("*", F.lit(database).alias("table_database"), F.lit(schema).alias("table_schema"),
                        F.lit(table).alias("table_name"), F.lit(table_filter or "").alias("table_filter"))
    return store_rows(named, precision, run_id, job_name, profiled_at)


def profile_tables(inputs: list[ProfileInput], float_precision: int | None = DEFAULT_PRECISION, run_id: int = 0,
                   job_name: str | None = None, profiled_at: dt.datetime | None = None) -> DataFrame:
    """Profile several tables in one plan; the store rows equal those of `profile_table` for each.

    A table may come several times, with different filters: it is then read and counted once for all of them.
    """
    precision = DEFAULT_PRECISION if float_precision is None else int(float_precision)
    shared: dict[tuple, list[ProfileInput]] = {}
    for t in inputs:
        specs = schema_columns(t.df) if t.specs is None else t.specs
        shared.setdefault((id(t.df), tuple(specs)), []).append(t)
    step, first, tables, labels = sum(len(specs) for _, specs in shared), 1, [], []
    for (_, specs), alike in shared.items():
        numbered = [replace(s, ordinal=i) for i, s in enumerate(specs, start=first)]
        first += len(specs)
        labels += [(n.ordinal + i * step, s.ordinal, *split_path(t.path), t.table_filter or "")
                   for i, t in enumerate(alike) for n, s in zip(numbered, specs, strict=True)]
        tables.append((alike[0].df, numbered, [t.table_filter for t in alike]))
    rows = measure_rows(tables, precision)
    named = rows.drop("ordinal_position").join(F.broadcast(rows.sparkSession.createDataFrame(
        labels, "ord int, ordinal_position long, table_database string, table_schema string, table_name string, "
                "table_filter string")), "ord")
    return store_rows(named, precision, run_id, job_name, profiled_at)


def store_rows(rows: DataFrame, precision: int, run_id: int, job_name: str | None,
               profiled_at: dt.datetime | None) -> DataFrame:
    """Measured rows that name their table and filter, in the store's layout."""
    if profiled_at is None:
        stamp, day = F.current_timestamp(), F.current_date()
    else:
        stamp, day = F.lit(profiled_at).cast("timestamp"), F.lit(profiled_at).cast("timestamp").cast("date")
    out = rows.drop("ord").select(
        F.lit(run_id).cast("long").alias("run_id"),
        "*",
        F.lit("YES").alias("is_active"),
        day.alias("update_date"),
        stamp.alias("update_ts"),
        F.lit(job_name if job_name is not None else "").alias("job_name"),
        F.lit(precision).cast("long").alias("float_precision"),
    )
    return conform(out).select(PROFILE_COLUMNS)
