"""Single column measures, each computing only what it returns.

Counts, extremes, sums and fingerprints are one global aggregate over the rows: partial
aggregation in every task and a merge of one row per task, with no shuffle of rows. Distinct
counts and medians need the value counts of `cells` and `median`. The value forms (normalized
floats, unscaled exact numbers, canonical text) are the profiler's, so a single measure always
equals the same measure in a full profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.functions.exact import add_exact_ratios, plain_number_text_sql, unscaled_ratio
from tableparity.functions.values import (
    DEFAULT_PRECISION,
    exact_unscaled_sql,
    float_unscaled_sql,
    normalize_float_sql,
    q,
    session_zone,
    single_line_sql,
    value_hash_sql,
)
from tableparity.operators.cells import value_counts
from tableparity.operators.median import exact_medians
from tableparity.operators.profile import slot_text_sql
from tableparity.sources.columns import FLOAT, NUMBER, OTHER, ColumnSpec


def per_column(wide: DataFrame, specs: list[ColumnSpec], fields: dict[str, callable], schema: str) -> DataFrame:
    """Turn a one-row aggregate with per-column fields (SQL built per spec) into one row per column."""
    if not specs:
        return wide.sparkSession.createDataFrame([], schema)
    structs = []
    for s in specs:
        parts = [f"'column_name', '{s.column_name.replace(chr(39), chr(39) * 2)}'",
                 f"'ordinal_position', CAST({s.ordinal} AS BIGINT)"]
        parts += [f"'{name}', {build(s)}" for name, build in fields.items()]
        structs.append(f"named_struct({', '.join(parts)})")
    return wide.selectExpr(f"inline(array({', '.join(structs)}))")


def _agg(df: DataFrame, exprs: list[str]) -> DataFrame:
    return df.agg(*[F.expr(e) for e in exprs])


def row_count(df: DataFrame) -> DataFrame:
    return _agg(df, ["count(1) AS row_count"])


def null_counts(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """NULL cells per column; NaN, '' and white space are values."""
    wide = _agg(df, ["count(1) AS __n"] + [f"count_if({q(s.field)} IS NULL) AS __z{s.ordinal}" for s in specs])
    return per_column(wide, specs, {
        "null_count": lambda s: f"__z{s.ordinal}",
        "total_tbl_row_count": lambda s: "__n",
    }, "column_name string, ordinal_position long, null_count long, total_tbl_row_count long")


def null_ratios(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """NULL cells over all rows, 10 places, 0 for an empty table."""
    counts = null_counts(df, specs)
    out = add_exact_ratios(counts, {"r": ("null_count", "total_tbl_row_count", 10)})
    return out.selectExpr("column_name", "CAST(CASE WHEN total_tbl_row_count = 0 THEN 0 ELSE r END AS DECIMAL(38,10)) "
                                         "AS null_count_percent")


def normalized_floats(df: DataFrame, keep: list[str], floats: list[str], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """The rows with each float column in its normalized form (NaN as 0, rounded to the precision)."""
    return df.selectExpr(*[q(k) for k in keep], *[f"{normalize_float_sql(q(c), precision)} AS {q(c)}" for c in floats])


def distinct_counts(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Exact distinct non-NULL values per column (floats after normalization), with row and NULL counts."""
    per_ord = value_counts(df, specs, precision).groupBy("ord").agg(
        F.expr("count_if(NOT isnull) AS distinct"), F.expr("sum(cnt) AS n"),
        F.expr("sum(CASE WHEN isnull THEN cnt END) AS z"),
    )
    desc = df.sparkSession.createDataFrame([(s.ordinal, s.column_name, s.family) for s in specs],
                                           "ord int, column_name string, family string")
    return desc.join(per_ord, "ord", "left").selectExpr(
        "ord", "column_name", "family",
        "CAST(coalesce(distinct, 0) AS BIGINT) AS distinct_values_count",
        "CAST(coalesce(n, 0) AS BIGINT) AS total_tbl_row_count",
        "CAST(coalesce(z, 0) AS BIGINT) AS null_count",
    )


def distinct_ratios(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Distinct values over all rows; p places for floats, 10 otherwise; 0 for an empty table."""
    counts = distinct_counts(df, specs, precision)
    out = add_exact_ratios(counts, {
        "rf": ("distinct_values_count", "total_tbl_row_count", precision),
        "rn": ("distinct_values_count", "total_tbl_row_count", 10),
    })
    return out.selectExpr("column_name", "CAST(CASE WHEN total_tbl_row_count = 0 THEN 0 "
                                         "WHEN family = 'FLOAT' THEN rf ELSE rn END AS DECIMAL(38,10)) AS distinct_values_percent")


def numeric_extremes(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Raw extremes of NUMBER and FLOAT columns as text; '0' without values; NaN above all numbers."""
    numeric = [s for s in specs if s.family in (NUMBER, FLOAT)]
    aggs = ["1 AS __one"]
    for s in numeric:
        v = exact_unscaled_sql(q(s.field), s.dtype) if s.family == NUMBER else f"CAST({q(s.field)} AS DOUBLE)"
        aggs += [f"min({v}) AS __lo{s.ordinal}", f"max({v}) AS __hi{s.ordinal}"]
    wide = _agg(df, aggs)

    def text(which: str):
        def build(s: ColumnSpec) -> str:
            v = f"__{which}{s.ordinal}"
            t = plain_number_text_sql(v, s.scale) if s.family == NUMBER else f"CAST({v} AS STRING)"
            return f"coalesce({t}, '0')"
        return build

    return per_column(wide, numeric, {"minimum_value": text("lo"), "maximum_value": text("hi")},
                      "column_name string, ordinal_position long, minimum_value string, maximum_value string")


def _other_value(s: ColumnSpec) -> str:
    x = q(s.field)
    if s.data_type == "VARIANT":
        return f"to_json({x})"
    return f"CAST({x} AS STRING)" if s.slot == "s" else x


def text_extremes(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Extremes of the other columns in native order, as one-line text; '' without values."""
    zone = session_zone(df.sparkSession)
    others = [s for s in specs if s.family == OTHER]
    aggs = ["1 AS __one"]
    for s in others:
        aggs += [f"min({_other_value(s)}) AS __lo{s.ordinal}", f"max({_other_value(s)}) AS __hi{s.ordinal}"]
    wide = _agg(df, aggs)

    def text(which: str):
        return lambda s: f"coalesce({single_line_sql(slot_text_sql(s.slot, f'__{which}{s.ordinal}', 0, zone))}, '')"

    return per_column(wide, others, {"minimum_value": text("lo"), "maximum_value": text("hi")},
                      "column_name string, ordinal_position long, minimum_value string, maximum_value string")


def averages(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Means as stored in a profile: exact to 10 places for NUMBER, of normalized values rounded to
    p for FLOAT (NULL when infinities make it unrepresentable), 0 for other columns and no values."""
    aggs = ["1 AS __one"]
    for s in specs:
        x = q(s.field)
        if s.family == NUMBER:
            u = exact_unscaled_sql(x, s.dtype)
            aggs.append(f"0 AS __inf{s.ordinal}")
        elif s.family == FLOAT:
            u = float_unscaled_sql(normalize_float_sql(x, precision), precision)
            aggs.append(f"count_if({x} IS NOT NULL AND {u} IS NULL) AS __inf{s.ordinal}")
        else:
            continue
        aggs += [f"try_sum({u}) AS __s{s.ordinal}", f"count({x}) AS __c{s.ordinal}"]
    wide = _agg(df, aggs)
    exact = [s for s in specs if s.family != OTHER]

    rows = per_column(wide, exact, {
        "family": lambda s: f"'{s.family}'",
        "scale": lambda s: str(s.scale if s.family == NUMBER else precision),
        "places": lambda s: str(10 if s.family == NUMBER else precision),
        "su": lambda s: f"CAST(__s{s.ordinal} AS DECIMAL(38,0))",
        "nn": lambda s: f"CAST(__c{s.ordinal} AS BIGINT)",
        "inf": lambda s: f"CAST(__inf{s.ordinal} AS BIGINT)",
    }, "column_name string, ordinal_position long, family string, scale int, places int, su decimal(38,0), "
       "nn long, inf long")
    out = add_exact_ratios(rows, {"mean": unscaled_ratio("su", "nn", "scale", "places")})
    out = out.selectExpr("column_name", "CAST(CASE WHEN nn = 0 THEN 0 WHEN inf > 0 THEN NULL ELSE mean END "
                                        "AS DECIMAL(38,10)) AS average_value")
    others = [s for s in specs if s.family == OTHER]
    if others:
        zeros = df.sparkSession.createDataFrame([(s.column_name,) for s in others], "column_name string")
        out = out.unionByName(zeros.selectExpr("column_name", "CAST(0 AS DECIMAL(38,10)) AS average_value"))
    return out


def medians(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Exact medians as stored in a profile; 0 for other columns and columns without values."""
    spark = df.sparkSession
    desc = spark.createDataFrame([(s.ordinal, s.column_name) for s in specs], "ord int, column_name string")
    med = exact_medians(df, specs, precision).selectExpr("ord", "median_value", "true AS has_values")
    # Columns without values have no median row: they read 0, like the other columns; an
    # infinite middle value stays NULL.
    return desc.join(med, "ord", "left").selectExpr(
        "column_name", "CAST(CASE WHEN has_values THEN median_value ELSE 0 END AS DECIMAL(38,10)) AS median_value")


def fingerprints(df: DataFrame, specs: list[ColumnSpec], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Order-independent fingerprint of each column's value multiset; '0' for a table without rows.

    One pass: each cell is hashed where it is read and the hashes are summed exactly, so no rows
    move; integer widths do not matter and floats are taken normalized.
    """
    zone = session_zone(df.sparkSession)
    aggs = ["count(1) AS __n"]
    for s in specs:
        if s.family == NUMBER:
            v = exact_unscaled_sql(q(s.field), s.dtype)
        elif s.family == FLOAT:
            v = normalize_float_sql(q(s.field), precision)
        else:
            v = _other_value(s)
        aggs.append(f"sum({value_hash_sql(slot_text_sql(s.slot, v, precision, zone, s.scale))}) AS __h{s.ordinal}")
    wide = _agg(df, aggs)
    return per_column(wide, specs, {
        "hash_agg": lambda s: f"CASE WHEN __n = 0 THEN '0' ELSE CAST(__h{s.ordinal} AS STRING) END",
    }, "column_name string, ordinal_position long, hash_agg string")
