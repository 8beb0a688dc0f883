"""Stack a table's columns into cells and count values per column.

Every profile measure except the row count depends on a column's value multiset, so the profiler
turns rows into (column ordinal, value) cells with `inline(array(struct...))` and counts each
distinct cell once with a hash aggregate. That is one scan and one shuffle for all columns
together, with map-side combining, so a value held by a third of the rows collapses to one row
per task before it is shuffled, and a column's distinct values are spread over all tasks.

A cell has one slot per kind of value present ("u": exact numbers as unscaled decimal(38,0),
"r": normalized floats, "s": text, "b", "dt", "ntz", "ltz"); a column only fills its own slot,
which keeps native ordering for extremes. Float cells also carry the raw value, whose extremes
are kept through the count because the key is the normalized value. Counting replaces long texts by
their digests, so that no long text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.functions.values import exact_unscaled_sql, normalize_float_sql, q, text_key_sql
from tableparity.schema import DEC0
from tableparity.sources.columns import FLOAT, ColumnSpec

SLOT_TYPES = {
    "u": DEC0,
    "r": T.DoubleType(),
    "s": T.StringType(),
    "b": T.BooleanType(),
    "dt": T.DateType(),
    "ntz": T.TimestampNTZType(),
    "ltz": T.TimestampType(),
}
SLOT_ORDER = ["u", "r", "s", "b", "dt", "ntz", "ltz"]


def slots_of(specs: list[ColumnSpec]) -> list[str]:
    present = {s.slot for s in specs}
    return [k for k in SLOT_ORDER if k in present]


SLOT_SQL_TYPES = {
    "u": "DECIMAL(38,0)", "r": "DOUBLE", "s": "STRING", "b": "BOOLEAN", "dt": "DATE", "ntz": "TIMESTAMP_NTZ",
    "ltz": "TIMESTAMP",
}


def slot_value_sql(spec: ColumnSpec, precision: int) -> str:
    """SQL for the value a cell of `spec`'s column holds in its slot."""
    x = q(spec.field)
    slot = spec.slot
    if slot == "u":
        return exact_unscaled_sql(x, spec.dtype)
    if slot == "r":
        return normalize_float_sql(x, precision)
    if slot == "s":
        return f"to_json({x})" if isinstance(spec.dtype, T.VariantType) else f"CAST({x} AS STRING)"
    return f"CAST({x} AS {SLOT_SQL_TYPES[slot]})"


def slot_value(spec: ColumnSpec, precision: int) -> Column:
    return F.expr(slot_value_sql(spec, precision))


def stack_cells(df: DataFrame, specs: list[ColumnSpec], precision: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (input row, profiled column): the columns `keep`, ord, isnull, the value slots and the raw float.

    The whole stacking is one SQL expression, so building it costs one call however many columns
    the table has.
    """
    slots = slots_of(specs)
    has_float = any(s.family == FLOAT for s in specs)
    structs = []
    for spec in specs:
        x = q(spec.field)
        fields = [f"'ord', {spec.ordinal}", f"'isnull', {x} IS NULL"]
        for slot in slots:
            v = slot_value_sql(spec, precision) if slot == spec.slot else f"CAST(NULL AS {SLOT_SQL_TYPES[slot]})"
            fields.append(f"'{slot}', {v}")
        if has_float:
            raw = f"CAST({x} AS DOUBLE)" if spec.family == FLOAT else "CAST(NULL AS DOUBLE)"
            fields.append(f"'raw', {raw}")
        structs.append(f"named_struct({', '.join(fields)})")
    return df.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def value_counts(df: DataFrame, specs: list[ColumnSpec], precision: int) -> DataFrame:
    """Distinct (ord, value) cells with their row count `cnt`; for floats also raw extremes."""
    return count_cells(stack_cells(df, specs, precision), specs)


def count_cells(cells: DataFrame, specs: list[ColumnSpec], filters: int = 1) -> DataFrame:
    """Value counts of stacked cells, which may come from several tables; texts are in `text_key_sql` form.

    With several filters, the flags of `flag_rows` give each value its counts (`cnt0`, `cnt1` ...) under all of them.
    """
    slots = slots_of(specs)
    if "s" in slots:
        cells = cells.withColumn("s", F.expr(text_key_sql("s")))
    has_float = any(s.family == FLOAT for s in specs)
    if filters == 1:
        aggs = [F.count(F.lit(1)).alias("cnt")]
        if has_float:
            aggs += [F.min("raw").alias("raw_min"), F.max("raw").alias("raw_max")]
    else:
        aggs = [F.count_if(flag).alias(f"cnt{i}") for i, flag in enumerate(flag_names(filters))]
        if has_float:
            aggs += [F.expr(f"{f}(CASE WHEN {flag} THEN raw END)").alias(f"raw_{f}{i}")
                     for i, flag in enumerate(flag_names(filters)) for f in ("min", "max")]
    return cells.groupBy("ord", "isnull", *slots).agg(*aggs)


def flag_names(filters: int) -> tuple[str, ...]:
    return tuple(f"__kept{i}" for i in range(filters))


def flag_rows(df: DataFrame, predicates: list[str | None], filters: int) -> DataFrame:
    """`df` with a flag for each of its row filters (None keeps all rows), filled up to `filters` flags; rows that none keeps are dropped."""
    given = [F.lit(True) if p is None else F.coalesce(F.expr(p), F.lit(False)) for p in predicates]
    flags = given + [F.lit(False)] * (filters - len(given))
    flagged = df.select("*", *(flag.alias(name) for flag, name in zip(flags, flag_names(filters), strict=True)))
    return flagged if None in predicates else flagged.where(" OR ".join(flag_names(len(given))))


def split_by_filter(counts: DataFrame, filters: int, step: int) -> DataFrame:
    """One row for each value and filter that keeps it, from counts under several filters; each next filter adds `step` to `ord`."""
    if filters == 1:
        return counts
    own = [c for c in ("cnt", "raw_min", "raw_max") if f"{c}0" in counts.columns]
    rest = [c for c in counts.columns if c not in {f"{c}{i}" for c in own for i in range(filters)}]
    each = [f"named_struct('step', {i * step}, {', '.join(f"'{c}', {c}{i}" for c in own)})" for i in range(filters)]
    rows = counts.selectExpr(*rest, f"inline(array({', '.join(each)}))").where("cnt > 0")
    return rows.withColumn("ord", F.expr("ord + step")).drop("step")
