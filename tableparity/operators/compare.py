"""Column comparison: pair QA profile rows with PROD rows and run the fourteen checks.

Only profiles are joined, never source rows, so a comparison reads the store alone. QA rows are
active rows of the QA database; PROD rows are rows of every other database. Pairs form on run id
and column name (exact, case-sensitive); table names play no part, so two tables profiled under
one run pair on their shared column names, and repeated store rows multiply pairs.

A check gives one space when the two values are equal or either is NULL, else
"<qa> <> <prod>". Four checks first replace a missing PROD value with a sentinel, so that a
column absent from PROD fails them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableparity.schema import PROFILE_COLUMNS, QA_DATABASE

# (output column, compared store column, PROD sentinel or None), in check order.
CHECKS = [
    ("column_default_test", "column_default", "MISSING"),
    ("ordinal_position_test", "ordinal_position", None),
    ("is_nullable_test", "is_nullable", None),
    ("data_type_test", "data_type", None),
    ("minimum_value_test", "minimum_value", None),
    ("maximum_value_test", "maximum_value", None),
    ("average_value_test", "average_value", None),
    ("median_value_test", "median_value", None),
    ("total_tbl_row_count_test", "total_tbl_row_count", -1),
    ("distinct_values_count_test", "distinct_values_count", -1),
    ("distinct_values_percent_test", "distinct_values_percent", None),
    ("null_count_test", "null_count", None),
    ("null_count_percent_test", "null_count_percent", None),
    ("hash_agg_test", "hash_agg", "MISSING"),
]
CHECK_COLUMNS = [c[0] for c in CHECKS]

COMPARISON_COLUMNS = [
    "column_name", "data_type", "run_id", "qa_row_count", "prod_row_count",
    "column_default_test", "ordinal_position_test", "is_nullable_test", "data_type_test",
    "minimum_value_test", "maximum_value_test", "average_value_test", "average_value_pct_variance",
    "median_value_test", "median_value_pct_variance", "total_tbl_row_count_test",
    "distinct_values_count_test", "distinct_values_pct_variance", "distinct_values_percent_test",
    "null_count_test", "null_count_percent_test", "hash_agg_test", "num_measures_failed",
    "qa_database_name", "qa_schema_name", "qa_table_name", "qa_profile_timestamp",
    "prod_database", "prod_schema", "prod_table_name", "prod_profile_timestamp",
    "job_name", "prod_float_precision", "prod_table_filter",
]


def qa_side(store: DataFrame, qa_database: str | Column = QA_DATABASE) -> Column:
    """The predicate that marks QA rows: a database name (exact match) or any Column."""
    if isinstance(qa_database, Column):
        return qa_database
    return F.col("table_database") == F.lit(qa_database)


def split_sides(store: DataFrame, qa_database: str | Column = QA_DATABASE) -> tuple[DataFrame, DataFrame]:
    """(QA rows, PROD rows). PROD is every row whose database is not QA; a NULL database is neither."""
    p = qa_side(store, qa_database)
    return store.where(p), store.where(~p)


def pair_profiles(store: DataFrame, qa_database: str | Column = QA_DATABASE) -> DataFrame:
    """Active QA rows left-joined to PROD rows on run id and column name.

    Output columns are the store columns prefixed `qa_` and `prod_`.
    """
    qa, prod = split_sides(store, qa_database)
    qa = qa.where(F.col("is_active") == "YES").select([F.col(c).alias(f"qa_{c}") for c in PROFILE_COLUMNS])
    prod = prod.select([F.col(c).alias(f"prod_{c}") for c in PROFILE_COLUMNS])
    cond = (F.col("qa_run_id") == F.col("prod_run_id")) & (F.col("qa_column_name") == F.col("prod_column_name"))
    return qa.join(prod, cond, "left")


def check(qa: Column, prod: Column, sentinel=None) -> Column:
    """One check: ' ' when equal or either side NULL, else '<qa> <> <prod>'."""
    if sentinel is not None:
        prod = F.coalesce(prod, F.lit(sentinel))
    return F.when(qa != prod, F.concat(qa.cast("string"), F.lit(" <> "), prod.cast("string"))).otherwise(F.lit(" "))


def pct_variance(qa: Column, prod: Column) -> Column:
    """100 - 100 * qa / prod on values rounded to 6 places, itself rounded to 6.

    0 when PROD is 0, whatever QA is; else NULL when either side is NULL. Variances inform and never fail a check.
    """
    q = F.round(qa.cast("decimal(38,10)"), 6).cast("double")
    p = F.round(prod.cast("decimal(38,10)"), 6).cast("double")
    return (
        F.when(p == 0, F.lit(0.0))
        .when(q.isNull() | p.isNull(), F.lit(None).cast("double"))
        .otherwise(F.round(F.lit(100.0) - F.lit(100.0) * q / p, 6))
    )


def count_failures(tests: list[Column]) -> Column:
    """How many of the given check columns are not blank."""
    total = F.lit(0)
    for t in tests:
        total = total + F.when(t == " ", 0).otherwise(1)
    return total.cast("long")


def check_columns(pairs: DataFrame) -> list[Column]:
    return [
        check(F.col(f"qa_{col}"), F.col(f"prod_{col}"), sentinel).alias(name) for name, col, sentinel in CHECKS
    ]


def compare_columns(store: DataFrame, qa_database: str | Column = QA_DATABASE) -> DataFrame:
    """The 34-column comparison: one row per pair with 14 checks, 3 variances and failure count."""
    pairs = pair_profiles(store, qa_database)
    tested = pairs.select("*", *check_columns(pairs))
    return tested.select(
        F.col("qa_column_name").alias("column_name"),
        F.col("qa_data_type").alias("data_type"),
        F.col("qa_run_id").alias("run_id"),
        F.col("qa_total_tbl_row_count").alias("qa_row_count"),
        F.col("prod_total_tbl_row_count").alias("prod_row_count"),
        *CHECK_COLUMNS[:7],
        pct_variance(F.col("qa_average_value"), F.col("prod_average_value")).alias("average_value_pct_variance"),
        "median_value_test",
        pct_variance(F.col("qa_median_value"), F.col("prod_median_value")).alias("median_value_pct_variance"),
        "total_tbl_row_count_test",
        "distinct_values_count_test",
        pct_variance(F.col("qa_distinct_values_count"), F.col("prod_distinct_values_count")).alias(
            "distinct_values_pct_variance"
        ),
        "distinct_values_percent_test",
        "null_count_test",
        "null_count_percent_test",
        "hash_agg_test",
        count_failures([F.col(c) for c in CHECK_COLUMNS]).alias("num_measures_failed"),
        F.col("qa_table_database").alias("qa_database_name"),
        F.col("qa_table_schema").alias("qa_schema_name"),
        F.col("qa_table_name").alias("qa_table_name"),
        F.col("qa_update_ts").alias("qa_profile_timestamp"),
        F.col("prod_table_database").alias("prod_database"),
        F.col("prod_table_schema").alias("prod_schema"),
        F.col("prod_table_name").alias("prod_table_name"),
        F.col("prod_update_ts").alias("prod_profile_timestamp"),
        F.col("qa_job_name").alias("job_name"),
        F.col("prod_float_precision").alias("prod_float_precision"),
        F.col("prod_table_filter").alias("prod_table_filter"),
    )


def pair_summary(store: DataFrame) -> DataFrame:
    """The pairing alone: who paired with whom, with ordinals and row counts of both sides."""
    pairs = pair_profiles(store)
    return pairs.select(
        F.col("qa_run_id").alias("run_id"),
        F.col("qa_column_name").alias("column_name"),
        F.col("qa_table_name").alias("qa_table_name"),
        F.col("prod_table_database").alias("prod_database"),
        F.col("prod_table_name").alias("prod_table_name"),
        F.col("qa_ordinal_position").alias("qa_ordinal"),
        F.col("prod_ordinal_position").alias("prod_ordinal"),
        F.col("qa_total_tbl_row_count").alias("qa_row_count"),
        F.col("prod_total_tbl_row_count").alias("prod_row_count"),
    )


def variances(store: DataFrame) -> DataFrame:
    """The three percentage variances of every pair (never a failure)."""
    cmp = compare_columns(store)
    return cmp.select(
        "run_id", "column_name", "prod_table_name",
        "average_value_pct_variance", "median_value_pct_variance", "distinct_values_pct_variance",
    )


def failure_counts(store: DataFrame) -> DataFrame:
    """Number of failed checks of every pair."""
    return compare_columns(store).select("run_id", "column_name", "prod_table_name", "num_measures_failed")


def failing_checks_long(store: DataFrame) -> DataFrame:
    """One row per failed check per pair: the compared store column and the mismatch text."""
    pairs = pair_profiles(store)
    tested = pairs.select(
        F.col("qa_run_id").alias("run_id"),
        F.col("qa_column_name").alias("column_name"),
        F.col("qa_table_name").alias("qa_table_name"),
        F.col("prod_table_name").alias("prod_table_name"),
        F.array(*[F.struct(F.lit(col).alias("check"), c.alias("detail"))
                  for (name, col, _), c in zip(CHECKS, check_columns(pairs))]).alias("tests"),
    )
    long = tested.select("run_id", "column_name", "qa_table_name", "prod_table_name", F.inline("tests"))
    return long.where(F.col("detail") != " ")


def prod_only_columns(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """PROD columns with no active QA row of the same run and name, in runs that have QA rows."""
    qa, prod = split_sides(store, qa_database)
    qa_runs = qa.select("run_id").distinct()
    qa_cols = qa.where(F.col("is_active") == "YES").select("run_id", "column_name").distinct()
    keys = ["run_id", "table_database", "table_schema", "table_name", "column_name"]
    candidates = prod.join(qa_runs, "run_id", "left_semi").join(qa_cols, ["run_id", "column_name"], "left_anti")
    return candidates.groupBy(*keys).agg(
        F.min("ordinal_position").alias("ordinal_position"), F.min("data_type").alias("data_type")
    )
