"""Table summary: score each run and table from its column comparison.

Groups are (job, QA database, QA schema, PROD table, run); a NULL key is a group of its own, so
QA columns without a PROD partner form a second row for the run. The score counts 13 measures per
paired column by default, while 14 checks can fail; pass `measures_per_column=14` to score over
all fourteen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.operators.compare import compare_columns

SUMMARY_KEYS = ["job_name", "qa_database_name", "qa_schema_name", "prod_table_name", "run_id"]
SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "num_columns_checked", "num_columns_failed", "num_measures_checked", "num_measures_failed",
    "prod_profile_gen_time_in_secs", "prod_row_count", "percent_failed", "percent_passed",
    "qa_profile_timestamp", "prod_profile_timestamp", "prod_float_precision", "prod_table_filter",
    "prod_table_path",
]


def summary_aggregates(measures_per_column: int = 13) -> list:
    failed = F.sum("num_measures_failed")
    checked = F.count(F.lit(1)) * measures_per_column
    share = F.lit(100.0) * failed / checked
    return [
        F.count(F.lit(1)).alias("num_columns_checked"),
        F.count_if(F.col("num_measures_failed") > 0).alias("num_columns_failed"),
        checked.cast("long").alias("num_measures_checked"),
        failed.cast("long").alias("num_measures_failed"),
        (F.unix_seconds(F.max("prod_profile_timestamp")) - F.unix_seconds(F.min("qa_profile_timestamp"))).alias(
            "prod_profile_gen_time_in_secs"
        ),
        F.min("prod_row_count").alias("prod_row_count"),
        F.round(share, 6).alias("percent_failed"),
        F.when(F.sum(F.coalesce(F.col("qa_row_count"), F.lit(0))) == 0, F.lit(-1.0))
        .otherwise(F.round(F.lit(100.0) - share, 6))
        .alias("percent_passed"),
        F.max("qa_profile_timestamp").alias("qa_profile_timestamp"),
        F.max("prod_profile_timestamp").alias("prod_profile_timestamp"),
        F.max("prod_float_precision").alias("prod_float_precision"),
        F.max("prod_table_filter").alias("prod_table_filter"),
        F.concat(F.max("prod_database"), F.lit("."), F.max("prod_schema"), F.lit("."), F.max("prod_table_name")).alias(
            "prod_table_path"
        ),
    ]


def summarize_comparison(comparison: DataFrame, measures_per_column: int = 13, extra: list | None = None) -> DataFrame:
    """Summary rows of an existing comparison (see `compare_columns`)."""
    return comparison.groupBy(*SUMMARY_KEYS).agg(*summary_aggregates(measures_per_column), *(extra or []))


def summarize_tables(store: DataFrame, measures_per_column: int = 13) -> DataFrame:
    """Summary rows of every run and table in the store."""
    return summarize_comparison(compare_columns(store), measures_per_column).select(SUMMARY_COLUMNS)
