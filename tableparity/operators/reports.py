"""Run reports: the views to read for one run, each a small DataFrame.

Each report filters the store, the comparison or the summary on one run id; the filter reaches
the store scan, so with a store partitioned by run only that run's files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.functions.values import utc_timestamp_text
from tableparity.operators.compare import compare_columns
from tableparity.operators.summary import summarize_comparison
from tableparity.schema import PROFILE_COLUMNS, QA_DATABASE


def list_runs(store: DataFrame) -> DataFrame:
    """Run ids that have a scored comparison: at least one active QA row. Ascending."""
    qa = store.where((F.col("table_database") == QA_DATABASE) & (F.col("is_active") == "YES"))
    return qa.select("run_id").distinct().orderBy("run_id")


def _run(store: DataFrame, run_id: int) -> DataFrame:
    return store.where(F.col("run_id") == F.lit(run_id).cast("long"))


def run_info(store: DataFrame, run_id: int) -> DataFrame:
    """Five (attribute, value, date_profiled) rows per summary group of the run.

    Dataset name, QA path, PROD path, table filter and float precision. Paths join the greatest
    part of each side and are NULL if a part is NULL; stamps are UTC text.
    """
    spark: SparkSession = store.sparkSession
    extra = [
        F.max("qa_database_name").alias("qa_db"),
        F.max("qa_schema_name").alias("qa_schema"),
        F.max("qa_table_name").alias("qa_table"),
    ]
    summary = summarize_comparison(compare_columns(_run(store, run_id)), extra=extra)
    qa_path = F.concat(F.col("qa_db"), F.lit("."), F.col("qa_schema"), F.lit("."), F.col("qa_table"))
    qa_stamp = utc_timestamp_text("qa_profile_timestamp", spark)
    prod_stamp = utc_timestamp_text("prod_profile_timestamp", spark)
    def row(attribute, value, stamp):
        return F.struct(F.lit(attribute).alias("attribute"), value.cast("string").alias("value"),
                        stamp.alias("date_profiled"))

    rows = F.array(
        row("DATASET NAME", F.col("job_name"), F.lit(" ")),
        row("QA TABLE PATH", qa_path, qa_stamp),
        row("PROD TABLE PATH", F.col("prod_table_path"), prod_stamp),
        row("TABLE FILTER", F.col("prod_table_filter"), prod_stamp),
        row("FLOAT ROUNDING PRECISION", F.col("prod_float_precision"), prod_stamp),
    )
    return summary.select(F.inline(rows))


def run_percent_passed(store: DataFrame, run_id: int) -> DataFrame:
    """The run's score, one row per summary group."""
    return summarize_comparison(compare_columns(_run(store, run_id))).select("percent_passed")


def failures_per_column(store: DataFrame, run_id: int) -> DataFrame:
    """Name and failure count of each failing column pair of the run."""
    cmp = compare_columns(_run(store, run_id))
    return cmp.where(F.col("num_measures_failed") > 0).select("column_name", "num_measures_failed")


def run_summary(store: DataFrame, run_id: int) -> DataFrame:
    """Headline numbers of the run, one row per summary group."""
    return summarize_comparison(compare_columns(_run(store, run_id))).select(
        "percent_passed", "num_columns_checked", "num_columns_failed", "num_measures_checked",
        "num_measures_failed", "prod_profile_gen_time_in_secs", "prod_row_count",
    )


def failure_details(store: DataFrame, run_id: int) -> DataFrame:
    """Every failing column pair of the run with its check texts, sorted by column name.

    The position check is appended last, so a column that only moved shows why it failed.
    """
    cmp = compare_columns(_run(store, run_id))
    return (
        cmp.where(F.col("num_measures_failed") > 0)
        .select(
            "column_name", "data_type", "num_measures_failed",
            F.col("total_tbl_row_count_test").alias("row_count_test"),
            "minimum_value_test", "maximum_value_test", "average_value_test", "median_value_test",
            "distinct_values_count_test", "distinct_values_percent_test", "null_count_test",
            "null_count_percent_test", "hash_agg_test", "column_default_test", "is_nullable_test",
            "data_type_test", "average_value_pct_variance", "median_value_pct_variance",
            "distinct_values_pct_variance", "prod_profile_timestamp", "ordinal_position_test",
        )
        .orderBy("column_name")
    )


def raw_profiles(store: DataFrame, run_id: int) -> DataFrame:
    """All stored rows of the run, both sides, by column name then schema."""
    return _run(store, run_id).select(PROFILE_COLUMNS).orderBy("column_name", "table_schema")
