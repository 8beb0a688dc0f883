"""Jobs over the profile store: comparisons, scores, run reports, audits and history.

Each takes a session and the folder holding the store table `data_profile`. Run reports default
to run 2, the run that users open first in the examples; pass another id to report on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableparity.operators import audit, compare, history, readiness, reports, summary
from tableparity.schema import PROFILE_SCHEMA, conform
from tableparity.sources.warehouse import read_parquet_table

STORE_TABLE = "data_profile"
# The store of the phase in which both pipelines run side by side.
PARALLEL_TABLE = "parallel_runs"
REPORT_RUN_ID = 2


def read_store(spark: SparkSession, folder: str, table: str = STORE_TABLE) -> DataFrame:
    return conform(read_parquet_table(spark, folder, table), PROFILE_SCHEMA)


def pair_columns(spark: SparkSession, folder: str) -> DataFrame:
    return compare.pair_summary(read_store(spark, folder))


def pct_variance(spark: SparkSession, folder: str) -> DataFrame:
    return compare.variances(read_store(spark, folder))


def count_failures(spark: SparkSession, folder: str) -> DataFrame:
    return compare.failure_counts(read_store(spark, folder))


def failing_checks_long(spark: SparkSession, folder: str) -> DataFrame:
    return compare.failing_checks_long(read_store(spark, folder))


def compare_columns(spark: SparkSession, folder: str) -> DataFrame:
    return compare.compare_columns(read_store(spark, folder)).select(compare.COMPARISON_COLUMNS)


def prod_only_columns(spark: SparkSession, folder: str) -> DataFrame:
    return compare.prod_only_columns(read_store(spark, folder))


def summarize_tables(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summarize_tables(read_store(spark, folder))


def list_runs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_runs(read_store(spark, folder))


def run_info(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.run_info(read_store(spark, folder), run_id)


def run_percent_passed(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.run_percent_passed(read_store(spark, folder), run_id)


def failures_per_column(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.failures_per_column(read_store(spark, folder), run_id)


def run_summary(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.run_summary(read_store(spark, folder), run_id)


def failure_details(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.failure_details(read_store(spark, folder), run_id)


def raw_profiles(spark: SparkSession, folder: str, run_id: int = REPORT_RUN_ID) -> DataFrame:
    return reports.raw_profiles(read_store(spark, folder), run_id)


def side_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.side_counts(read_store(spark, folder))


def unpaired_runs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unpaired_runs(read_store(spark, folder))


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.store_integrity_audit(read_store(spark, folder))


def multi_table_runs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.multi_table_runs(read_store(spark, folder))


def filter_precision_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.filter_precision_mismatch(read_store(spark, folder))


def run_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.run_score_history(read_store(spark, folder))


def column_measure_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.column_measure_history(read_store(spark, folder))


def worst_tables(spark: SparkSession, folder: str) -> DataFrame:
    return history.worst_tables(read_store(spark, folder))


def row_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return history.row_count_forecast(read_store(spark, folder))


def null_ratio_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return history.null_ratio_anomaly(read_store(spark, folder))


def predict_failing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return history.predict_failing_columns(read_store(spark, folder))


def compare_same_terms(spark: SparkSession, folder: str) -> DataFrame:
    return readiness.compare_same_terms(read_store(spark, folder, PARALLEL_TABLE))


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return readiness.cutover_readiness(read_store(spark, folder, PARALLEL_TABLE))


def fault_history(spark: SparkSession, folder: str) -> DataFrame:
    return readiness.fault_history(read_store(spark, folder, PARALLEL_TABLE))
