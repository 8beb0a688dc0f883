"""Comparisons of profiles taken under the same terms, and what they say about switching pipelines.

Two profiles are comparable only if both sides used the same row filter and float precision. A pair
that did not is shown, but its checks are left out, and its run does not count towards readiness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableparity.operators.compare import CHECKS, pair_profiles
from tableparity.schema import QA_DATABASE


def failed_fields() -> Column:
    """Names of the compared store columns that differ in a pair, in check order."""
    differs = [
        F.when(F.col(f"qa_{field}") != (F.col(f"prod_{field}") if sentinel is None else
                                        F.coalesce(F.col(f"prod_{field}"), F.lit(sentinel))), F.lit(field))
        for _, field, sentinel in CHECKS
    ]
    return F.array_compact(F.array(*differs))


def pairs_with_terms(store: DataFrame) -> DataFrame:
    """The pairs with `failed` (differing fields) and `same_terms` (NULL without a partner)."""
    filters = F.coalesce("qa_table_filter", F.lit("")) == F.coalesce("prod_table_filter", F.lit(""))
    precisions = F.col("qa_float_precision").eqNullSafe(F.col("prod_float_precision"))
    same = F.when(F.col("prod_run_id").isNotNull(), filters & precisions)
    return pair_profiles(store).withColumns({"failed": failed_fields(), "same_terms": same})


def compare_same_terms(store: DataFrame) -> DataFrame:
    """Every pair with its terms and failed checks; runs in which any pair's terms differ are flagged."""
    pairs = pairs_with_terms(store)
    flagged = pairs.where(~F.col("same_terms")).select(F.col("qa_run_id").alias("flagged_run")).distinct()
    compared = F.coalesce("same_terms", F.lit(True))
    return pairs.join(flagged, F.col("qa_run_id") == F.col("flagged_run"), "left").select(
        F.col("qa_run_id").alias("run_id"), F.col("qa_column_name").alias("column_name"),
        "qa_table_name", "prod_table_name",
        F.col("qa_table_filter").alias("qa_filter"), F.col("prod_table_filter").alias("prod_filter"),
        F.col("qa_float_precision").alias("qa_precision"), F.col("prod_float_precision").alias("prod_precision"),
        "same_terms", F.col("flagged_run").isNotNull().alias("run_flagged"),
        F.when(compared, F.size("failed").cast("long")).alias("num_measures_failed"),
        F.when(compared, F.array_join("failed", ",")).alias("failed_checks"),
    )


def cutover_readiness(store: DataFrame) -> DataFrame:
    """Per table: its comparable runs, how many of the latest in a row were clean, and the columns that fail in the last."""
    table = [F.col("qa_table_schema").alias("table_schema"), F.col("qa_table_name").alias("table_name")]
    runs = (
        pairs_with_terms(store).groupBy(*table, F.col("qa_run_id").alias("run_id"))
        .agg(F.min("same_terms").alias("comparable"),
             F.collect_set(F.when(F.size("failed") > 0, F.col("qa_column_name"))).alias("blocking"))
        .where("comparable")
    )
    whole = Window.partitionBy("table_schema", "table_name")
    dated = runs.withColumn("last_failed", F.max(F.when(F.size("blocking") > 0, F.col("run_id"))).over(whole))
    return dated.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("counted_runs"),
        F.max("run_id").alias("last_run_id"),
        F.first("last_failed").alias("last_failed_run_id"),
        F.count_if(F.col("last_failed").isNull() | (F.col("run_id") > F.col("last_failed"))).alias("clean_streak"),
        F.array_join(F.array_sort(F.max_by("blocking", "run_id")), ",").alias("blocking_columns"),
    )


def fault_history(store: DataFrame) -> DataFrame:
    """Every unbroken series of comparable runs in which a column fails a check, and the run that mended it.

    Interrupted QA rows (without a row count) are left out. A series ends with the table's next comparable run in which
    the column passes; `mended_run_id` is NULL while there is none.
    """
    complete = (F.col("table_database") != QA_DATABASE) | F.col("total_tbl_row_count").isNotNull()
    pairs = pairs_with_terms(store.where(complete)).select(
        F.col("qa_table_schema").alias("table_schema"), F.col("qa_table_name").alias("table_name"),
        F.col("qa_column_name").alias("column_name"), F.col("qa_run_id").alias("run_id"), "failed", "same_terms")
    table = ["table_schema", "table_name"]
    in_order = Window.partitionBy(*table).orderBy("run_id")
    runs = pairs.groupBy(*table, "run_id").agg(F.min("same_terms").alias("comparable")).where("comparable").select(
        *table, "run_id", F.row_number().over(in_order).alias("place"), F.lead("run_id").over(in_order).alias("next_run_id"))
    faults = pairs.select(*table, "column_name", "run_id", F.explode("failed").alias("check_name")).distinct().join(runs, [*table, "run_id"])
    fault = [*table, "column_name", "check_name"]
    # Within a series, a run's place among the table's runs and among the failed ones rise together.
    series = F.col("place") - F.row_number().over(Window.partitionBy(*fault).orderBy("place"))
    return faults.withColumn("series", series).groupBy(*fault, "series").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.count("*").alias("failed_runs"), F.max_by("next_run_id", "run_id").alias("mended_run_id")).drop("series")
