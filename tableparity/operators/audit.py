"""Store audits: what in the profile store keeps a run from being compared, or compared fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.schema import QA_DATABASE

STORE_KEY = ["run_id", "table_database", "table_schema", "table_name", "column_name"]


def side_label(qa_database: str = QA_DATABASE):
    return F.when(F.col("table_database") == qa_database, F.lit("QA")).otherwise(F.lit("PROD"))


def side_counts(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """Rows and active rows per (side, run, database, schema, table); NULL databases are on no side."""
    known = store.where(F.col("table_database").isNotNull())
    return known.groupBy(
        side_label(qa_database).alias("side"), "run_id", "table_database", "table_schema", "table_name"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_active") == "YES").alias("active_rows"))


def store_integrity_audit(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """Per run with any defect: repeated keys, interrupted rows, odd QA spellings, inactive rows and
    lower-case column names. Counted per store key first, so a hot run is pre-aggregated."""
    flags = store.select(
        *STORE_KEY,
        F.col("total_tbl_row_count").isNull().cast("long").alias("interrupted"),
        ((F.upper(F.col("table_database")) == qa_database) & (F.col("table_database") != qa_database))
        .cast("long").alias("odd_db"),
        (~F.coalesce(F.col("is_active") == "YES", F.lit(False))).cast("long").alias("inactive"),
        (F.col("column_name") != F.upper(F.col("column_name"))).cast("long").alias("lower"),
    )
    per_key = flags.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("interrupted").alias("interrupted"),
        F.sum(F.coalesce(F.col("odd_db"), F.lit(0))).alias("odd_db"),
        F.sum("inactive").alias("inactive"),
        F.sum(F.coalesce(F.col("lower"), F.lit(0))).alias("lower"),
    )
    per_run = per_key.groupBy("run_id").agg(
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
        F.sum("interrupted").alias("interrupted_rows"),
        F.sum("odd_db").alias("odd_database_rows"),
        F.sum("inactive").alias("inactive_rows"),
        F.sum("lower").alias("lowercase_column_rows"),
    )
    counts = ["duplicate_rows", "interrupted_rows", "odd_database_rows", "inactive_rows", "lowercase_column_rows"]
    per_run = per_run.select("run_id", *[F.col(c).cast("long").alias(c) for c in counts])
    any_defect = F.lit(False)
    for c in counts:
        any_defect = any_defect | (F.col(c) > 0)
    return per_run.where(any_defect)


def unpaired_runs(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """Runs with rows on one side only: which side is missing, the run's tables and last stamp."""
    per_run = store.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("table_database") == qa_database).alias("n_qa"),
        F.array_join(F.array_sort(F.collect_set("table_name")), ",").alias("tables"),
        F.max("update_ts").alias("last_update"),
    )
    missing = F.when(F.col("n_qa") == F.col("n"), F.lit("PROD")).when(F.col("n_qa") == 0, F.lit("QA"))
    return per_run.select("run_id", missing.alias("missing_side"), "tables", "last_update").where(
        F.col("missing_side").isNotNull()
    )


def multi_table_runs(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """(run, side) groups holding more than one table, with how many column names they share."""
    sided = store.select("run_id", side_label(qa_database).alias("side"), "table_schema", "table_name", "column_name")
    tables = F.struct("table_schema", "table_name")
    per_side = sided.groupBy("run_id", "side").agg(F.count_distinct(tables).alias("n_tables"))
    per_col = sided.groupBy("run_id", "side", "column_name").agg(F.count_distinct(tables).alias("t"))
    shared = per_col.groupBy("run_id", "side").agg(F.count_if(F.col("t") >= 2).alias("shared_columns"))
    return (
        per_side.where(F.col("n_tables") > 1)
        .join(shared, ["run_id", "side"], "left")
        .select("run_id", "side", "n_tables", F.coalesce(F.col("shared_columns"), F.lit(0)).cast("long").alias("shared_columns"))
    )


def filter_precision_mismatch(store: DataFrame, qa_database: str = QA_DATABASE) -> DataFrame:
    """Runs whose two sides used different row filters or float precisions (sets of values)."""
    is_qa = F.col("table_database") == qa_database
    sided = store.where(F.col("table_database").isNotNull()).select(
        "run_id",
        is_qa.alias("is_qa"),
        F.coalesce(F.col("table_filter"), F.lit("")).alias("f"),
        F.coalesce(F.col("float_precision").cast("string"), F.lit("NULL")).alias("p"),
    )
    # Distinct values per run and side first, so that the sets below stay small.
    filters = sided.select("run_id", "is_qa", "f").distinct()
    precisions = sided.select("run_id", "is_qa", "p").distinct()

    def sets(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.array_join(F.array_sort(F.collect_list(F.when(F.col("is_qa"), F.col(col)))), ",").alias(f"qa_{name}"),
            F.array_join(F.array_sort(F.collect_list(F.when(~F.col("is_qa"), F.col(col)))), ",").alias(f"prod_{name}"),
            F.count_if(F.col("is_qa")).alias(f"nq_{name}"),
            F.count_if(~F.col("is_qa")).alias(f"np_{name}"),
        )

    both = sets(filters, "f", "filters").join(sets(precisions, "p", "precisions"), "run_id")
    two_sided = (F.col("nq_filters") > 0) & (F.col("np_filters") > 0)
    differs = (F.col("qa_filters") != F.col("prod_filters")) | (F.col("qa_precisions") != F.col("prod_precisions"))
    return both.where(two_sided & differs).select("run_id", "qa_filters", "prod_filters", "qa_precisions", "prod_precisions")
