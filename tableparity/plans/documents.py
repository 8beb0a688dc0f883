"""Jobs that move profiles in and out as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.operators.readiness import pairs_with_terms
from tableparity.plans.profiling import seeded_store
from tableparity.plans.store_reports import read_store
from tableparity.schema import PROFILE_COLUMNS
from tableparity.session import work_path
from tableparity.sources import docs
from tableparity.sources.store import ProfileStore
from tableparity.sources.warehouse import read_parquet_table

DOCS_TABLE = "profile_docs"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, DOCS_TABLE)


def flatten_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return docs.flatten_docs(_docs(spark, folder))


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    return docs.pivot_measures(docs.flatten_docs(_docs(spark, folder)))


def quarantine_profile_docs(spark: SparkSession, folder: str) -> DataFrame:
    return docs.quarantine_docs(_docs(spark, folder))


def store_rows_from_docs(loaded: DataFrame) -> DataFrame:
    """Document measures as active store rows, stamped with the time the document was received.

    Descriptors that `loaded` does not carry stay NULL.
    """
    stamped = loaded.withColumns({"is_active": F.lit("YES"), "update_ts": F.col("received_at"),
                                  "update_date": F.to_date("received_at")})
    return stamped.select(*[F.col(c) if c in stamped.columns else F.lit(None).alias(c) for c in PROFILE_COLUMNS])


def describe(loaded: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Loaded measures with each column's descriptors from the catalog; columns unknown there are left out."""
    known = catalog_columns.select(
        F.col("table_catalog").alias("table_database"), "table_schema", "table_name", "column_name",
        "ordinal_position", "column_default", "is_nullable", "data_type")
    return loaded.join(known, ["table_database", "table_schema", "table_name", "column_name"])


def compare_handover_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents that both sides sent for a run into a store and compare them column by column."""
    sent = read_parquet_table(spark, folder, "handover_docs")
    docs.quarantine_docs(sent).write.parquet(work_path(spark, "quarantine"))
    store = ProfileStore(spark, work_path(spark, "handover"))
    loaded = describe(docs.load_docs(sent, whole_tables=True), read_parquet_table(spark, folder, "catalog_columns"))
    store.upsert(store_rows_from_docs(loaded))
    return pairs_with_terms(store.read()).select(
        F.col("qa_run_id").alias("run_id"), F.col("qa_column_name").alias("column_name"), "qa_table_name", "prod_table_name",
        F.size("failed").cast("long").alias("num_measures_failed"), F.array_join("failed", ",").alias("failed_checks"))


def ingest_docs(docs_df: DataFrame, store: ProfileStore, quarantine_path: str) -> DataFrame:
    """Load readable documents into the store and write unreadable ones, with reasons, apart.

    Rows are upserted by (run, database, schema, table), so loading the same documents again
    replaces those partitions with identical rows and adds nothing.
    """
    docs.quarantine_docs(docs_df).write.mode("overwrite").parquet(quarantine_path)
    loaded = docs.load_docs(docs_df)
    store.upsert(store_rows_from_docs(loaded))
    return loaded


def ingest_profile_docs(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "ingest-docs")
    loaded = ingest_docs(_docs(spark, folder), store, work_path(spark, "quarantine"))
    keys = loaded.select("run_id", "table_database", "table_schema", "table_name", "column_name")
    stored = store.read().join(keys, ["run_id", "table_database", "table_schema", "table_name", "column_name"],
                               "left_semi")
    return stored.select(
        "run_id", "table_database", "table_schema", "table_name", "column_name", "total_tbl_row_count",
        "distinct_values_count", "distinct_values_percent", "null_count", "null_count_percent", "minimum_value",
        "maximum_value", "average_value", "median_value", "hash_agg",
    )


def export_profile_docs(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One document per stored table profile, also written as Parquet to `out_path`."""
    exported = docs.export_docs(read_store(spark, folder))
    target = out_path or work_path(spark, "export-docs")
    exported.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
