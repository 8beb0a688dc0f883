"""Jobs over the warehouse catalog and the submitted profiler calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableparity.plans.store_reports import read_store
from tableparity.sources import catalog, requests
from tableparity.sources.warehouse import read_parquet_table


def _catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_parquet_table(spark, folder, "catalog_tables"), read_parquet_table(spark, folder, "catalog_columns")


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.column_catalog(*_catalog(spark, folder))


def excluded_columns(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.excluded_columns(*_catalog(spark, folder))


def catalog_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.schema_drift(*_catalog(spark, folder))


def resolve_table_paths(spark: SparkSession, folder: str) -> DataFrame:
    tables, _ = _catalog(spark, folder)
    return requests.resolve_table_paths(read_parquet_table(spark, folder, "profile_requests"), tables)


def resolve_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return requests.resolve_run_ids(read_parquet_table(spark, folder, "profile_requests"), read_store(spark, folder))
