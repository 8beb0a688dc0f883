"""Where tables live: a catalog of objects plus a mapping from catalog paths to readable data."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.sources.catalog import base_tables, column_catalog
from tableparity.sources.columns import ColumnSpec, apply_catalog


class TableNotFound(LookupError):
    pass


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder` (a `<name>.parquet` file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Warehouse:
    """Catalog tables plus the data behind some of their paths.

    `locations` maps upper-case 'DB.SCHEMA.TABLE' paths to Parquet locations. A path is profilable
    when the catalog lists it as a table and its data can be read.
    """

    spark: SparkSession
    catalog_tables: DataFrame
    catalog_columns: DataFrame
    locations: dict[str, str] = field(default_factory=dict)

    def exists(self, database: str, schema: str, table: str) -> bool:
        hit = base_tables(self.catalog_tables).where(
            (F.col("table_catalog") == database) & (F.col("table_schema") == schema) & (F.col("table_name") == table)
        )
        return bool(hit.limit(1).count())

    def has_data(self, database: str, schema: str, table: str) -> bool:
        return f"{database}.{schema}.{table}" in self.locations

    def read(self, database: str, schema: str, table: str) -> DataFrame:
        path = f"{database}.{schema}.{table}"
        if not self.exists(database, schema, table) or path not in self.locations:
            raise TableNotFound(f"table {path} does not exist or is not readable")
        return self.spark.read.parquet(self.locations[path])

    def descriptors(self, df: DataFrame, database: str, schema: str, table: str) -> list[ColumnSpec]:
        """Profiled columns of the table as the catalog declares them (one small row per column)."""
        rows = column_catalog(self.catalog_tables, self.catalog_columns).where(
            (F.col("table_database") == database) & (F.col("table_schema") == schema) & (F.col("table_name") == table)
        ).collect()
        return apply_catalog(df, [r.asDict() for r in rows])
