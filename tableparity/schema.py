"""Fixed result layouts: the profile store, the column comparison and the table summary.

Source schemas are discovered from the data at call time; these result schemas never change, so
every job that writes or reads profiles goes through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC10 = T.DecimalType(38, 10)
DEC0 = T.DecimalType(38, 0)

# The 25 columns of a stored profile row, in store order.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("table_database", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.LongType()),
        T.StructField("column_default", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("minimum_value", T.StringType()),
        T.StructField("maximum_value", T.StringType()),
        T.StructField("average_value", DEC10),
        T.StructField("median_value", DEC10),
        T.StructField("total_tbl_row_count", T.LongType()),
        T.StructField("distinct_values_count", T.LongType()),
        T.StructField("distinct_values_percent", DEC10),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_count_percent", DEC10),
        T.StructField("is_active", T.StringType()),
        T.StructField("update_date", T.DateType()),
        T.StructField("update_ts", T.TimestampType()),
        T.StructField("hash_agg", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("table_filter", T.StringType()),
        T.StructField("float_precision", T.LongType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# The ten measures a profile document carries for each column, in document order.
MEASURE_NAMES = [
    "TOTAL_TBL_ROW_COUNT",
    "DISTINCT_VALUES_COUNT",
    "DISTINCT_VALUES_PERCENT",
    "NULL_COUNT",
    "NULL_COUNT_PERCENT",
    "MINIMUM_VALUE",
    "MAXIMUM_VALUE",
    "AVERAGE_VALUE",
    "MEDIAN_VALUE",
    "HASH_AGG",
]

# Store type of each measure.
MEASURE_TYPES = {
    "total_tbl_row_count": T.LongType(),
    "distinct_values_count": T.LongType(),
    "distinct_values_percent": DEC10,
    "null_count": T.LongType(),
    "null_count_percent": DEC10,
    "minimum_value": T.StringType(),
    "maximum_value": T.StringType(),
    "average_value": DEC10,
    "median_value": DEC10,
    "hash_agg": T.StringType(),
}

# Catalog type names that profiling skips.
EXCLUDED_TYPES = ["ARRAY", "BINARY", "GEOGRAPHY", "OBJECT"]

# Database name that marks the QA (new pipeline) side of the store; every other database is PROD.
QA_DATABASE = "QA_DB"


def conform(df: DataFrame, schema: T.StructType = PROFILE_SCHEMA) -> DataFrame:
    """Select `schema`'s columns from `df` in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_profiles(spark) -> DataFrame:
    return spark.createDataFrame([], PROFILE_SCHEMA)
