"""Jobs over a migrated table pair: the freight loads as written by the old pipeline (PROD) and
the new one (QA). Each job takes a session and the folder that holds the tables.

Single measures here profile PROD's columns from its schema (array and struct columns are not
profiled), at float precision 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.operators import approx, measures, reconcile
from tableparity.operators.profile import apply_filter
from tableparity.sources.columns import schema_columns
from tableparity.sources.warehouse import read_parquet_table

PRECISION = 3
PROD_TABLE, QA_TABLE = "freight_prod", "freight_qa"


def _prod(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, PROD_TABLE)


def _qa(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, QA_TABLE)


def pair_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table of the pair, as repeated on every profile row."""
    return reconcile.row_counts({"FREIGHT_PROD": _prod(spark, folder), "FREIGHT_QA": _qa(spark, folder)})


def prod_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.null_counts(df, schema_columns(df)).select("column_name", "ordinal_position", "null_count")


def prod_null_ratios(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.null_ratios(df, schema_columns(df))


def prod_normalized_floats(spark: SparkSession, folder: str) -> DataFrame:
    return measures.normalized_floats(_prod(spark, folder), ["shipment_id"], ["weight_kg", "fee_amount"], PRECISION)


def prod_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.distinct_counts(df, schema_columns(df), PRECISION).select("column_name", "distinct_values_count")


def prod_distinct_ratios(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.distinct_ratios(df, schema_columns(df), PRECISION)


def prod_numeric_extremes(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.numeric_extremes(df, schema_columns(df)).select("column_name", "minimum_value", "maximum_value")


def prod_text_extremes(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.text_extremes(df, schema_columns(df)).select("column_name", "minimum_value", "maximum_value")


def prod_averages(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.averages(df, schema_columns(df), PRECISION)


def prod_medians(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return measures.medians(df, schema_columns(df), PRECISION)


def pair_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every column on both sides, and whether the value multisets match."""
    prod, qa = _prod(spark, folder), _qa(spark, folder)
    p = measures.fingerprints(prod, schema_columns(prod), PRECISION).select(
        "column_name", F.col("hash_agg").alias("prod_fingerprint"))
    q = measures.fingerprints(qa, schema_columns(qa), PRECISION).select(
        "column_name", F.col("hash_agg").alias("qa_fingerprint"))
    both = p.join(q, "column_name", "full")
    same = F.coalesce(F.col("prod_fingerprint") == F.col("qa_fingerprint"), F.lit(False))
    return both.select("column_name", "prod_fingerprint", "qa_fingerprint", same.alias("same"))


SHIPPED_FROM_MARCH = "WHERE ship_date >= '2026-03-01'"


def prod_filtered_counts(spark: SparkSession, folder: str, table_filter: str = SHIPPED_FROM_MARCH) -> DataFrame:
    """Row, NULL and distinct counts per column over the rows a filter keeps."""
    df = _prod(spark, folder)
    kept = apply_filter(df, table_filter)
    counts = measures.distinct_counts(kept, schema_columns(df), PRECISION)
    return counts.select(
        "column_name", "total_tbl_row_count", "null_count", "distinct_values_count",
        F.lit(table_filter).alias("table_filter"),
    )


def prod_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.daily_profile(_prod(spark, folder))


def shipment_key_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.key_reconcile(_prod(spark, folder), _qa(spark, folder), "shipment_id")


def drift_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ship dates whose rows differ between the sides (NaN weights read as NULL, fees to 3 places, load times ignored)."""
    return reconcile.drift_days(_prod(spark, folder), _qa(spark, folder), "ship_date",
                                rounded={"fee_amount": PRECISION}, nan_as_null=["weight_kg"], ignored=("loaded_at",))


def prod_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return approx.approx_distinct(df, schema_columns(df), PRECISION).select("column_name", "approx_distinct")


def prod_approx_medians(spark: SparkSession, folder: str) -> DataFrame:
    df = _prod(spark, folder)
    return approx.approx_medians(df, schema_columns(df), PRECISION).select("column_name", "approx_median")


def prod_money_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of weight, declared value and fee per service level."""
    return approx.grouped_quantiles(_prod(spark, folder), "service_level", ["weight_kg", "declared_value", "fee_amount"])


def prod_sampled_counts(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    df = _prod(spark, folder)
    return approx.sampled_counts(df, schema_columns(df), fraction)


def freight_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per shared column but the load time, the values whose row counts differ between PROD and QA freight."""
    return reconcile.value_drift(_prod(spark, folder), _qa(spark, folder), PRECISION, ignored=("LOADED_AT",))


def cell_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments and columns whose values differ between PROD and QA freight, load times ignored."""
    return reconcile.cell_drift(_prod(spark, folder), _qa(spark, folder), "shipment_id",
                                floats=("weight_kg", "fee_amount"), ignored=("loaded_at",), precision=PRECISION)


DRIFT_CAUSES = {
    **dict.fromkeys(("origin_code", "dest_code", "service_level", "status", "notes"), ("case", "white_space")),
    **dict.fromkeys(("weight_kg", "fee_amount"), ("nan", "rounding")),
    **dict.fromkeys(("shipped_ts", "delivered_ts"), ("hours",)),
}


def explain_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many differing shipments each harmless cause (letter case, white space, NaN, rounding, whole hours) explains."""
    return reconcile.explained_drift(_prod(spark, folder), _qa(spark, folder), "shipment_id", DRIFT_CAUSES)
