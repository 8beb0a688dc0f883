"""Comparisons under equal terms, cutover readiness and cell drift, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from tableparity.operators.readiness import compare_same_terms, cutover_readiness
from tableparity.schema import conform

FIELDS = "run_id long, table_database string, table_name string, column_name string, null_count long, table_filter string, float_precision long"


def store_of(spark, rows):
    df = spark.createDataFrame(rows, FIELDS)
    rest = {c: F.lit(None) for c in ("ordinal_position", "column_default", "is_nullable", "data_type", "minimum_value", "maximum_value",
                                     "average_value", "median_value", "distinct_values_percent", "null_count_percent", "update_date", "update_ts", "job_name")}
    same = {"table_schema": F.lit("S"), "is_active": F.lit("YES"), "total_tbl_row_count": F.lit(9), "distinct_values_count": F.lit(1), "hash_agg": F.lit("1")}
    return conform(df.withColumns(rest | same))


def pair(run, column, qa, prod, qa_filter=None, prod_filter=""):
    return [(run, "QA_DB", "T", column, qa, qa_filter, 3), (run, "PROD_DB", "T", column, prod, prod_filter, 3)]


def test_terms_and_readiness(spark):
    rows = pair(1, "A", 1, 1) + pair(2, "A", 1, 2) + pair(3, "A", 1, 1) + pair(4, "A", 5, 6, "x > 1") + pair(5, "A", 2, 2)
    store = store_of(spark, rows + rows[:2] + [(5, "QA_DB", "T", "B", 0, None, 3)])
    got = {(r.run_id, r.column_name): (r.same_terms, r.run_flagged, r.num_measures_failed, r.failed_checks) for r in compare_same_terms(store).collect()}
    assert got[2, "A"] == (True, False, 1, "null_count") and got[4, "A"] == (False, True, None, None)
    # Column B is missing in PROD: only the checks with a stand-in for a missing value fail.
    assert got[5, "B"] == (None, False, 3, "total_tbl_row_count,distinct_values_count,hash_agg")
    ready = [tuple(r) for r in cutover_readiness(store.where("column_name = 'A'")).collect()]
    assert ready == [("S", "T", 4, 5, 2, 2, "")]
    assert [r.blocking_columns for r in cutover_readiness(store).collect()] == ["B"]
