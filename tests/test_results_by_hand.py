"""Jobs over tiny tables whose results were worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_readiness import store_of

from tableparity.plans import freight, store_reports
from tableparity.schema import conform

DAY = dt.date


@pytest.fixture(scope="module")
def loads(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, float("nan"), Decimal("1.50"), "b\nc", DAY(2026, 3, 2)), (1, -2.0, None, "a", DAY(2026, 2, 1)),
            (2, None, Decimal("10.00"), None, DAY(2026, 3, 5)), (2, None, Decimal("10.00"), "", None)]
    spark.createDataFrame(rows, "id int, weight double, price decimal(5,2), note string, ship_date date").write.parquet(f"{folder}/freight_prod.parquet")
    return folder


def by_name(df, *fields):
    return {r.column_name: tuple(r[f] for f in fields) if len(fields) > 1 else r[fields[0]] for r in df.collect()}


def test_ratios(spark, loads):
    quarter, half = Decimal("0.25"), Decimal("0.5")
    assert by_name(freight.prod_null_ratios(spark, loads), "null_count_percent") == {
        "ID": 0, "WEIGHT": half, "PRICE": quarter, "NOTE": quarter, "SHIP_DATE": quarter}
    # NaN counts as the number 0.
    assert by_name(freight.prod_distinct_ratios(spark, loads), "distinct_values_percent") == {
        "ID": half, "WEIGHT": half, "PRICE": half, "NOTE": 3 * quarter, "SHIP_DATE": 3 * quarter}


def test_extremes(spark, loads):
    fields = ("minimum_value", "maximum_value")
    assert by_name(freight.prod_numeric_extremes(spark, loads), *fields) == {"ID": ("1", "2"), "WEIGHT": ("-2.0", "NaN"), "PRICE": ("1.5", "10")}
    assert by_name(freight.prod_text_extremes(spark, loads), *fields) == {"NOTE": ("", "b c"), "SHIP_DATE": ("2026-02-01", "2026-03-05")}


def test_filtered_counts(spark, loads):
    got = by_name(freight.prod_filtered_counts(spark, loads), "total_tbl_row_count", "null_count", "distinct_values_count")
    assert got == {"ID": (2, 0, 2), "WEIGHT": (2, 1, 1), "PRICE": (2, 0, 2), "NOTE": (2, 1, 1), "SHIP_DATE": (2, 0, 2)}
    assert by_name(freight.prod_filtered_counts(spark, loads, "id = 9"), "total_tbl_row_count")["ID"] == 0


def test_approximate_measures_of_few_rows_are_exact(spark, loads):
    medians = by_name(freight.prod_approx_medians(spark, loads), "approx_median")
    assert medians["PRICE"] == 10.0 and medians["WEIGHT"] in (-2.0, 0.0) and medians["ID"] in (1.0, 2.0)


@pytest.fixture(scope="module")
def store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(2, "QA_DB", "T", "A", 1, None, 3), (2, "PROD_DB", "T", "A", 4, "x > 1", 3), (2, "QA_DB", "T", "B", 0, None, 3), (2, "PROD_DB", "T", "B", 0, "x > 1", 3),
            (3, "QA_DB", "T", "A", 1, None, 3), (3, "PROD_DB", "T", "A", 9, None, 3)]
    stamped = store_of(spark, rows).withColumns({
        "update_ts": F.lit("2026-01-02 03:04:05").cast("timestamp"), "job_name": F.lit("nightly"),
        "ordinal_position": F.when(F.col("table_database") == "QA_DB", 1).otherwise(F.when(F.col("column_name") == "A", 2).otherwise(1)).cast("long")})
    conform(stamped).write.parquet(f"{folder}/data_profile.parquet")
    return folder


def test_run_info(spark, store):
    got = {r.attribute: (r.value, r.date_profiled[:19]) for r in store_reports.run_info(spark, store).collect()}
    at = "2026-01-02 03:04:05"
    assert got == {"DATASET NAME": ("nightly", " "), "QA TABLE PATH": ("QA_DB.S.T", at), "PROD TABLE PATH": ("PROD_DB.S.T", at),
                   "TABLE FILTER": ("x > 1", at), "FLOAT ROUNDING PRECISION": ("3", at)}


def test_failure_details(spark, store):
    rows = store_reports.failure_details(spark, store).collect()
    assert [(r.column_name, r.num_measures_failed, r.null_count_test, r.ordinal_position_test, r.row_count_test) for r in rows] == [("A", 2, "1 <> 4", "1 <> 2", " ")]


def test_failing_checks_are_listed_one_by_one(spark, store):
    got = {tuple(v for v in r if v in (2, 3, "A", "B") or "<>" in str(v)) for r in store_reports.failing_checks_long(spark, store).collect()}
    assert got == {(2, "A", "1 <> 4"), (2, "A", "1 <> 2"), (3, "A", "1 <> 9"), (3, "A", "1 <> 2")}
