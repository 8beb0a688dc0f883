"""Drift scenarios: derive QA from PROD by one known change and check exactly which checks fail."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tableparity.operators.compare import CHECK_COLUMNS, compare_columns
from tableparity.operators.profile import profile_table
from tableparity.operators.summary import summarize_tables
from tableparity.schema import PROFILE_SCHEMA

STAMP = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "orders.parquet"))


@pytest.fixture(scope="module")
def prod_profile(orders):
    return profile_table(orders, "PROD_DB.SALES.ORDERS", run_id=1, profiled_at=STAMP).cache()


def run_pair(prod_rows, qa_df):
    qa_rows = profile_table(qa_df, "QA_DB.SALES.ORDERS", run_id=1, profiled_at=STAMP)
    store = prod_rows.unionByName(qa_rows)
    cmp = compare_columns(store).collect()
    failing = {(r.column_name, c) for r in cmp for c in CHECK_COLUMNS if r[c] != " "}
    scores = sorted(r.percent_passed for r in summarize_tables(store).collect())
    return failing, scores


def test_reordered_rows_pass(prod_profile, orders):
    failing, scores = run_pair(prod_profile, orders.orderBy(F.col("o_orderkey").desc()).repartition(5))
    assert failing == set() and scores == [100.0]


def test_narrowed_integer_passes(prod_profile, orders):
    failing, scores = run_pair(prod_profile, orders.withColumn("o_custkey", F.col("o_custkey").cast("int")))
    assert failing == set() and scores == [100.0]


def test_one_changed_value_fails_fingerprint(prod_profile, orders):
    first = orders.where(F.col("o_orderpriority") == "3-MEDIUM").agg(F.min("o_orderkey")).first()[0]
    qa = orders.withColumn("o_orderpriority", F.when(F.col("o_orderkey") == first, F.lit("2-HIGH"))
                           .otherwise(F.col("o_orderpriority")))
    failing, scores = run_pair(prod_profile, qa)
    assert failing == {("O_ORDERPRIORITY", "hash_agg_test")} and scores == [98.717949]


def test_float_noise_fails_extremes_only(prod_profile, orders):
    failing, scores = run_pair(prod_profile, orders.withColumn("o_totalprice", F.col("o_totalprice") + 0.000001))
    assert failing == {("O_TOTALPRICE", "minimum_value_test"), ("O_TOTALPRICE", "maximum_value_test")}
    assert scores == [97.435897]


def test_swapped_columns_fail_position(prod_profile, orders):
    cols = orders.columns
    failing, scores = run_pair(prod_profile, orders.select(cols[1], cols[0], *cols[2:]))
    assert failing == {("O_ORDERKEY", "ordinal_position_test"), ("O_CUSTKEY", "ordinal_position_test")}
    assert scores == [97.435897]


def test_column_missing_from_prod(prod_profile, orders):
    prod = prod_profile.where(F.col("column_name") != "O_ORDERPRIORITY")
    failing, scores = run_pair(prod, orders)
    assert failing == {("O_ORDERPRIORITY", c) for c in
                       ("total_tbl_row_count_test", "distinct_values_count_test", "hash_agg_test")}
    assert scores == [76.923077, 100.0]


def test_empty_qa_scores_minus_one(prod_profile, orders):
    failing, scores = run_pair(prod_profile, orders.limit(0))
    assert ("O_ORDERKEY", "total_tbl_row_count_test") in failing
    assert all((c, "hash_agg_test") in failing for c in ("O_ORDERKEY", "O_TOTALPRICE"))
    assert scores == [-1.0]


def hand_row(spark, db, default, nullable):
    # Descriptor rows made up for the test: only the default and nullability differ.
    values = {f.name: None for f in PROFILE_SCHEMA.fields}
    values.update(run_id=5, table_database=db, table_schema="S", table_name="T", column_name="C",
                  ordinal_position=1, column_default=default, is_nullable=nullable, data_type="TEXT",
                  is_active="YES", total_tbl_row_count=3, hash_agg="1")
    return spark.createDataFrame([tuple(values[f.name] for f in PROFILE_SCHEMA.fields)], PROFILE_SCHEMA)


@pytest.mark.parametrize(
    "qa_default,prod_default,qa_null,prod_null,expected",
    [("'A'", None, "YES", "YES", {"column_default_test"}),
     (None, "'A'", "YES", "YES", set()),
     (None, None, "NO", "YES", {"is_nullable_test"})],
)
def test_default_and_nullability_checks(spark, qa_default, prod_default, qa_null, prod_null, expected):
    store = hand_row(spark, "QA_DB", qa_default, qa_null).unionByName(hand_row(spark, "PROD_DB", prod_default, prod_null))
    row = compare_columns(store).collect()[0]
    assert {c for c in CHECK_COLUMNS if row[c] != " "} == expected
    if expected == {"column_default_test"}:
        assert row.column_default_test == "'A' <> MISSING"
