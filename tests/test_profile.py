"""Profiler measures on a hand-built table with NULLs, NaN, duplicates and awkward text."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableparity.operators import measures
from tableparity.operators.profile import ProfileInput, profile_table, profile_tables
from tableparity.sources.columns import schema_columns

EDGE_SCHEMA = ("id bigint, amount decimal(10,2), score double, tags array<string>, note string, "
               "void_n int, void_s string")
EDGE_ROWS = [
    (1, Decimal("1.01"), 1.0001, ["x"], "a\nb", None, None),
    (2, Decimal("1.02"), 1.0004, [], 'z"q', None, None),
    (3, None, float("nan"), None, None, None, None),
    (4, Decimal("0.50"), 0.0, [""], "m", None, None),
    (5, Decimal("5.25"), None, ["y", "y"], "m", None, None),
    (6, None, 2.5, None, "b\\c", None, None),
]
STAMP = dt.datetime(2026, 1, 1)

# column: (ordinal, min, max, mean, median, distinct, distinct ratio, nulls, null ratio)
EXPECTED = {
    "ID": (1, "1", "6", "3.5", "3.5", 6, "1", 0, "0"),
    "AMOUNT": (2, "0.5", "5.25", "1.945", "1.015", 4, "0.6666666667", 2, "0.3333333333"),
    "SCORE": (3, "0.0", "NaN", "0.9", "1", 3, "0.5", 1, "0.1666666667"),
    "NOTE": (5, "a b", 'z"q', "0", "0", 4, "0.6666666667", 1, "0.1666666667"),
    "VOID_N": (6, "0", "0", "0", "0", 0, "0", 6, "1"),
    "VOID_S": (7, "", "", "0", "0", 0, "0", 6, "1"),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def rows_by_name(df):
    return {r.column_name: r for r in df.collect()}


def test_edge_profile(edge):
    got = rows_by_name(profile_table(edge, "prod_db.s.edge", run_id=7, job_name="j", profiled_at=STAMP))
    assert set(got) == set(EXPECTED)
    for name, (ordinal, lo, hi, mean, median, distinct, dratio, nulls, nratio) in EXPECTED.items():
        r = got[name]
        assert r.ordinal_position == ordinal
        assert (r.minimum_value, r.maximum_value) == (lo, hi), name
        assert r.average_value == Decimal(mean), name
        assert r.median_value == Decimal(median), name
        assert r.distinct_values_count == distinct, name
        assert r.distinct_values_percent == Decimal(dratio), name
        assert r.null_count == nulls and r.null_count_percent == Decimal(nratio), name
        assert r.total_tbl_row_count == 6
        assert (r.run_id, r.table_database, r.table_name, r.job_name, r.table_filter) == (7, "PROD_DB", "EDGE", "j", "")
        assert r.float_precision == 3 and r.is_active == "YES"


def test_empty_table(edge):
    got = rows_by_name(profile_table(edge.limit(0), "prod_db.s.edge", profiled_at=STAMP))
    assert set(got) == set(EXPECTED)
    for name, r in got.items():
        assert r.total_tbl_row_count == 0 and r.null_count == 0 and r.distinct_values_count == 0
        assert r.average_value == 0 and r.median_value == 0 and r.hash_agg == "0"
        assert r.minimum_value == ("" if name in ("NOTE", "VOID_S") else "0")


def test_single_measures_equal_profile(edge):
    specs = schema_columns(edge)
    full = rows_by_name(profile_table(edge, "prod_db.s.edge", profiled_at=STAMP))
    for r in measures.fingerprints(edge, specs).collect():
        assert r.hash_agg == full[r.column_name].hash_agg
    for r in measures.averages(edge, specs).collect():
        assert r.average_value == full[r.column_name].average_value
    for r in measures.medians(edge, specs).collect():
        assert r.median_value == full[r.column_name].median_value
    for r in measures.distinct_counts(edge, specs).collect():
        assert r.distinct_values_count == full[r.column_name].distinct_values_count


def test_wide_and_odd_values(spark):
    big = 2**53
    df = spark.createDataFrame(
        [(big + 1, float("inf"), True, dt.date(2026, 1, 2)), (big + 3, 1.0, False, dt.date(2025, 12, 31)),
         (big + 3, -0.0, None, None)],
        "n bigint, f double, `odd name` boolean, `d.x` date")
    got = rows_by_name(profile_table(df, "a.b.c", profiled_at=STAMP))
    assert got["N"].average_value == Decimal(big + 2) + Decimal("0.3333333333")
    assert got["N"].median_value == Decimal(big + 3)
    assert got["N"].maximum_value == str(big + 3)
    assert got["F"].average_value is None and got["F"].maximum_value == "Infinity"
    assert got["F"].median_value == Decimal(1)
    assert (got["ODD NAME"].minimum_value, got["ODD NAME"].maximum_value) == ("false", "true")
    assert (got["D.X"].minimum_value, got["D.X"].maximum_value) == ("2025-12-31", "2026-01-02")


def test_integer_width_does_not_change_fingerprint(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,), (1,), (2,)], "x bigint")
    fa = measures.fingerprints(a, schema_columns(a)).collect()[0].hash_agg
    fb = measures.fingerprints(b, schema_columns(b)).collect()[0].hash_agg
    c = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    fc = measures.fingerprints(c, schema_columns(c)).collect()[0].hash_agg
    assert fa == fb != fc


def test_golden_fingerprints(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    got = {r.column_name: r.hash_agg for r in measures.fingerprints(orders, schema_columns(orders)).collect()}
    assert got["O_ORDERPRIORITY"] == "5309199718005969450806"
    assert got["O_TOTALPRICE"] == "8678121643713808052674"
    assert got["O_ORDERDATE"] == "8594575690004660285349"


def test_normalize_floats(spark):
    from tableparity.functions.values import normalize_float

    df = spark.createDataFrame([(1.005,), (float("nan"),), (-0.0,), (float("inf"),), (None,), (2.25,)], "x double")
    out = [r.y for r in df.select(normalize_float("x", 2).alias("y")).collect()]
    assert out[0] == 1.01 and out[1] == 0.0 and math.copysign(1, out[2]) == 1.0
    assert out[3] == float("inf") and out[4] is None and out[5] == 2.25


def test_wide_decimals_profile_exactly(spark):
    small, big = "0.000000000000000001", "1234567890123456789012345"
    rows = [(Decimal("-12.5"), Decimal(big + ".5"), i) for i in range(2)] + [(Decimal(small), Decimal(big + ".6"), 3), (None, None, None)]
    df = spark.createDataFrame(rows, "a decimal(38,18), b decimal(38,10), c int")
    got = {r.column_name: r for r in profile_table(df, "d.s.t").collect()}
    assert (got["A"].minimum_value, got["A"].maximum_value) == ("-12.5", small) and got["A"].distinct_values_count == 2
    assert got["A"].average_value == Decimal("-8.3333333333") and got["A"].median_value == Decimal("-12.5")
    assert (got["B"].minimum_value, got["B"].maximum_value) == (big + ".5", big + ".6") and got["B"].distinct_values_count == 2
    assert got["B"].median_value == Decimal(big + ".5") and got["B"].average_value == Decimal(big + ".5333333333")


def test_fast_profile_equals_the_exact_one_on_small_tables(spark):
    rows = [(i % 9, float(i % 5) / 4, "x" * (i % 4), i % 2 == 0, Decimal(i) / 8) for i in range(401)] + [(None,) * 5]
    df = spark.createDataFrame(rows, "a int, b double, c string, d boolean, e decimal(12,3)")
    exact, fast = ({r.column_name: r.asDict() for r in profile_table(df, "d.s.t", fast=f).drop("update_ts").collect()} for f in (False, True))
    assert exact == fast


def test_sampled_distinct_counts_scale_only_single_values(spark):
    from tableparity.operators.approx import sampled_counts

    df = spark.range(20_000).selectExpr("id % 5 AS few", "id AS many")
    got = {r.column_name: r for r in sampled_counts(df, schema_columns(df), 0.1).collect()}
    assert got["FEW"].est_distinct_count == 5 and abs(got["MANY"].est_distinct_count - 20_000) < 2000


def test_long_texts_profile_by_digest(spark):
    long = "é" * 20_000
    texts = [long, long, long + "!", "x" * 32, "x" * 33, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    row = profile_table(df, "d.s.t").collect()[0]
    assert (row.distinct_values_count, row.null_count, row.minimum_value, row.maximum_value) == (5, 1, "", long + "!")
    assert row.hash_agg == measures.fingerprints(df, schema_columns(df)).collect()[0].hash_agg


def test_tables_profiled_together_equal_single_profiles(spark, edge):
    other = spark.createDataFrame([(1, "b", True), (1, None, False)], "k int, t string, b boolean")
    inputs = [ProfileInput(edge, "p.s.edge"), ProfileInput(other, "p.s.other"), ProfileInput(edge, "p.s.edge", None, "WHERE id > 2"),
              ProfileInput(other.select("b").limit(0), "p.s.empty")]
    together = profile_tables(inputs, 2, 5, "j", STAMP)
    apart = [profile_table(i.df, i.path, i.specs, i.table_filter, 2, 5, "j", STAMP) for i in inputs]
    key = lambda rows: sorted(map(str, rows))
    assert key(together.collect()) == key(r for df in apart for r in df.collect())


def test_a_table_is_counted_once_for_all_its_filters(spark, monkeypatch):
    from tableparity.operators import profile

    rows = [(1, 1.04, "a"), (2, float("nan"), "b"), (2, 0.0, None), (3, 1.01, "a"), (None, float("inf"), "c"), (3, None, "x" * 40)]
    df, other = spark.createDataFrame(rows, "k int, x double, t string"), spark.createDataFrame([(5,)], "k int")
    filters = [None, "WHERE k > 1", "x < 2", "k > 9"]
    apart = [profile_table(df, "d.s.t", None, f, 1, 5, "j", STAMP) for f in filters] + [profile_table(other, "d.s.o", None, "k = 5", 1, 5, "j", STAMP)]
    expected = sorted(str(r) for one in apart for r in one.collect())
    stacked, stack = [], profile.stack_cells
    monkeypatch.setattr(profile, "stack_cells", lambda df, *rest: stacked.append(df) or stack(df, *rest))
    inputs = [ProfileInput(df, "d.s.t", None, f) for f in filters] + [ProfileInput(other, "d.s.o", None, "k = 5")]
    assert sorted(map(str, profile_tables(inputs, 1, 5, "j", STAMP).collect())) == expected
    assert len(stacked) == 2


def test_only_small_totals_stay_in_the_work_folder(spark, edge):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    profile_table(edge, "d.s.t").collect()
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before if name.startswith("tableparity")}
    assert left == {"tableparity-column-totals", "tableparity-middle-values"}
