"""Profiles from saved parts and profiles taken during a write, against the exact profiler."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tableparity.operators import parts
from tableparity.operators.profile import profile_table
from tableparity.sources.columns import schema_columns

STAMP = dt.datetime(2026, 3, 1)
EXACT = ["minimum_value", "maximum_value", "average_value", "total_tbl_row_count", "null_count", "null_count_percent", "hash_agg", "distinct_values_count"]
SCHEMA = "id long, fee double, price decimal(12,2), note string, day date, at timestamp_ntz, ok boolean, tags array<string>, loaded timestamp"


def made_up(n, seed=5):
    r = random.Random(seed)
    for i in range(n):
        yield (i % 700, r.choice([None, float("nan"), -0.0, 1.0005, r.uniform(-50, 50)]), r.choice([None, Decimal(r.randint(0, 99999)) / 100]),
               r.choice([None, "", "a\nb", "x" * r.randint(1, 60)]), dt.date(2026, 1, r.randint(1, 28)), dt.datetime(2026, 1, 1, r.randint(0, 23), 5, 1, 7),
               r.choice([None, True]), ["t"], dt.datetime(2026, r.choice([1, 2, 4]), r.randint(1, 28), r.randint(0, 23), tzinfo=dt.timezone.utc))


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"


def check(got, df):
    exact = {r.column_name: r for r in profile_table(df, "a.b.c", profiled_at=STAMP).collect()}
    assert {r.column_name for r in got} == set(exact)
    for row in got:
        assert [row[c] for c in EXACT] == [exact[row.column_name][c] for c in EXACT], row.column_name
    fees = sorted(0.0 if r.fee != r.fee else round(r.fee, 3) for r in df.where("fee IS NOT NULL").collect())
    median = float(next(r.median_value for r in got if r.column_name == "FEE"))
    below, upto = sum(f < median - 1e-9 for f in fees), sum(f <= median + 1e-9 for f in fees)
    assert below < upto and below - 0.01 * len(fees) <= len(fees) / 2 <= upto + 0.01 * len(fees)


def test_spans_equal_profiles_of_their_rows(spark):
    df = spark.createDataFrame(list(made_up(3000)), SCHEMA).repartition(4)
    specs, folder = schema_columns(df), fresh()
    saved = parts.save_daily_parts(df, "loaded", folder, specs)
    rows = parts.profile_month_spans(saved, specs).collect()
    month = lambda m: dt.date(2026, m, 1)
    assert {(r.from_month, r.to_month) for r in rows} == {(month(a), month(b)) for a, b in ((1, 1), (1, 2), (1, 4), (2, 2), (2, 4), (4, 4))}
    for a, b in ((1, 4), (2, 4), (2, 2)):
        check([r for r in rows if (r.from_month, r.to_month) == (month(a), month(b))], df.where(F.month("loaded").between(a, b)))


def test_only_days_without_a_part_are_read(spark):
    df = spark.createDataFrame(list(made_up(500)), SCHEMA)
    folder, early = fresh(), F.month("loaded") < 4
    first = parts.save_daily_parts(df.where(early), "loaded", folder)
    days = first.count()
    # Rows of saved days would fail here if they were read.
    spoilt = df.withColumn("id", F.when(early, F.raise_error(F.lit("read again")).cast("long")).otherwise(F.col("id")))
    again = parts.save_daily_parts(spoilt, "loaded", folder)
    specs = schema_columns(df)
    assert again.count() > days
    check([r for r in parts.profile_month_spans(again, specs).collect() if (r.from_month.month, r.to_month.month) == (1, 4)], df)
    before = sorted(map(tuple, parts.profile_month_spans(again, specs).collect()))
    assert sorted(map(tuple, parts.profile_month_spans(parts.save_daily_parts(spoilt, "loaded", folder), specs).collect())) == before


def test_profile_taken_during_a_write(spark):
    df = spark.createDataFrame(list(made_up(2000, seed=6)), SCHEMA).repartition(5)
    path = fresh()
    got = parts.write_profiled(df, path, "prod_db.s.t", run_id=4, profiled_at=STAMP).collect()
    check(got, df)
    assert {(r.run_id, r.table_database, r.table_name) for r in got} == {(4, "PROD_DB", "T")}
    written = spark.read.parquet(path)
    assert written.columns == df.columns and written.exceptAll(df).count() == 0 and written.count() == 2000


def test_profile_of_an_empty_write(spark):
    empty = spark.createDataFrame([], SCHEMA)
    got = parts.write_profiled(empty, fresh(), "a.b.c", profiled_at=STAMP).collect()
    exact = profile_table(empty, "a.b.c", profiled_at=STAMP).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, exact))
