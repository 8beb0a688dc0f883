"""Streaming profile against the batch profile, restartable request processing, global positions."""

import datetime as dt
import os
import tempfile

import pytest

from tableparity.operators.profile import profile_table, split_path
from tableparity.sources.columns import schema_columns
from tableparity.sources.warehouse import Warehouse
from tableparity.streaming.jobs import run_to_table, streaming_profile, table_stream

ROWS = [(1, "a\nb", 1.0004, None), (2, "a\nb", float("nan"), dt.date(2026, 1, 2)), (2, None, 2.5, dt.date(2026, 1, 1)),
        (3, "z", None, dt.date(2026, 1, 3))]
SCHEMA = "k bigint, t string, x double, d date"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_streaming_profile_equals_batch_and_survives_restart(spark):
    folder = scratch()
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.parquet(os.path.join(folder, "loads.parquet"))
    work = scratch()
    cols = ["column_name", "total_tbl_row_count", "null_count", "distinct_values_count", "minimum_value",
            "maximum_value"]
    stream = table_stream(spark, folder, "loads")
    first = sorted(tuple(r) for r in streaming_profile(stream, schema_columns(stream), 3, work).collect())
    batch = profile_table(spark.read.parquet(os.path.join(folder, "loads.parquet")), "a.b.c").select(cols)
    assert first == sorted(tuple(r) for r in batch.collect())
    # A restart on the same checkpoints finds no new input and neither loses nor double-counts rows.
    again = table_stream(spark, folder, "loads")
    assert sorted(tuple(r) for r in streaming_profile(again, schema_columns(again), 3, work).collect()) == first


def make_warehouse(spark, folder):
    # A made-up catalog with one readable table, one view and one table without data.
    tables = spark.createDataFrame(
        [("PROD_DB", "S", "T", "BASE TABLE"), ("PROD_DB", "S", "V", "VIEW"), ("PROD_DB", "S", "EMPTY", "BASE TABLE")],
        "table_catalog string, table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame(
        [("PROD_DB", "S", "T", "K", 1, None, "NO", "NUMBER"), ("PROD_DB", "S", "T", "T", 2, None, "YES", "TEXT"),
         ("PROD_DB", "S", "T", "X", 3, None, "YES", "FLOAT"), ("PROD_DB", "S", "T", "D", 4, None, "YES", "DATE")],
        "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position long, "
        "column_default string, is_nullable string, data_type string")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(os.path.join(folder, "t.parquet"))
    return Warehouse(spark, tables, columns, {"PROD_DB.S.T": os.path.join(folder, "t.parquet")})


def requests_frame(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        (1, "prod_db.s.t", None, "3", None, at + dt.timedelta(minutes=1)),
        (2, " PROD_DB.S.T ", "WHERE k > 1", "2", 77, at + dt.timedelta(minutes=2)),
        (2, " PROD_DB.S.T ", "WHERE k > 1", "2", 77, at + dt.timedelta(minutes=2)),
        (3, "prod_db.s", None, "3", None, at),
        (4, "prod_db.s.v", None, "3", None, at),
        (5, "prod_db.s.t", "", "three", 0, at),
        (6, "prod_db.s.empty", None, None, None, at + dt.timedelta(minutes=3)),
        (7, "prod_db.s.t", "k = 3", None, 0, at + dt.timedelta(minutes=4)),
    ]
    return spark.createDataFrame(
        [(i, p, f, pr, r, "me", ts) for i, p, f, pr, r, ts in rows],
        "request_id long, full_table_path string, table_filter string, float_precision string, run_id long, "
        "job_name string, requested_at timestamp")


def test_incomplete_paths_and_unknown_tables_are_rejected(spark):
    wh = make_warehouse(spark, scratch())
    for path in ("prod_db.s", "prod_db..t", "a.b.c.d"):
        with pytest.raises(ValueError, match="full path"):
            split_path(path)
    with pytest.raises(Exception, match="NOTHING"):
        wh.read("PROD_DB", "S", "NOTHING")


def test_small_files_share_a_batch_of_a_stream(spark):
    folder, work = scratch(), scratch()
    spark.range(40).repartition(6).write.parquet(os.path.join(folder, "loads.parquet"))
    run_to_table(table_stream(spark, folder, "loads"), "append", f"{work}/checkpoint", f"{work}/rows")
    assert [n for n in os.listdir(f"{work}/rows") if n.startswith("batch=")] == ["batch=0"]
    run_to_table(table_stream(spark, folder, "loads", bytes_per_batch=1), "append", f"{work}/checkpoint-small", f"{work}/small")
    assert len([n for n in os.listdir(f"{work}/small") if n.startswith("batch=")]) == 6
    assert spark.read.parquet(f"{work}/rows").count() == spark.read.parquet(f"{work}/small").count() == 40


def test_streaming_profile_of_many_batches_reads_the_table_as_one_stream(spark):
    folder, work = scratch(), scratch()
    # Values repeat between files, and one text is long enough to be counted by digest.
    df = spark.createDataFrame([*ROWS, *ROWS, (4, "y" * 500, -0.5, None)], SCHEMA)
    df.repartition(2).write.parquet(os.path.join(folder, "loads.parquet"))
    stream = table_stream(spark, folder, "loads", bytes_per_batch=1)
    profile = streaming_profile(stream, schema_columns(stream), 3, work)
    assert sorted(map(tuple, profile.collect())) == sorted(map(tuple, profile_table(df, "a.b.c").select(profile.columns).collect()))
    assert len([n for n in os.listdir(work) if n.startswith("checkpoint")]) == 1
