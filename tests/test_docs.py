"""Profile documents: export, parse and pivot round-trip the measures exactly."""

import datetime as dt
from decimal import Decimal

from tableparity.operators.profile import profile_table
from tableparity.schema import MEASURE_NAMES
from tableparity.sources import docs


def test_round_trip_with_awkward_text(spark):
    # Made-up values with quotes, backslashes, newlines and non-ASCII text.
    df = spark.createDataFrame([('say "hi"\\', 1.5), ("line\nbreak é", None)], "t string, x double")
    rows = profile_table(df, "prod_db.s.t", run_id=3, profiled_at=dt.datetime(2026, 1, 1))
    exported = docs.export_docs(rows)
    received = exported.selectExpr("1 as doc_id", "run_id", "table_database", "table_schema", "doc as body",
                                   "current_timestamp() as received_at")
    wide = {r.column_name: r for r in docs.pivot_measures(docs.flatten_docs(received)).collect()}
    for r in rows.collect():
        for m in MEASURE_NAMES:
            value = r[m.lower()]
            text = f"{value:.10f}" if isinstance(value, Decimal) else (None if value is None else str(value))
            assert wide[r.column_name][m.lower()] == text, (r.column_name, m)


def test_loose_and_broken_bodies(spark):
    bodies = [
        (1, '{"TABLES":{"T":{"C":[{"NULL_COUNT":"1" ,\n "HASH_AGG":"x, }",\n},]},},}'),
        (2, '{"TABLES":{"T":'),
        (3, None),
        (4, "   "),
        (5, '{"TABLES":[1]}'),
        (5, '{"TABLES":[1]}'),
    ]
    df = spark.createDataFrame([(i, 9, "QA_DB", "S", b, dt.datetime(2026, 1, 1)) for i, b in bodies],
                               "doc_id long, run_id long, table_database string, table_schema string, body string, "
                               "received_at timestamp")
    reasons = {r.doc_id: r.reason for r in docs.quarantine_docs(df).collect()}
    assert reasons == {2: "unreadable", 3: "missing", 4: "missing", 5: "bad_shape"}
    flat = {(r.measure, r.value) for r in docs.flatten_docs(df).collect()}
    assert flat == {("NULL_COUNT", "1"), ("HASH_AGG", "x, }")}


def made_up_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, run_id long, table_database string, table_schema string, body string, "
                                       "received_at timestamp")


def test_long_values_trailing_text_and_blank_bodies(spark):
    long, day = "x" * 100_000, dt.datetime(2026, 1, 1)
    df = made_up_docs(spark, [
        (1, 9, "QA_DB", "S", '{"TABLES":{"T":{"C":[{"HASH_AGG":"' + long + '"}],"D":[{"OTHER":"1"}]}}}', day),
        (2, 9, "QA_DB", "S", '{"TABLES":{}} x', day), (3, 9, "QA_DB", "S", '{"TABLES":{}}, {}', day), (4, 9, "QA_DB", "S", "\n\t", day)])
    assert {r.doc_id: r.reason for r in docs.quarantine_docs(df).collect()} == {2: "unreadable", 3: "unreadable", 4: "missing"}
    wide = {r.column_name: r.hash_agg for r in docs.pivot_measures(docs.flatten_docs(df)).collect()}
    assert wide == {"C": long, "D": None}


def test_loaded_documents_can_be_compared(spark):
    from tableparity.operators.compare import compare_columns
    from tableparity.plans.documents import store_rows_from_docs
    from tableparity.schema import conform

    body = '{"TABLES":{"T":{"C":[{"NULL_COUNT":"%d"}]}}}'
    df = made_up_docs(spark, [(1, 9, "qa_db", "S", body % 1, dt.datetime(2026, 1, 1)), (2, 9, "QA_DB", "S", body % 3, dt.datetime(2026, 1, 2)),
                              (3, 9, "PROD_DB", "S", body % 2, dt.datetime(2026, 1, 1))])
    rows = compare_columns(conform(store_rows_from_docs(docs.load_docs(df)))).collect()
    assert [(r.null_count_test, r.num_measures_failed, r.qa_profile_timestamp) for r in rows] == [("3 <> 2", 1, dt.datetime(2026, 1, 2))]
