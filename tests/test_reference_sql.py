"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tableparity.plans import catalog_jobs, catalog_sql, freight, freight_sql, store_reports
from tableparity.plans import store_reports_sql as sql

TABLES = ["freight_prod", "freight_qa", "data_profile", "catalog_tables", "catalog_columns", "profile_requests",
          "profile_docs"]

CASES = [
    (store_reports.pair_columns, sql.PAIR_COLUMNS_SQL),
    (store_reports.count_failures, sql.COUNT_FAILURES_SQL),
    (store_reports.pct_variance, sql.PCT_VARIANCE_SQL),
    (store_reports.compare_columns, sql.COMPARE_COLUMNS_SQL),
    (store_reports.summarize_tables, sql.SUMMARIZE_TABLES_SQL),
    (store_reports.run_percent_passed, sql.RUN_PERCENT_PASSED_SQL),
    (store_reports.failures_per_column, sql.FAILURES_PER_COLUMN_SQL),
    (store_reports.run_summary, sql.RUN_SUMMARY_SQL),
    (store_reports.list_runs, sql.LIST_RUNS_SQL),
    (store_reports.raw_profiles, sql.RAW_PROFILES_SQL),
    (store_reports.side_counts, sql.SPLIT_SIDES_SQL),
    (store_reports.unpaired_runs, sql.UNPAIRED_RUNS_SQL),
    (store_reports.store_integrity_audit, sql.STORE_INTEGRITY_AUDIT_SQL),
    (store_reports.prod_only_columns, sql.PROD_ONLY_COLUMNS_SQL),
    (store_reports.multi_table_runs, sql.MULTI_TABLE_RUNS_SQL),
    (freight.pair_row_counts, freight_sql.ROW_COUNT_SQL),
    (freight.prod_null_counts, freight_sql.NULL_COUNT_SQL),
    (freight.prod_distinct_counts, freight_sql.DISTINCT_COUNT_SQL),
    (freight.shipment_key_reconcile, freight_sql.SHIPMENT_KEY_RECONCILE_SQL),
    (freight.prod_daily_profile, freight_sql.DAILY_PROFILE_SQL),
    (freight.explain_drift, freight_sql.EXPLAIN_DRIFT_SQL),
    (catalog_jobs.column_catalog, catalog_sql.COLUMN_CATALOG_SQL),
    (catalog_jobs.excluded_columns, catalog_sql.EXCLUDED_COLUMNS_SQL),
    (catalog_jobs.resolve_table_paths, catalog_sql.RESOLVE_TABLE_PATHS_SQL),
    (catalog_jobs.catalog_schema_drift, catalog_sql.CATALOG_SCHEMA_DRIFT_SQL),
    (catalog_jobs.resolve_run_ids, catalog_sql.RESOLVE_RUN_IDS_SQL),
    (store_reports.run_score_history, sql.RUN_SCORE_HISTORY_SQL),
    (store_reports.worst_tables, sql.WORST_TABLES_SQL),
    (store_reports.column_measure_history, sql.COLUMN_MEASURE_HISTORY_SQL),
    (store_reports.filter_precision_mismatch, sql.FILTER_PRECISION_MISMATCH_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6) if abs(v) < 10**15 else v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6) if abs(v) < 10**15 else v
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, query):
    df = job(spark, sf001)
    cur = duck.execute(query)
    assert [d[0] for d in cur.description] == df.columns
    expected = Counter(tuple(norm(v) for v in row) for row in cur.fetchall())
    got = Counter(tuple(norm(v) for v in row) for row in df.collect())
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
