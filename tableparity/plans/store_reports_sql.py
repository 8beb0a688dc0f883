"""Reference SQL (DuckDB dialect) for the store jobs in `store_reports`, over a view `data_profile`.

Each constant states what the job of the same name returns; tests compare the two.
"""

_PAIRS = """
WITH qa AS (SELECT * FROM data_profile WHERE table_database = 'QA_DB' AND is_active = 'YES'),
prod AS (SELECT * FROM data_profile WHERE table_database <> 'QA_DB'),
pairs AS (
  SELECT qa.run_id, qa.column_name, qa.data_type, qa.table_database AS qa_database_name,
    qa.table_schema AS qa_schema_name, qa.table_name AS qa_table_name, qa.update_ts AS qa_profile_timestamp,
    qa.job_name, qa.total_tbl_row_count AS qa_row_count, prod.total_tbl_row_count AS prod_row_count,
    prod.table_database AS prod_database, prod.table_schema AS prod_schema, prod.table_name AS prod_table_name,
    prod.update_ts AS prod_profile_timestamp, prod.float_precision AS prod_float_precision,
    prod.table_filter AS prod_table_filter,
    CASE WHEN qa.column_default <> coalesce(prod.column_default, 'MISSING')
      THEN qa.column_default || ' <> ' || coalesce(prod.column_default, 'MISSING') ELSE ' ' END AS column_default_test,
    CASE WHEN qa.ordinal_position <> prod.ordinal_position
      THEN qa.ordinal_position::VARCHAR || ' <> ' || prod.ordinal_position::VARCHAR ELSE ' ' END AS ordinal_position_test,
    CASE WHEN qa.is_nullable <> prod.is_nullable THEN qa.is_nullable || ' <> ' || prod.is_nullable ELSE ' ' END
      AS is_nullable_test,
    CASE WHEN qa.data_type <> prod.data_type THEN qa.data_type || ' <> ' || prod.data_type ELSE ' ' END AS data_type_test,
    CASE WHEN qa.minimum_value <> prod.minimum_value THEN qa.minimum_value || ' <> ' || prod.minimum_value ELSE ' ' END
      AS minimum_value_test,
    CASE WHEN qa.maximum_value <> prod.maximum_value THEN qa.maximum_value || ' <> ' || prod.maximum_value ELSE ' ' END
      AS maximum_value_test,
    CASE WHEN qa.average_value <> prod.average_value
      THEN qa.average_value::VARCHAR || ' <> ' || prod.average_value::VARCHAR ELSE ' ' END AS average_value_test,
    CASE WHEN qa.median_value <> prod.median_value
      THEN qa.median_value::VARCHAR || ' <> ' || prod.median_value::VARCHAR ELSE ' ' END AS median_value_test,
    CASE WHEN qa.total_tbl_row_count <> coalesce(prod.total_tbl_row_count, -1)
      THEN qa.total_tbl_row_count::VARCHAR || ' <> ' || coalesce(prod.total_tbl_row_count, -1)::VARCHAR ELSE ' ' END
      AS total_tbl_row_count_test,
    CASE WHEN qa.distinct_values_count <> coalesce(prod.distinct_values_count, -1)
      THEN qa.distinct_values_count::VARCHAR || ' <> ' || coalesce(prod.distinct_values_count, -1)::VARCHAR ELSE ' ' END
      AS distinct_values_count_test,
    CASE WHEN qa.distinct_values_percent <> prod.distinct_values_percent
      THEN qa.distinct_values_percent::VARCHAR || ' <> ' || prod.distinct_values_percent::VARCHAR ELSE ' ' END
      AS distinct_values_percent_test,
    CASE WHEN qa.null_count <> prod.null_count THEN qa.null_count::VARCHAR || ' <> ' || prod.null_count::VARCHAR
      ELSE ' ' END AS null_count_test,
    CASE WHEN qa.null_count_percent <> prod.null_count_percent
      THEN qa.null_count_percent::VARCHAR || ' <> ' || prod.null_count_percent::VARCHAR ELSE ' ' END
      AS null_count_percent_test,
    CASE WHEN qa.hash_agg <> coalesce(prod.hash_agg, 'MISSING')
      THEN qa.hash_agg || ' <> ' || coalesce(prod.hash_agg, 'MISSING') ELSE ' ' END AS hash_agg_test,
    CASE WHEN round(prod.average_value, 6) = 0 THEN 0.0
      ELSE round(100 - 100 * round(qa.average_value, 6)::DOUBLE / round(prod.average_value, 6)::DOUBLE, 6) END
      AS average_value_pct_variance,
    CASE WHEN round(prod.median_value, 6) = 0 THEN 0.0
      ELSE round(100 - 100 * round(qa.median_value, 6)::DOUBLE / round(prod.median_value, 6)::DOUBLE, 6) END
      AS median_value_pct_variance,
    CASE WHEN prod.distinct_values_count = 0 THEN 0.0
      ELSE round(100 - 100 * qa.distinct_values_count::DOUBLE / prod.distinct_values_count::DOUBLE, 6) END
      AS distinct_values_pct_variance
  FROM qa LEFT JOIN prod ON qa.run_id = prod.run_id AND qa.column_name = prod.column_name
),
cmp AS (
  SELECT *, (CASE WHEN column_default_test = ' ' THEN 0 ELSE 1 END + CASE WHEN ordinal_position_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN is_nullable_test = ' ' THEN 0 ELSE 1 END + CASE WHEN data_type_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN minimum_value_test = ' ' THEN 0 ELSE 1 END + CASE WHEN maximum_value_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN average_value_test = ' ' THEN 0 ELSE 1 END + CASE WHEN median_value_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN total_tbl_row_count_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN distinct_values_count_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN distinct_values_percent_test = ' ' THEN 0 ELSE 1 END + CASE WHEN null_count_test = ' ' THEN 0 ELSE 1 END
    + CASE WHEN null_count_percent_test = ' ' THEN 0 ELSE 1 END + CASE WHEN hash_agg_test = ' ' THEN 0 ELSE 1 END
    )::BIGINT AS num_measures_failed
  FROM pairs
),
summary AS (
  SELECT job_name, qa_database_name, qa_schema_name, prod_table_name, run_id,
    count(*) AS num_columns_checked, count(*) FILTER (WHERE num_measures_failed > 0) AS num_columns_failed,
    13 * count(*) AS num_measures_checked, sum(num_measures_failed)::BIGINT AS num_measures_failed,
    CAST(floor(epoch(max(prod_profile_timestamp))) AS BIGINT) - CAST(floor(epoch(min(qa_profile_timestamp))) AS BIGINT)
      AS prod_profile_gen_time_in_secs,
    min(prod_row_count) AS prod_row_count,
    round(100.0 * sum(num_measures_failed) / (13 * count(*)), 6) AS percent_failed,
    CASE WHEN sum(coalesce(qa_row_count, 0)) = 0 THEN -1.0
      ELSE round(100 - 100.0 * sum(num_measures_failed) / (13 * count(*)), 6) END AS percent_passed,
    max(qa_profile_timestamp) AS qa_profile_timestamp, max(prod_profile_timestamp) AS prod_profile_timestamp,
    max(prod_float_precision) AS prod_float_precision, max(prod_table_filter) AS prod_table_filter,
    max(prod_database) || '.' || max(prod_schema) || '.' || max(prod_table_name) AS prod_table_path
  FROM cmp GROUP BY ALL
)
"""

PAIR_COLUMNS_SQL = """
WITH qa AS (SELECT * FROM data_profile WHERE table_database = 'QA_DB' AND is_active = 'YES'),
prod AS (SELECT * FROM data_profile WHERE table_database <> 'QA_DB')
SELECT qa.run_id, qa.column_name, qa.table_name AS qa_table_name, prod.table_database AS prod_database,
  prod.table_name AS prod_table_name, qa.ordinal_position AS qa_ordinal, prod.ordinal_position AS prod_ordinal,
  qa.total_tbl_row_count AS qa_row_count, prod.total_tbl_row_count AS prod_row_count
FROM qa LEFT JOIN prod ON qa.run_id = prod.run_id AND qa.column_name = prod.column_name
"""

COUNT_FAILURES_SQL = _PAIRS + "SELECT run_id, column_name, prod_table_name, num_measures_failed FROM cmp"

PCT_VARIANCE_SQL = _PAIRS + """
SELECT run_id, column_name, prod_table_name, average_value_pct_variance, median_value_pct_variance,
  distinct_values_pct_variance FROM cmp
"""

COMPARE_COLUMNS_SQL = _PAIRS + """
SELECT column_name, data_type, run_id, qa_row_count, prod_row_count, column_default_test, ordinal_position_test,
  is_nullable_test, data_type_test, minimum_value_test, maximum_value_test, average_value_test,
  average_value_pct_variance, median_value_test, median_value_pct_variance, total_tbl_row_count_test,
  distinct_values_count_test, distinct_values_pct_variance, distinct_values_percent_test, null_count_test,
  null_count_percent_test, hash_agg_test, num_measures_failed, qa_database_name, qa_schema_name, qa_table_name,
  qa_profile_timestamp, prod_database, prod_schema, prod_table_name, prod_profile_timestamp, job_name,
  prod_float_precision, prod_table_filter
FROM cmp
"""

SUMMARIZE_TABLES_SQL = _PAIRS + "SELECT * FROM summary"

RUN_PERCENT_PASSED_SQL = _PAIRS + "SELECT percent_passed FROM summary WHERE run_id = 2"

FAILURES_PER_COLUMN_SQL = _PAIRS + "SELECT column_name, num_measures_failed FROM cmp WHERE run_id = 2 AND num_measures_failed > 0"

RUN_SUMMARY_SQL = _PAIRS + """
SELECT percent_passed, num_columns_checked, num_columns_failed, num_measures_checked, num_measures_failed,
  prod_profile_gen_time_in_secs, prod_row_count FROM summary WHERE run_id = 2
"""

LIST_RUNS_SQL = """
SELECT DISTINCT run_id FROM data_profile WHERE table_database = 'QA_DB' AND is_active = 'YES' ORDER BY run_id
"""

RAW_PROFILES_SQL = "SELECT * FROM data_profile WHERE run_id = 2 ORDER BY column_name, table_schema"

SPLIT_SIDES_SQL = """
SELECT CASE WHEN table_database = 'QA_DB' THEN 'QA' ELSE 'PROD' END AS side, run_id, table_database, table_schema,
  table_name, count(*) AS rows, count(*) FILTER (WHERE is_active = 'YES') AS active_rows
FROM data_profile WHERE table_database IS NOT NULL GROUP BY ALL
"""

UNPAIRED_RUNS_SQL = """
SELECT run_id, CASE WHEN count(*) FILTER (WHERE table_database = 'QA_DB') = count(*) THEN 'PROD' ELSE 'QA' END
    AS missing_side,
  array_to_string(list_sort(list(DISTINCT table_name)), ',') AS tables, max(update_ts) AS last_update
FROM data_profile GROUP BY run_id
HAVING count(*) FILTER (WHERE table_database = 'QA_DB') IN (0, count(*))
"""

STORE_INTEGRITY_AUDIT_SQL = """
WITH per_key AS (
  SELECT run_id, count(*) - 1 AS extra,
    count(*) FILTER (WHERE total_tbl_row_count IS NULL) AS interrupted,
    count(*) FILTER (WHERE upper(table_database) = 'QA_DB' AND table_database <> 'QA_DB') AS odd_db,
    count(*) FILTER (WHERE is_active IS DISTINCT FROM 'YES') AS inactive,
    count(*) FILTER (WHERE column_name <> upper(column_name)) AS lower_names
  FROM data_profile GROUP BY run_id, table_database, table_schema, table_name, column_name
)
SELECT run_id, sum(extra)::BIGINT AS duplicate_rows, sum(interrupted)::BIGINT AS interrupted_rows,
  sum(odd_db)::BIGINT AS odd_database_rows, sum(inactive)::BIGINT AS inactive_rows,
  sum(lower_names)::BIGINT AS lowercase_column_rows
FROM per_key GROUP BY run_id
HAVING sum(extra) + sum(interrupted) + sum(odd_db) + sum(inactive) + sum(lower_names) > 0
"""

PROD_ONLY_COLUMNS_SQL = """
SELECT p.run_id, p.table_database, p.table_schema, p.table_name, p.column_name,
  min(p.ordinal_position) AS ordinal_position, min(p.data_type) AS data_type
FROM data_profile p
WHERE p.table_database <> 'QA_DB'
  AND p.run_id IN (SELECT run_id FROM data_profile WHERE table_database = 'QA_DB')
  AND NOT EXISTS (SELECT 1 FROM data_profile q WHERE q.table_database = 'QA_DB' AND q.is_active = 'YES'
                  AND q.run_id = p.run_id AND q.column_name = p.column_name)
GROUP BY ALL
"""

MULTI_TABLE_RUNS_SQL = """
WITH sided AS (
  SELECT run_id, CASE WHEN table_database = 'QA_DB' THEN 'QA' ELSE 'PROD' END AS side, table_schema, table_name,
    column_name FROM data_profile
),
tables AS (SELECT run_id, side, count(DISTINCT (table_schema, table_name)) AS n_tables FROM sided GROUP BY ALL),
shared AS (
  SELECT run_id, side, count(*) FILTER (WHERE t >= 2) AS shared_columns
  FROM (SELECT run_id, side, column_name, count(DISTINCT (table_schema, table_name)) AS t FROM sided GROUP BY ALL)
  GROUP BY ALL
)
SELECT t.run_id, t.side, t.n_tables, coalesce(s.shared_columns, 0)::BIGINT AS shared_columns
FROM tables t LEFT JOIN shared s USING (run_id, side) WHERE t.n_tables > 1
"""

RUN_SCORE_HISTORY_SQL = _PAIRS + """
SELECT job_name, qa_schema_name, prod_table_name, run_id, percent_passed,
  lag(percent_passed) OVER w AS previous_percent_passed,
  round(percent_passed - lag(percent_passed) OVER w, 6) AS change
FROM summary WHERE prod_table_name IS NOT NULL
WINDOW w AS (PARTITION BY job_name, qa_schema_name, prod_table_name ORDER BY run_id)
"""

WORST_TABLES_SQL = _PAIRS + """
, per_table AS (
  SELECT prod_table_name, count(DISTINCT CASE WHEN num_measures_failed > 0 THEN run_id END) AS failing_runs,
    count(DISTINCT run_id) AS total_runs
  FROM summary WHERE prod_table_name IS NOT NULL GROUP BY prod_table_name
)
SELECT prod_table_name, failing_runs, total_runs,
  CAST(row_number() OVER (ORDER BY failing_runs DESC, prod_table_name) AS INTEGER) AS rank
FROM per_table QUALIFY rank <= 10
"""

COLUMN_MEASURE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM data_profile WHERE table_database <> 'QA_DB' AND total_tbl_row_count IS NOT NULL),
k AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, column_name, run_id
                                              ORDER BY update_ts DESC NULLS LAST) = 1
)
SELECT table_schema, table_name, column_name, run_id, total_tbl_row_count, distinct_values_count, null_count_percent,
  lag(total_tbl_row_count) OVER w AS prev_row_count,
  total_tbl_row_count - lag(total_tbl_row_count) OVER w AS row_count_change,
  null_count_percent - lag(null_count_percent) OVER w AS null_ratio_change
FROM k WINDOW w AS (PARTITION BY table_schema, table_name, column_name ORDER BY run_id)
"""

FILTER_PRECISION_MISMATCH_SQL = """
WITH s AS (
  SELECT run_id, table_database = 'QA_DB' AS is_qa, coalesce(table_filter, '') AS f,
    coalesce(CAST(float_precision AS VARCHAR), 'NULL') AS p
  FROM data_profile WHERE table_database IS NOT NULL
),
g AS (
  SELECT run_id,
    array_to_string(list_sort(list(DISTINCT f) FILTER (WHERE is_qa)), ',') AS qa_filters,
    array_to_string(list_sort(list(DISTINCT f) FILTER (WHERE NOT is_qa)), ',') AS prod_filters,
    array_to_string(list_sort(list(DISTINCT p) FILTER (WHERE is_qa)), ',') AS qa_precisions,
    array_to_string(list_sort(list(DISTINCT p) FILTER (WHERE NOT is_qa)), ',') AS prod_precisions,
    count(*) FILTER (WHERE is_qa) AS nq, count(*) FILTER (WHERE NOT is_qa) AS np
  FROM s GROUP BY run_id
)
SELECT run_id, qa_filters, prod_filters, qa_precisions, prod_precisions FROM g
WHERE nq > 0 AND np > 0 AND (qa_filters <> prod_filters OR qa_precisions <> prod_precisions)
"""
