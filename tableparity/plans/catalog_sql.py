"""Reference SQL (DuckDB dialect) for jobs in `catalog_jobs`, over `catalog_tables` and `catalog_columns`.

Each constant states what the job of the same name returns; tests compare the two.
"""

_BASE = """
WITH base AS (
  SELECT table_catalog, table_schema, table_name FROM catalog_tables
  WHERE table_type LIKE '%TABLE%' AND table_schema <> 'INFORMATION_SCHEMA'
),
cols AS (SELECT c.* FROM catalog_columns c JOIN base USING (table_catalog, table_schema, table_name))
"""

COLUMN_CATALOG_SQL = _BASE + """
SELECT table_catalog AS table_database, table_schema, table_name, column_name, ordinal_position, column_default,
  is_nullable, data_type, 'YES' AS is_active,
  count(*) OVER (PARTITION BY table_catalog, table_schema, table_name) AS n_cols
FROM cols WHERE data_type NOT IN ('ARRAY', 'BINARY', 'GEOGRAPHY', 'OBJECT')
"""

EXCLUDED_COLUMNS_SQL = _BASE + """
SELECT table_catalog AS table_database, table_schema, table_name, column_name, ordinal_position, data_type
FROM cols WHERE data_type IN ('ARRAY', 'BINARY', 'GEOGRAPHY', 'OBJECT')
"""

RESOLVE_TABLE_PATHS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, string_split(upper(trim(full_table_path)), '.') AS parts
           FROM profile_requests),
p AS (
  SELECT request_id, coalesce(parts[1], '') AS table_database, coalesce(parts[2], '') AS table_schema,
    coalesce(parts[3], '') AS table_name,
    len(parts) = 3 AND coalesce(parts[1], '') <> '' AND coalesce(parts[2], '') <> '' AND coalesce(parts[3], '') <> ''
      AS complete
  FROM r
)
SELECT p.request_id, p.table_database, p.table_schema, p.table_name, p.complete,
  CASE WHEN p.complete THEN t.table_type END AS kind,
  p.complete AND coalesce(CASE WHEN p.complete THEN t.table_type END LIKE '%TABLE%', false) AS profilable
FROM p LEFT JOIN catalog_tables t
  ON t.table_catalog = p.table_database AND t.table_schema = p.table_schema AND t.table_name = p.table_name
"""

CATALOG_SCHEMA_DRIFT_SQL = """
WITH base AS (
  SELECT table_catalog, table_schema, table_name FROM catalog_tables
  WHERE table_type LIKE '%TABLE%' AND table_schema <> 'INFORMATION_SCHEMA'
),
pairs AS (
  SELECT q.table_schema, q.table_name FROM base q JOIN base p USING (table_schema, table_name)
  WHERE q.table_catalog = 'QA_DB' AND p.table_catalog = 'PROD_DB'
),
qa AS (SELECT c.* FROM catalog_columns c JOIN pairs USING (table_schema, table_name) WHERE c.table_catalog = 'QA_DB'),
prod AS (SELECT c.* FROM catalog_columns c JOIN pairs USING (table_schema, table_name) WHERE c.table_catalog = 'PROD_DB'),
j AS (
  SELECT coalesce(qa.table_schema, prod.table_schema) AS table_schema, coalesce(qa.table_name, prod.table_name) AS table_name,
    coalesce(qa.column_name, prod.column_name) AS column_name,
    qa.ordinal_position AS qa_ordinal, prod.ordinal_position AS prod_ordinal, qa.data_type AS qa_type,
    prod.data_type AS prod_type, qa.is_nullable AS qa_nullable, prod.is_nullable AS prod_nullable,
    qa.column_default AS qa_default, prod.column_default AS prod_default,
    qa.column_name IS NOT NULL AS qh, prod.column_name IS NOT NULL AS ph
  FROM qa FULL JOIN prod ON qa.table_schema = prod.table_schema AND qa.table_name = prod.table_name
    AND qa.column_name = prod.column_name
),
c AS (
  SELECT *, concat_ws(',',
    CASE WHEN qh <> ph THEN 'presence' END,
    CASE WHEN qh AND ph AND qa_ordinal IS DISTINCT FROM prod_ordinal THEN 'ordinal' END,
    CASE WHEN qh AND ph AND qa_type IS DISTINCT FROM prod_type THEN 'type' END,
    CASE WHEN qh AND ph AND qa_nullable IS DISTINCT FROM prod_nullable THEN 'nullable' END,
    CASE WHEN qh AND ph AND qa_default IS DISTINCT FROM prod_default THEN 'default' END) AS change
  FROM j
)
SELECT table_schema, table_name, column_name, qa_ordinal, prod_ordinal, qa_type, prod_type, qa_nullable, prod_nullable,
  qa_default, prod_default, change
FROM c WHERE change <> ''
"""

RESOLVE_RUN_IDS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_requests),
drawn AS (
  SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS k
  FROM r WHERE run_id IS NULL OR run_id = 0
)
SELECT r.request_id, r.run_id AS supplied,
  CASE WHEN r.run_id IS NULL OR r.run_id = 0
    THEN greatest(coalesce((SELECT max(run_id) FROM data_profile), 0),
                  coalesce((SELECT max(run_id) FROM r WHERE run_id <> 0), 0)) + drawn.k
    ELSE r.run_id END AS run_id,
  (r.run_id IS NULL OR r.run_id = 0) AS new_id
FROM r LEFT JOIN drawn USING (request_id)
"""
