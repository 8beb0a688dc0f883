"""Reference SQL (DuckDB dialect) for jobs in `freight`, over views `freight_prod` and `freight_qa`.

Each constant states what the job of the same name returns; tests compare the two.
"""

# The profiled columns of the freight table in file order, with their 1-based positions.
FREIGHT_COLUMNS = [
    ("shipment_id", 1), ("account_id", 2), ("origin_code", 3), ("dest_code", 4), ("service_level", 5),
    ("status", 6), ("weight_kg", 7), ("declared_value", 8), ("fee_amount", 9), ("pieces", 10),
    ("is_hazmat", 11), ("ship_date", 12), ("shipped_ts", 13), ("delivered_ts", 14), ("notes", 15),
    ("loaded_at", 18),
]
FLOAT_COLUMNS = ("weight_kg", "fee_amount")


def _normalized(col: str) -> str:
    if col in FLOAT_COLUMNS:
        return f"round(CASE WHEN isnan({col}) THEN 0 ELSE {col} END::DECIMAL(38,10), 3)"
    return col


ROW_COUNT_SQL = """
SELECT 'FREIGHT_PROD' AS table_name, count(*) AS row_count FROM freight_prod
UNION ALL SELECT 'FREIGHT_QA', count(*) FROM freight_qa
"""

NULL_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.upper()}' AS column_name, {i}::BIGINT AS ordinal_position, count(*) - count({c}) AS null_count "
    f"FROM freight_prod" for c, i in FREIGHT_COLUMNS
)

DISTINCT_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.upper()}' AS column_name, count(DISTINCT {_normalized(c)}) AS distinct_values_count FROM freight_prod"
    for c, _ in FREIGHT_COLUMNS
)

SHIPMENT_KEY_RECONCILE_SQL = """
WITH p AS (SELECT shipment_id, count(*) AS n FROM freight_prod GROUP BY 1),
q AS (SELECT shipment_id, count(*) AS n FROM freight_qa GROUP BY 1)
SELECT coalesce(p.shipment_id, q.shipment_id) AS shipment_id, coalesce(p.n, 0) AS prod_rows, coalesce(q.n, 0) AS qa_rows,
  CASE WHEN q.n IS NULL THEN 'prod_only' WHEN p.n IS NULL THEN 'qa_only' ELSE 'count_differs' END AS state
FROM p FULL OUTER JOIN q ON p.shipment_id = q.shipment_id
WHERE coalesce(p.n, 0) <> coalesce(q.n, 0)
"""

DAILY_PROFILE_SQL = """
SELECT ship_date, count(*) AS rows, count(*) - count(weight_kg) AS null_weight,
  count(DISTINCT account_id) AS distinct_accounts, min(fee_amount) AS fee_min, max(fee_amount) AS fee_max,
  -- Fees carry two decimals: the mean is rounded half up from whole cents, exactly.
  (floor((20 * sum(round(CASE WHEN isnan(fee_amount) THEN 0 ELSE fee_amount END * 100)::HUGEINT) + count(fee_amount))
    / (2 * count(fee_amount))) / 1000.0)::DOUBLE AS fee_mean,
  count(*) FILTER (WHERE epoch_us(loaded_at) > (date_diff('day', DATE '1970-01-01', ship_date) + 3)::BIGINT * 86400000000)
    AS late_rows
FROM freight_prod GROUP BY ship_date
"""

EXPLAIN_DRIFT_SQL = r"""
WITH loads AS (
  SELECT 'p' AS side, * EXCLUDE (pieces, tags, dims) FROM freight_prod
  UNION ALL BY NAME SELECT 'q' AS side, * EXCLUDE (pieces, tags, dims, batch_id) FROM freight_qa
), texts AS (
  UNPIVOT (SELECT side, shipment_id, coalesce('v' || origin_code, 'n') AS ORIGIN_CODE, coalesce('v' || dest_code, 'n') AS DEST_CODE,
    coalesce('v' || service_level, 'n') AS SERVICE_LEVEL, coalesce('v' || status, 'n') AS STATUS, coalesce('v' || notes, 'n') AS NOTES
    FROM loads) ON ORIGIN_CODE, DEST_CODE, SERVICE_LEVEL, STATUS, NOTES INTO NAME column_name VALUE v
), numbers AS (
  SELECT side, shipment_id, 'WEIGHT_KG' AS column_name, weight_kg AS x FROM loads
  UNION ALL SELECT side, shipment_id, 'FEE_AMOUNT', fee_amount FROM loads
), times AS (
  SELECT side, shipment_id, 'SHIPPED_TS' AS column_name, shipped_ts AS t FROM loads
  UNION ALL SELECT side, shipment_id, 'DELIVERED_TS', delivered_ts FROM loads
), changed AS (
  SELECT side, shipment_id, column_name, 'case' AS cause, v AS stored, left(v, 1) || upper(v[2:]) AS cured FROM texts
  UNION ALL SELECT side, shipment_id, column_name, 'white_space', v,
    left(v, 1) || trim(regexp_replace(v[2:], '[ \t\r\n]+', ' ', 'g'), ' ') FROM texts
  UNION ALL SELECT side, shipment_id, column_name, 'nan', coalesce((x + 0.0)::VARCHAR, 'n'),
    CASE WHEN isnan(x) THEN 'n' ELSE coalesce((x + 0.0)::VARCHAR, 'n') END FROM numbers
  UNION ALL SELECT side, shipment_id, column_name, 'rounding', coalesce((x + 0.0)::VARCHAR, 'n'),
    coalesce((round(x, 3) + 0.0)::VARCHAR, 'n') FROM numbers
  UNION ALL SELECT side, shipment_id, column_name, 'hours', coalesce(t::VARCHAR, 'n'),
    coalesce(strftime(t, '%M:%S.%f'), 'n') FROM times
), keyed AS (
  SELECT column_name, cause, shipment_id,
    list_sort(list(DISTINCT stored) FILTER (side = 'p')) <> list_sort(list(DISTINCT stored) FILTER (side = 'q')) AS differs,
    list_sort(list(DISTINCT cured) FILTER (side = 'p')) = list_sort(list(DISTINCT cured) FILTER (side = 'q')) AS cured
  FROM changed GROUP BY ALL HAVING count(DISTINCT side) = 2 AND shipment_id IS NOT NULL
)
SELECT column_name, cause, count(*) FILTER (differs) AS differing, count(*) FILTER (differs AND cured) AS explained
FROM keyed GROUP BY ALL
"""
