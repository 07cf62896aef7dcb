"""Reference SQL (DuckDB) for the A-30 and A-10 contracts."""

from __future__ import annotations

from .forms import A30_RANGES, A30_REQUIRED, A30_TYPES

INFER_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) > 0 AS nullable,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  {f'CAST(min({c}) AS DOUBLE)' if t != 'string' else 'CAST(NULL AS DOUBLE)'} AS min_value,
  {f'CAST(max({c}) AS DOUBLE)' if t != 'string' else 'CAST(NULL AS DOUBLE)'} AS max_value FROM fleet"""
    for c, t in A30_TYPES.items())

VALIDATE_VALUES_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, 'not_null' AS "check", CAST(NULL AS VARCHAR) AS failure_case,
  organization, vin FROM fleet WHERE {c} IS NULL""" for c in A30_REQUIRED]
    + [f"""SELECT '{c}', 'in_range', CAST({c} AS VARCHAR), organization, vin FROM fleet
  WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})""" for c, lo, hi in A30_RANGES])

VALIDATE_UNIQUE_SQL = """
WITH l AS (SELECT 'vin' AS column_name, vin AS value, organization FROM fleet WHERE vin IS NOT NULL
           UNION ALL
           SELECT 'rvi_id', rvi_id, organization FROM fleet WHERE rvi_id IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL HAVING count(*) >= 2)
SELECT l.column_name, l.value, l.organization, c.n FROM l JOIN c USING (column_name, value)
"""

VALIDATE_EXPRESSION_SQL = """
SELECT 'whole_total' AS "check", agency, report_year, CAST(NULL AS VARCHAR) AS mode,
  CAST(NULL AS VARCHAR) AS tos, CAST(s AS DOUBLE) AS value
FROM (SELECT agency, report_year, sum(coalesce(CAST(total_facilities AS DECIMAL(20,2)), 0)) AS s
      FROM facilities GROUP BY ALL) WHERE s <> floor(s)
UNION ALL
SELECT 'row_total', agency, report_year, mode, tos, total_facilities FROM facilities
WHERE coalesce(CAST(total_facilities AS DECIMAL(20,2)), 0) <>
  coalesce(CAST(under_200_vehicles AS DECIMAL(20,2)), 0) + coalesce(CAST(vehicles_200_to_300 AS DECIMAL(20,2)), 0)
  + coalesce(CAST(over_300_vehicles AS DECIMAL(20,2)), 0)
  + coalesce(CAST(heavy_maintenance_facilities AS DECIMAL(20,2)), 0)
"""

_STRUCT_FAIL = "SELECT NULL::VARCHAR AS column_name, NULL::VARCHAR AS failure, NULL::BIGINT AS n_rows WHERE false"

VALIDATE_STRUCTURE_SQL = _STRUCT_FAIL

VALIDATE_A30_CONTRACT_SQL = f"""
SELECT column_name, "check", failure_case, organization, vin, CAST(NULL AS BIGINT) AS n FROM ({VALIDATE_VALUES_SQL})
UNION ALL
SELECT column_name, 'unique', value, organization, vin, CAST(NULL AS BIGINT) FROM (
  WITH l AS (SELECT 'vin' AS column_name, vin AS value, organization, vin FROM fleet WHERE vin IS NOT NULL
             UNION ALL
             SELECT 'rvi_id', rvi_id, organization, vin FROM fleet WHERE rvi_id IS NOT NULL),
  c AS (SELECT column_name, value FROM l GROUP BY ALL HAVING count(*) >= 2)
  SELECT l.* FROM l JOIN c USING (column_name, value))
"""
