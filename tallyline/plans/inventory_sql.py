"""Reference SQL (DuckDB) for the inventory queries."""

from __future__ import annotations

from .financials_sql import VINS_UNMATCHED_SQL

VEHICLE_HISTORY_SQL = """
WITH uploads AS (
  SELECT org, uploaded_at, row_number() OVER w AS n, lead(uploaded_at) OVER w AS next_at
  FROM (SELECT DISTINCT org, uploaded_at FROM vehicles) WINDOW w AS (PARTITION BY org ORDER BY uploaded_at)),
seen AS (
  SELECT v.org, v.vin, u.n, u.uploaded_at, u.next_at, min(v.status) AS status
  FROM vehicles v JOIN uploads u USING (org, uploaded_at) WHERE v.vin IS NOT NULL GROUP BY ALL),
-- Successive uploads with one status differ from their place among these by the same number.
runs AS (SELECT *, n - row_number() OVER (PARTITION BY org, vin, status ORDER BY n) AS run FROM seen),
spans AS (
  SELECT org, vin, status, min(uploaded_at) AS valid_from, arg_max(coalesce(next_at, TIMESTAMP '9999-01-01'), n) AS until
  FROM runs GROUP BY org, vin, status, run)
SELECT s.org, s.vin, s.status, s.valid_from, nullif(s.until, TIMESTAMP '9999-01-01') AS valid_to,
  CASE WHEN s.until = TIMESTAMP '9999-01-01' THEN NULL
       WHEN EXISTS (SELECT 1 FROM seen o WHERE o.org = s.org AND o.vin = s.vin AND o.uploaded_at = s.until) THEN 'status_changed'
       ELSE 'removed' END AS ended
FROM spans s
"""

EXPLAIN_UNMATCHED_VINS_SQL = f"""
WITH inv AS (
  SELECT org, vin, status FROM (SELECT *, max(uploaded_at) OVER (PARTITION BY org) AS mx FROM vehicles)
  WHERE uploaded_at = mx OR mx IS NULL),
u AS (SELECT org, vin FROM ({VINS_UNMATCHED_SQL}))
SELECT u.org, u.vin,
  CASE WHEN (u.org, u.vin) IN (SELECT (org, vin) FROM inv WHERE vin IS NOT NULL) THEN 'not_active'
       WHEN (u.org, u.vin) IN (SELECT (org, vin) FROM vehicles WHERE vin IS NOT NULL) THEN 'removed'
       WHEN (u.org, upper(trim(u.vin))) IN (SELECT (org, upper(trim(vin))) FROM inv WHERE vin IS NOT NULL) THEN 'spelling'
       WHEN EXISTS (SELECT 1 FROM inv i WHERE i.vin = u.vin AND i.org <> u.org) THEN 'other_agency'
       ELSE 'unknown' END AS reason,
  (SELECT min(status) FROM inv i WHERE i.vin = u.vin AND i.org = u.org) AS listed_status,
  (SELECT min(org) FROM inv i WHERE i.vin = u.vin AND i.org <> u.org AND i.status = 'Active') AS active_at
FROM u
"""
