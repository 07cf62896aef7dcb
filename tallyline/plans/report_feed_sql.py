"""Reference SQL (DuckDB) for the report feed as a source of the service history, and for the backtest."""

from __future__ import annotations

from .feed_sql import PACIFIC
from .run_sql import VALIDATION_RUN_ALL_SQL

FEED_REVISIONS_SQL = f"""
SELECT DISTINCT trim(Organization) AS org, ReportPeriod AS fiscal_year,
  d.Mode.Text || ' - ' || CASE d.Type.Text WHEN 'Directly Operated' THEN 'DO' WHEN 'Purchased Transportation' THEN 'PT' END AS mode,
  d.AnnualVehicleRevenueMiles AS vrm, d.AnnualVehicleRevenueHours AS vrh, d.AnnualUnlinkedTrips AS upt,
  d.VehiclesOperatedMaxService AS voms
FROM (SELECT Organization, ReportPeriod, unnest(NTDReportingRR20_Rural.Data) AS d FROM (
        SELECT *, max(modified) OVER (PARTITION BY ReportId) AS newest FROM (SELECT *, {PACIFIC} AS modified FROM reports))
      WHERE modified = newest OR newest IS NULL)
WHERE trim(Organization) IN (SELECT trim(org) FROM roster)
"""

STORED_REVISIONS_SQL = """
SELECT DISTINCT org, dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM (
  SELECT * REPLACE (trim(org) AS org), max(uploaded_at) OVER (PARTITION BY trim(org), fiscal_year) AS newest FROM service)
WHERE uploaded_at = newest OR newest IS NULL
"""

APPENDED_FEED_SQL = f"""
WITH f AS ({FEED_REVISIONS_SQL}), s AS (SELECT DISTINCT org, fiscal_year, mode, vrm, vrh, upt, voms FROM ({STORED_REVISIONS_SQL})),
differing AS (SELECT org, fiscal_year FROM (SELECT * FROM f EXCEPT SELECT * FROM s)
              UNION SELECT org, fiscal_year FROM (SELECT * FROM s EXCEPT SELECT * FROM f))
SELECT org, CAST(NULL AS VARCHAR) AS dba, fiscal_year, mode, vrm, vrh, upt, CAST(NULL AS DOUBLE) AS sponsored_upt, voms,
  TIMESTAMP '2026-01-01' AS uploaded_at
FROM f WHERE (org, fiscal_year) IN (SELECT (org, fiscal_year) FROM differing)
"""

_MEASURES = ", ".join(f"struct_pack(measure := '{m}', value := {m})" for m in ("vrm", "vrh", "upt", "voms"))

RECONCILED_FEED_SQL = f"""
WITH f AS ({FEED_REVISIONS_SQL}), s AS ({STORED_REVISIONS_SQL}),
v AS (SELECT side, org, fiscal_year, mode, m.measure AS measure, sum(m.value) AS value FROM (
        SELECT 'feed' AS side, org, fiscal_year, mode, unnest([{_MEASURES}]) AS m FROM f
        UNION ALL SELECT 'stored', org, fiscal_year, mode, unnest([{_MEASURES}]) FROM s) GROUP BY ALL)
SELECT coalesce(a.org, b.org) AS org, coalesce(a.fiscal_year, b.fiscal_year) AS fiscal_year, coalesce(a.mode, b.mode) AS mode,
  coalesce(a.measure, b.measure) AS measure, a.value AS feed_value, b.value AS stored_value,
  CASE WHEN b.side IS NULL THEN 'feed_only' WHEN a.side IS NULL THEN 'stored_only'
       WHEN a.value IS NULL AND b.value IS NULL OR abs(a.value - b.value) < 0.005 THEN 'equal' ELSE 'different' END AS outcome
FROM (SELECT * FROM v WHERE side = 'feed') a FULL JOIN (SELECT * FROM v WHERE side = 'stored') b
  ON a.org = b.org AND a.fiscal_year = b.fiscal_year AND a.mode IS NOT DISTINCT FROM b.mode AND a.measure = b.measure
WHERE (coalesce(a.org, b.org), coalesce(a.fiscal_year, b.fiscal_year)) IN (
  SELECT (org, fiscal_year) FROM v GROUP BY org, fiscal_year HAVING count(DISTINCT side) = 2)
"""

# The same run one year earlier.
_RUN_2022 = VALIDATION_RUN_ALL_SQL.replace("2022", "2021").replace("2023", "2022")

BACKTEST_SQL = rf"""
WITH r AS MATERIALIZED (SELECT check_id, org, bool_or(status = 'fail') AS flagged FROM ({_RUN_2022}) WHERE check_id IS NOT NULL GROUP BY ALL),
i AS (SELECT DISTINCT check_id, regexp_replace(reporter, '^(.*?)[0-9]{{5}} - ', '\1', 's') AS org FROM issues WHERE year = 2022),
n AS (SELECT c.check_id, (SELECT count(*) FROM r WHERE r.check_id = c.check_id AND flagged) AS n_flagged,
        (SELECT count(*) FROM i WHERE i.check_id = c.check_id) AS n_raised,
        (SELECT count(*) FROM r JOIN i USING (check_id, org) WHERE r.check_id = c.check_id AND flagged) AS n_caught
      FROM (SELECT DISTINCT check_id FROM r) c)
SELECT *, n_caught / nullif(n_flagged, 0) AS precision, n_caught / nullif(n_raised, 0) AS recall FROM n
"""
