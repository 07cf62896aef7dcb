"""Reference SQL (DuckDB) for the statewide totals and the modes that no check compares."""

from __future__ import annotations

from .service_sql import LATEST_SERVICE, PERIOD_FINDINGS_SQL, SERVICE_PANEL_CTES

STATEWIDE_SUMMARY_SQL = f"""
WITH s AS (SELECT trim(org) AS org, fiscal_year, mode, vrm, vrh, upt FROM ({LATEST_SERVICE}) WHERE trim(org) IN (SELECT trim(org) FROM roster)),
e AS (
  SELECT DISTINCT org, dba, fiscal_year, mode, kind, mode_expenses FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM expenses)
  WHERE (uploaded_at = mx OR mx IS NULL) AND trim(org) IN (SELECT trim(org) FROM roster)),
served AS (
  SELECT fiscal_year, mode, count(DISTINCT org) AS n_agencies, sum(vrm) AS vrm, sum(vrh) AS vrh, sum(upt) AS upt
  FROM s GROUP BY GROUPING SETS ((fiscal_year, mode), (fiscal_year))),
spent AS (
  SELECT fiscal_year, mode, sum(mode_expenses) AS operating_expenses
  FROM e WHERE kind = 'Operating' GROUP BY GROUPING SETS ((fiscal_year, mode), (fiscal_year))),
riders AS (SELECT org, fiscal_year, mode, sum(upt) AS upt FROM s GROUP BY GROUPING SETS ((org, fiscal_year, mode), (org, fiscal_year))),
change AS (
  SELECT a.fiscal_year, a.mode, 100 * (sum(a.upt) / nullif(sum(b.upt), 0) - 1) AS upt_change
  FROM riders a JOIN riders b ON a.org = b.org AND a.mode IS NOT DISTINCT FROM b.mode AND b.fiscal_year = a.fiscal_year - 1
  GROUP BY a.fiscal_year, a.mode),
keys AS (SELECT fiscal_year, mode FROM served UNION SELECT fiscal_year, mode FROM spent)
SELECT k.fiscal_year, k.mode, coalesce(n_agencies, 0) AS n_agencies, vrm, vrh, upt, operating_expenses,
       operating_expenses / nullif(vrh, 0) AS cost_per_hr, upt_change
FROM keys k
LEFT JOIN served a ON a.fiscal_year = k.fiscal_year AND a.mode IS NOT DISTINCT FROM k.mode
LEFT JOIN spent b ON b.fiscal_year = k.fiscal_year AND b.mode IS NOT DISTINCT FROM k.mode
LEFT JOIN change c ON c.fiscal_year = k.fiscal_year AND c.mode IS NOT DISTINCT FROM k.mode
"""

UNCHECKED_MODES_SQL = f"""
WITH {SERVICE_PANEL_CTES},
pairs AS (SELECT DISTINCT org, mode FROM ({LATEST_SERVICE}) WHERE fiscal_year IN (2022, 2023)),
checked AS (SELECT org, mode FROM ({PERIOD_FINDINGS_SQL}) WHERE metric = 'cost_per_hr')
SELECT org, mode,
  CASE WHEN trim(org) NOT IN (SELECT trim(org) FROM roster) THEN 'not_on_roster'
       WHEN (org, mode) NOT IN (SELECT (org, mode) FROM service WHERE fiscal_year = 2023 AND (org, mode) IN
            (SELECT (org, mode) FROM ({LATEST_SERVICE}) WHERE fiscal_year = 2023)) THEN 'not_this_year'
       WHEN NOT EXISTS (SELECT 1 FROM exp e WHERE e.fiscal_year = 2023 AND e.kind = 'Operating' AND e.org = p.org AND e.mode = p.mode) THEN 'no_expenses'
       WHEN NOT EXISTS (SELECT 1 FROM fin f WHERE f.fiscal_year = 2023 AND f.kind = 'Operating' AND f.org = p.org) THEN 'no_finance'
       WHEN NOT EXISTS (SELECT 1 FROM panel q WHERE q.fiscal_year = 2023 AND q.kind = 'Operating' AND q.org = p.org AND q.mode = p.mode) THEN 'names_differ'
       ELSE 'no_last_year' END AS reason
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.org = p.org AND c.mode = p.mode)
"""
