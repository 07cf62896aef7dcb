"""Reference SQL (DuckDB) for the RR-20 service queries, used to test the Spark plans.

Tables are read as views named after them.  The SQL states each result
independently of the DataFrame code: latest revisions through window
functions, the panel through explicit joins per year, the pairing through
filtered aggregates.
"""

from __future__ import annotations

from .service import SERVICE_RULES

LATEST_SERVICE = """
  SELECT DISTINCT org, dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM service)
  WHERE uploaded_at = mx OR mx IS NULL
"""

SERVICE_PANEL_CTES = f"""
svc AS (
  SELECT * FROM ({LATEST_SERVICE})
  WHERE fiscal_year IN (2023, 2022) AND trim(org) IN (SELECT trim(org) FROM roster)),
exp AS (
  SELECT DISTINCT org, dba, fiscal_year, mode, kind, mode_expenses FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM expenses
    WHERE fiscal_year IN (2023, 2022))
  WHERE uploaded_at = mx OR mx IS NULL),
fin_all AS (
  SELECT DISTINCT org, dba, fiscal_year, kind, revenues_expended, total_expenses, fare_revenues,
         other_direct_funds, rural_grants, state_funds, local_funds, other_federal_funds FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM finance
    WHERE fiscal_year IN (2023, 2022))
  WHERE uploaded_at = mx OR mx IS NULL),
fin AS (SELECT org, dba, fiscal_year, kind, fare_revenues FROM fin_all),
panel AS (
  SELECT s.org, s.dba, s.fiscal_year, s.mode, e.kind, s.vrm, s.vrh, s.upt, s.sponsored_upt, s.voms,
         e.mode_expenses, f.fare_revenues
  FROM svc s
  JOIN exp e ON s.org = e.org AND s.dba IS NOT DISTINCT FROM e.dba AND s.fiscal_year = e.fiscal_year
            AND s.mode = e.mode
  JOIN fin f ON s.org = f.org AND s.dba IS NOT DISTINCT FROM f.dba AND s.fiscal_year = f.fiscal_year
            AND e.kind = f.kind
  WHERE s.fiscal_year = 2023
  UNION ALL
  SELECT s.org, coalesce(s.dba, e.dba, f.dba), s.fiscal_year, s.mode, e.kind, s.vrm, s.vrh, s.upt,
         s.sponsored_upt, s.voms, e.mode_expenses, f.fare_revenues
  FROM svc s
  JOIN exp e ON s.org = e.org AND s.fiscal_year = e.fiscal_year AND s.mode = e.mode
  JOIN fin f ON s.org = f.org AND s.fiscal_year = f.fiscal_year AND e.kind = f.kind
  WHERE s.fiscal_year = 2022)
"""

METRIC_CTES = """
op AS (
  SELECT org, dba, fiscal_year, mode, coalesce(vrm, 0) AS vrm, coalesce(vrh, 0) AS vrh,
         coalesce(upt, 0) AS upt, coalesce(voms, 0) AS voms,
         coalesce(mode_expenses, 0) AS mode_expenses, coalesce(fare_revenues, 0) AS fare_revenues
  FROM panel WHERE kind = 'Operating'),
m AS (
  SELECT *, sum(vrm) OVER (PARTITION BY org, dba, mode, fiscal_year) AS vrm_sum,
            sum(fare_revenues) OVER (PARTITION BY org, dba, fiscal_year) AS fare_sum
  FROM op),
ratios AS (
  SELECT org, dba, fiscal_year, mode,
    mode_expenses / nullif(vrh, 0) AS cost_per_hr, vrh = 0 AND mode_expenses <> 0 AS u1,
    vrm_sum / nullif(voms, 0) AS miles_per_veh, voms = 0 AND vrm_sum <> 0 AS u2,
    fare_sum / nullif(upt, 0) AS fare_rev_per_trip, upt = 0 AND fare_sum <> 0 AS u3,
    vrm / nullif(vrh, 0) AS rev_speed, vrh = 0 AND vrm <> 0 AS u4,
    upt / nullif(vrh, 0) AS trips_per_hr, vrh = 0 AND upt <> 0 AS u5,
    vrm, voms
  FROM m)
"""

SERVICE_PANEL_SQL = f"WITH {SERVICE_PANEL_CTES} SELECT * FROM panel"

SERVICE_METRICS_SQL = f"""
WITH {SERVICE_PANEL_CTES}, {METRIC_CTES}
SELECT org, dba, fiscal_year, mode, cost_per_hr, miles_per_veh, fare_rev_per_trip, rev_speed,
       trips_per_hr, u1 OR u2 OR u3 OR u4 OR u5 AS unbounded
FROM ratios
"""


def _rules_values() -> str:
    rows = []
    for r in SERVICE_RULES:
        t = "NULL" if r.threshold is None else repr(float(r.threshold))
        cid = "NULL" if r.check_id is None else f"'{r.check_id}'"
        rows.append(f"('{r.name}', '{r.metric}', '{r.test}', CAST({t} AS DOUBLE), {cid}, "
                    f"{str(r.report_change).lower()})")
    return ",\n  ".join(rows)


def _texts_values() -> str:
    rows = []
    for r in SERVICE_RULES:
        for code in r.reasons():
            c = "NULL" if code is None else f"'{code}'"
            rows.append(f"('{r.name}', {c}, '{r.describe(code)}')")
    return ",\n  ".join(rows)


PERIOD_FINDINGS_SQL = f"""
WITH {SERVICE_PANEL_CTES}, {METRIC_CTES},
long AS (
  SELECT org, mode, fiscal_year, 'cost_per_hr' AS metric, cost_per_hr AS value, u1 AS unb FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'miles_per_veh', miles_per_veh, u2 FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'fare_rev_per_trip', fare_rev_per_trip, u3 FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'rev_speed', rev_speed, u4 FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'trips_per_hr', trips_per_hr, u5 FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'vrm', vrm, false FROM ratios
  UNION ALL SELECT org, mode, fiscal_year, 'voms', voms, false FROM ratios),
both_years AS (
  SELECT org FROM op GROUP BY org HAVING bool_or(fiscal_year = 2023) AND bool_or(fiscal_year = 2022)),
g AS (
  SELECT org, mode, metric,
    min(value) FILTER (WHERE fiscal_year = 2023) AS cv, bool_or(fiscal_year = 2023 AND unb) AS cu,
    min(value) FILTER (WHERE fiscal_year = 2022) AS pv0, bool_or(fiscal_year = 2022 AND unb) AS pu,
    bool_or(fiscal_year = 2022) AS pp,
    bool_or(fiscal_year = 2023) AS cp
  FROM long WHERE org IN (SELECT org FROM both_years) GROUP BY org, mode, metric),
st AS (
  SELECT org, mode, metric,
    CASE WHEN cv IS NOT NULL THEN 'finite' WHEN cu THEN 'unbounded' ELSE 'undefined' END AS cs,
    CASE WHEN NOT pp OR pv0 IS NOT NULL THEN 'finite' WHEN pu THEN 'unbounded' ELSE 'undefined' END AS ps,
    round_even(cv * 100, 0) / 100 AS c,
    CASE WHEN NOT pp THEN 0.0 ELSE round_even(pv0 * 100, 0) / 100 END AS p
  FROM g WHERE cp),
rules(chk, metric, test, t, check_id, rc) AS (VALUES
  {_rules_values()}),
texts(chk, reason, description) AS (VALUES
  {_texts_values()}),
dec AS (
  SELECT st.*, rules.*,
    CASE
      WHEN test = 'level' AND cs = 'finite' AND ps = 'finite'
           AND ((round_even(c, 0) = 0) <> (round_even(p, 0) = 0)) THEN 'zero_flip'
      WHEN cs = 'unbounded' AND ps = 'finite' THEN 'undefined_ratio'
      WHEN cs = 'undefined' OR ps <> 'finite' THEN NULL
      WHEN t IS NULL THEN NULL
      WHEN p = 0 AND abs(c) >= t THEN 'from_zero'
      WHEN p <> 0 AND abs((p - c) / nullif(p, 0)) >= t THEN 'pct_change'
    END AS reason
  FROM st JOIN rules USING (metric))
SELECT dec.chk AS "check", org, mode, check_id, metric,
  CASE WHEN dec.reason IS NULL THEN 'pass' ELSE 'fail' END AS status, dec.reason,
  CASE WHEN cs = 'finite' THEN c END AS value,
  CASE WHEN ps = 'finite' THEN p END AS compared_to,
  CASE WHEN rc AND cs = 'finite' AND ps = 'finite' AND p <> 0
       THEN round_even((100 * abs((p - c) / nullif(p, 0))) * 10, 0) / 10 END AS pct_change,
  texts.description
FROM dec JOIN texts ON texts.chk = dec.chk AND texts.reason IS NOT DISTINCT FROM dec.reason
"""

MISSING_SERVICE_SQL = f"""
WITH {SERVICE_PANEL_CTES}
SELECT org, CAST(NULL AS VARCHAR) AS mode, 'RR20F-179' AS check_id, 'missing_service' AS metric,
  CASE WHEN bad THEN 'fail' ELSE 'pass' END AS status, CASE WHEN bad THEN 'missing_data' END AS reason,
  CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN bad THEN 'service data has a blank in revenue miles, hours, trips or peak vehicles'
       ELSE 'service data is complete' END AS description
FROM (SELECT org, bool_or(vrm IS NULL OR vrh IS NULL OR upt IS NULL OR voms IS NULL) AS bad
      FROM panel GROUP BY org)
"""

FINDING_COLUMNS_SQL = ("org, mode, check_id, metric, status, reason, value, compared_to, pct_change, "
                       "description")

VALIDATE_SERVICE_SQL = f"""
SELECT 'check_missing_service' AS "check", * FROM ({MISSING_SERVICE_SQL})
UNION ALL
SELECT "check", {FINDING_COLUMNS_SQL} FROM ({PERIOD_FINDINGS_SQL})
"""


def single_check_sql(name: str) -> str:
    """Reference SQL of one year-over-year service check."""
    return f"""SELECT {FINDING_COLUMNS_SQL} FROM ({PERIOD_FINDINGS_SQL}) WHERE "check" = '{name}'"""


LATEST_REVISION_SQL = LATEST_SERVICE

ROSTER_SEMI_JOIN_SQL = "SELECT * FROM service WHERE trim(org) IN (SELECT trim(org) FROM roster)"

PAIR_PERIODS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_SERVICE}) WHERE fiscal_year IN (2023, 2022)),
both_years AS (SELECT org FROM l GROUP BY org
               HAVING bool_or(fiscal_year = 2023) AND bool_or(fiscal_year = 2022)),
g AS (SELECT org, mode, min(vrh) FILTER (WHERE fiscal_year = 2023) AS cur,
             min(vrh) FILTER (WHERE fiscal_year = 2022) AS p, bool_or(fiscal_year = 2022) AS has_prior,
             bool_or(fiscal_year = 2023) AS has_cur
      FROM l WHERE org IN (SELECT org FROM both_years) GROUP BY org, mode)
SELECT org, mode, cur, CASE WHEN has_prior THEN p ELSE 0.0 END AS prev, has_prior FROM g WHERE has_cur
"""
