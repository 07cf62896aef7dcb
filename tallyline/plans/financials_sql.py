"""Reference SQL (DuckDB) for the financial checks, fleet checks and related history queries."""

from __future__ import annotations

FINANCE_LATEST = """
  SELECT DISTINCT org, dba, fiscal_year, kind,
    coalesce(revenues_expended, 0) AS revenues_expended, coalesce(total_expenses, 0) AS total_expenses,
    coalesce(fare_revenues, 0) AS fare_revenues, coalesce(other_direct_funds, 0) AS other_direct_funds,
    coalesce(rural_grants, 0) AS rural_grants, coalesce(state_funds, 0) AS state_funds,
    coalesce(local_funds, 0) AS local_funds, coalesce(other_federal_funds, 0) AS other_federal_funds
  FROM (SELECT DISTINCT * EXCLUDE (uploaded_at) FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM finance
    WHERE fiscal_year IN (2023, 2022))
  WHERE uploaded_at = mx OR mx IS NULL)
"""

AGENCY_FINANCE = f"""
fin AS ({FINANCE_LATEST}),
orgs AS (
  SELECT org, bool_or(fiscal_year = 2023) AS has_cur, bool_or(fiscal_year = 2022) AS has_prev
  FROM fin GROUP BY org),
sums AS (
  SELECT org, fiscal_year,
    round_even(sum(DISTINCT rural_grants), 0) AS rural_grants,
    round_even(sum(DISTINCT other_direct_funds), 0) AS other_direct_funds,
    round_even(sum(DISTINCT fare_revenues), 0) AS fare_revenues
  FROM fin GROUP BY org, fiscal_year),
vars AS (
  SELECT org, fiscal_year, 'rural_grants' AS metric, rural_grants AS amount FROM sums
  UNION ALL SELECT org, fiscal_year, 'other_direct_funds', other_direct_funds FROM sums
  UNION ALL SELECT org, fiscal_year, 'fare_revenues', fare_revenues FROM sums),
cur AS (SELECT org, metric, amount AS cur FROM vars WHERE fiscal_year = 2023),
pairs AS (
  SELECT c.org, c.metric, c.cur, p.amount AS prev
  FROM cur c JOIN vars p ON p.org = c.org AND p.metric = c.metric AND p.fiscal_year = 2022),
op AS (
  SELECT org, revenues_expended AS a, total_expenses AS b,
    row_number() OVER (PARTITION BY org ORDER BY revenues_expended, total_expenses) AS rn
  FROM fin WHERE fiscal_year = 2023 AND kind = 'Operating'),
cap AS (
  SELECT org, total_expenses AS a,
    other_direct_funds + rural_grants + state_funds + local_funds + other_federal_funds AS b,
    row_number() OVER (PARTITION BY org ORDER BY total_expenses,
      other_direct_funds + rural_grants + state_funds + local_funds + other_federal_funds) AS rn
  FROM fin WHERE fiscal_year = 2023 AND kind = 'Capital')
"""

NULLS = "CAST(NULL AS VARCHAR) AS mode"

REQUIRED_FUNDING_SQL = f"""
WITH {AGENCY_FINANCE}
SELECT org, {NULLS}, 'RR20F-070' AS check_id, 'rural_grants' AS metric,
  CASE WHEN cur = 0 THEN 'fail' ELSE 'pass' END AS status, CASE WHEN cur = 0 THEN 'no_funds' END AS reason,
  cur AS value, CAST(NULL AS DOUBLE) AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN cur = 0 THEN 'no rural formula grant funds reported this year'
       ELSE 'rural formula grant funds reported' END AS description
FROM cur WHERE metric = 'rural_grants'
"""

ROUNDED_AMOUNT_SQL = f"""
WITH {AGENCY_FINANCE}
SELECT org, {NULLS}, CAST(NULL AS VARCHAR) AS check_id, metric,
  CASE WHEN bad THEN 'fail' ELSE 'pass' END AS status, CASE WHEN bad THEN 'rounded' END AS reason,
  cur AS value, CAST(NULL AS DOUBLE) AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN bad THEN 'amount is an exact multiple of 1,000 and may be an estimate'
       ELSE 'amount is not rounded to thousands' END AS description
FROM (SELECT *, cur <> 0 AND cur % 1000 = 0 AS bad FROM cur)
"""

FUNDING_ZERO_FLIP_SQL = f"""
WITH {AGENCY_FINANCE},
d AS (SELECT *, ((cur = 0) <> (prev = 0)) AND metric <> 'other_direct_funds' AS flip,
             abs(cur) = abs(prev) AND cur <> 0 AND prev <> 0 AS rep FROM pairs)
SELECT org, {NULLS}, CAST(NULL AS VARCHAR) AS check_id, metric,
  CASE WHEN flip OR rep THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN flip THEN 'zero_flip' WHEN rep THEN 'repeated_amount' END AS reason,
  cur AS value, prev AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN flip THEN 'amount switched to or from zero since last year'
       WHEN rep THEN 'amount equals last year''s amount'
       ELSE 'amount changed plausibly since last year' END AS description
FROM d
"""

REPEATED_AMOUNT_SQL = f"""
WITH {AGENCY_FINANCE},
d AS (SELECT *, abs(cur) = abs(prev) AND cur <> 0 AND prev <> 0 AS rep FROM pairs)
SELECT org, {NULLS}, CAST(NULL AS VARCHAR) AS check_id, metric,
  CASE WHEN rep THEN 'fail' ELSE 'pass' END AS status, CASE WHEN rep THEN 'repeated_amount' END AS reason,
  cur AS value, prev AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN rep THEN 'amount equals last year''s amount' ELSE 'amount differs from last year' END
    AS description
FROM d
"""


def _balance_sql(row: str, metric: str, check_id: str, what: str) -> str:
    return f"""
WITH {AGENCY_FINANCE}
SELECT o.org, {NULLS}, '{check_id}' AS check_id, '{metric}' AS metric,
  CASE WHEN r.org IS NULL THEN 'warning' WHEN round_even(r.a, 0) = round_even(r.b, 0) THEN 'pass'
       ELSE 'fail' END AS status,
  CASE WHEN r.org IS NULL THEN 'missing_row' WHEN round_even(r.a, 0) <> round_even(r.b, 0)
       THEN 'unbalanced' END AS reason,
  r.a AS value, r.b AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN r.org IS NULL THEN 'no {what} row reported this year'
       WHEN round_even(r.a, 0) = round_even(r.b, 0) THEN '{what} totals balance'
       ELSE '{what} totals do not balance' END AS description
FROM orgs o LEFT JOIN {row} r ON r.org = o.org AND r.rn = 1
WHERE o.has_cur
"""


OPERATING_BALANCE_SQL = _balance_sql("op", "operating_balance", "RR20F-001OA", "Operating")
CAPITAL_BALANCE_SQL = _balance_sql("cap", "capital_balance", "RR20F-001C", "Capital")

CURRENT_INVENTORY_SQL = """
  SELECT DISTINCT * FROM (SELECT *, max(uploaded_at) OVER (PARTITION BY org) AS mx FROM vehicles)
  WHERE uploaded_at = mx OR mx IS NULL
"""

NEW_FLEET_CAPITAL_SQL = f"""
WITH {AGENCY_FINANCE},
inv AS (SELECT DISTINCT * EXCLUDE (uploaded_at, mx) FROM ({CURRENT_INVENTORY_SQL})),
n AS (SELECT org, count(*) FILTER (WHERE year(in_service_date) = 2023
                                    AND contains(ownership_type, 'OOPA')) AS n FROM inv GROUP BY org),
j AS (SELECT o.org, n.n, c.a AS cap, c.org IS NULL AS missing
      FROM orgs o JOIN n ON n.org = o.org LEFT JOIN cap c ON c.org = o.org AND c.rn = 1 WHERE o.has_cur)
SELECT org, {NULLS}, 'RR20F-182' AS check_id, 'new_fleet_capital' AS metric,
  CASE WHEN missing THEN 'warning' WHEN n > 0 AND cap <> 0 THEN 'pass' WHEN n > 0 THEN 'fail'
       ELSE 'warning' END AS status,
  CASE WHEN missing THEN 'missing_row' WHEN n > 0 AND cap <> 0 THEN NULL WHEN n > 0 THEN 'no_capital'
       ELSE 'no_new_fleet' END AS reason,
  CAST(n AS DOUBLE) AS value, cap AS compared_to, CAST(NULL AS DOUBLE) AS pct_change,
  CASE WHEN missing THEN 'no Capital row reported this year'
       WHEN n > 0 AND cap <> 0 THEN 'new public vehicles and capital expenses reported'
       WHEN n > 0 THEN 'new public vehicles in service but no capital expenses reported'
       ELSE 'no new publicly owned vehicles in service this year' END AS description
FROM j
"""

FINDING_COLUMNS_SQL = ("org, mode, check_id, metric, status, reason, value, compared_to, pct_change, "
                       "description")

VALIDATE_FINANCIALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", {FINDING_COLUMNS_SQL} FROM ({q})" for name, q in [
        ("check_required_funding", REQUIRED_FUNDING_SQL), ("check_rounded_amount", ROUNDED_AMOUNT_SQL),
        ("check_funding_zero_flip", FUNDING_ZERO_FLIP_SQL), ("check_operating_balance", OPERATING_BALANCE_SQL),
        ("check_capital_balance", CAPITAL_BALANCE_SQL), ("check_new_fleet_capital", NEW_FLEET_CAPITAL_SQL)])

GROUP_SUM_DISTINCT_SQL = """
SELECT org, fiscal_year, coalesce(sum(DISTINCT rural_grants), 0) AS rural_grants,
  coalesce(sum(DISTINCT other_direct_funds), 0) AS other_direct_funds,
  coalesce(sum(DISTINCT fare_revenues), 0) AS fare_revenues
FROM (SELECT DISTINCT * EXCLUDE (uploaded_at) FROM (
        SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM finance)
      WHERE uploaded_at = mx OR mx IS NULL)
GROUP BY org, fiscal_year
"""

INVENTORY_ACTIVE = f"""
  SELECT DISTINCT org, vin FROM ({CURRENT_INVENTORY_SQL}) WHERE status = 'Active' AND vin IS NOT NULL
"""

VINS_FULL_SQL = f"""
SELECT f.org, f.vin, CASE WHEN a.vin IS NULL THEN 'N' ELSE 'Y' END AS in_inventory
FROM (SELECT DISTINCT organization AS org, vin FROM fleet) f
LEFT JOIN ({INVENTORY_ACTIVE}) a ON a.org = f.org AND a.vin = f.vin
"""

VINS_UNMATCHED_SQL = f"SELECT * FROM ({VINS_FULL_SQL}) WHERE in_inventory = 'N'"

FLEET_TOTALS_SQL = f"""
WITH a AS (SELECT organization AS org, count(DISTINCT vin) AS a FROM fleet WHERE vin IS NOT NULL GROUP BY 1),
i AS (SELECT org, count(*) AS i FROM ({INVENTORY_ACTIVE}) GROUP BY org),
s AS (SELECT DISTINCT * EXCLUDE (uploaded_at, mx) FROM (
        SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM service
        WHERE fiscal_year = 2023) WHERE uploaded_at = mx OR mx IS NULL),
v AS (SELECT org, CAST(round_even(coalesce(sum(voms), 0), 0) AS BIGINT) AS v FROM s GROUP BY org),
j AS (SELECT a.org, a.a, v.v, coalesce(i.i, 0) AS i FROM a JOIN v ON v.org = a.org
      LEFT JOIN i ON i.org = a.org)
SELECT org, a AS n_a30_vehicles, v AS n_rr20_voms, i AS n_active_inventory,
  CASE WHEN v <= a AND a <= i THEN 'pass' WHEN a > i THEN 'warning' ELSE 'fail' END AS check_result,
  CASE WHEN v <= a AND a <= i THEN 'peak vehicles <= A-30 vehicles <= active inventory'
       WHEN a > i THEN 'the A-30 lists more vehicles than the active inventory'
       ELSE 'the RR-20 reports more peak vehicles than the A-30 lists' END AS description
FROM j
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM vehicles"
CURRENT_INVENTORY_ROWS_SQL = f"SELECT * EXCLUDE (mx) FROM ({CURRENT_INVENTORY_SQL})"
SCAN_FORM_TABLE_SQL = "SELECT * FROM expenses WHERE fiscal_year = 2022"
