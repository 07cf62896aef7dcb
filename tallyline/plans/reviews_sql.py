"""Reference SQL (DuckDB) for reviewer briefings, worklist ranks and submission status."""

from __future__ import annotations

from .feed_sql import PACIFIC
from .issues_sql import TOKENS
from .run_sql import VALIDATION_RUN_ALL_SQL

AGENCY = r"regexp_replace(reporter, '[0-9]{5} - ', '')"
NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

AGENCY_TOP_ISSUES_SQL = f"""
WITH t AS (SELECT reporter, check_id, count(*) AS n, CAST(count(DISTINCT year) AS INTEGER) AS n_years
           FROM issues WHERE check_id IS NOT NULL GROUP BY ALL)
SELECT reporter, coalesce((SELECT min(dba) FROM service WHERE org = {AGENCY}), {AGENCY}) AS label,
  CAST(row_number() OVER (PARTITION BY reporter ORDER BY n DESC, check_id) AS INTEGER) AS rank, check_id, n, n_years,
  round_even(n * 100.0 / sum(n) OVER (PARTITION BY reporter) * 100, 0) / 100 AS pct
FROM t QUALIFY rank <= 5
"""

ISSUES_TRIGGER_PERCENT_SQL = fr"""
WITH slots AS (
  SELECT check_id, {TOKENS}[1] AS first, list_filter(list_transform(
      regexp_extract_all(description, '\{{[^\s{{}}]*\}}(%| percent)'),
      lambda t: replace(regexp_extract(t, '\{{(.*)\}}', 1), ',', '')), lambda t: regexp_full_match(t, {NUMBER}))[1] AS quoted
  FROM issues WHERE check_id IS NOT NULL),
v AS (SELECT check_id, CAST(quoted AS DOUBLE) AS pct, CASE WHEN first NOT IN ('', 'N/A')
        AND NOT regexp_full_match(replace(first, ',', ''), {NUMBER}) THEN first END AS category
      FROM slots WHERE quoted IS NOT NULL)
SELECT check_id, category, min(pct) AS min_pct, max(pct) AS max_pct, min(abs(pct)) AS min_abs, max(abs(pct)) AS max_abs,
  count(*) AS n_used
FROM v GROUP BY check_id, category
"""

ISSUES_RESOLUTION_TIME_SQL = r"""
WITH v AS (SELECT check_id, created_at, list_max(list_transform(
      regexp_extract_all(comment_history, '\((\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M) GMT\)', 1),
      lambda t: try_strptime(t, '%m/%d/%Y %I:%M:%S %p'))) AS last FROM issues),
d AS (SELECT *, date_diff('microsecond', created_at, last) / 86400e6 AS days FROM v)
SELECT check_id, count(last) AS n_issues, count(*) - count(last) AS n_uncommented, avg(days) AS mean_days,
  median(days) AS median_days, max(days) AS max_days
FROM d GROUP BY check_id
"""

REVIEW_WORKLIST_SQL = f"""
WITH p AS (SELECT {AGENCY} AS agency, check_id AS raised, count(*) AS n, max(year) AS last_raised
           FROM issues WHERE check_id IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY org NULLS FIRST, "check" NULLS FIRST, mode NULLS FIRST, metric NULLS FIRST) AS position,
  org, "check", mode, metric, check_id, status, reason, value, compared_to, pct_change, description,
  coalesce(n, 0) AS n_past, last_raised, n IS NOT NULL AS recurring
FROM ({VALIDATION_RUN_ALL_SQL}) LEFT JOIN p ON org = agency AND check_id = raised
WHERE status IN ('fail', 'warning')
"""

SUBMISSION_STATUS_SQL = f"""
WITH s AS (SELECT DISTINCT trim(org) AS org FROM service WHERE fiscal_year = 2023),
a30 AS (SELECT DISTINCT trim(organization) AS org FROM fleet),
a10 AS (SELECT DISTINCT trim(agency) AS org FROM facilities WHERE report_year = 2023),
inv AS (SELECT DISTINCT trim(org) AS org FROM vehicles),
r AS (SELECT trim(org) AS org, min(ntd_id) AS ntd_id FROM roster GROUP BY ALL),
names AS (SELECT org FROM s UNION SELECT org FROM a30 UNION SELECT org FROM a10 UNION SELECT org FROM inv UNION SELECT org FROM r),
f AS (SELECT trim(Organization) AS org, ReportStatus FROM reports WHERE ReportPeriod = 2023
      QUALIFY row_number() OVER (PARTITION BY trim(Organization) ORDER BY {PACIFIC} DESC NULLS LAST, ReportStatus NULLS LAST) = 1),
flags AS (SELECT org, org IN (FROM r SELECT org WHERE org IS NOT NULL) AS on_roster, org IN (FROM s WHERE org IS NOT NULL) AS has_rr20,
    org IN (FROM a30 WHERE org IS NOT NULL) AS has_a30, org IN (FROM a10 WHERE org IS NOT NULL) AS has_a10,
    org IN (FROM inv WHERE org IS NOT NULL) AS has_inventory FROM names WHERE org IS NOT NULL)
SELECT flags.org, ntd_id, coalesce((SELECT min(dba) FROM service WHERE trim(service.org) = flags.org), flags.org) AS label,
  on_roster, has_rr20, has_a30, has_a10, has_inventory,
  4 - (CAST(has_rr20 AS INTEGER) + has_a30::INTEGER + has_a10::INTEGER + has_inventory::INTEGER) AS n_missing,
  ReportStatus AS feed_status
FROM flags LEFT JOIN r ON r.org = flags.org LEFT JOIN f ON f.org = flags.org
"""

MODES_WITHOUT_VEHICLES_SQL = """
WITH s AS (SELECT DISTINCT org, mode, split_part(mode, ' - ', 1) AS code FROM (
    SELECT *, max(uploaded_at) OVER (PARTITION BY org, fiscal_year) AS mx FROM service WHERE fiscal_year = 2023)
  WHERE (uploaded_at = mx OR mx IS NULL) AND (vrm > 0 OR vrh > 0 OR upt > 0 OR voms > 0)),
v AS (SELECT DISTINCT * FROM (SELECT *, max(uploaded_at) OVER (PARTITION BY org) AS mx FROM vehicles)
  WHERE uploaded_at = mx OR mx IS NULL),
c AS (SELECT s.org, s.mode, (SELECT count(*) FROM v WHERE v.org = s.org AND status = 'Active' AND vehicle_type IN (
    SELECT vehicle_type FROM mode_vehicle_types WHERE mode_code = s.code AND vehicle_type IS NOT NULL)) AS n FROM s)
SELECT org, mode, 'matching_vehicles' AS metric, CASE WHEN n = 0 THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN n = 0 THEN 'no_vehicle' END AS reason, CAST(n AS DOUBLE) AS value FROM c
"""
