"""Reference SQL (DuckDB) for the combined validation run and what reads it."""

from __future__ import annotations

from .facilities_sql import VALIDATE_FACILITIES_SQL
from .financials_sql import VALIDATE_FINANCIALS_SQL
from .service_sql import VALIDATE_SERVICE_SQL

VALIDATION_RUN_ALL_SQL = f"""
SELECT 'service' AS family, * FROM ({VALIDATE_SERVICE_SQL})
UNION ALL SELECT 'financial', * FROM ({VALIDATE_FINANCIALS_SQL})
UNION ALL SELECT 'facilities', * FROM ({VALIDATE_FACILITIES_SQL})
"""

FINDINGS_SUMMARY_SQL = f"""
SELECT "check", status, count(*) AS n,
  round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY "check") * 100, 0) / 100 AS pct
FROM ({VALIDATION_RUN_ALL_SQL}) GROUP BY "check", status
"""

AGENCY_SCORECARD_SQL = rf"""
WITH r AS (SELECT org, count(*) FILTER (WHERE status = 'fail') AS n_fail,
             count(*) FILTER (WHERE status = 'warning') AS n_warning,
             count(*) FILTER (WHERE status = 'pass') AS n_pass
           FROM ({VALIDATION_RUN_ALL_SQL}) GROUP BY org),
p AS (SELECT regexp_replace(reporter, '^(.*?)[0-9]{{5}} - ', '\1', 's') AS org, count(*) AS n_past_issues
      FROM issues GROUP BY 1)
SELECT coalesce(r.org, p.org) AS org, coalesce(n_fail, 0) AS n_fail, coalesce(n_warning, 0) AS n_warning,
  coalesce(n_pass, 0) AS n_pass, coalesce(n_past_issues, 0) AS n_past_issues
FROM r FULL JOIN p ON r.org = p.org
"""

PUBLISH_FINDINGS_REPORT_SQL = f"""
SELECT DATE '2024-06-01' AS run_date, family AS section, * EXCLUDE (family),
  CAST(NULL AS VARCHAR) AS agency_response, CAST(NULL AS DATE) AS response_date
FROM ({VALIDATION_RUN_ALL_SQL})
"""
