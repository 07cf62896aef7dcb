"""Reference SQL (DuckDB) for the A-10 facility queries."""

from __future__ import annotations

AGENCY_FACILITIES = """
per AS (
  SELECT agency AS org, bool_or(report_year = 2023) AS has_cur, bool_or(report_year = 2022) AS has_prev,
    coalesce(sum(CAST(total_facilities AS DECIMAL(20,2))) FILTER (WHERE report_year = 2023), 0) AS total,
    round_even(coalesce(sum(coalesce(CAST(under_200_vehicles AS DECIMAL(20,2)), 0)
        + coalesce(CAST(vehicles_200_to_300 AS DECIMAL(20,2)), 0)
        + coalesce(CAST(over_300_vehicles AS DECIMAL(20,2)), 0)) FILTER (WHERE report_year = 2023), 0), 0)
      AS g_cur,
    round_even(coalesce(sum(coalesce(CAST(under_200_vehicles AS DECIMAL(20,2)), 0)
        + coalesce(CAST(vehicles_200_to_300 AS DECIMAL(20,2)), 0)
        + coalesce(CAST(over_300_vehicles AS DECIMAL(20,2)), 0)) FILTER (WHERE report_year = 2022), 0), 0)
      AS g_prev
  FROM facilities WHERE report_year IN (2023, 2022) GROUP BY agency)
"""

HEAD = "org, CAST(NULL AS VARCHAR) AS mode"
TAIL = "CAST(NULL AS DOUBLE) AS pct_change"

WHOLE_FACILITIES_SQL = f"""
WITH {AGENCY_FACILITIES}
SELECT {HEAD}, 'A10-032' AS check_id, 'whole_facilities' AS metric,
  CASE WHEN total <> floor(total) THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN total <> floor(total) THEN 'fractional' END AS reason,
  CAST(total AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS compared_to, {TAIL},
  CASE WHEN total <> floor(total) THEN 'total facilities is not a whole number'
       ELSE 'total facilities is a whole number' END AS description
FROM per
"""

NONZERO_FACILITIES_SQL = f"""
WITH {AGENCY_FACILITIES}
SELECT {HEAD}, CAST(NULL AS VARCHAR) AS check_id, 'nonzero_facilities' AS metric,
  CASE WHEN round_even(total, 0) = 0 THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN round_even(total, 0) = 0 THEN 'zero' END AS reason,
  CAST(total AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS compared_to, {TAIL},
  CASE WHEN round_even(total, 0) = 0 THEN 'no maintenance facility reported this year'
       ELSE 'maintenance facilities reported' END AS description
FROM per
"""

GENERAL_FACILITIES_SQL = f"""
WITH {AGENCY_FACILITIES}
SELECT {HEAD}, CAST(NULL AS VARCHAR) AS check_id, 'general_facilities' AS metric,
  CASE WHEN g_cur > 1 OR g_cur = 0 THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN g_cur > 1 THEN 'multiple' WHEN g_cur = 0 THEN 'none' END AS reason,
  CAST(g_cur AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS compared_to, {TAIL},
  CASE WHEN g_cur > 1 THEN 'more than one general-purpose facility reported'
       WHEN g_cur = 0 THEN 'no general-purpose facility reported'
       ELSE 'one general-purpose facility reported' END AS description
FROM per
"""

FACILITIES_CHANGE_SQL = f"""
WITH {AGENCY_FACILITIES}
SELECT {HEAD}, 'A10-033' AS check_id, 'facilities_change' AS metric,
  CASE WHEN g_cur <> g_prev THEN 'fail' ELSE 'pass' END AS status,
  CASE WHEN g_cur <> g_prev THEN 'changed' END AS reason,
  CAST(g_cur AS DOUBLE) AS value, CAST(g_prev AS DOUBLE) AS compared_to, {TAIL},
  CASE WHEN g_cur <> g_prev THEN 'general-purpose facility count changed since last year'
       ELSE 'general-purpose facility count unchanged' END AS description
FROM per WHERE has_cur AND has_prev
"""

FINDING_COLUMNS_SQL = ("org, mode, check_id, metric, status, reason, value, compared_to, pct_change, "
                       "description")

VALIDATE_FACILITIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", {FINDING_COLUMNS_SQL} FROM ({q})" for name, q in [
        ("check_whole_facilities", WHOLE_FACILITIES_SQL), ("check_nonzero_facilities", NONZERO_FACILITIES_SQL),
        ("check_general_facilities", GENERAL_FACILITIES_SQL), ("check_facilities_change", FACILITIES_CHANGE_SQL)])

OWNERSHIP = ["owned_outright", "leased_under_lease_purchase", "leased_from_public_agency",
             "leased_from_private_entity", "owned_by_service_contractor", "provided_by_public_agency"]
_LABELS = "list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} <> 0 THEN '{c}' END" for c in OWNERSHIP) + "], lambda x: x IS NOT NULL)"

NONZERO_LABELS_SQL = f"""
SELECT agency, report_year, mode, tos, CAST(len({_LABELS}) AS INTEGER) AS own_type_count,
  array_to_string({_LABELS}, ',') AS own_type_label
FROM facilities
"""

PREPARE_FACILITIES_SQL = f"""
SELECT agency, city, state, organization_type, reporter_type, report_year AS year, mode, tos,
  array_to_string({_LABELS}, ',') AS ownerships, under_200_vehicles, vehicles_200_to_300,
  over_300_vehicles, heavy_maintenance_facilities, total_facilities
FROM facilities WHERE len({_LABELS}) = 1
"""

PREPARED_COLUMNS = ["agency", "city", "state", "organization_type", "reporter_type", "year", "mode", "tos",
                    "ownerships", "under_200_vehicles", "vehicles_200_to_300", "over_300_vehicles",
                    "heavy_maintenance_facilities", "total_facilities"]
_COUNTS = ["under_200_vehicles", "vehicles_200_to_300", "over_300_vehicles", "heavy_maintenance_facilities",
           "total_facilities"]

VALIDATE_A10_CONTRACT_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, 'not_null' AS "check", CAST(NULL AS VARCHAR) AS failure_case,
  agency, year, mode, tos FROM ({PREPARE_FACILITIES_SQL}) WHERE {c} IS NULL""" for c in PREPARED_COLUMNS]
    + [f"""SELECT 'state', 'equals', state, agency, year, mode, tos FROM ({PREPARE_FACILITIES_SQL})
  WHERE state IS NOT NULL AND state <> 'CA'""",
       f"""SELECT 'year', 'in_range', CAST(year AS VARCHAR), agency, year, mode, tos FROM ({PREPARE_FACILITIES_SQL})
  WHERE year IS NOT NULL AND NOT (year BETWEEN 2022 AND 2023)"""]
    + [f"""SELECT '{c}', 'min_value', CAST({c} AS VARCHAR), agency, year, mode, tos FROM ({PREPARE_FACILITIES_SQL})
  WHERE {c} IS NOT NULL AND {c} < 0""" for c in _COUNTS])
