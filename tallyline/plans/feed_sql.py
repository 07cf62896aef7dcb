"""Reference SQL (DuckDB) for the report feed and hosted-record queries."""

from __future__ import annotations

SECTIONS = ["NTDReportingRR20_Rural", "NTDReportingRR20_Intercity", "NTDReportingRR20_Urban_Tribal"]
HEADER = "ReportId, Organization, ReportPeriod, ReportStatus, ReportLastModifiedDate"

FLATTEN_REPORTS_SQL = "\nUNION ALL\n".join(f"""
SELECT {HEADER}, '{s}' AS section, CAST(i - 1 AS INTEGER) AS position, d.Id AS row_id, d.Mode.Text AS mode,
  d.Type.Text AS type, d.AnnualVehicleRevenueMiles AS vrm, d.AnnualVehicleRevenueHours AS vrh,
  d.AnnualUnlinkedTrips AS upt, d.VehiclesOperatedMaxService AS voms
FROM (SELECT {HEADER}, unnest({s}.Data) AS d, generate_subscripts({s}.Data, 1) AS i FROM reports
      WHERE len({s}.Data) > 0)""" for s in SECTIONS)

PARSED = """coalesce(try_strptime(ReportLastModifiedDate, '%m/%d/%Y %I:%M:%S %p'),
                     try_strptime(ReportLastModifiedDate, '%m/%d/%Y %H:%M:%S'))"""
PACIFIC = f"timezone('America/Los_Angeles', timezone('UTC', {PARSED}))"

PARSE_REPORT_TIME_SQL = f"""
SELECT ReportId, ReportLastModifiedDate, local AS modified_pacific,
  strftime(local, '%Y-%m-%dT%H:%M:%S') ||
  CASE WHEN off < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS modified_iso
FROM (SELECT *, {PACIFIC} AS local, date_diff('minute', {PARSED}, {PACIFIC}) AS off FROM reports)
"""

REPORT_SECTION_COUNTS_SQL = f"""
SELECT ReportId, Organization, ReportPeriod, ReportStatus, {PACIFIC} AS modified_pacific,
  CAST(coalesce(len(NTDReportingRR20_Rural.Data), 0) AS INTEGER) AS n_rural,
  CAST(coalesce(len(NTDReportingRR20_Intercity.Data), 0) AS INTEGER) AS n_intercity,
  CAST(coalesce(len(NTDReportingRR20_Urban_Tribal.Data), 0) AS INTEGER) AS n_urban_tribal
FROM reports
"""

LATEST_REPORT_SUBMISSION_SQL = f"""
SELECT ReportId, Organization, ReportPeriod, ReportStatus, modified_pacific FROM (
  SELECT *, max(modified_pacific) OVER (PARTITION BY ReportId) AS mx FROM (
    SELECT ReportId, Organization, ReportPeriod, ReportStatus, {PACIFIC} AS modified_pacific FROM reports))
WHERE modified_pacific = mx OR mx IS NULL
"""

FILL_ARRAY_NULLS_SQL = """
SELECT id,
  CASE WHEN fields.Modes IS NULL THEN NULL
       WHEN len(list_filter(fields.Modes, lambda x: x IS NOT NULL)) = 0 THEN []::VARCHAR[]
       ELSE list_transform(fields.Modes, lambda x: coalesce(x, '')) END AS modes,
  CASE WHEN fields.VehicleCounts IS NULL THEN NULL
       WHEN len(list_filter(fields.VehicleCounts, lambda x: x IS NOT NULL)) = 0 THEN []::BIGINT[]
       ELSE list_transform(fields.VehicleCounts, lambda x: coalesce(x, -1)) END AS vehicle_counts
FROM agency_records
"""

FLATTEN_RECORDS_SQL = """
SELECT id, createdTime, fields.Name AS fields_Name, fields.NTD_ID AS fields_NTD_ID,
  fields.Modes AS fields_Modes, fields.VehicleCounts AS fields_VehicleCounts,
  fields.Contact.Text AS fields_Contact_Text, fields.Contact.Email AS fields_Contact_Email,
  fields.Notes AS fields_Notes, fields.Active AS fields_Active
FROM agency_records
"""

EXPORT_RECORDS_SQL = """
SELECT id, createdTime, struct_pack(
  Name := fields.Name, NTD_ID := fields.NTD_ID,
  Modes := CASE WHEN fields.Modes IS NULL THEN NULL
                WHEN len(list_filter(fields.Modes, lambda x: x IS NOT NULL)) = 0 THEN []::VARCHAR[]
                ELSE list_transform(fields.Modes, lambda x: coalesce(x, '')) END,
  VehicleCounts := CASE WHEN fields.VehicleCounts IS NULL THEN NULL
                WHEN len(list_filter(fields.VehicleCounts, lambda x: x IS NOT NULL)) = 0 THEN []::BIGINT[]
                ELSE list_transform(fields.VehicleCounts, lambda x: coalesce(x, -1)) END,
  Contact := fields.Contact, Notes := fields.Notes, Active := fields.Active) AS fields
FROM agency_records
"""

_MEMBERS = ["Id", "Mode", "Type", "AnnualVehicleRevenueMiles", "AnnualVehicleRevenueHours", "AnnualUnlinkedTrips",
            "VehiclesOperatedMaxService"]
_TOP = ["ReportId", "Organization", "ReportPeriod", "ReportStatus", "ReportLastModifiedDate", *SECTIONS]


def _presence() -> list[tuple[str, str]]:
    out = [(c, f"{c} IS NOT NULL") for c in _TOP]
    for s in SECTIONS:
        out.append((f"{s}.Data", f"{s}.Data IS NOT NULL"))
        for m in _MEMBERS:
            out.append((f"{s}.Data.{m}", f"coalesce(len(list_filter({s}.Data, lambda x: x.{m} IS NOT NULL)) > 0, false)"))
            if m in ("Mode", "Type"):
                out.append((f"{s}.Data.{m}.Text",
                            f"coalesce(len(list_filter({s}.Data, lambda x: x.{m}.Text IS NOT NULL)) > 0, false)"))
    return out


SCHEMA_DRIFT_SQL = "WITH p AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{path}' AS path, bool_or({expr}) FILTER (WHERE ReportPeriod = 2022) AS a, "
    f"bool_or({expr}) FILTER (WHERE ReportPeriod = 2023) AS b FROM reports" for path, expr in _presence()) + """)
SELECT path, CAST(CASE WHEN coalesce(a, false) THEN 2022 ELSE 2023 END AS BIGINT) AS present_in,
  CAST(CASE WHEN coalesce(a, false) THEN 2023 ELSE 2022 END AS BIGINT) AS absent_in
FROM p WHERE coalesce(a, false) <> coalesce(b, false)
"""
