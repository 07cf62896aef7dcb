"""Reference SQL (DuckDB) for landing-file selection and export change detection."""

from __future__ import annotations

LATEST_FILE_PER_FORM_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files),
d AS (
  SELECT path, regexp_extract(name, '^(RR20|Inventory|A30|A10)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1) AS form,
    try_strptime(regexp_extract(name, '^(RR20|Inventory|A30|A10)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 2),
                 '%Y-%m-%d')::DATE AS file_date
  FROM f),
ok AS (SELECT * FROM d WHERE form <> '' AND file_date IS NOT NULL)
SELECT form, file_date, path FROM ok
WHERE file_date = (SELECT max(file_date) FROM ok o WHERE o.form = ok.form)
"""

EXPORT_ROWS = r"""
  SELECT DISTINCT
    try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                '^RR20_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d')::DATE AS export_date,
    trim(organization_legal_name) AS org, common_name_acronym_dba AS dba, fiscal_year, mode,
    annual_vrm AS vrm, annual_vrh AS vrh, annual_upt AS upt, sponsored_upt, vomx AS voms
  FROM service_landed
"""

DETECT_CHANGES_SQL = f"""
WITH r AS (SELECT * FROM ({EXPORT_ROWS}) WHERE export_date IS NOT NULL),
dates AS (SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
          FROM (SELECT DISTINCT export_date FROM r)),
pairs AS (SELECT * FROM dates WHERE previous_date IS NOT NULL),
orgs AS (SELECT DISTINCT p.export_date, p.previous_date, r.org FROM pairs p JOIN r
         ON r.export_date IN (p.export_date, p.previous_date)),
cmp AS (
  SELECT o.export_date, o.previous_date, o.org,
    EXISTS (SELECT 1 FROM r WHERE r.export_date = o.export_date AND r.org = o.org) AS in_cur,
    EXISTS (SELECT 1 FROM r WHERE r.export_date = o.previous_date AND r.org = o.org) AS in_prev,
    (SELECT count(*) FROM (
       (SELECT dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM r
        WHERE r.export_date = o.export_date AND r.org = o.org
        EXCEPT SELECT dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM r
        WHERE r.export_date = o.previous_date AND r.org = o.org)
       UNION ALL
       (SELECT dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM r
        WHERE r.export_date = o.previous_date AND r.org = o.org
        EXCEPT SELECT dba, fiscal_year, mode, vrm, vrh, upt, sponsored_upt, voms FROM r
        WHERE r.export_date = o.export_date AND r.org = o.org))) AS n_diff
  FROM orgs o)
SELECT export_date, previous_date, org,
  CASE WHEN NOT in_prev THEN 'new' WHEN NOT in_cur THEN 'removed' WHEN n_diff = 0 THEN 'unchanged'
       ELSE 'changed' END AS outcome
FROM cmp
"""

LOAD_FORM_TABLES_SQL = """
SELECT 'service_landed' AS table_name, count(*) AS n_rows, 10 AS n_columns FROM service_landed
UNION ALL SELECT 'fleet', count(*), 14 FROM fleet
UNION ALL SELECT 'facilities', count(*), 19 FROM facilities
"""

_NORMALIZED = (r"regexp_replace(replace(replace(regexp_replace(trim(column_name), '[ /.]', '_', 'g'), '-', ''), "
               r"'#', 'num'), '[^0-9A-Za-z_]', '', 'g')")

NORMALIZE_COLUMNS_SQL = f"""
WITH c AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS original,
    {_NORMALIZED} AS normalized
  FROM information_schema.columns WHERE table_name IN ('service_landed', 'fleet', 'facilities'))
SELECT *, count(*) OVER (PARTITION BY table_name, normalized) > 1 AS collision FROM c
"""
