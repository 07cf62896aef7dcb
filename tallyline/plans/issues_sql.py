"""Reference SQL (DuckDB) for the issue-log analytics."""

from __future__ import annotations

MASK_VALUES = r"regexp_replace(description, '\{[^\s{}]*\}', '{}', 'g')"
MASK_OUTER = r"regexp_replace(description, '\{.*\}', '{}', 'g')"
TOKENS = r"regexp_extract_all(description, '\{([^\s{}]*)\}', 1)"
NUMS = (f"list_transform(list_filter(list_transform({TOKENS}, lambda t: replace(t, ',', '')), "
        r"lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), "
        "lambda t: CAST(t AS DOUBLE))")

ISSUES_PER_YEAR_SQL = "SELECT year, count(*) AS n FROM issues GROUP BY year"

ISSUES_PARETO_SQL = """
WITH k AS (SELECT * FROM issues WHERE check_id IS NOT NULL),
cy AS (SELECT check_id, year, count(*) AS n FROM k GROUP BY ALL),
c AS (SELECT check_id, CAST(sum(n) AS BIGINT) AS total_issues FROM cy GROUP BY check_id),
s AS (SELECT *, round_even(total_issues * 100.0 / (SELECT count(*) FROM k) * 100, 0) / 100 AS pct_total FROM c),
r AS (SELECT *, sum(CAST(pct_total AS DECIMAL(20,2))) OVER (
        ORDER BY total_issues DESC, check_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM s)
SELECT cy.check_id, cy.year, cy.n, r.total_issues, r.pct_total, CAST(r.cum AS DOUBLE) AS cumulative_pct
FROM cy JOIN r USING (check_id)
"""

ISSUES_BY_CHECK_SQL = """
SELECT check_id, count(*) FILTER (WHERE year = 2020) AS "2020", count(*) FILTER (WHERE year = 2021) AS "2021",
  count(*) FILTER (WHERE year = 2022) AS "2022"
FROM issues WHERE check_id IS NOT NULL GROUP BY check_id
"""
ISSUES_BY_CHECK_SQL = f"""
SELECT check_id, nullif("2020", 0) AS "2020", nullif("2021", 0) AS "2021", nullif("2022", 0) AS "2022",
  "2020" + "2021" + "2022" AS total
FROM ({ISSUES_BY_CHECK_SQL})
"""

ISSUES_BY_AGENCY_SQL = """
WITH w AS (
  SELECT reporter, count(*) FILTER (WHERE year = 2020) AS a, count(*) FILTER (WHERE year = 2021) AS b,
    count(*) FILTER (WHERE year = 2022) AS c
  FROM issues WHERE check_id IS NOT NULL GROUP BY reporter),
t AS (SELECT *, a + b + c AS total FROM w)
SELECT reporter, nullif(a, 0) AS "2020", nullif(b, 0) AS "2021", nullif(c, 0) AS "2022", total,
  round_even(sum(total) OVER (ORDER BY total DESC, reporter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             * 100.0 / sum(total) OVER () * 10, 0) / 10 AS cumulative_pct
FROM t
"""

ISSUES_BY_AGENCY_LONG_SQL = r"""
WITH w AS (SELECT reporter, year FROM issues WHERE check_id IS NOT NULL),
r AS (SELECT DISTINCT reporter FROM w),
y AS (SELECT unnest([2020, 2021, 2022]) AS year)
SELECT r.reporter, regexp_replace(r.reporter, '^(.*?)[0-9]{5} - ', '\1', 's') AS agency,
  CAST(y.year AS INTEGER) AS year,
  (SELECT count(*) FROM w WHERE w.reporter = r.reporter AND w.year = y.year) AS n
FROM r, y
"""


def _tally_sql(template: str) -> str:
    return f"""
WITH t AS (SELECT check_id, {template} AS template, count(*) AS n FROM issues
           WHERE check_id IS NOT NULL GROUP BY ALL),
tot AS (SELECT sum(n) AS total FROM t)
SELECT check_id, template, n, round_even(n * 100.0 / total * 100, 0) / 100 AS pct_total,
  round_even(sum(n) OVER (ORDER BY n DESC, check_id, template ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             * 100.0 / total * 100, 0) / 100 AS cumulative_pct,
  CAST(row_number() OVER (ORDER BY n DESC, check_id, template) AS INTEGER) AS rank
FROM t, tot
"""


ISSUES_BY_TEMPLATE_SQL = _tally_sql(MASK_VALUES)
ISSUES_BY_TEMPLATE_GREEDY_SQL = _tally_sql(MASK_OUTER)

ISSUES_PRIORITIZED_SQL = f"""
SELECT rank, check_id, template, n, pct_total, cumulative_pct,
  CASE WHEN rank <= 21 OR rank IN (48, 64) THEN 'yes' ELSE 'no' END AS prioritized
FROM ({ISSUES_BY_TEMPLATE_GREEDY_SQL})
"""

MASK_PLACEHOLDERS_SQL = f"""
SELECT issue_id, check_id, {MASK_VALUES} AS template_novalue, {MASK_OUTER} AS template_stripped FROM issues
"""

EXTRACT_PLACEHOLDERS_SQL = f"""
SELECT issue_id, tokens, cur, prev, CASE WHEN prev <> 0 THEN cur / prev - 1 END AS percent
FROM (SELECT issue_id, {TOKENS} AS tokens, {NUMS}[1] AS cur, {NUMS}[2] AS prev FROM issues)
"""

ISSUES_TRIGGER_RANGE_SQL = f"""
WITH p AS (
  SELECT check_id, CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN cur / prev - 1 END AS pct
  FROM (SELECT check_id, {NUMS}[1] AS cur, {NUMS}[2] AS prev FROM issues WHERE check_id IS NOT NULL))
SELECT check_id, min(pct) AS min_pct, max(pct) AS max_pct, min(abs(pct)) AS min_abs, max(abs(pct)) AS max_abs,
  count(pct) AS n_used, count(*) FILTER (WHERE pct IS NULL) AS n_skipped
FROM p GROUP BY check_id
"""

ISSUES_COMMENT_COUNTS_SQL = f"""
SELECT CAST((length(comment_history) - length(replace(comment_history, 'GMT', ''))) // 3 AS INTEGER) AS n_comments,
  check_id, {MASK_OUTER} AS template, count(*) AS freq
FROM issues WHERE comment_history IS NOT NULL GROUP BY ALL
"""

ISSUES_LONGEST_THREADS_SQL = f"""
WITH c AS ({ISSUES_COMMENT_COUNTS_SQL}),
t AS (SELECT sum(freq) AS f, sum(n_comments) AS nc FROM c)
SELECT n_comments, check_id, template, freq,
  round_even(freq * 100.0 / f * 100, 0) / 100 AS pct_of_issues,
  round_even(n_comments * 100.0 / nullif(nc, 0) * 100, 0) / 100 AS pct_of_comments,
  round_even(sum(n_comments) OVER w * 100.0 / nullif(nc, 0) * 100, 0) / 100 AS cumpct_comments,
  round_even(sum(freq) OVER w * 100.0 / f * 100, 0) / 100 AS cumpct_issues,
  CAST(row_number() OVER (ORDER BY n_comments DESC, check_id NULLS LAST, template) AS INTEGER) AS rank
FROM c, t
WINDOW w AS (ORDER BY n_comments DESC, check_id NULLS LAST, template
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TEMPLATE_HEAVY_HITTERS_SQL = f"""
SELECT check_id, template, CAST(n AS DOUBLE) AS n_est FROM ({ISSUES_BY_TEMPLATE_GREEDY_SQL})
WHERE n > 0.01 * (SELECT count(*) FROM issues WHERE check_id IS NOT NULL)
"""

ISSUES_YEARLY_MEAN_SQL = """
SELECT check_id, avg(n) AS mean_per_year
FROM (SELECT check_id, year, count(*) AS n FROM issues WHERE check_id IS NOT NULL GROUP BY ALL)
GROUP BY check_id
"""
