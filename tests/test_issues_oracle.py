"""Issue-log queries against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tallyline.plans import issues
from tallyline.plans import issues_sql as sql

from .compare import assert_same_rows

CASES = [
    (issues.issues_per_year, sql.ISSUES_PER_YEAR_SQL),
    (issues.issues_pareto, sql.ISSUES_PARETO_SQL),
    (issues.issues_by_check, sql.ISSUES_BY_CHECK_SQL),
    (issues.issues_by_agency, sql.ISSUES_BY_AGENCY_SQL),
    (issues.issues_by_agency_long, sql.ISSUES_BY_AGENCY_LONG_SQL),
    (issues.issues_by_template, sql.ISSUES_BY_TEMPLATE_SQL),
    (issues.issues_by_template_greedy, sql.ISSUES_BY_TEMPLATE_GREEDY_SQL),
    (issues.issues_prioritized, sql.ISSUES_PRIORITIZED_SQL),
    (issues.mask_placeholders, sql.MASK_PLACEHOLDERS_SQL),
    (issues.extract_placeholders, sql.EXTRACT_PLACEHOLDERS_SQL),
    (issues.issues_trigger_range, sql.ISSUES_TRIGGER_RANGE_SQL),
    (issues.issues_comment_counts, sql.ISSUES_COMMENT_COUNTS_SQL),
    (issues.issues_longest_threads, sql.ISSUES_LONGEST_THREADS_SQL),
    (issues.template_heavy_hitters, sql.TEMPLATE_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, data_dir, duck_for, query, sql):
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)
