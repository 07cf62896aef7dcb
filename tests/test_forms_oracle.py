"""Financial, fleet and facility queries against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tallyline.plans import facilities, financials, fleet, history
from tallyline.plans import facilities_sql as fa_sql
from tallyline.plans import financials_sql as fi_sql

from .compare import assert_same_rows

CASES = [
    (financials.check_required_funding, fi_sql.REQUIRED_FUNDING_SQL),
    (financials.check_rounded_amount, fi_sql.ROUNDED_AMOUNT_SQL),
    (financials.check_funding_zero_flip, fi_sql.FUNDING_ZERO_FLIP_SQL),
    (financials.check_repeated_amount, fi_sql.REPEATED_AMOUNT_SQL),
    (financials.check_operating_balance, fi_sql.OPERATING_BALANCE_SQL),
    (financials.check_capital_balance, fi_sql.CAPITAL_BALANCE_SQL),
    (financials.check_new_fleet_capital, fi_sql.NEW_FLEET_CAPITAL_SQL),
    (financials.validate_financials, fi_sql.VALIDATE_FINANCIALS_SQL),
    (financials.group_sum_distinct, fi_sql.GROUP_SUM_DISTINCT_SQL),
    (financials.current_vehicle_inventory, fi_sql.CURRENT_INVENTORY_ROWS_SQL),
    (history.inventory_distinct_rows, fi_sql.DISTINCT_ROWS_SQL),
    (history.expenses_last_year, fi_sql.SCAN_FORM_TABLE_SQL),
    (fleet.check_vins_full, fi_sql.VINS_FULL_SQL),
    (fleet.check_vins_unmatched, fi_sql.VINS_UNMATCHED_SQL),
    (fleet.check_fleet_totals, fi_sql.FLEET_TOTALS_SQL),
    (facilities.check_whole_facilities, fa_sql.WHOLE_FACILITIES_SQL),
    (facilities.check_nonzero_facilities, fa_sql.NONZERO_FACILITIES_SQL),
    (facilities.check_general_facilities, fa_sql.GENERAL_FACILITIES_SQL),
    (facilities.check_facilities_change, fa_sql.FACILITIES_CHANGE_SQL),
    (facilities.validate_facilities, fa_sql.VALIDATE_FACILITIES_SQL),
    (facilities.facility_ownership_labels, fa_sql.NONZERO_LABELS_SQL),
    (facilities.prepare_facilities, fa_sql.PREPARE_FACILITIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, data_dir, duck_for, query, sql):
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)
