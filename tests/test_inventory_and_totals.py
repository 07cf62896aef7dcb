"""Inventory histories, statewide totals and unchecked modes against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline.plans import inventory, inventory_sql, service, statewide, statewide_sql

from .compare import assert_same_rows

CASES = [
    (inventory.vehicle_history, inventory_sql.VEHICLE_HISTORY_SQL),
    (inventory.explain_unmatched_vins, inventory_sql.EXPLAIN_UNMATCHED_VINS_SQL),
    (statewide.unchecked_modes, statewide_sql.UNCHECKED_MODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, data_dir, duck_for, query, sql):
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_statewide_totals_against_sql(spark, data_dir, duck_for):
    """Sums of amounts may differ in their last digits with the order of the rows."""
    got = {(r.fiscal_year, r["mode"]): tuple(r)[2:] for r in statewide.statewide_summary(spark, data_dir).collect()}
    want = {r[:2]: r[2:] for r in duck_for(data_dir).sql(statewide_sql.STATEWIDE_SUMMARY_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for value, expected in zip(got[key], values, strict=True):
            assert value == (None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9)), key


def test_vehicle_leaves_returns_and_changes(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("A", "v", "Active", days[0]), ("A", "v", "Active", days[1]), ("A", "v", "Active", days[1]), ("A", "w", None, days[2]),
            ("A", "v", "Active", days[3]), ("A", "v", "Retired", days[4]), ("A", "w", None, days[3])]
    vehicles = spark.createDataFrame(rows, "org string, vin string, status string, uploaded_at timestamp_ntz")
    got = {tuple(r) for r in inventory.vehicle_periods(vehicles).collect()}
    assert got == {("A", "v", "Active", days[0], days[2], "removed"), ("A", "v", "Active", days[3], days[4], "status_changed"),
                   ("A", "v", "Retired", days[4], None, None), ("A", "w", None, days[2], days[4], "removed")}


def test_every_mode_is_checked_or_explained(spark, data_dir):
    """No agency mode is both compared and listed as left out."""
    left_out = {(r.org, r.mode) for r in statewide.unchecked_modes(spark, data_dir).collect()}
    checked = {(r.org, r.mode) for r in service.check_cost_per_hour(spark, data_dir).collect()}
    assert left_out and checked and not left_out & checked
