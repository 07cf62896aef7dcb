"""Review queries against their reference SQL, and worked examples of comparisons between agencies and uploads."""

from __future__ import annotations

import pytest

from tallyline.plans import fleet, reviews, service
from tallyline.plans import reviews_sql as sql

from .compare import assert_same_rows

CASES = [
    (reviews.agency_top_issues, sql.AGENCY_TOP_ISSUES_SQL),
    (reviews.issues_trigger_percent, sql.ISSUES_TRIGGER_PERCENT_SQL),
    (reviews.issues_resolution_time, sql.ISSUES_RESOLUTION_TIME_SQL),
    (reviews.review_worklist, sql.REVIEW_WORKLIST_SQL),
    (reviews.submission_status, sql.SUBMISSION_STATUS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, data_dir, duck_for, query, sql):
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_modes_without_vehicles_against_sql(spark, data_dir, duck_for):
    columns = ["org", "mode", "metric", "status", "reason", "value"]
    assert_same_rows(fleet.check_modes_without_vehicles(spark, data_dir), duck_for(data_dir),
                     sql.MODES_WITHOUT_VEHICLES_SQL, columns)


def test_trigger_percent_reads_both_layouts(spark):
    texts = ["{Local} rose by {1,200}%", "changed {-67.09}% from {5}", "was {3}, now {12} percent", "{N/A} moved {7}%", "{8} of {9}"]
    issues = spark.createDataFrame([("A", t) for t in texts], "check_id string, description string")
    got = {r.category: (r.min_pct, r.max_pct, r.min_abs, r.n_used) for r in reviews.trigger_percent(issues).collect()}
    assert got == {"Local": (1200.0, 1200.0, 1200.0, 1), None: (-67.09, 12.0, 7.0, 3)}


@pytest.mark.parametrize("last,this,reason", [(0.0, 50.0, None), (40.0, 60.0, "zero_flip"), (200.0, 0.0, "zero_flip"), (100.0, 900.0, None)])
def test_fare_flips(spark, last, this, reason):
    panel = spark.createDataFrame(
        [("a", "a", year, "MB", "Operating", 1.0, 1.0, 100.0, 0.0, 1.0, 1.0, fares) for year, fares in ((2022, last), (2023, this))],
        "org string, dba string, fiscal_year long, mode string, kind string, vrm double, vrh double, upt double, "
        "sponsored_upt double, voms double, mode_expenses double, fare_revenues double")
    row = service.period_checks(panel, [service.FARE_FLIP_RULE]).first()
    assert (row.reason, row.value, row.compared_to, row.pct_change) == (reason, this / 100, last / 100, None) and row.description


def test_peers_weigh_agencies_by_size(spark):
    rows = [("a", "MB", 10.0, 1.0), ("b", "MB", 90.0, 3.0), ("c", "DR", 5.0, 0.0)]
    panel = spark.createDataFrame(
        [(org, 2023, mode, "Operating", cost, hours, hours, hours, 1.0) for org, mode, cost, hours in rows],
        "org string, fiscal_year long, mode string, kind string, mode_expenses double, vrh double, vrm double, upt double, voms double")
    got = {r.org: (r.own, r.peers, r.relative) for r in service.peer_ratios(panel).where("metric = 'cost_per_hr'").collect()}
    assert got == {"a": (10.0, 25.0, 0.4), "b": (30.0, 25.0, 1.2), "c": (None, None, None)}


def test_status_changes_pair_null_modes(spark):
    schema = "check string, org string, mode string, status string"
    before = spark.createDataFrame([("c", "a", None, "fail"), ("c", "b", "MB", "pass"), ("c", "d", "MB", "fail"), ("c", "e", "MB", "pass")], schema)
    after = spark.createDataFrame([("c", "a", None, "pass"), ("c", "b", "MB", "fail"), ("c", "d", "MB", "fail"), ("c", "f", "MB", "pass")], schema)
    got = {r.org: r.effect for r in service.status_changes(before, after).collect()}
    assert got == {"a": "fixed", "b": "broken", "d": "still_fail", "e": "dropped", "f": "added"}


def test_uploads_after_the_last_one_change_nothing(spark, data_dir):
    import datetime as dt

    effects = {r.effect for r in service.resubmission_effect(spark, data_dir, dt.datetime(2100, 1, 1)).select("effect").distinct().collect()}
    assert effects <= {"still_fail", "still_pass"}
