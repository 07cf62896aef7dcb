"""The report feed as a source of the history, and the backtest. Agencies and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tallyline.plans import backtest, report_feed, report_feed_sql

from .compare import assert_same_rows

RUN_TIME = dt.datetime(2026, 1, 1)


def test_reconciled_feed(spark, data_dir, duck_for):
    rows = report_feed.reconcile_report_feed(spark, data_dir)
    assert_same_rows(rows, duck_for(data_dir), report_feed_sql.RECONCILED_FEED_SQL)


def test_outcomes_of_a_comparison(spark):
    schema = "org string, fiscal_year long, mode string, vrm double, vrh double, upt double, voms double"
    feed_rows = [("a", 2023, "x", 1.0, None, 2.0, None), ("a", 2023, "x", 1.0, None, 2.0, 3.0), ("a", 2023, None, 1.0, 1.0, 1.0, 1.0),
                 ("a", 2023, "new", 1.0, 1.0, 1.0, 1.0), ("only feed", 2023, "x", 1.0, 1.0, 1.0, 1.0)]
    stored = [("a", 2023, "x", 2.004, None, None, 3.006), ("a", 2023, None, 1.0, 1.0, 1.0, 1.0), ("a", 2023, "old", None, 1.0, 1.0, 1.0),
              ("a", 2022, "x", 1.0, 1.0, 1.0, 1.0)]
    found = report_feed.compare_sources(spark.createDataFrame(feed_rows, schema), spark.createDataFrame(stored, schema)).collect()
    got = {(r.mode, r.measure): r.outcome for r in found}
    assert len(found) == len(got) == 16 and {r.org for r in found} == {"a"} and {r.fiscal_year for r in found} == {2023}
    assert [got["x", m] for m in ("vrm", "vrh", "upt", "voms")] == ["equal", "equal", "different", "different"]
    assert {got[None, m] for m in ("vrm", "voms")} == {"equal"}
    assert got["new", "vrm"] == "feed_only" and got["old", "vrm"] == "stored_only"


def test_backtest(spark, data_dir, duck_for):
    assert_same_rows(backtest.backtest_checks(spark, data_dir), duck_for(data_dir), report_feed_sql.BACKTEST_SQL)


def test_backtest_counts_agencies_once(spark):
    findings = spark.createDataFrame([("A-1", "x", "fail"), ("A-1", "x", "fail"), ("A-1", "y", "fail"), ("A-1", "z", "pass"), ("A-2", "x", "pass"), (None, "x", "fail")],
                                     "check_id string, org string, status string")
    issues = spark.createDataFrame([("A-1", "00001 - x"), ("A-1", "00001 - x"), ("A-1", "00002 - z"), ("A-1", "00003 - w"), ("A-3", "00001 - x")],
                                   "check_id string, reporter string")
    got = {r.check_id: tuple(r)[1:] for r in backtest.backtest(findings, issues).collect()}
    assert got == {"A-1": (2, 3, 1, 1 / 2, 1 / 3), "A-2": (0, 0, 0, None, None)}
