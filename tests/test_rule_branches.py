"""Branch-by-branch checks of the rules on small hand-built rows.

All agency names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline.operators.rules import PeriodRule, pair_periods, period_findings
from tallyline.plans import facilities, financials, fleet, service

LONG = "org string, mode string, fiscal_year bigint, metric string, value double, unbounded boolean"


def findings(spark, rows, rule):
    long = spark.createDataFrame(rows, LONG)
    paired = pair_periods(long, ["org", "mode"], 2023, 2022)
    return {(r.org, r.mode): r for r in period_findings(paired, [rule], ["org", "mode"]).collect()}


def test_ratio_branches(spark):
    rule = PeriodRule("c", "m", "ratio", 0.20, "X-1")
    rows = [
        ("a", "M1", 2022, "m", 3678.33, False), ("a", "M1", 2023, "m", 5221.40, False),
        ("a", "M2", 2022, "m", 1.0, False), ("a", "M2", 2023, "m", 1.2, False),
        ("a", "M3", 2023, "m", 0.25, False),
        ("a", "M4", 2022, "m", 5.0, False), ("a", "M4", 2023, "m", None, True),
        ("a", "M5", 2022, "m", None, False), ("a", "M5", 2023, "m", 9.0, False),
        ("a", "M6", 2022, "m", None, True), ("a", "M6", 2023, "m", 9.0, False),
        ("a", "M7", 2023, "m", None, True), ("a", "M7", 2023, "m", 4.0, False), ("a", "M7", 2022, "m", 4.0, False),
        ("new_org", "M1", 2023, "m", 1.0, False),
    ]
    out = findings(spark, rows, rule)
    assert (out["a", "M1"].status, out["a", "M1"].reason, out["a", "M1"].pct_change) == ("fail", "pct_change", 42.0)
    assert out["a", "M2"].status == "pass"
    assert (out["a", "M3"].reason, out["a", "M3"].compared_to) == ("from_zero", 0.0)
    assert (out["a", "M4"].reason, out["a", "M4"].value) == ("undefined_ratio", None)
    assert (out["a", "M5"].status, out["a", "M5"].compared_to, out["a", "M5"].pct_change) == ("pass", None, None)
    assert out["a", "M6"].status == "pass"
    assert (out["a", "M7"].status, out["a", "M7"].value) == ("pass", 4.0)
    assert ("new_org", "M1") not in out


def test_level_zero_flip(spark):
    rule = PeriodRule("c", "voms", "level", None, None, report_change=False)
    cases = {"M1": (0, 0.5), "M2": (0, 0.51), "M3": (3, 0), "M4": (3, 30)}
    rows = []
    for mode, (prev, cur) in cases.items():
        rows += [("a", mode, 2022, "voms", float(prev), False), ("a", mode, 2023, "voms", float(cur), False)]
    out = findings(spark, rows, rule)
    assert [out["a", m].status for m in cases] == ["pass", "fail", "fail", "pass"]
    assert all(out["a", m].pct_change is None for m in cases)
    assert out["a", "M2"].reason == "zero_flip"


def test_level_with_threshold(spark):
    rule = PeriodRule("c", "vrm", "level", 0.30, None)
    rows = [("a", "M1", 2022, "vrm", 100.0, False), ("a", "M1", 2023, "vrm", 130.0, False),
            ("a", "M2", 2022, "vrm", 0.4, False), ("a", "M2", 2023, "vrm", 0.0, False)]
    out = findings(spark, rows, rule)
    assert (out["a", "M1"].reason, out["a", "M1"].pct_change) == ("pct_change", 30.0)
    assert (out["a", "M2"].status, out["a", "M2"].reason) == ("fail", "pct_change")


PANEL = ("org string, dba string, fiscal_year bigint, mode string, kind string, vrm double, vrh double, "
         "upt double, sponsored_upt double, voms double, mode_expenses double, fare_revenues double")


def test_fare_total_counted_once_per_mode(spark):
    rows = [("a", None, 2023, m, "Operating", 1.0, 1.0, 50.0, None, 1.0, 1.0, 100.0) for m in ("M1", "M2")]
    metrics = service.service_metrics(spark.createDataFrame(rows, PANEL)).collect()
    assert sorted(r.fare_rev_per_trip for r in metrics) == [4.0, 4.0]


def test_unbounded_ratio_flag(spark):
    rows = [("a", None, 2023, "M1", "Operating", 10.0, 0.0, 0.0, None, 0.0, 5.0, 0.0)]
    r = service.service_metrics(spark.createDataFrame(rows, PANEL)).collect()[0]
    assert r.cost_per_hr is None and r.unbounded


def test_missing_service_ignores_sponsored(spark):
    rows = [("a", None, 2023, "M1", "Operating", 1.0, 1.0, 1.0, None, 0.0, 1.0, 1.0),
            ("b", None, 2022, "M1", "Capital", 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    out = {r.org: r for r in service.missing_service(spark.createDataFrame(rows, PANEL)).collect()}
    assert out["a"].status == "pass" and (out["b"].status, out["b"].reason) == ("fail", "missing_data")


FIN = ("org string, dba string, fiscal_year bigint, kind string, revenues_expended double, "
       "total_expenses double, fare_revenues double, other_direct_funds double, rural_grants double, "
       "state_funds double, local_funds double, other_federal_funds double, uploaded_at timestamp_ntz")


def fin_rows(spark, rows):
    return spark.createDataFrame(rows, FIN)


def test_funding_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", None, 2022, "Operating", 1.0, 1.0, 0.0, 0.0, 7.0, 0.0, 0.0, 0.0, t),
        ("a", None, 2023, "Operating", 1.0, 1.0, 7.0, 7.0, -7.0, 0.0, 0.0, 0.0, t),
        ("b", None, 2023, "Operating", 1.0, 1.0, 12000.0, 12001.0, 0.0, 0.0, 0.0, 0.0, t),
        ("b", None, 2023, "Capital", 0.0, 5.0, 12000.0, 0.0, 500.0, 0.0, None, 0.0, t),
    ]
    fin = financials.finance_current(fin_rows(spark, rows), (2023, 2022))
    agg = financials.agency_finance(fin, 2023, 2022)
    def run(name):
        return financials.financial_findings(agg, [name]).collect()

    flip = {(r.org, r.metric): r for r in run("check_funding_zero_flip")}
    assert flip["a", "fare_revenues"].reason == "zero_flip"
    assert flip["a", "other_direct_funds"].status == "pass"
    assert flip["a", "rural_grants"].reason == "repeated_amount"
    rounded = {(r.org, r.metric): r for r in run("check_rounded_amount")}
    assert rounded["b", "fare_revenues"].reason == "rounded"
    assert rounded["b", "other_direct_funds"].status == "pass"
    assert rounded["b", "rural_grants"].status == "pass"
    required = {r.org: r for r in run("check_required_funding")}
    assert required["b"].value == 500.0 and required["b"].status == "pass"
    cap = {r.org: r for r in run("check_capital_balance")}
    assert cap["a"].reason == "missing_row" and cap["a"].status == "warning"


def test_balance_rounding(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", None, 2023, "Operating", 100.4, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t),
        ("b", None, 2023, "Operating", 100.5, 101.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t),
        ("a", None, 2023, "Capital", None, 30.0, 0.0, 10.0, 20.0, 0.0, None, 0.0, t),
        ("b", None, 2023, "Capital", None, 30.0, 0.0, 10.0, 21.0, 0.0, None, 0.0, t),
    ]
    agg = financials.agency_finance(financials.finance_current(fin_rows(spark, rows), (2023, 2022)), 2023, 2022)
    op = {r.org: r.status for r in financials.financial_findings(agg, ["check_operating_balance"]).collect()}
    cap = {r.org: r.status for r in financials.financial_findings(agg, ["check_capital_balance"]).collect()}
    assert op == {"a": "pass", "b": "fail"} and cap == {"a": "pass", "b": "fail"}


FAC = ("agency string, report_year bigint, under_200_vehicles double, vehicles_200_to_300 double, "
       "over_300_vehicles double, total_facilities double")


@pytest.mark.parametrize("totals,whole,nonzero", [((0.33, 0.67), "pass", "pass"), ((1.23,), "fail", "pass"),
                                                  ((0.4,), "fail", "fail"), ((0.5,), "fail", "fail"),
                                                  ((0.6,), "fail", "pass")])
def test_facility_totals(spark, totals, whole, nonzero):
    rows = [("a", 2023, None, None, None, t) for t in totals]
    agg = facilities.agency_facilities(spark.createDataFrame(rows, FAC), 2023, 2022)
    assert facilities.facility_findings(agg, ["check_whole_facilities"]).collect()[0].status == whole
    assert facilities.facility_findings(agg, ["check_nonzero_facilities"]).collect()[0].status == nonzero


@pytest.mark.parametrize("general,status,reason", [(0.5, "fail", "none"), (1.4, "pass", None),
                                                   (1.5, "fail", "multiple")])
def test_general_facilities(spark, general, status, reason):
    rows = [("a", 2023, general, None, None, 1.0)]
    agg = facilities.agency_facilities(spark.createDataFrame(rows, FAC), 2023, 2022)
    r = facilities.facility_findings(agg, ["check_general_facilities"]).collect()[0]
    assert (r.status, r.reason) == (status, reason)


def test_facilities_change_and_past_only(spark):
    rows = [("a", 2022, 1.0, None, None, 1.0), ("a", 2023, 2.0, None, None, 2.0),
            ("b", 2022, 1.0, None, None, 1.0), ("b", 2023, 1.2, None, None, 1.2),
            ("c", 2022, 1.0, None, None, 1.0)]
    agg = facilities.agency_facilities(spark.createDataFrame(rows, FAC), 2023, 2022)
    change = {r.org: r.status for r in facilities.facility_findings(agg, ["check_facilities_change"]).collect()}
    assert change == {"a": "fail", "b": "pass"}
    nonzero = {r.org: r.status for r in facilities.facility_findings(agg, ["check_nonzero_facilities"]).collect()}
    assert nonzero["c"] == "fail"


VEH = ("org string, vin string, status string, in_service_date timestamp_ntz, ownership_type string, "
       "license_plate string, agency_vehicle_id string, category string, vehicle_type string, "
       "uploaded_at timestamp_ntz")
FLEET = "organization string, vin string"
SVC = ("org string, dba string, fiscal_year bigint, mode string, vrm double, vrh double, upt double, "
       "sponsored_upt double, voms double, uploaded_at timestamp_ntz")


def test_fleet_totals_examples(spark):
    t = dt.datetime(2024, 1, 1)
    veh, fl, svc = [], [], []
    for org, (a, i, v) in {"p": (3, 3, 3), "w": (4, 3, 9), "f": (2, 3, 3)}.items():
        fl += [(org, f"{org}{k}") for k in range(a)]
        veh += [(org, f"{org}{k}", "Active", None, None, None, None, None, None, t) for k in range(i)]
        svc.append((org, None, 2023, "M", 1.0, 1.0, 1.0, 1.0, float(v), t))
    fl += [("n", "n1")]
    svc.append(("n", None, 2023, "M", 1.0, 1.0, 1.0, 1.0, 0.0, t))
    out = {r.org: r.check_result for r in fleet.fleet_totals(
        spark.createDataFrame(fl, FLEET), spark.createDataFrame(veh, VEH), spark.createDataFrame(svc, SVC)).collect()}
    assert out == {"p": "pass", "w": "warning", "f": "fail", "n": "warning"}


def test_vins_match_exactly_and_only_latest_upload(spark):
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    veh = [("a", "V1", "Active", None, None, None, None, None, None, old),
           ("a", "V2", "Active", None, None, None, None, None, None, new),
           ("a", "V3", "active", None, None, None, None, None, None, new),
           ("b", "V4", "Active", None, None, None, None, None, None, new)]
    fl = [("a", "V1"), ("a", "V2"), ("a", "V2"), ("a", "v2"), ("a", "V2 "), ("a", "V3"), ("a", "V4")]
    out = {(r.org, r.vin): r.in_inventory for r in fleet.vins_full(
        spark.createDataFrame(fl, FLEET), spark.createDataFrame(veh, VEH)).collect()}
    assert out == {("a", "V1"): "N", ("a", "V2"): "Y", ("a", "v2"): "N", ("a", "V2 "): "N",
                   ("a", "V3"): "N", ("a", "V4"): "N"}


def test_approx_counts_cover_agencies_without_active_vehicles(spark):
    t = dt.datetime(2024, 1, 1)
    veh = [("a", f"V{k}", "Active", None, None, None, None, None, None, t) for k in range(50)]
    veh += [("r", "R1", "Retired", None, None, None, None, None, None, t)]
    fl = [("a", f"V{k}") for k in range(40)] + [("f", "F1")]
    out = {r.org: (r.a_est, r.i_est) for r in fleet.approx_fleet_counts(
        spark.createDataFrame(fl, FLEET), spark.createDataFrame(veh, VEH)).collect()}
    assert out == {"a": (40.0, 50.0), "r": (0.0, 0.0), "f": (1.0, 0.0)}


@pytest.mark.parametrize("prev,cur,status,reason", [
    (100.0, 130.0, "fail", "pct_change"), (100.0, 129.99, "pass", None), (100.0, 70.0, "fail", "pct_change"),
    (0.0, 0.30, "fail", "from_zero"), (0.0, 0.29, "pass", None), (0.0, 0.0, "pass", None),
    (98.56, 49.12, "fail", "pct_change")])
def test_ratio_threshold_edges(spark, prev, cur, status, reason):
    rule = PeriodRule("c", "m", "ratio", 0.30, None)
    rows = [("a", "M", 2022, "m", prev, False), ("a", "M", 2023, "m", cur, False)]
    r = findings(spark, rows, rule)["a", "M"]
    assert (r.status, r.reason) == (status, reason)
    if (prev, cur) == (98.56, 49.12):
        assert r.pct_change == 50.2


def test_new_dropped_and_undefined_modes(spark):
    rule = PeriodRule("c", "m", "ratio", 0.30, None)
    rows = [("a", "KEEP", 2022, "m", 1.0, False), ("a", "KEEP", 2023, "m", 1.0, False),
            ("a", "NEW", 2023, "m", 5.0, False), ("a", "GONE", 2022, "m", 5.0, False),
            ("a", "UNB", 2022, "m", 10.0, False), ("a", "UNB", 2023, "m", None, True),
            ("a", "UND", 2022, "m", 10.0, False), ("a", "UND", 2023, "m", None, False),
            ("a", "FROMUNB", 2022, "m", None, True), ("a", "FROMUNB", 2023, "m", 10.0, False)]
    out = findings(spark, rows, rule)
    assert set(out) == {("a", m) for m in ("KEEP", "NEW", "UNB", "UND", "FROMUNB")}
    assert (out["a", "NEW"].status, out["a", "NEW"].reason) == ("fail", "from_zero")
    assert (out["a", "UNB"].status, out["a", "UNB"].reason) == ("fail", "undefined_ratio")
    assert out["a", "UND"].status == "pass" and out["a", "FROMUNB"].status == "pass"


def test_level_from_zero_with_threshold(spark):
    rule = PeriodRule("c", "vrm", "level", 0.30, None)
    out = findings(spark, [("a", "M", 2022, "vrm", 0.0, False), ("a", "M", 2023, "vrm", 0.4, False)], rule)
    assert (out["a", "M"].status, out["a", "M"].reason) == ("fail", "from_zero")


def test_new_fleet_capital_branches(spark):
    t = dt.datetime(2024, 1, 1)
    new, old = dt.datetime(2023, 5, 1), dt.datetime(2015, 5, 1)
    fin = [(org, None, 2023, "Capital", None, cap, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t)
           for org, cap in (("zero", 0.0), ("nine", 9.0), ("none_new", 9.0), ("no_inventory", 0.0))]
    fin.append(("no_capital_row", None, 2023, "Operating", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t))
    veh = [(org, f"{org}1", "Active", when, "OOPA", None, None, None, None, t)
           for org, when in (("zero", new), ("nine", new), ("none_new", old), ("no_capital_row", new))]
    agg = financials.agency_finance(financials.finance_current(fin_rows(spark, fin), (2023, 2022)), 2023, 2022)
    counts = financials.new_fleet(spark.createDataFrame(veh, VEH), 2023)
    out = {r.org: (r.status, r.reason) for r in
           financials.financial_findings(agg, ["check_new_fleet_capital"], counts).collect()}
    assert out == {"zero": ("fail", "no_capital"), "nine": ("pass", None), "none_new": ("warning", "no_new_fleet"),
                   "no_capital_row": ("warning", "missing_row")}


def test_empty_inputs_give_empty_results_with_schema(spark):
    from tallyline.sources.tables import DECLARED_SCHEMAS

    def empty(name):
        return spark.createDataFrame([], DECLARED_SCHEMAS[name])

    svc = service.validate_service_frames(empty("service"), empty("expenses"), empty("finance"), empty("roster"))
    fin = financials.validate_financials_frames(empty("finance"), empty("vehicles"))
    fac = facilities.validate_facilities_frames(empty("facilities"))
    columns = ["check", "org", "mode", "check_id", "metric", "status", "reason", "value", "compared_to",
               "pct_change", "description"]
    for df in (svc, fin, fac):
        assert df.count() == 0 and df.columns == columns
    totals = fleet.fleet_totals(empty("fleet"), empty("vehicles"), empty("service"))
    assert totals.count() == 0 and totals.columns[0] == "org"


def test_panel_dba_matching(spark):
    from tallyline.sources.tables import DECLARED_SCHEMAS

    t = dt.datetime(2024, 1, 1)
    svc = [("same", None, 2023, "M", 1.0, 1.0, 1.0, None, 1.0, t), ("differs", "X", 2023, "M", 1.0, 1.0, 1.0, None, 1.0, t),
           ("last", None, 2022, "M", 1.0, 1.0, 1.0, None, 1.0, None)]
    exp = [("same", None, 2023, "M", "Operating", 5.0, t), ("differs", "Y", 2023, "M", "Operating", 5.0, t),
           ("last", "LX", 2022, "M", "Operating", 5.0, None)]
    fin = [(o, d, y, "Operating", 1.0, 1.0, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0, s)
           for o, d, y, s in (("same", None, 2023, t), ("differs", "X", 2023, t), ("last", "LF", 2022, None))]
    roster = [("same", 1), ("differs ", 2), (" last", 3)]
    panel = service.service_panel(spark.createDataFrame(svc, DECLARED_SCHEMAS["service"]),
                                  spark.createDataFrame(exp, DECLARED_SCHEMAS["expenses"]),
                                  spark.createDataFrame(fin, DECLARED_SCHEMAS["finance"]),
                                  spark.createDataFrame(roster, DECLARED_SCHEMAS["roster"]))
    got = {(r.org, r.dba, r.mode_expenses, r.fare_revenues) for r in panel.collect()}
    assert got == {("same", None, 5.0, 7.0), ("last", "LX", 5.0, 7.0)}
