"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tallyline.plans import financials, service
from tallyline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark, data_dir):
    return [read_table(spark, data_dir, t) for t in ("service", "expenses", "finance", "roster")]


def _counts(df) -> tuple[int, int]:
    plan = _plan(df)
    return (len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning", plan)),
            len(re.findall(r"FileScan parquet|Scan parquet", plan)))


def test_service_plan_prunes_years(spark, data_dir):
    df = service.validate_service_frames(*_inputs(spark, data_dir))
    assert "In(fiscal_year" in df._jdf.queryExecution().toString()
    assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)


def test_service_shuffles_and_scans_do_not_grow_with_rules(spark, data_dir):
    panel = service.service_panel(*_inputs(spark, data_dir))
    one = service.period_checks(panel, [service.RULES_BY_NAME["check_cost_per_hour"]])
    every = service.period_checks(panel, service.ALL_SERVICE_RULES)
    assert _counts(one) == _counts(every)


def test_service_years_are_paired_before_there_is_a_row_for_each_rule(spark, data_dir):
    panel = service.service_panel(*_inputs(spark, data_dir))
    plan = _plan(service.period_checks(panel, service.ALL_SERVICE_RULES))
    # Later steps stand first in a plan.
    assert plan.index("Generate") < min(plan.index("Window"), plan.index("Aggregate"))


def test_financial_shuffles_and_scans_do_not_grow_with_rules(spark, data_dir):
    agg = financials.agency_finance(
        financials.finance_current(read_table(spark, data_dir, "finance"), (2023, 2022)), 2023, 2022)
    one = financials.financial_findings(agg, ["check_required_funding"])
    every = financials.financial_findings(agg, [n for n in financials.RULES if n != "check_new_fleet_capital"])
    assert _counts(one) == _counts(every)


def test_financial_plan_has_no_row_expansion(spark, data_dir):
    df = financials.validate_financials_frames(read_table(spark, data_dir, "finance"),
                                               read_table(spark, data_dir, "vehicles"))
    assert "Expand" not in _plan(df)


def test_vehicle_counts_combine_uploads_before_the_shuffle(spark, data_dir):
    plan = _plan(financials.new_fleet(read_table(spark, data_dir, "vehicles"), 2023))
    assert "Join" not in plan


def test_vehicle_counts_take_different_rows_of_the_latest_upload(spark):
    old, new = "2019-03-01 00:00:00", "2023-03-01 00:00:00"
    rows = [("a", "v1", new, "OOPA", "2024-01-01 00:00:00"), ("a", "v2", new, "OOPA", "2024-02-01 00:00:00"),
            ("a", "v2", new, "OOPA", "2024-02-01 00:00:00"), ("a", "v3", old, "OOPA", "2024-02-01 00:00:00"),
            ("a", "v4", new, "OOPA", None), ("b", "v5", new, "OOPA", None), ("b", "v6", new, "OOPA", None),
            ("c", "v7", new, "OOPA", "2024-01-01 00:00:00"), ("c", "v7", None, None, "2024-02-01 00:00:00")]
    vehicles = spark.createDataFrame(rows, "org string, vin string, in_service_date string, ownership_type string, uploaded_at string")
    vehicles = vehicles.selectExpr("org", "vin", "cast(in_service_date as timestamp_ntz) in_service_date", "ownership_type",
                                   "cast(uploaded_at as timestamp_ntz) uploaded_at")
    assert {r.org: r.n_new for r in financials.new_fleet(vehicles, 2023).collect()} == {"a": 1, "b": 2, "c": 0}
