"""Issue forecasts on held-out years, findings over time, the regular run, and answers carried to the next report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyline.plans import finding_history, forecast, season, service
from tallyline.plans.run import RUN_SCHEMA
from tallyline.session import run_dir
from tallyline.sources.sinks import write_findings_report
from tallyline.sources.tables import DECLARED_SCHEMAS, read_table

from .conftest import data_root


def test_forecast_on_the_held_out_year(spark):
    """As accurate as each check's last share, and neither too sure nor too shy after none, one or two years."""
    issues = read_table(spark, os.path.join(data_root(), "sf0.1"), "issues").where("check_id IS NOT NULL").cache()
    got = forecast.issue_chances(issues)
    raised = {y: issues.where(F.col("year") == y).select("reporter", "check_id").distinct().withColumn(f"y{y}", F.lit(1.0)) for y in (2020, 2021, 2022)}
    rows = got
    for each in raised.values():
        rows = rows.join(each, ["reporter", "check_id"], "left")
    rows = rows.na.fill(0.0).toPandas()
    known = issues.where("year < 2022")
    assert len(rows) == known.select("reporter").distinct().count() * known.select("check_id").distinct().count()
    assert rows.probability.between(0, 1, inclusive="neither").all()
    share = rows.groupby("check_id").y2021.transform("mean")
    assert ((rows.probability - rows.y2022) ** 2).mean() <= 1.05 * ((share - rows.y2022) ** 2).mean()
    for _, group in rows.groupby(rows.y2020 + rows.y2021):
        assert len(group) < 1000 or abs(group.probability.mean() - group.y2022.mean()) <= 0.1


def sheets(spark):
    """Two agencies; A corrects its trips twice, the second time back."""
    t = [None, *(dt.datetime(2024, m, 1) for m in range(1, 5))]
    service_rows, expenses, finance = [], [], []
    for org, stamp, year, upt in [("A", t[0], 2022, 100.0), ("A", t[1], 2023, 100.0), ("A", t[2], 2023, 500.0), ("A", t[4], 2023, 100.0),
                                  ("B ", t[1], 2022, 100.0), ("B ", t[3], 2023, None), ("C", t[1], 2023, 1.0)]:
        service_rows.append((org, None, year, "MB - DO", 100.0, 10.0, upt, 0.0, 2.0, stamp))
    for org, stamp, year in [("A", t[0], 2022), ("A", t[1], 2023), ("B ", t[1], 2022), ("B ", t[1], 2023), ("A", t[3], 2023)]:
        expenses.append((org, None, year, "MB - DO", "Operating", 1000.0, stamp))
        finance.append((org, None, year, "Operating", 1000.0, 1000.0, 50.0, 0.0, 1.0, 0.0, 0.0, 0.0, stamp))
    frames = [spark.createDataFrame(rows, DECLARED_SCHEMAS[name]) for name, rows in
              (("service", service_rows), ("expenses", expenses), ("finance", finance))]
    return frames, spark.createDataFrame([("A", 1), ("B", 2)], DECLARED_SCHEMAS["roster"]), t


def test_timeline_against_validating_at_each_time(spark):
    frames, roster, times = sheets(spark)
    own = {"A": times, "B ": [None, times[1], times[3]]}
    at = {}
    for t in times:
        known = [f.where(F.col("uploaded_at").isNull() | (F.col("uploaded_at") <= F.lit(t).cast("timestamp_ntz"))) for f in frames]
        for r in service.validate_service_frames(*known, roster).collect():
            at[t, r.check, r.org, r["mode"]] = r.status
    want = set()
    for check, org, mode in {k[1:] for k in at}:
        open_since, status = None, None
        for t in own[org]:
            now = at.get((t, check, org, mode))
            if now != status:
                if status:
                    want.add((check, org, mode, status, open_since, t))
                open_since, status = t, now
        if status:
            want.add((check, org, mode, status, open_since, None))
    got = [tuple(r) for r in finding_history.finding_periods(*frames, roster).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert ("check_trips_per_hour", "A", "MB - DO", "fail", times[2], times[4]) in want


def test_open_periods_are_the_present_findings(spark, data_dir):
    inputs = [read_table(spark, data_dir, t) for t in ("service", "expenses", "finance", "roster")]
    now = service.validate_service_frames(*inputs).select("check", "org", "mode", "status").collect()
    still = finding_history.finding_periods(*inputs).where("valid_to IS NULL").select("check", "org", "mode", "status").collect()
    assert sorted(map(repr, now)) == sorted(map(repr, still))


def test_second_weekly_run_appends_nothing(spark, data_dir):
    root = run_dir(spark, "weekly-test")
    read_table(spark, data_dir, "service").write.partitionBy("fiscal_year").parquet(f"{root}/history")
    tables = [read_table(spark, data_dir, t) for t in ("landed_files", "service_landed", "roster", "expenses", "finance")]
    runs, sizes = [], [read_table(spark, data_dir, "service").count()]
    for day in (1, 8):
        found = season.weekly_run(*tables, f"{root}/history", root, dt.datetime(2026, 1, day))
        runs.append({tuple(r)[:-1]: r.outcome for r in found.collect()})
        sizes.append(spark.read.parquet(f"{root}/history").count())
    assert sizes[0] < sizes[1] == sizes[2]
    assert runs[0].keys() == runs[1].keys()
    assert set(runs[0].values()) & {"new", "changed"} and set(runs[1].values()) <= {"unchanged", None}
    report = spark.read.parquet(f"{root}/report")
    assert report.count() == 2 * len(runs[0]) and report.where("agency_response IS NOT NULL").isEmpty()


@pytest.mark.parametrize("status,value,answer,follow_up", [
    ("fail", 1.004, "explained", "answered"), ("fail", 1.006, None, "ask_again"), ("fail", None, None, "ask_again"),
    ("warning", 1.0, None, "ask_again"), ("pass", 1.0, None, "none")])
def test_answers_stay_with_unchanged_findings(spark, status, value, answer, follow_up):
    def finding(org, status, value):
        return ("service", "c", org, None, None, "m", status, None, value, None, None, "text")

    root, days = run_dir(spark, "answers-test"), (dt.date(2024, 5, 1), dt.date(2024, 6, 1))
    # The answer is made up for this test.
    old = spark.createDataFrame([finding("A", "fail", 1.0)], RUN_SCHEMA).withColumn("agency_response", F.lit("explained"))
    write_findings_report(old, root, days[0])
    new = spark.createDataFrame([finding("A", status, value), finding("B", "fail", 1.0)], RUN_SCHEMA)
    got = {r.org: (r.agency_response, r.follow_up) for r in season.next_report(new, root, *days).collect()}
    assert got == {"A": (answer, follow_up), "B": (None, "ask")}
    assert spark.read.parquet(f"{root}/run_date=2024-05-01").first().agency_response == "explained"
