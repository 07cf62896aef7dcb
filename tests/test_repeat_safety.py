"""Jobs that run twice, exports in several files, and tables stored with other columns than declared."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tallyline.functions.text import mask_values, value_tokens
from tallyline.operators.rules import FINDINGS_SCHEMA
from tallyline.plans import feed
from tallyline.sources.sinks import write_findings_report, write_findings_table, write_jsonl_extract

DAY = dt.date(2024, 6, 1)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyline-test-")


def test_rerun_without_findings_replaces_the_old_ones(spark):
    found = spark.createDataFrame([("Alpha", *[None] * (len(FINDINGS_SCHEMA) - 1))], FINDINGS_SCHEMA)
    root = scratch()
    assert write_findings_table(found, f"{root}/table", DAY).count() == 1
    write_findings_table(found, f"{root}/table", dt.date(2024, 6, 2))
    assert write_findings_table(found.limit(0), f"{root}/table", DAY).count() == 0
    assert spark.read.parquet(f"{root}/table").count() == 1

    both = found.withColumn("family", F.explode(F.array(F.lit("service"), F.lit("financials"))))
    write_findings_report(both, f"{root}/report", DAY)
    write_findings_report(both.where("family = 'service'"), f"{root}/report", DAY)
    assert [r.section for r in spark.read.parquet(f"{root}/report").collect()] == ["service"]


def test_repeated_extract_replaces_itself_and_keeps_microseconds(spark):
    rows = spark.sql("SELECT 'rec1' id, timestamp_ntz'2024-01-02 03:04:05.678901' createdTime, struct(array('a') AS Modes, array(1L) AS VehicleCounts) fields")
    root = scratch()
    for _ in range(2):
        back = feed.export_records(rows, f"{root}/hosted", DAY, dt.time(12, 0, 0))
    assert [r.createdTime for r in back.collect()] == [dt.datetime(2024, 1, 2, 3, 4, 5, 678901)]
    assert write_jsonl_extract(rows, f"{root}/hosted", "agency_records", DAY, dt.time(13, 0, 0)).endswith("__agency_records")


def test_flat_reports_pass_unknown_members_through(spark):
    row = "struct(array(struct(1L AS Id, struct('DR' AS Text) AS Mode, struct('DO' AS Text) AS Type, 1D AS AnnualVehicleRevenueMiles, 1D AS AnnualVehicleRevenueHours, 1D AS AnnualUnlinkedTrips, 1D AS VehiclesOperatedMaxService{})) AS Data)"
    reports = spark.sql(f"""SELECT 1L ReportId, 'A' Organization, 2023L ReportPeriod, 'ok' ReportStatus, '' ReportLastModifiedDate,
        {row.format(", 7 AS Ferries")} NTDReportingRR20_Rural, {row.format("")} NTDReportingRR20_Intercity, {row.format("")} NTDReportingRR20_Urban_Tribal""")
    ferries = {r.section: r.Ferries for r in feed.flatten(reports).collect()}
    assert ferries == {"NTDReportingRR20_Rural": 7, "NTDReportingRR20_Intercity": None, "NTDReportingRR20_Urban_Tribal": None}


def test_adjacent_values_are_two_tokens(spark):
    row = spark.sql("SELECT 'is {4.1},{9.5} now' d").select(value_tokens(F.col("d")).alias("t"), mask_values(F.col("d")).alias("m")).first()
    assert row.t == ["4.1", "9.5"] and row.m == "is {},{} now"
