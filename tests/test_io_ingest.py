"""Sources, sinks, ingestion and the ingestion stream on small hand-built inputs.

All agencies, files and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.plans import feed
from tallyline.sources.csv import ROSTER_SCHEMA, scan_csv, write_indexed_csv
from tallyline.sources.sinks import create_table, write_findings_report

LANDED = ("source_file string, organization_legal_name string, common_name_acronym_dba string, "
          "fiscal_year bigint, mode string, annual_vrm double, annual_vrh double, annual_upt double, "
          "sponsored_upt double, vomx double")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyline-test-")


def landed_rows():
    f1, f2, f3 = "landing/d1/RR20_2024-02-15.xlsx", "landing/d1/RR20_2024-03-29.xlsx", "landing/d1/RR20_draft.xlsx"
    return [
        (f1, "Alpha Transit ", None, 2023, "DR - DO", 1.0, 1.0, 1.0, None, 1.0),
        (f1, "Beta, Transit", "BT", 2023, "MB - DO", 2.0, 2.0, 2.0, 2.0, 2.0),
        (f1, "Gamma Transit", None, 2023, "DR - PT", 5.0, 5.0, 5.0, 5.0, 5.0),
        (f2, " Alpha Transit", None, 2023, "DR - DO", 1.0, 1.0, 1.0, None, 1.0),
        (f2, "Alpha Transit", None, 2023, "DR - DO", 1.0, 1.0, 1.0, None, 1.0),
        (f2, "Beta, Transit", "BT", 2023, "MB - DO", 2.0, 2.0, 2.0, 2.0, 2.5),
        (f2, "Delta Transit", None, 2023, "MB - PT", 3.0, 3.0, 3.0, 3.0, 3.0),
        (f3, "Alpha Transit", None, 2023, "DR - DO", 9.0, 9.0, 9.0, 9.0, 9.0),
    ]


def test_csv_round_trip_with_mark_commas_and_spaces(spark):
    rows = [("Beta, Transit", 1), ("Alpha Transit ", 2), ("Garzón \"Quoted\" Rides", 3)]
    path = os.path.join(scratch(), "roster")
    write_indexed_csv(spark.createDataFrame(rows, "org string, ntd_id bigint").repartition(2), path)
    first = sorted(p for p in os.listdir(path) if p.endswith(".csv"))[0]
    with open(os.path.join(path, first), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = sorted(tuple(r) for r in scan_csv(spark, path, ROSTER_SCHEMA).collect())
    assert back == sorted(rows)


def test_create_table_refuses_existing(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1, "x")], "`Unit #` int, `Vehicle Length (ft.)` string")
    assert create_table(df, path).columns == ["Unit_num", "Vehicle_Length_ft_"]
    with pytest.raises(Exception):
        create_table(df, path)
    create_table(df, path, overwrite=True)


def test_jsonl_extract_refuses_empty_and_reads_back(spark):
    records = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "agency_records.parquet"))
    base = os.path.join(scratch(), "hosted")
    with pytest.raises(ValueError):
        feed.export_records(records.limit(0), base, dt.date(2024, 6, 1), dt.time(12, 0))
    back = feed.export_records(records, base, dt.date(2024, 6, 1), dt.time(12, 0))
    assert back.count() == records.count()
    assert os.path.isdir(os.path.join(base + "__agency_records", "dt=2024-06-01"))
    nulls = back.where(F.exists("fields.Modes", lambda x: x.isNull())).count()
    assert nulls == 0


def test_report_rewrite_replaces_only_its_date(spark):
    root = os.path.join(scratch(), "report")
    df = spark.createDataFrame([("service", "c", "a", "pass")], "family string, check string, org string, status string")
    write_findings_report(df, root, dt.date(2024, 6, 1))
    write_findings_report(df, root, dt.date(2024, 6, 2))
    write_findings_report(df.union(df), root, dt.date(2024, 6, 2))
    counts = {str(r.run_date): r["count"] for r in spark.read.parquet(root).groupBy("run_date").count().collect()}
    assert counts == {"2024-06-01": 1, "2024-06-02": 2}


def test_schema_drift_on_built_reports(spark, data_dir):
    reports = spark.read.parquet(os.path.join(data_dir, "reports.parquet"))
    drifted = reports.withColumn("ReportStatus", F.when(F.col("ReportPeriod") == 2022, None).otherwise(F.col("ReportStatus")))
    out = {(r.path, r.present_in, r.absent_in) for r in feed.schema_drift_paths(drifted).collect()}
    assert ("ReportStatus", 2023, 2022) in out


def test_report_files_sorted_by_agency(spark):
    root = os.path.join(scratch(), "report")
    rows = [("service", "c", f"org{i:04d}", "pass") for i in range(500)]
    df = spark.createDataFrame(rows, "family string, check string, org string, status string").repartition(5)
    write_findings_report(df, root, dt.date(2024, 6, 1))
    folder = os.path.join(root, "run_date=2024-06-01", "section=service")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    orgs = [[r.org for r in spark.read.parquet(os.path.join(folder, f)).collect()] for f in files]
    assert all(o == sorted(o) for o in orgs)
    assert sorted(x for o in orgs for x in o) == [r[2] for r in rows]


def test_findings_table_rewrites_only_its_date(spark):
    from tallyline.sources.sinks import write_findings_table

    root = os.path.join(scratch(), "findings")
    df = spark.createDataFrame([("c", "a", "pass")], "check string, org string, status string")
    write_findings_table(df, root, dt.date(2024, 6, 1))
    write_findings_table(df.union(df), root, dt.date(2024, 6, 2))
    back = write_findings_table(df, root, dt.date(2024, 6, 2))
    assert back.columns == df.columns and back.count() == 1
    assert spark.read.parquet(root).count() == 2
