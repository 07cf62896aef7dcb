"""The regular run of a reporting season, and reports that keep the agencies' earlier answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import RESPONSE_COLUMNS, write_findings_report, write_findings_table
from .ingest import HISTORY_COLUMNS, HISTORY_SCHEMA, ingest
from .run import RUN_SCHEMA
from .service import validate_service_frames

#: What makes two findings of different runs the same.
FINDING = ["check", "org", "mode", "metric"]
#: Values closer than this are unchanged.
TOLERANCE = 0.005


def weekly_run(listing: DataFrame, landed: DataFrame, roster: DataFrame, expenses: DataFrame, finance: DataFrame,
               history: str, root: str, run_time: dt.datetime) -> DataFrame:
    """Take in the newest export, validate the enlarged history, publish the findings; returns these.

    New and changed revisions are appended to the service history at ``history``, stamped with
    ``run_time``. The findings go to ``root/findings`` and, with blank response columns, to
    ``root/report``, each by run date. ``outcome`` tells what the export brought for the agency. A
    second run appends nothing and finds the same.
    """
    def stored() -> DataFrame:
        return landed.sparkSession.read.schema(HISTORY_SCHEMA).parquet(history).select(HISTORY_COLUMNS)

    outcomes = ingest(listing, landed, roster, stored(), history, run_time).select("org", "outcome")
    found = validate_service_frames(stored(), expenses, finance, roster)
    rows = found.join(outcomes, "org", "left").select(*found.columns, "outcome")
    findings = write_findings_table(rows, f"{root}/findings", run_time.date())
    write_findings_report(findings, f"{root}/report", run_time.date(), section_col="check")
    return findings


def with_earlier_answers(findings: DataFrame, earlier: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Findings with the answers that the earlier report has for unchanged ones, and what is still to ask.

    ``follow_up`` is ``none`` for a pass, ``answered`` if an answer was kept, ``ask_again`` if the finding
    changed since it was answered, else ``ask``.
    """
    def close(a: Column, b: Column) -> Column:
        return (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) < tolerance, F.lit(False))

    answers = earlier.where(F.col("agency_response").isNotNull()).select(
        *[F.col(c).alias(f"old_{c}") for c in (*FINDING, "status", "value", "compared_to", *RESPONSE_COLUMNS)])
    rows = findings.join(answers, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in FINDING], "left")
    answered = F.col("old_agency_response").isNotNull()
    kept = (answered & F.col("status").eqNullSafe(F.col("old_status")) & close(F.col("value"), F.col("old_value"))
            & close(F.col("compared_to"), F.col("old_compared_to")))
    follow_up = F.when(F.col("status") == "pass", "none").when(kept, "answered").when(answered, "ask_again").otherwise("ask")
    return rows.select(*findings.columns, *[F.when(kept, F.col(f"old_{c}")).alias(c) for c in RESPONSE_COLUMNS],
                       follow_up.alias("follow_up"))


def next_report(findings: DataFrame, root: str, previous: dt.date, run_date: dt.date) -> DataFrame:
    """Publish ``findings`` below ``root`` with the answers to the report of ``previous``; returns the new report.

    The earlier report stays as it is.
    """
    if run_date == previous:
        raise ValueError("the next report needs another run date than the previous one")
    read = findings.sparkSession.read
    answered = ", ".join(f"{c} {kind}" for c, kind in RESPONSE_COLUMNS.items())
    earlier = read.schema(f"{RUN_SCHEMA.toDDL()}, {answered}").parquet(f"{root}/run_date={previous.isoformat()}")
    report = with_earlier_answers(findings, earlier)
    write_findings_report(report, root, run_date)
    return read.schema(report.schema).parquet(f"{root}/run_date={run_date.isoformat()}").select(report.columns)
