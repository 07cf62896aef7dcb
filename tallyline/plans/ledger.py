"""Incremental validation: a ledger of (agency, check, stamp) validated so far.

An agency-check pair is pending when the agency's latest revision stamp is
newer than the stamp recorded when it was last validated, or when it was never
validated.  Validating pending pairs appends them to the ledger, so a rerun on
unchanged data finds nothing pending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_or_empty
from .service import SERVICE_RULES, validate_service_frames

SERVICE_CHECKS = ["check_missing_service"] + [r.name for r in SERVICE_RULES]
LEDGER_SCHEMA = "org string, check string, validated_at timestamp_ntz"
THIS_YEAR = 2023


def latest_stamps(service: DataFrame, this_year: int = THIS_YEAR) -> DataFrame:
    """Each agency's greatest non-null upload stamp for the year."""
    return (service.where((F.col("fiscal_year") == this_year) & F.col("uploaded_at").isNotNull())
            .groupBy("org").agg(F.max("uploaded_at").alias("latest_stamp")))


def pending_pairs(service: DataFrame, ledger: DataFrame, checks: Sequence[str] = SERVICE_CHECKS,
                  this_year: int = THIS_YEAR) -> DataFrame:
    """(org, check) pairs never validated or revised since their last validation."""
    stamps = latest_stamps(service, this_year)
    pairs = stamps.select("org", "latest_stamp", F.explode(F.array(*[F.lit(c) for c in checks])).alias("check"))
    last = ledger.groupBy("org", "check").agg(F.max("validated_at").alias("validated_at"))
    joined = pairs.join(last, ["org", "check"], "left")
    pending = F.col("validated_at").isNull() | (F.col("latest_stamp") > F.col("validated_at"))
    return joined.where(pending).select("org", "check", "latest_stamp", "validated_at")


def validate_pending(findings: DataFrame, pending: DataFrame, ledger_path: str,
                     findings_path: str) -> DataFrame:
    """Findings of pending pairs; append them, then record the pairs in the ledger.

    A run that breaks off between the two is repeated by the next one, which
    appends only findings that are not stored yet.

    The pending set is checkpointed first because the ledger it was computed
    from is appended to.  Returns the appended findings.
    """
    todo = pending.checkpoint(eager=True)
    selected = findings.join(todo.select("org", "check"), ["org", "check"], "left_semi").select(
        *findings.columns)
    selected = selected.checkpoint(eager=True)
    stored = read_or_empty(selected.sparkSession, findings_path, selected.schema)
    selected.exceptAll(stored).write.mode("append").parquet(findings_path)
    (todo.select("org", "check", F.col("latest_stamp").alias("validated_at"))
     .write.mode("append").parquet(ledger_path))
    return selected


def validate_revised(service: DataFrame, expenses: DataFrame, finance: DataFrame, roster: DataFrame, ledger_path: str,
                     findings_path: str, this_year: int = THIS_YEAR) -> DataFrame:
    """Validate the agencies with pending checks, and only them; returns the findings of pending pairs.

    A check looks at one agency at a time, so the inputs are cut down to those agencies before
    anything is joined, and each finding equals that of a full run.
    """
    ledger = read_or_empty(service.sparkSession, ledger_path, LEDGER_SCHEMA)
    pending = pending_pairs(service, ledger, this_year=this_year).checkpoint(eager=True)
    agencies = pending.select("org").distinct()
    inputs = [frame.join(agencies, "org", "left_semi") for frame in (service, expenses, finance)]
    findings = validate_service_frames(*inputs, roster, this_year, this_year - 1)
    return validate_pending(findings, pending, ledger_path, findings_path)
