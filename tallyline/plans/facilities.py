"""A-10 maintenance-facility form: preparation and the four facility checks.

Counts are taken at two decimal places and summed as exact decimals, since a
facility shared among modes is reported as fractions such as 0.33 + 0.67.
One aggregate per agency over both years feeds all four checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import nonzero_labels
from ..functions.numeric import to_cents
from ..operators.rules import as_findings
from ..session import run_dir
from ..sources.sinks import write_findings_table
from ..sources.tables import read_table

THIS_YEAR, LAST_YEAR = 2023, 2022
RUN_DATE = dt.date(2024, 6, 1)
# Ownership flag columns of the A-10 form, in form order.
OWNERSHIP_COLUMNS = ["owned_outright", "leased_under_lease_purchase", "leased_from_public_agency",
                     "leased_from_private_entity", "owned_by_service_contractor",
                     "provided_by_public_agency"]
# Fleet-size columns of general-purpose facilities (heavy maintenance excluded).
GENERAL_COLUMNS = ["under_200_vehicles", "vehicles_200_to_300", "over_300_vehicles"]
COUNT_COLUMNS = GENERAL_COLUMNS + ["heavy_maintenance_facilities", "total_facilities"]
PREPARED_COLUMNS = ["agency", "city", "state", "organization_type", "reporter_type", "year", "mode",
                    "tos", "ownerships", *COUNT_COLUMNS]


def ownership_labels(facilities: DataFrame) -> DataFrame:
    """Per row: how many ownership columns are set (blank or non-zero) and their names."""
    labels = nonzero_labels(OWNERSHIP_COLUMNS)
    return facilities.select("agency", "report_year", "mode", "tos",
                             F.size(labels).cast("int").alias("own_type_count"),
                             F.array_join(labels, ",").alias("own_type_label"))


def prepare(facilities: DataFrame, min_labels: int = 1, max_labels: int = 1) -> DataFrame:
    """One labelled row per single-ownership record, flag columns dropped, year renamed."""
    labels = nonzero_labels(OWNERSHIP_COLUMNS)
    labelled = facilities.withColumn("_labels", labels)
    kept = labelled.where(F.size("_labels").between(min_labels, max_labels))
    return kept.select(*[
        F.array_join("_labels", ",").alias("ownerships") if c == "ownerships"
        else F.col("report_year").alias("year") if c == "year" else F.col(c)
        for c in PREPARED_COLUMNS])


def _general(cols=GENERAL_COLUMNS):
    total = None
    for c in cols:
        part = F.coalesce(to_cents(F.col(c)), F.lit(0).cast("decimal(20,2)"))
        total = part if total is None else total + part
    return total


def agency_facilities(facilities: DataFrame, this_year: int, last_year: int) -> DataFrame:
    """One row per agency with rows in either year: exact totals and rounded general counts."""
    cur, prev = F.col("report_year") == this_year, F.col("report_year") == last_year
    g = _general()
    per = facilities.where(cur | prev).groupBy(F.col("agency").alias("org")).agg(
        F.max(cur).alias("has_cur"), F.max(prev).alias("has_prev"),
        F.sum(F.when(cur, to_cents(F.col("total_facilities")))).alias("total"),
        F.sum(F.when(cur, g)).alias("g_cur"), F.sum(F.when(prev, g)).alias("g_prev"))
    zero = F.lit(0).cast("decimal(20,2)")
    return per.select(
        "org", "has_cur", "has_prev",
        F.coalesce("total", zero).alias("total"),
        F.bround(F.coalesce("g_cur", zero), 0).alias("g_cur"),
        F.bround(F.coalesce("g_prev", zero), 0).alias("g_prev"))


def _finding(status, reason, metric, value, text, check_id=None, compared_to=None) -> Column:
    return F.struct(
        F.lit(None).cast("string").alias("mode"), F.lit(check_id).cast("string").alias("check_id"),
        F.lit(metric).alias("metric"), status.alias("status"), reason.cast("string").alias("reason"),
        value.cast("double").alias("value"),
        (compared_to if compared_to is not None else F.lit(None)).cast("double").alias("compared_to"),
        F.lit(None).cast("double").alias("pct_change"), text.alias("description"))


def _whole_facilities() -> Column:
    """A10-032: fail when this year's total facility count is not a whole number."""
    total = F.col("total")
    fail = total != F.floor(total)
    return _finding(F.when(fail, "fail").otherwise("pass"), F.when(fail, "fractional"),
                    "whole_facilities", total,
                    F.when(fail, "total facilities is not a whole number")
                     .otherwise("total facilities is a whole number"), "A10-032")


def _nonzero_facilities() -> Column:
    """Fail when this year's total rounds to zero facilities."""
    fail = F.bround("total", 0) == 0
    return _finding(F.when(fail, "fail").otherwise("pass"), F.when(fail, "zero"),
                    "nonzero_facilities", F.col("total"),
                    F.when(fail, "no maintenance facility reported this year")
                     .otherwise("maintenance facilities reported"))


def _general_facilities() -> Column:
    """Fail when more than one, or no, general-purpose facility is reported this year."""
    g = F.col("g_cur")
    reason = F.when(g > 1, "multiple").when(g == 0, "none")
    return _finding(F.when(reason.isNull(), "pass").otherwise("fail"), reason,
                    "general_facilities", g,
                    F.when(g > 1, "more than one general-purpose facility reported")
                     .when(g == 0, "no general-purpose facility reported")
                     .otherwise("one general-purpose facility reported"))


def _facilities_change() -> Column:
    """A10-033: fail when the general-purpose facility count changed since last year."""
    changed = F.col("g_cur") != F.col("g_prev")
    finding = _finding(F.when(changed, "fail").otherwise("pass"), F.when(changed, "changed"),
                       "facilities_change", F.col("g_cur"),
                       F.when(changed, "general-purpose facility count changed since last year")
                        .otherwise("general-purpose facility count unchanged"), "A10-033",
                       F.col("g_prev"))
    return F.when(F.col("has_cur") & F.col("has_prev"), finding)


FACILITY_CHECKS = {"check_whole_facilities": _whole_facilities, "check_nonzero_facilities": _nonzero_facilities,
                   "check_general_facilities": _general_facilities, "check_facilities_change": _facilities_change}


def facility_findings(agg: DataFrame, checks: Sequence[str] = tuple(FACILITY_CHECKS)) -> DataFrame:
    """Findings of the named checks with a ``check`` column, all from the one row per agency."""
    found = [FACILITY_CHECKS[name]() for name in checks]
    items = [F.when(c.isNotNull(), F.struct(F.lit(name).alias("check"), c.alias("finding"))) for name, c in zip(checks, found)]
    rows = agg.select("org", F.inline(F.array_compact(F.array(*items))))
    return rows.select("check", "org", "finding.*")


def validate_facilities_frames(facilities: DataFrame, this_year: int = THIS_YEAR,
                               last_year: int = LAST_YEAR) -> DataFrame:
    """The four facility findings with a ``check`` column."""
    return facility_findings(agency_facilities(facilities, this_year, last_year))


def _single_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    agg = agency_facilities(read_table(spark, data_dir, "facilities"), THIS_YEAR, LAST_YEAR)
    return as_findings(facility_findings(agg, [name]))


def check_whole_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """A10-032: agencies whose total facility count this year is fractional."""
    return _single_check(spark, data_dir, "check_whole_facilities")


def check_nonzero_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies reporting no maintenance facility this year."""
    return _single_check(spark, data_dir, "check_nonzero_facilities")


def check_general_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies reporting more than one, or no, general-purpose facility this year."""
    return _single_check(spark, data_dir, "check_general_facilities")


def check_facilities_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """A10-033: agencies whose general-purpose facility count changed."""
    return _single_check(spark, data_dir, "check_facilities_change")


def validate_facilities(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """All four A-10 facility findings, stored for the run date."""
    findings = validate_facilities_frames(read_table(spark, data_dir, "facilities"))
    return write_findings_table(findings, f"{run_dir(spark, 'facility-findings')}/findings", run_date)


def prepare_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw A-10 form as labelled single-ownership rows."""
    return prepare(read_table(spark, data_dir, "facilities"))


def facility_ownership_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility row, the count and names of set ownership columns."""
    return ownership_labels(read_table(spark, data_dir, "facilities"))
