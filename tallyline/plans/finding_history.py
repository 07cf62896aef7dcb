"""How the service findings of an agency developed over its resubmissions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import roster_semi_join
from ..operators.timeline import numbered_times, unchanged_periods
from ..sources.tables import read_table
from .service import LAST_YEAR, THIS_YEAR, validate_service_frames

REVISION = ["org", "fiscal_year", "uploaded_at"]


def as_of_each_time(sheet: DataFrame, times: DataFrame) -> DataFrame:
    """The revision that was the latest at each time of its agency; ``org`` becomes the time's ``version``."""
    later = F.lead("uploaded_at").over(Window.partitionBy("org", "fiscal_year").orderBy(F.col("uploaded_at").asc_nulls_first()))
    revisions = sheet.select(REVISION).distinct().withColumn("replaced_at", later)
    began = F.col("uploaded_at").isNull() | (F.col("at") >= F.col("uploaded_at"))
    lasted = F.col("replaced_at").isNull() | F.col("at").isNull() | (F.col("at") < F.col("replaced_at"))
    held = revisions.join(times.select("org", "at", "version"), "org").where(began & lasted).select(
        *[F.col(c).alias(f"of_{c}") for c in REVISION], "version")
    rows = sheet.join(held, [F.col(c).eqNullSafe(F.col(f"of_{c}")) if c == "uploaded_at" else F.col(c) == F.col(f"of_{c}") for c in REVISION])
    return rows.withColumn("org", F.col("version")).select(sheet.columns)


def finding_periods(service: DataFrame, expenses: DataFrame, finance: DataFrame, roster: DataFrame,
                    this_year: int = THIS_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The periods in which each service finding had one status, in times of the agency's own uploads.

    ``valid_from`` is null for what held before any stamped upload, ``valid_to`` for what still holds.
    All times are validated in one pass: an agency at one time counts as an agency of its own.
    """
    sheets = [s.where(F.col("fiscal_year").isin(this_year, last_year)) for s in (service, expenses, finance)]
    stamps = reduce(DataFrame.union, [s.select("org", "uploaded_at").distinct() for s in sheets]).distinct()
    stamps = roster_semi_join(stamps, roster)
    before_any = stamps.select("org", F.lit(None).cast("timestamp_ntz").alias("uploaded_at"))
    times = numbered_times(stamps.union(before_any), "org", "uploaded_at").withColumn("version", F.concat_ws("\n", F.col("step").cast("string"), "org"))
    found = validate_service_frames(*[as_of_each_time(s, times) for s in sheets], times.select(F.col("version").alias("org")),
                                    this_year, last_year)
    observed = found.select("check", "mode", "status", F.col("org").alias("version")).join(times, "version")
    return unchanged_periods(observed, ["check", "org", "mode"], "status").drop("goes_on")


def finding_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each service finding arose, was fixed and came back."""
    return finding_periods(*(read_table(spark, data_dir, t) for t in ("service", "expenses", "finance", "roster")))
