"""Queries over the stored service and inventory history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import roster_semi_join
from ..operators.revisions import distinct_rows, latest_revision
from ..operators.rules import pair_periods
from ..sources.tables import read_table, scan_form_table

THIS_YEAR, LAST_YEAR = 2023, 2022


def paired_values(service: DataFrame, value: str = "vrh", this_year: int = THIS_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Each agency mode's smallest value this year against last year (0 for a new mode)."""
    latest = latest_revision(service.where(F.col("fiscal_year").isin(this_year, last_year)))
    long = latest.select("org", "mode", "fiscal_year", F.lit(value).alias("metric"),
                         F.col(value).alias("value"), F.lit(False).alias("unbounded"))
    paired = pair_periods(long, ["org", "mode"], this_year, last_year)
    return paired.select("org", "mode", F.col("cur_value").alias("cur"),
                         F.when(F.col("prev_present"), F.col("prev_value")).otherwise(F.lit(0.0))
                         .alias("prev"), F.col("prev_present").alias("has_prior"))


def service_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency-year's latest submitted service revision, without repeats."""
    return latest_revision(read_table(spark, data_dir, "service"))


def service_on_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service history rows of roster agencies, names matched after trimming."""
    return roster_semi_join(read_table(spark, data_dir, "service"), read_table(spark, data_dir, "roster"),
                            buckets=16)


def inventory_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle inventory history without exact repeats."""
    return distinct_rows(read_table(spark, data_dir, "vehicles"))


def pair_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue hours per agency mode this year paired with last year."""
    return paired_values(read_table(spark, data_dir, "service"))


def expenses_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored expenses sheet for fiscal year 2022."""
    return scan_form_table(spark, data_dir, "expenses", LAST_YEAR)
