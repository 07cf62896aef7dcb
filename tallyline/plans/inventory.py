"""The vehicle inventory over time, and why a vehicle of the A-30 form isn't active in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.revisions import latest_revision
from ..operators.timeline import numbered_times, unchanged_periods
from ..sources.tables import read_table
from .fleet import vins_unmatched


def vehicle_periods(vehicles: DataFrame) -> DataFrame:
    """Each vehicle's periods of one status in its agency's successive uploads, and how each ended.

    A vehicle listed several times in one upload has the smallest status there. One that leaves and
    returns gets separate rows. Rows without a VIN don't count, but their upload does.
    """
    times = numbered_times(vehicles, "org", "uploaded_at").withColumnRenamed("org", "owner")
    listed = vehicles.where(F.col("vin").isNotNull()).groupBy("org", "vin", "uploaded_at").agg(F.min("status").alias("status"))
    observed = listed.join(times, (F.col("org") == F.col("owner")) & F.col("uploaded_at").eqNullSafe(F.col("at")))
    ended = F.when(F.col("valid_to").isNull(), None).when(F.col("goes_on"), "status_changed").otherwise("removed")
    return unchanged_periods(observed, ["org", "vin"], "status").select("org", "vin", "status", "valid_from", "valid_to", ended.alias("ended"))


def unmatched_reasons(fleet: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Why each A-30 vehicle isn't active in its agency's inventory, and the other agency where it is.

    ``reason`` is the first that holds: ``not_active`` (listed with another status), ``removed`` (only in
    earlier uploads), ``spelling`` (listed with other case or outer spaces), ``other_agency``, ``unknown``.
    """
    def spelled(vin):
        return F.upper(F.trim(vin))

    current = latest_revision(vehicles, ["org"]).where(F.col("vin").isNotNull())
    own = current.groupBy("org", "vin").agg(F.min("status").alias("status"), F.lit(True).alias("listed"))
    ever = vehicles.select("org", "vin").distinct().withColumn("once_listed", F.lit(True))
    alike = current.select("org", spelled("vin").alias("spelled")).distinct().withColumn("spelled_alike", F.lit(True))
    # The smallest and the largest name tell whether an agency other than the vehicle's own lists it.
    anywhere = current.groupBy("vin").agg(F.min("org").alias("first_org"), F.max("org").alias("last_org"),
                                          F.min(F.when(F.col("status") == "Active", F.col("org"))).alias("active_at"))
    rows = (vins_unmatched(fleet, vehicles).select("org", "vin").join(own, ["org", "vin"], "left").join(ever, ["org", "vin"], "left")
            .withColumn("spelled", spelled("vin")).join(alike, ["org", "spelled"], "left").join(anywhere, "vin", "left"))
    reason = (F.when(F.col("listed"), "not_active").when(F.col("once_listed"), "removed").when(F.col("spelled_alike"), "spelling")
              .when((F.col("first_org") != F.col("org")) | (F.col("last_org") != F.col("org")), "other_agency").otherwise("unknown"))
    return rows.select("org", "vin", reason.alias("reason"), F.col("status").alias("listed_status"), "active_at")


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle joined its agency's fleet, changed status and left."""
    return vehicle_periods(read_table(spark, data_dir, "vehicles"))


def explain_unmatched_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reason why each A-30 vehicle isn't active in the inventory."""
    return unmatched_reasons(read_table(spark, data_dir, "fleet"), read_table(spark, data_dir, "vehicles"))
