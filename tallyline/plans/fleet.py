"""A-30 fleet cross-checks against the vehicle inventory and RR-20 peak vehicles.

The A-30 form and the inventory are each reduced to distinct (agency, VIN)
keys before any join, and the per-agency totals are aggregated on each side
before they are lined up, so every join is keyed and pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import round_half_even
from ..operators.joins import mark_membership
from ..operators.revisions import latest_revision, latest_rows
from ..operators.rules import as_findings
from ..sources.tables import read_table

THIS_YEAR = 2023
VIN_SCHEMA = T.StructType([T.StructField("org", T.StringType()), T.StructField("vin", T.StringType()),
                           T.StructField("in_inventory", T.StringType())])


def active_inventory_keys(vehicles: DataFrame) -> DataFrame:
    """Distinct (org, vin) with status exactly Active in each agency's latest upload."""
    latest = latest_rows(vehicles, ["org"])
    return (latest.where((F.col("status") == "Active") & F.col("vin").isNotNull())
            .select("org", "vin").distinct())


def vins_full(fleet: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each distinct A-30 (org, vin) with Y when active in that agency's latest inventory, else N."""
    a30 = fleet.select(F.col("organization").alias("org"), "vin")
    flagged = mark_membership(a30, active_inventory_keys(vehicles), ["org", "vin"], "active")
    return flagged.select("org", "vin", F.when(F.col("active"), "Y").otherwise("N").alias("in_inventory"))


def vins_unmatched(fleet: DataFrame, vehicles: DataFrame) -> DataFrame:
    """A-30 vehicles not active in their agency's inventory."""
    return vins_full(fleet, vehicles).where(F.col("in_inventory") == "N")


def modes_without_vehicles(service: DataFrame, vehicles: DataFrame, mode_types: DataFrame,
                           this_year: int = THIS_YEAR) -> DataFrame:
    """Per agency mode with service this year: fail when no active vehicle of a type that suits the mode."""
    ran = F.greatest("vrm", "vrh", "upt", "voms") > 0
    modes = latest_revision(service.where(F.col("fiscal_year") == this_year)).where(ran).select(
        "org", "mode", F.substring_index("mode", " - ", 1).alias("code")).distinct()
    active = latest_revision(vehicles, ["org"], keep_stamp=True).where(F.col("status") == "Active")
    per_type = active.groupBy(F.col("org").alias("owner"), "vehicle_type").agg(F.count(F.lit(1)).alias("n"))
    suited = (per_type.join(mode_types.select("mode_code", "vehicle_type").distinct(), "vehicle_type")
              .groupBy("owner", "mode_code").agg(F.sum("n").alias("n")))
    rows = modes.join(suited, (F.col("org") == F.col("owner")) & (F.col("code") == F.col("mode_code")), "left")
    n, none = F.coalesce("n", F.lit(0)), F.col("n").isNull()
    return as_findings(rows.select(
        "org", "mode", F.lit(None).alias("check_id"), F.lit("matching_vehicles").alias("metric"),
        F.when(none, "fail").otherwise("pass").alias("status"), F.when(none, "no_vehicle").alias("reason"), n.alias("value"),
        F.lit(None).alias("compared_to"), F.lit(None).alias("pct_change"),
        F.when(none, "service was run without an active vehicle of a matching type")
         .otherwise("the inventory has active vehicles of a matching type").alias("description")))


def fleet_totals(fleet: DataFrame, vehicles: DataFrame, service: DataFrame,
                 this_year: int = THIS_YEAR) -> DataFrame:
    """Per agency on both the A-30 and this year's RR-20: A-30, inventory and peak vehicle counts.

    Pass when peak vehicles <= A-30 vehicles <= active inventory; warning when
    the A-30 lists more vehicles than the active inventory; fail otherwise.
    """
    a = (fleet.where(F.col("vin").isNotNull()).groupBy(F.col("organization").alias("org"))
         .agg(F.count_distinct("vin").alias("a")))
    i = active_inventory_keys(vehicles).groupBy("org").agg(F.count(F.lit(1)).alias("i"))
    svc = latest_revision(service.where(F.col("fiscal_year") == this_year))
    v = svc.groupBy("org").agg(F.coalesce(F.sum("voms"), F.lit(0.0)).alias("v"))
    rows = a.join(v, "org").join(i, "org", "left")
    av, iv = F.col("a"), F.coalesce(F.col("i"), F.lit(0))
    vv = round_half_even(F.col("v")).cast("long")
    result = F.when((vv <= av) & (av <= iv), "pass").when(av > iv, "warning").otherwise("fail")
    text = (F.when((vv <= av) & (av <= iv), "peak vehicles <= A-30 vehicles <= active inventory")
            .when(av > iv, "the A-30 lists more vehicles than the active inventory")
            .otherwise("the RR-20 reports more peak vehicles than the A-30 lists"))
    return rows.select("org", av.cast("long").alias("n_a30_vehicles"), vv.alias("n_rr20_voms"),
                       iv.cast("long").alias("n_active_inventory"), result.alias("check_result"),
                       text.alias("description"))


def approx_fleet_counts(fleet: DataFrame, vehicles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct VIN counts per agency: A-30 form and active latest inventory.

    HyperLogLog++ registers are merged map-side, so no per-agency VIN set is
    ever shuffled; a missing side is exactly 0.
    """
    a = (fleet.groupBy(F.col("organization").alias("org"))
         .agg(F.approx_count_distinct("vin", rsd).cast("double").alias("a_est")))
    latest = latest_rows(vehicles, ["org"])
    active_vin = F.when(F.col("status") == "Active", F.col("vin"))
    i = latest.groupBy("org").agg(F.approx_count_distinct(active_vin, rsd).cast("double").alias("i_est"))
    both = a.join(i, "org", "full")
    return both.select("org", F.coalesce("a_est", F.lit(0.0)).alias("a_est"),
                       F.coalesce("i_est", F.lit(0.0)).alias("i_est"))


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "fleet"), read_table(spark, data_dir, "vehicles")


def check_vins_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every A-30 vehicle with whether it is active in its agency's inventory."""
    return vins_full(*_inputs(spark, data_dir))


def check_vins_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-30 vehicles not active in their agency's inventory."""
    return vins_unmatched(*_inputs(spark, data_dir))


def check_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-30, active inventory and RR-20 peak vehicle counts per agency."""
    return fleet_totals(*_inputs(spark, data_dir), read_table(spark, data_dir, "service"))


def approx_fleet_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicle counts per agency, cheap at national scale."""
    return approx_fleet_counts(*_inputs(spark, data_dir))


FLEET_SECTIONS = ("vins_full", "vins_unmatched", "fleet_totals")


def publish_fleet(fleet_rows: DataFrame, vehicles: DataFrame, service: DataFrame, root: str,
                  this_year: int = THIS_YEAR) -> DataFrame:
    """Write the full VIN list, the unmatched VINs and the fleet totals as three sections.

    The VIN list is written once, and the unmatched section is read back from it
    rather than recomputed; an empty section is still written, with its schema.
    Returns the fleet totals read back.
    """
    spark = fleet_rows.sparkSession
    full_path, unmatched_path, totals_path = (f"{root.rstrip('/')}/{s}" for s in FLEET_SECTIONS)
    vins_full(fleet_rows, vehicles).write.mode("errorifexists").parquet(full_path)
    full = spark.read.schema(VIN_SCHEMA).parquet(full_path)
    full.where(F.col("in_inventory") == "N").write.mode("errorifexists").parquet(unmatched_path)
    fleet_totals(fleet_rows, vehicles, service, this_year).write.mode("errorifexists").parquet(totals_path)
    return spark.read.parquet(totals_path)


def validate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the VIN lists and fleet totals; return the totals."""
    from ..session import run_dir

    return publish_fleet(*_inputs(spark, data_dir), read_table(spark, data_dir, "service"),
                         run_dir(spark, "fleet-sections"))


def check_modes_without_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency modes with service but no matching vehicle in the inventory."""
    return modes_without_vehicles(*(read_table(spark, data_dir, t) for t in ("service", "vehicles", "mode_vehicle_types")))
