"""Yearly totals over all agencies, and the agency modes that no year-over-year check sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from ..operators.joins import roster_semi_join
from ..operators.revisions import latest_revision
from ..sources.tables import read_table
from .service import LAST_YEAR, THIS_YEAR, service_panel


def yearly_totals(service: DataFrame, expenses: DataFrame, roster: DataFrame) -> DataFrame:
    """Per fiscal year and mode, and with a null mode for all modes: agencies, service, operating cost and ridership change.

    ``upt_change`` compares only agencies that report in both years, so a missing report changes nothing.
    Service and expenses are summed apart, so that neither multiplies the other.
    """
    def with_all_modes(rows: DataFrame, by: list[str], values: list[str]) -> DataFrame:
        # Summed per mode first: only the sums are counted again for all modes.
        sums = [F.sum(v).alias(v) for v in values]
        each = rows.groupBy(*by, "mode").agg(*sums)
        return each.withColumn("mode", F.explode(F.array("mode", F.lit(None)))).groupBy(*by, "mode").agg(*sums)

    own = roster_semi_join(latest_revision(service), roster).withColumn("org", F.trim("org"))
    per_org = with_all_modes(own, ["fiscal_year", "org"], ["vrm", "vrh", "upt"])
    before = F.lag(F.struct("fiscal_year", "upt")).over(Window.partitionBy("org", "mode").orderBy("fiscal_year"))
    compared = per_org.withColumn("before", before).withColumn("both", F.col("before.fiscal_year") == F.col("fiscal_year") - 1)
    served = compared.groupBy("fiscal_year", "mode").agg(
        F.count("*").alias("n_agencies"), *[F.sum(c).alias(c) for c in ("vrm", "vrh", "upt")],
        F.sum(F.when(F.col("both"), F.col("upt"))).alias("upt_now"), F.sum(F.when(F.col("both"), F.col("before.upt"))).alias("upt_before"))
    spent = with_all_modes(roster_semi_join(latest_revision(expenses).where(F.col("kind") == "Operating"), roster),
                           ["fiscal_year"], ["mode_expenses"]).withColumnRenamed("mode_expenses", "operating_expenses")
    # Each side has at most one row per year and mode.
    values = ["n_agencies", "vrm", "vrh", "upt", "operating_expenses", "upt_now", "upt_before"]
    both = served.unionByName(spent, allowMissingColumns=True).groupBy("fiscal_year", "mode").agg(*[F.max(v).alias(v) for v in values])
    return both.select("fiscal_year", "mode", F.coalesce("n_agencies", F.lit(0)).cast("long").alias("n_agencies"), "vrm", "vrh", "upt",
                       "operating_expenses", safe_ratio(F.col("operating_expenses"), F.col("vrh")).alias("cost_per_hr"),
                       (100 * (safe_ratio(F.col("upt_now"), F.col("upt_before")) - 1)).alias("upt_change"))


def modes_left_out(service: DataFrame, expenses: DataFrame, finance: DataFrame, roster: DataFrame,
                   this_year: int = THIS_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Agency modes of either year that the year-over-year service checks don't compare, with the first reason that holds.

    ``not_on_roster``, ``not_this_year``, ``no_expenses``, ``no_finance`` (this year's sheet lacks the mode
    or agency), ``names_differ`` (the sheets name the agency differently) or ``no_last_year``.
    """
    def with_flag(left: DataFrame, right: DataFrame, keys: list[str], flag: str) -> DataFrame:
        return left.join(right.select(*keys).distinct().withColumn(flag, F.lit(True)), keys, "left")

    def operating(sheet: DataFrame) -> DataFrame:
        return latest_revision(sheet.where(F.col("fiscal_year") == this_year)).where(F.col("kind") == "Operating")

    year = F.col("fiscal_year")
    pairs = latest_revision(service.where(year.isin(this_year, last_year))).groupBy("org", "mode").agg(
        F.bool_or(year == this_year).alias("reported")).withColumn("name", F.trim("org"))
    panel = service_panel(service, expenses, finance, roster, this_year, last_year).where(F.col("kind") == "Operating")
    in_panel = panel.groupBy("org", "mode").agg(F.bool_or(year == this_year).alias("joined"), F.bool_or(year == last_year).alias("earlier"))
    in_panel = in_panel.withColumn("has_last_year", F.max("earlier").over(Window.partitionBy("org"))).drop("earlier")
    rows = with_flag(pairs, roster.select(F.trim("org").alias("name")), ["name"], "listed")
    rows = with_flag(with_flag(rows, operating(expenses), ["org", "mode"], "has_expenses"), operating(finance), ["org"], "has_finance")
    rows = rows.join(in_panel, ["org", "mode"], "left")
    compared = F.coalesce(F.col("joined") & F.col("has_last_year"), F.lit(False))
    reason = (F.when(F.col("listed").isNull(), "not_on_roster").when(~F.col("reported"), "not_this_year")
              .when(F.col("has_expenses").isNull(), "no_expenses").when(F.col("has_finance").isNull(), "no_finance")
              .when(~F.coalesce("joined", F.lit(False)), "names_differ").otherwise("no_last_year"))
    return rows.where(~compared).select("org", "mode", reason.alias("reason"))


def statewide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of rural transit service and its cost, by mode and for all modes."""
    return yearly_totals(*(read_table(spark, data_dir, t) for t in ("service", "expenses", "roster")))


def unchecked_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency modes that the year-over-year service checks leave out, and why."""
    return modes_left_out(*(read_table(spark, data_dir, t) for t in ("service", "expenses", "finance", "roster")))
