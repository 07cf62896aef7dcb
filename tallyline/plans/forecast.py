"""Which checks reviewers will raise with each agency next, from the issues of two past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: The two years to learn from, the later one last.
LEARNED = (2020, 2021)


def issue_chances(issues: DataFrame, years: tuple[int, int] = LEARNED) -> DataFrame:
    """The chance that each check is raised with each reporter in the year after ``years``.

    Each reporter has its own chance for a check, spread around the check's share of reporters in the
    later year (a beta distribution). How widely is learned from all checks: if a check is raised twice
    with the same reporters more often than by accident, a reporter's own past counts for more.
    """
    year = F.col("year")
    raised = issues.where(F.col("check_id").isNotNull() & year.isin(*years)).groupBy("reporter", "check_id").agg(
        *[F.bool_or(year == y).cast("int").alias(name) for name, y in zip(("first", "second"), years)])
    reporters = raised.select("reporter").distinct()
    n = reporters.agg(F.count("*").cast("double")).scalar()

    def share(times):
        return (F.sum(times) + 0.5) / (n + 1)

    per_check = raised.groupBy("check_id").agg(share("first").alias("p"), share("second").alias("q"),
                                               (F.sum(F.col("first") * F.col("second")) / n).alias("both"))
    p, q = F.col("p"), F.col("q")
    likeness = F.sum(F.col("both") - p * q) / F.sum(F.sqrt(p * (1 - p) * q * (1 - q)))
    # One entry for each check of the review: some dozens, however many issues there are.
    checks = per_check.agg(F.collect_list(F.struct("check_id", "q")).alias("checks"),
                           F.greatest(F.lit(0.0), F.least(F.lit(0.95), likeness)).alias("likeness"))
    known = checks.select(F.transform("checks", lambda c: F.struct(c["check_id"].alias("check_id"), c["q"].alias("q"),
                                                                   F.col("likeness").alias("likeness")))).scalar()
    every = reporters.select("reporter", known.alias("checks")).select("reporter", F.inline("checks"))
    times = F.coalesce(F.col("first") + F.col("second"), F.lit(0))
    chance = (F.col("q") * (1 - F.col("likeness")) + times * F.col("likeness")) / (1 + F.col("likeness"))
    rows = every.join(raised, ["reporter", "check_id"], "left").select("reporter", "check_id", chance.alias("probability"))
    order = Window.partitionBy("reporter").orderBy(F.desc("probability"), "check_id")
    return rows.withColumn("rank", F.row_number().over(order))


def forecast_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks that each reporter should expect in the coming review, likeliest first."""
    return issue_chances(read_table(spark, data_dir, "issues"))
