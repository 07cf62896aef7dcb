"""Testing the validator against the past: would its checks have caught what reviewers raised?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_reporter_prefix
from ..sources.tables import read_table
from .run import run_findings


def backtest(findings: DataFrame, issues: DataFrame) -> DataFrame:
    """Per check that ``findings`` evaluated: agencies it flagged, agencies reviewers raised it with, and both.

    ``precision`` is the share of flagged agencies with such an issue, ``recall`` the share of raised
    ones that were flagged; null without any. An agency counts once, however many modes fail or
    issues repeat. Raised agencies count whether or not the check evaluated them.
    """
    run = findings.where(F.col("check_id").isNotNull()).select(
        "check_id", "org", F.lit(True).alias("evaluated"), (F.col("status") == "fail").alias("flagged"), F.lit(False).alias("raised"))
    past = issues.where(F.col("check_id").isNotNull()).select(
        "check_id", strip_reporter_prefix(F.col("reporter")).alias("org"), F.lit(False), F.lit(False), F.lit(True))
    agencies = run.union(past).groupBy("check_id", "org").agg(*[F.bool_or(c).alias(c) for c in ("evaluated", "flagged", "raised")])
    counts = agencies.groupBy("check_id").agg(
        F.bool_or("evaluated").alias("evaluated"), F.count_if("flagged").alias("n_flagged"), F.count_if("raised").alias("n_raised"),
        F.count_if(F.col("flagged") & F.col("raised")).alias("n_caught"))
    share = {"precision": "n_flagged", "recall": "n_raised"}
    return counts.where("evaluated").select("check_id", "n_flagged", "n_raised", "n_caught",
                                            *[F.try_divide("n_caught", of).alias(name) for name, of in share.items()])


def backtest_checks(spark: SparkSession, data_dir: str, this_year: int = 2022, last_year: int = 2021) -> DataFrame:
    """The checks of one year's reports, run as of then, against the issues reviewers raised on them."""
    issues = read_table(spark, data_dir, "issues").where(F.col("year") == this_year)
    return backtest(run_findings(spark, data_dir, this_year, last_year), issues)
