"""A full validation run: every findings family in one table, and what is built on it.

``run_findings`` unions the service, financial and facility findings with a
``family`` column.  The summary, the per-agency scorecard, the CSV export and
the dated findings report all read that one table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import round_half_even
from ..functions.text import strip_reporter_prefix
from ..operators.rules import FINDINGS_SCHEMA
from ..session import run_dir
from ..sources.sinks import read_csv, write_csv, write_findings_report, write_findings_table
from ..sources.tables import read_table
from .facilities import validate_facilities_frames
from .financials import validate_financials_frames
from .service import service_metrics, service_panel, validate_service_frames

THIS_YEAR, LAST_YEAR = 2023, 2022
RUN_SCHEMA = T.StructType([T.StructField("family", T.StringType()), T.StructField("check", T.StringType()),
                           *FINDINGS_SCHEMA.fields])
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]


def findings_from(read: Callable[[str], DataFrame], this_year: int = THIS_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Every findings-producing family over the tables that ``read`` gives by name, with ``family`` and ``check``."""
    families = [
        ("service", validate_service_frames(read("service"), read("expenses"), read("finance"),
                                            read("roster"), this_year, last_year)),
        ("financial", validate_financials_frames(read("finance"), read("vehicles"), this_year, last_year)),
        ("facilities", validate_facilities_frames(read("facilities"), this_year, last_year)),
    ]
    out = None
    for family, frame in families:
        part = frame.select(F.lit(family).alias("family"), *[c for c in RUN_COLUMNS if c != "family"])
        out = part if out is None else out.unionByName(part)
    return out


def run_findings(spark: SparkSession, data_dir: str, this_year: int = THIS_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """Every findings-producing family for the report year."""
    return findings_from(partial(read_table, spark, data_dir), this_year, last_year)


def summary(findings: DataFrame) -> DataFrame:
    """Per (check, status): count and share within the check."""
    per = findings.groupBy("check", "status").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("check").agg(F.sum("n").alias("_all"))
    return per.join(totals, "check").select(
        "check", "status", "n", round_half_even(F.col("n") * 100.0 / F.col("_all"), 2).alias("pct"))


def scorecard(findings: DataFrame, issues: DataFrame) -> DataFrame:
    """Per agency: this run's fails, warnings and passes next to its past review issues."""
    run = findings.groupBy("org").agg(
        F.count_if(F.col("status") == "fail").alias("n_fail"),
        F.count_if(F.col("status") == "warning").alias("n_warning"),
        F.count_if(F.col("status") == "pass").alias("n_pass"))
    past = (issues.select(strip_reporter_prefix(F.col("reporter")).alias("org"))
            .groupBy("org").agg(F.count(F.lit(1)).alias("n_past_issues")))
    both = run.join(past, "org", "full")
    return both.select("org", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ["n_fail", "n_warning", "n_pass", "n_past_issues"]])


def cost_quantiles(metrics: DataFrame, this_year: int = THIS_YEAR, accuracy: int = 10000) -> DataFrame:
    """Per mode, approximate quartiles of this year's finite cost per revenue hour.

    ``percentile_approx`` keeps a bounded quantile sketch per mode and merges
    the sketches map-side; the rank error is at most ``1 / accuracy`` of n.
    """
    values = metrics.where((F.col("fiscal_year") == this_year) & F.col("cost_per_hr").isNotNull())
    q = F.percentile_approx("cost_per_hr", [0.25, 0.5, 0.75], accuracy)
    per = values.groupBy("mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("mode", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def validation_run_all(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Every findings family for the report year in one table, stored for the run date."""
    root = f"{run_dir(spark, 'run-findings')}/findings"
    return write_findings_table(run_findings(spark, data_dir), root, run_date)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of findings by check and status."""
    return summary(run_findings(spark, data_dir))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, this run's outcomes next to its past review issues."""
    return scorecard(run_findings(spark, data_dir), read_table(spark, data_dir, "issues"))


def cost_per_hour_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer quartiles of operating cost per revenue hour by mode."""
    def read(name):
        return read_table(spark, data_dir, name)

    panel = service_panel(read("service"), read("expenses"), read("finance"), read("roster"))
    return cost_quantiles(service_metrics(panel))


def export_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run's findings as CSV with a header and return them read back."""
    path = f"{run_dir(spark, 'findings-csv')}/findings"
    write_csv(run_findings(spark, data_dir), path)
    return read_csv(spark, path, RUN_SCHEMA)


def publish_findings_report(spark: SparkSession, data_dir: str,
                            run_date: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Publish the run's findings as a dated report in sections and return it read back."""
    root = f"{run_dir(spark, 'findings-report')}/report"
    write_findings_report(run_findings(spark, data_dir), root, run_date)
    stored = T.StructType([*RUN_SCHEMA.fields, *[T.StructField(c, t()) for c, t in {
        "agency_response": T.StringType, "response_date": T.DateType, "section": T.StringType, "run_date": T.DateType}.items()]])
    back = spark.read.schema(stored).parquet(root).where(F.col("run_date") == F.lit(run_date))
    return back.select("run_date", "section", *[c for c in RUN_COLUMNS if c != "family"],
                       "agency_response", "response_date")
