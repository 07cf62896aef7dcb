"""What reviewers and agencies work from: briefings, open findings, submission status.

The issue log tells which checks an agency was asked about before, how long answers took and
at which change a check asks; the form tables tell who has submitted what.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.text import VALUE_SLOT_CONTENT, numeric_tokens, strip_reporter_prefix, value_tokens
from ..functions.time import parse_us_time
from ..operators.running import running_totals
from ..operators.tables import attach_labels
from ..sources.tables import read_table
from .feed import modified_pacific
from .issues import with_check
from .run import RUN_COLUMNS, run_findings

THIS_YEAR = 2023
# A quoted value that is a percentage, such as {-67.09}% or {12} percent.
PERCENT_SLOT = VALUE_SLOT_CONTENT + r"(?=%| percent)"
# The time of a comment, such as (5/12/2022 6:10:54 PM GMT).
COMMENT_TIME = r"\(([0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M) GMT\)"
DAY = 86_400_000_000
READING_ORDER = ("org", "check", "mode", "metric")


def short_names(service: DataFrame) -> DataFrame:
    """``agency, label``: the first short name, in binary order, that an agency has used."""
    return service.where(F.col("org").isNotNull()).groupBy(F.col("org").alias("agency")).agg(F.min("dba").alias("label"))


def top_issues(issues: DataFrame, service: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` checks each reporter was asked about most often, with their share of its issues."""
    yearly = with_check(issues).groupBy("reporter", "check_id", "year").agg(F.count("*").alias("n"))
    tally = yearly.groupBy("reporter", "check_id").agg(F.sum("n").alias("n"), F.count("year").alias("n_years"))
    # A reporter has at most one row for each check here.
    own = Window.partitionBy("reporter")
    ranked = tally.select(
        "*", F.row_number().over(own.orderBy(F.desc("n"), "check_id")).alias("rank"),
        round_half_even(F.col("n") * 100.0 / F.sum("n").over(own), 2).alias("pct"),
        strip_reporter_prefix(F.col("reporter")).alias("agency")).where(F.col("rank") <= k)
    return attach_labels(ranked, short_names(service), "agency", "label", "agency").select(
        "reporter", "label", "rank", "check_id", "n", F.col("n_years").cast("int").alias("n_years"), "pct")


def trigger_percent(issues: DataFrame) -> DataFrame:
    """Per check and category, the range of the percentages that its messages quote.

    The category is the first quoted value, if that is a word.
    """
    text = F.col("description")
    first = F.try_element_at(value_tokens(text), F.lit(1))
    word = (F.size(numeric_tokens(F.array(first))) == 0) & ~first.isin("", "N/A")
    percents = numeric_tokens(F.regexp_extract_all(text, F.lit(PERCENT_SLOT), 1))
    rows = with_check(issues).select("check_id", F.when(word, first).alias("category"),
                                     F.try_element_at(percents, F.lit(1)).alias("pct")).where("pct is not null")
    return rows.groupBy("check_id", "category").agg(
        F.min("pct").alias("min_pct"), F.max("pct").alias("max_pct"), F.min(F.abs("pct")).alias("min_abs"),
        F.max(F.abs("pct")).alias("max_abs"), F.count("*").alias("n_used"))


def resolution_time(issues: DataFrame) -> DataFrame:
    """Per check, the days between an issue and its last comment; issues without comments are counted.

    The median is exact, so each check's distinct durations are held in memory.
    """
    times = F.transform(F.regexp_extract_all("comment_history", F.lit(COMMENT_TIME), 1), parse_us_time)
    rows = issues.select("check_id", "created_at", F.array_max(times).alias("last"))
    rows = rows.withColumn("days", F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("last")) / DAY)
    return rows.groupBy("check_id").agg(
        F.count("last").alias("n_issues"), F.count_if(F.col("last").isNull()).alias("n_uncommented"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))


def worklist(findings: DataFrame, issues: DataFrame) -> DataFrame:
    """Open findings in reading order; those that reviewers raised with the agency before are marked."""
    past = with_check(issues).groupBy(strip_reporter_prefix(F.col("reporter")).alias("agency"),
                                      F.col("check_id").alias("raised")).agg(
        F.count("*").alias("n_past"), F.max("year").cast("int").alias("last_raised"))
    open_ = findings.where(F.col("status").isin("fail", "warning")).select(
        *READING_ORDER, *[c for c in RUN_COLUMNS if c not in ("family", *READING_ORDER)])
    marked = open_.join(past, (F.col("org") == F.col("agency")) & (F.col("check_id") == F.col("raised")), "left")
    marked = marked.select(*open_.columns, F.coalesce("n_past", F.lit(0)).alias("n_past"), "last_raised",
                           F.col("n_past").isNotNull().alias("recurring"))
    placed = running_totals(marked, [F.col(c).asc_nulls_first() for c in READING_ORDER], [])
    return placed.select(F.col("position").cast("long").alias("position"), *marked.columns).orderBy("position")


def form_status(roster: DataFrame, service: DataFrame, fleet: DataFrame, facilities: DataFrame, vehicles: DataFrame,
                reports: DataFrame, year: int = THIS_YEAR) -> DataFrame:
    """Per agency on the roster or with any form: which of the year's four forms are in.

    One aggregate over the names in all tables. Rows without a name belong to no agency.
    """
    modified, status = modified_pacific(), F.col("ReportStatus")
    feed = F.struct(modified.isNull().alias("undated"), (-F.unix_micros(modified.cast("timestamp"))).alias("age"),
                    status.isNull().alias("blank"), status.alias("status"))
    this_year = F.col("fiscal_year") == year
    parts = [
        roster.select(F.col("org"), F.lit(True).alias("on_roster"), "ntd_id"),
        service.select("org", F.when(this_year, True).alias("has_rr20"), F.col("dba").alias("label")),
        fleet.select(F.col("organization").alias("org"), F.lit(True).alias("has_a30")),
        facilities.where(F.col("report_year") == year).select(F.col("agency").alias("org"), F.lit(True).alias("has_a10")),
        vehicles.select("org", F.lit(True).alias("has_inventory")),
        reports.where(F.col("ReportPeriod") == year).select(F.col("Organization").alias("org"), feed.alias("feed")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn("org", F.trim("org"))
    forms = ["has_rr20", "has_a30", "has_a10", "has_inventory"]
    flags = [F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ["on_roster", *forms]]
    per = rows.where(F.col("org").isNotNull()).groupBy("org").agg(
        *flags, F.min("ntd_id").alias("ntd_id"), F.min("label").alias("label"), F.min("feed").alias("feed"))
    n_missing = sum((F.when(F.col(c), 0).otherwise(1) for c in forms), F.lit(0))
    return per.where(reduce(lambda a, b: a | b, map(F.col, ["on_roster", *forms]))).select(
        "org", "ntd_id", F.coalesce("label", "org").alias("label"), "on_roster", *forms,
        n_missing.cast("int").alias("n_missing"), F.col("feed.status").alias("feed_status"))


def agency_top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks raised most often with each agency."""
    return top_issues(read_table(spark, data_dir, "issues"), read_table(spark, data_dir, "service"))


def issues_trigger_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The percentages at which checks ask, as their messages quote them."""
    return trigger_percent(read_table(spark, data_dir, "issues"))


def issues_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an issue to its last comment, by check."""
    return resolution_time(read_table(spark, data_dir, "issues"))


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's open findings, with what was raised before."""
    return worklist(run_findings(spark, data_dir), read_table(spark, data_dir, "issues"))


def submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's submitted and missing forms of this year."""
    names = ("roster", "service", "fleet", "facilities", "vehicles", "reports")
    return form_status(*(read_table(spark, data_dir, name) for name in names))
