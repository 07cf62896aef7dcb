"""Analytics over the log of past review issues.

Tallies by check, year, reporter and message template, with shares, running
shares and ranks; recovery of each check's trigger threshold from the values
quoted in its messages; and the length of comment threads.  Counting is a
grouped aggregate combined map-side; running shares and ranks go through the
parallel prefix sum of ``operators.running`` over the (much smaller) tally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.text import (count_occurrences, mask_outer, mask_values, numeric_tokens,
                              strip_reporter_prefix, value_tokens)
from ..operators.running import running_totals
from ..sources.tables import read_table

ISSUE_YEARS = (2020, 2021, 2022)
# Prioritized templates: the top ranks plus two chosen further down the list.
TOP_PRIORITY = 21
EXTRA_PRIORITY = (48, 64)


def with_check(issues: DataFrame) -> DataFrame:
    """Issues with a check id (rows without one are not attributable to a check)."""
    return issues.where(F.col("check_id").isNotNull())


def per_year(issues: DataFrame) -> DataFrame:
    """Rows per year, every row counting."""
    return issues.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def pareto(issues: DataFrame) -> DataFrame:
    """Per (check, year): count, check total, share of all issues and running share of checks.

    The running share adds the rounded per-check shares as exact decimals, so it
    need not end at exactly 100.
    """
    kept = with_check(issues)
    per_check_year = kept.groupBy("check_id", "year").agg(F.count(F.lit(1)).alias("n"))
    per_check = per_check_year.groupBy("check_id").agg(F.sum("n").alias("total_issues"))
    ranked = running_totals(per_check, [F.col("total_issues").desc(), F.col("check_id").asc()],
                            ["total_issues"])
    share = round_half_even(F.col("total_issues") * 100.0 / F.col("all_total_issues"), 2)
    with_share = ranked.select("check_id", "total_issues", "position",
                               share.alias("pct_total"),
                               share.cast("decimal(20,2)").alias("_pct_dec"))
    cum = running_totals(with_share, [F.col("position").asc()], ["_pct_dec"], position="_pos2")
    checks = cum.select("check_id", "total_issues", "pct_total",
                        F.col("cum__pct_dec").cast("double").alias("cumulative_pct"))
    return per_check_year.join(checks, "check_id").select(
        "check_id", "year", "n", "total_issues", "pct_total", "cumulative_pct")


def _year_columns(years: Sequence[int]):
    return [F.sum(F.when(F.col("year") == y, F.lit(1))).alias(str(y)) for y in years]


def _row_total(years: Sequence[int]):
    total = None
    for y in years:
        part = F.coalesce(F.col(f"`{y}`"), F.lit(0))
        total = part if total is None else total + part
    return total.cast("long")


def by_check(issues: DataFrame, years: Sequence[int] = ISSUE_YEARS) -> DataFrame:
    """Check-by-year counts (null where none) with a row total."""
    wide = with_check(issues).groupBy("check_id").agg(*_year_columns(years))
    return wide.select("check_id", *[F.col(f"`{y}`").cast("long").alias(str(y)) for y in years],
                       _row_total(years).alias("total"))


def by_agency(issues: DataFrame, years: Sequence[int] = ISSUE_YEARS) -> DataFrame:
    """Reporter-by-year counts with a total and the running share of all issues."""
    wide = with_check(issues).groupBy("reporter").agg(*_year_columns(years))
    wide = wide.select("reporter", *[F.col(f"`{y}`").cast("long").alias(str(y)) for y in years],
                       _row_total(years).alias("total"))
    ranked = running_totals(wide, [F.col("total").desc(), F.col("reporter").asc()], ["total"])
    share = round_half_even(F.col("cum_total") * 100.0 / F.col("all_total"), 1)
    return ranked.select("reporter", *[F.col(f"`{y}`") for y in years], "total",
                         share.alias("cumulative_pct"))


def by_agency_long(issues: DataFrame, years: Sequence[int] = ISSUE_YEARS) -> DataFrame:
    """Per reporter and year, the count (0 where none), with the reporter id prefix removed."""
    wide = with_check(issues).groupBy("reporter").agg(*_year_columns(years))
    cells = [F.struct(F.lit(y).cast("int").alias("year"),
                      F.coalesce(F.col(f"`{y}`"), F.lit(0)).cast("long").alias("n")) for y in years]
    return wide.select("reporter", strip_reporter_prefix(F.col("reporter")).alias("agency"),
                       F.inline(F.array(*cells)))


def template_tally(issues: DataFrame, template) -> DataFrame:
    """Per (check, template): count, share, running share and rank, largest first."""
    tally = (with_check(issues).groupBy("check_id", template(F.col("description")).alias("template"))
             .agg(F.count(F.lit(1)).alias("n")))
    ranked = running_totals(tally, [F.col("n").desc(), F.col("check_id").asc(),
                                    F.col("template").asc()], ["n"], position="rank")
    return ranked.select(
        "check_id", "template", "n",
        round_half_even(F.col("n") * 100.0 / F.col("all_n"), 2).alias("pct_total"),
        round_half_even(F.col("cum_n") * 100.0 / F.col("all_n"), 2).alias("cumulative_pct"),
        "rank")


def prioritized(tally: DataFrame, top: int = TOP_PRIORITY,
                extra: Sequence[int] = EXTRA_PRIORITY) -> DataFrame:
    """Mark the templates to prioritize: the top ranks plus chosen extra ranks."""
    flag = (F.col("rank") <= top) | F.col("rank").isin(*extra)
    return tally.select("rank", "check_id", "template", "n", "pct_total", "cumulative_pct",
                        F.when(flag, "yes").otherwise("no").alias("prioritized"))


def masked(issues: DataFrame) -> DataFrame:
    """Both grouping templates of every message."""
    return issues.select("issue_id", "check_id",
                         mask_values(F.col("description")).alias("template_novalue"),
                         mask_outer(F.col("description")).alias("template_stripped"))


def placeholders(issues: DataFrame) -> DataFrame:
    """Quoted values of every message, the first two numbers and their relative change."""
    tokens = value_tokens(F.col("description"))
    nums = numeric_tokens(tokens)
    cur, prev = F.try_element_at(nums, F.lit(1)), F.try_element_at(nums, F.lit(2))
    percent = F.when(prev != 0, F.try_divide(cur, prev) - 1)
    return issues.select("issue_id", tokens.alias("tokens"), cur.alias("cur"), prev.alias("prev"),
                         percent.alias("percent"))


def trigger_range(issues: DataFrame) -> DataFrame:
    """Per check, the range of relative change between the two quoted numbers of its messages."""
    nums = numeric_tokens(value_tokens(F.col("description")))
    cur, prev = F.try_element_at(nums, F.lit(1)), F.try_element_at(nums, F.lit(2))
    rows = with_check(issues).select(
        "check_id", F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0),
                           F.try_divide(cur, prev) - 1).alias("pct"))
    return rows.groupBy("check_id").agg(
        F.min("pct").alias("min_pct"), F.max("pct").alias("max_pct"),
        F.min(F.abs("pct")).alias("min_abs"), F.max(F.abs("pct")).alias("max_abs"),
        F.count("pct").alias("n_used"), F.count_if(F.col("pct").isNull()).alias("n_skipped"))


def comment_counts(issues: DataFrame) -> DataFrame:
    """Frequency of (number of comments, check, coarse template) over issues with a history."""
    rows = issues.where(F.col("comment_history").isNotNull()).select(
        count_occurrences(F.col("comment_history"), "GMT").cast("int").alias("n_comments"),
        "check_id", mask_outer(F.col("description")).alias("template"))
    return rows.groupBy("n_comments", "check_id", "template").agg(F.count(F.lit(1)).alias("freq"))


def longest_threads(counts: DataFrame) -> DataFrame:
    """Comment-count groups ranked by length of discussion with shares of issues and comments."""
    order = [F.col("n_comments").desc(), F.col("check_id").asc_nulls_last(), F.col("template").asc()]
    ranked = running_totals(counts.withColumn("_nc", F.col("n_comments").cast("long")), order,
                            ["freq", "_nc"], position="rank")

    def pct(num, den):
        return round_half_even(F.try_divide(F.col(num) * 100.0, F.col(den)), 2)

    return ranked.select(
        "n_comments", "check_id", "template", "freq",
        pct("freq", "all_freq").alias("pct_of_issues"), pct("_nc", "all__nc").alias("pct_of_comments"),
        pct("cum__nc", "all__nc").alias("cumpct_comments"), pct("cum_freq", "all_freq").alias("cumpct_issues"),
        "rank")


def heavy_hitters(issues: DataFrame, support: float = 0.01) -> DataFrame:
    """(check, coarse template) pairs holding more than ``support`` of all issues with a check.

    One pass with a sketch of the most frequent items: its size is fixed, and its counts are off
    by a small fraction of the ``support`` asked for.
    """
    key = F.to_json(F.struct("check_id", mask_outer(F.col("description")).alias("template")))
    tracked = int(100 / support)
    top = with_check(issues).agg(F.count(F.lit(1)).alias("all_n"),
                                 F.call_function("approx_top_k", key, F.lit(int(2 / support)), F.lit(tracked)).alias("top"))
    pair = F.from_json("item", "check_id string, template string")
    return (top.select("all_n", F.inline("top")).where(F.col("count") > F.col("all_n") * support)
            .select(pair.alias("pair"), "count")
            .select("pair.check_id", "pair.template", F.col("count").cast("double").alias("n_est")))


def _issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issues")


def issues_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues raised per year."""
    return per_year(_issues(spark, data_dir))


def issues_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check and year, counts with each check's share and running share."""
    return pareto(_issues(spark, data_dir))


def issues_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-by-year issue counts with a total."""
    return by_check(_issues(spark, data_dir))


def issues_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporter-by-year issue counts with a total and running share."""
    return by_agency(_issues(spark, data_dir))


def issues_by_agency_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts per agency and year in long form."""
    return by_agency_long(_issues(spark, data_dir))


def issues_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally by check and value-masked template."""
    return template_tally(_issues(spark, data_dir), mask_values)


def issues_by_template_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally by check and coarse (outer-brace-masked) template."""
    return template_tally(_issues(spark, data_dir), mask_outer)


def issues_prioritized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coarse template tally with the prioritized ranks marked."""
    return prioritized(template_tally(_issues(spark, data_dir), mask_outer))


def issues_trigger_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check, the range of relative change quoted in its messages."""
    return trigger_range(_issues(spark, data_dir))


def issues_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of issues by comment count, check and coarse template."""
    return comment_counts(_issues(spark, data_dir))


def issues_longest_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-count groups ranked by discussion length."""
    return longest_threads(comment_counts(_issues(spark, data_dir)))


def mask_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two grouping templates of each issue message."""
    return masked(_issues(spark, data_dir))


def extract_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quoted values of each issue message and its first two numbers."""
    return placeholders(_issues(spark, data_dir))


def template_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent coarse templates, over 1% of all issues each."""
    return heavy_hitters(_issues(spark, data_dir))


def yearly_mean(issues: DataFrame) -> DataFrame:
    """Per check, the mean number of issues per year over the years it was raised."""
    from ..operators.tables import group_mean

    per_year_counts = with_check(issues).groupBy("check_id", "year").agg(F.count(F.lit(1)).alias("n"))
    return group_mean(per_year_counts, ["check_id"], "n", "mean_per_year")


def issues_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean issues per year of each check."""
    return yearly_mean(_issues(spark, data_dir))
