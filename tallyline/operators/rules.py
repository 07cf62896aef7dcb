"""Findings schema and the year-over-year rule tests.

A rule compares one metric of an entity (an agency and mode) this period with
the previous period.  Rules are data: a list of ``PeriodRule`` compiled to
``Column`` expressions, so one aggregation pairs the periods for every rule at
once and the number of scans does not grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import exactly_one, relative_change, round_half_even

FINDINGS_SCHEMA = T.StructType([
    T.StructField("org", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("check_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("compared_to", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("description", T.StringType()),
])
FINDING_COLUMNS = [f.name for f in FINDINGS_SCHEMA.fields]


def as_findings(df: DataFrame) -> DataFrame:
    """Select the findings columns in order, with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FINDINGS_SCHEMA.fields])


@dataclass(frozen=True)
class PeriodRule:
    """One year-over-year test of a metric.

    ``test`` is ``ratio`` (relative change of a possibly undefined ratio) or
    ``level`` (a switch to or from zero, then the ratio branches if a threshold
    is given), or ``missing`` (a blank in a required value in either period,
    read from a ``blank`` flag).  ``report_change`` controls whether
    ``pct_change`` is filled.
    """

    name: str
    metric: str
    test: str
    threshold: float | None
    check_id: str | None
    report_change: bool = True

    def reasons(self) -> list[str | None]:
        """The reason codes this rule can produce; None is a pass."""
        codes: list[str | None] = [None]
        if self.test == "missing":
            return [None, "missing_data"]
        if self.test == "level":
            codes.append("zero_flip")
        codes.append("undefined_ratio")
        if self.threshold is not None:
            codes += ["from_zero", "pct_change"]
        return codes

    def describe(self, reason: str | None) -> str:
        """Message text for a branch, in plain words."""
        label = self.metric.replace("_", " ")
        if self.test == "missing":
            return ("service data has a blank in revenue miles, hours, trips or peak vehicles"
                    if reason == "missing_data" else "service data is complete")
        if reason is None:
            return f"{label} is consistent with last year"
        if reason == "undefined_ratio":
            return f"{label} has a zero denominator this year but not last year"
        if reason == "from_zero":
            return f"{label} was zero last year and is at least {self.threshold:g} this year"
        if reason == "pct_change":
            return f"{label} changed by {round(self.threshold * 100)}% or more from last year"
        if reason == "zero_flip":
            return f"{label} switched to or from zero since last year"
        raise ValueError(reason)


def pair_periods(long: DataFrame, keys: Sequence[str], this_year: int, last_year: int,
                 gate: str = "org") -> DataFrame:
    """Pair each entity's value this period with the previous period.

    ``long`` has ``keys``, ``fiscal_year``, ``metric``, ``value`` (null when not
    finite) and ``unbounded``.  Per (keys, metric) present this period, the
    smallest finite value and whether any value is unbounded, for both periods.
    Entities of a ``gate`` group (an agency) present in only one period are left
    out.  Rows are combined first, so the gate looks at one row per entity.
    """
    year = F.col("fiscal_year")
    cur, prev = year == F.lit(this_year), year == F.lit(last_year)
    g = long.where(cur | prev).groupBy(*keys, "metric").agg(
        F.min(F.when(cur, F.col("value"))).alias("cur_value"),
        F.max(cur & F.col("unbounded")).alias("cur_unbounded"),
        F.max(cur).alias("cur_present"),
        F.min(F.when(prev, F.col("value"))).alias("prev_value"),
        F.max(prev & F.col("unbounded")).alias("prev_unbounded"),
        F.max(prev).alias("prev_present"),
    )
    per_gate = Window.partitionBy(gate)
    both = F.max("cur_present").over(per_gate) & F.max("prev_present").over(per_gate)
    return g.withColumn("_gate", both).where(F.col("_gate") & F.col("cur_present")).drop("_gate")


RULE_SCHEMA = ("metric string, check string, test string, threshold double, check_id string, "
               "report_change boolean")
TEXT_SCHEMA = "t_metric string, t_reason string, description string"


def rule_tables(spark: SparkSession, rules: Sequence[PeriodRule]) -> tuple[DataFrame, DataFrame]:
    """The rules and their message texts as two small tables (one row per rule, per rule branch)."""
    by_metric = {r.metric: r for r in rules}
    if len(by_metric) != len(rules):
        raise ValueError("one rule per metric")
    params = spark.createDataFrame(
        [(r.metric, r.name, r.test, r.threshold, r.check_id, r.report_change) for r in rules], RULE_SCHEMA)
    texts = spark.createDataFrame(
        [(r.metric, code, r.describe(code)) for r in rules for code in r.reasons()], TEXT_SCHEMA)
    return params, texts


def _state(value: Column, unbounded: Column, present: Column | None) -> tuple[Column, Column]:
    """(finite value rounded to cents or null, state) where state is finite/unbounded/undefined."""
    finite = round_half_even(value, 2)
    state = (F.when(value.isNotNull(), F.lit("finite"))
             .when(unbounded, F.lit("unbounded"))
             .otherwise(F.lit("undefined")))
    if present is not None:
        finite = F.when(present, finite).otherwise(F.lit(0.0))
        state = F.when(present, state).otherwise(F.lit("finite"))
    return finite, state


def period_findings(paired: DataFrame, rules: Sequence[PeriodRule], keys: Sequence[str]) -> DataFrame:
    """Apply each rule to the paired rows of its metric; one findings row per entity and rule.

    Branches, first match wins.  Ratio test: this year unbounded against a
    finite prior fails (undefined_ratio); an undefined value on either side or
    an unbounded prior passes; a zero prior fails when ``|cur| >= t``
    (from_zero); otherwise ``|(prev - cur) / prev| >= t`` fails (pct_change).
    Level test: exactly one side rounding to a whole 0 fails (zero_flip); with
    no threshold the rest pass, else the ratio branches follow.  Missing test:
    fails on a blank.  Rule parameters and texts are joined from two broadcast
    tables whose size is the number of rules.
    """
    params, texts = rule_tables(paired.sparkSession, rules)
    has_blank = "blank" in paired.columns
    cur, cur_state = _state(F.col("cur_value"), F.col("cur_unbounded"), None)
    prev, prev_state = _state(F.col("prev_value"), F.col("prev_unbounded"), F.col("prev_present"))
    step = paired.join(F.broadcast(params), "metric").select(
        *keys, "metric", "check", "test", "threshold", "check_id", "report_change",
        (F.col("blank") if has_blank else F.lit(False)).alias("blank"),
        cur.alias("cur"), cur_state.alias("cur_state"), prev.alias("prev"), prev_state.alias("prev_state"))

    c, p, t = F.col("cur"), F.col("prev"), F.col("threshold")
    cur_fin, prev_fin = F.col("cur_state") == "finite", F.col("prev_state") == "finite"
    both_fin = cur_fin & prev_fin
    change = relative_change(c, p)
    missing = F.col("test") == "missing"
    zero_flip = (F.col("test") == "level") & both_fin & exactly_one(F.rint(c) == 0, F.rint(p) == 0)
    reason = (
        F.when(missing, F.when(F.col("blank"), F.lit("missing_data")))
        .when(zero_flip, F.lit("zero_flip"))
        .when((F.col("cur_state") == "unbounded") & prev_fin, F.lit("undefined_ratio"))
        .when((F.col("cur_state") == "undefined") | ~prev_fin | t.isNull(), F.lit(None).cast("string"))
        .when((p == 0) & (F.abs(c) >= t), F.lit("from_zero"))
        .when((p != 0) & (change >= t), F.lit("pct_change"))
    )
    pct = F.when(F.col("report_change") & both_fin & (p != 0) & ~missing, round_half_even(change * 100, 1))
    decided = step.select(
        *keys, "metric", "check", "check_id", reason.alias("reason"),
        F.when(cur_fin & ~missing, c).alias("value"), F.when(prev_fin & ~missing, p).alias("compared_to"),
        pct.alias("pct_change"))
    described = decided.join(F.broadcast(texts), (F.col("metric") == F.col("t_metric"))
                             & F.col("reason").eqNullSafe(F.col("t_reason")), "left")
    return described.select(
        *keys, "metric", "check", "check_id",
        F.when(F.col("reason").isNull(), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        "reason", "value", "compared_to", "pct_change", "description")
