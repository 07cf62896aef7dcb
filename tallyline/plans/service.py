"""RR-20 service checks: the two-year panel, the five ratios and eight findings.

The panel joins each agency's latest service, expense and fare figures per
mode and kind for this year and last year.  Its rows are reduced to one per
agency, mode and year, both years are paired in one grouped pass, and only then
is there a row for each metric; the rules are applied as one projection.  No
step needs all panel rows of an agency in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_unbounded, safe_ratio
from ..operators.joins import roster_semi_join
from ..operators.revisions import latest_revision
from ..operators.rules import PeriodRule, as_findings, period_findings
from ..session import run_dir
from ..sources.sinks import write_findings_table
from ..sources.tables import read_table

THIS_YEAR, LAST_YEAR = 2023, 2022
RUN_DATE = dt.date(2024, 6, 1)
SERVICE_VALUES = ["vrm", "vrh", "upt", "sponsored_upt", "voms"]
PANEL_VALUES = SERVICE_VALUES + ["mode_expenses", "fare_revenues"]
PANEL_COLUMNS = ["org", "dba", "fiscal_year", "mode", "kind", *PANEL_VALUES]
# Columns whose blank fails the missing-data check (sponsored trips are not tested).
REQUIRED_SERVICE = ["vrm", "vrh", "upt", "voms"]

# The year-over-year service rules: check name, metric, test, threshold, official id.
SERVICE_RULES = [
    PeriodRule("check_cost_per_hour", "cost_per_hr", "ratio", 0.30, "RR20F-005"),
    PeriodRule("check_miles_per_vehicle", "miles_per_veh", "ratio", 0.20, "RR20F-146"),
    PeriodRule("check_revenue_miles", "vrm", "level", 0.30, None),
    PeriodRule("check_fare_per_trip", "fare_rev_per_trip", "ratio", 0.25, None),
    PeriodRule("check_revenue_speed", "rev_speed", "ratio", 0.15, None),
    PeriodRule("check_trips_per_hour", "trips_per_hr", "ratio", 0.30, None),
    PeriodRule("check_vehicles_zero_flip", "voms", "level", None, None, report_change=False),
]
# The missing-data check, run in the same pass as the year-over-year rules.
MISSING_RULE = PeriodRule("check_missing_service", "missing_service", "missing", None, "RR20F-179",
                          report_change=False)
ALL_SERVICE_RULES = [MISSING_RULE, *SERVICE_RULES]
# Run on its own: a run takes one rule for each metric.
FARE_FLIP_RULE = PeriodRule("check_fare_zero_flip", "fare_rev_per_trip", "level", None, None, report_change=False)
RULES_BY_NAME = {r.name: r for r in [*ALL_SERVICE_RULES, FARE_FLIP_RULE]}


def service_panel(service: DataFrame, expenses: DataFrame, finance: DataFrame, roster: DataFrame,
                  this_year: int = THIS_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Two-year panel at (org, dba, fiscal_year, mode, kind), nulls kept.

    This year joins on the DBA too (null matches null, so a DBA that differs
    between sheets drops the row); last year joins without it and takes the
    first non-null DBA of the three sheets.  Both years go through the same
    two joins, the DBA condition applying to this year's rows only.  All joins
    are inner, so rows without a partner drop and several partners multiply rows.
    """
    years = F.col("fiscal_year").isin(this_year, last_year)
    svc = roster_semi_join(latest_revision(service.where(years)), roster)
    exp = latest_revision(expenses.where(years)).select(
        F.col("org").alias("e_org"), F.col("dba").alias("e_dba"), F.col("fiscal_year").alias("e_year"),
        F.col("mode").alias("e_mode"), "kind", "mode_expenses")
    fin = latest_revision(finance.where(years)).select(
        F.col("org").alias("f_org"), F.col("dba").alias("f_dba"), F.col("fiscal_year").alias("f_year"),
        F.col("kind").alias("f_kind"), "fare_revenues")

    last = F.col("fiscal_year") == last_year
    with_exp = svc.join(exp, (F.col("org") == F.col("e_org")) & (F.col("fiscal_year") == F.col("e_year"))
                        & (F.col("mode") == F.col("e_mode"))
                        & (last | F.col("dba").eqNullSafe(F.col("e_dba"))))
    joined = with_exp.join(fin, (F.col("org") == F.col("f_org")) & (F.col("fiscal_year") == F.col("f_year"))
                           & (F.col("kind") == F.col("f_kind"))
                           & (last | F.col("dba").eqNullSafe(F.col("f_dba"))))
    dba = F.when(last, F.coalesce("dba", "e_dba", "f_dba")).otherwise(F.col("dba"))
    return joined.select(*[dba.alias("dba") if c == "dba" else F.col(c) for c in PANEL_COLUMNS])


def operating_rows(panel: DataFrame) -> DataFrame:
    """Panel rows of kind Operating with numeric nulls set to 0."""
    return panel.na.fill(0.0, subset=PANEL_VALUES).where(F.col("kind") == "Operating")


def per_mode() -> Window:
    """Rows of one agency, DBA, mode and year (a null DBA is its own group)."""
    return Window.partitionBy("org", "dba", "mode", "fiscal_year")


def per_agency() -> Window:
    """Rows of one agency, DBA and year."""
    return Window.partitionBy("org", "dba", "fiscal_year")


def ratio_parts(value, vrm_per_mode: Column, fares_per_agency: Column) -> dict[str, tuple[Column, Column]]:
    """Numerator and denominator of each service ratio.

    ``value(name)`` gives a panel value with blanks as 0.  miles_per_veh divides
    the VRM summed over the agency's operating rows of the same (dba, mode,
    year) by the row's VOMS; fare_rev_per_trip divides the fares summed over the
    agency's operating rows of the same (dba, year) by the row's UPT.  The
    agency's fare total repeats on each of its mode rows, so it is counted once
    per mode; the check is defined that way.
    """
    return {
        "cost_per_hr": (value("mode_expenses"), value("vrh")),
        "miles_per_veh": (vrm_per_mode, value("voms")),
        "fare_rev_per_trip": (fares_per_agency, value("upt")),
        "rev_speed": (value("vrm"), value("vrh")),
        "trips_per_hr": (value("upt"), value("vrh")),
    }


def service_metrics(panel: DataFrame) -> DataFrame:
    """Per operating panel row: the five ratios (null on a zero denominator) and an unbounded flag."""
    op = operating_rows(panel).select(
        "*", F.sum("vrm").over(per_mode()).alias("_vrm_per_mode"),
        F.sum("fare_revenues").over(per_agency()).alias("_fares_per_agency"))
    parts = ratio_parts(F.col, F.col("_vrm_per_mode"), F.col("_fares_per_agency"))
    unbounded = F.lit(False)
    for num, den in parts.values():
        unbounded = unbounded | is_unbounded(num, den)
    return op.select("org", "dba", "fiscal_year", "mode",
                     *[safe_ratio(num, den).alias(name) for name, (num, den) in parts.items()],
                     unbounded.alias("unbounded"))


def mode_figures(panel: DataFrame) -> DataFrame:
    """One row per agency, DBA, mode and year with all that the rules need of its panel rows.

    The rules compare the smallest value of each metric, so the rows are combined before the shuffle,
    however many an agency has.  Of a ratio whose numerator is a sum over rows, the smallest value
    lies at one of the two denominators with the extreme reciprocals.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in PANEL_VALUES}
    operating = F.col("kind") == "Operating"
    blank = F.lit(False)
    for c in REQUIRED_SERVICE:
        blank = blank | F.col(c).isNull()
    own = {name: parts for name, parts in ratio_parts(filled.get, None, None).items() if parts[0] is not None}
    aggs = [F.bool_or("operating").alias("operating"), F.bool_or("blank").alias("blank")]
    columns = [operating.alias("operating"), blank.alias("blank")]
    for name, (num, den) in own.items():
        columns += [F.when(operating, safe_ratio(num, den)).alias(name), (operating & is_unbounded(num, den)).alias(f"{name}_unbounded")]
        aggs += [F.min(name).alias(name), F.bool_or(f"{name}_unbounded").alias(f"{name}_unbounded")]
    for name in ("vrm", "fare_revenues", "voms", "upt"):
        columns.append(F.when(operating, filled[name]).alias(name))
    aggs += [F.sum("vrm").alias("vrm_per_mode"), F.sum("fare_revenues").alias("fares_per_mode"), F.min("vrm").alias("vrm"), F.min("voms").alias("voms")]
    for name in ("voms", "upt"):
        place = F.when(F.col(name) != 0, F.struct(1 / F.col(name), F.col(name).alias("value")))
        aggs += [F.min(place).alias(f"{name}_low"), F.max(place).alias(f"{name}_high"), F.bool_or(F.col(name) == 0).alias(f"{name}_zero")]
    return panel.select("org", "dba", "mode", "fiscal_year", *columns).groupBy("org", "dba", "mode", "fiscal_year").agg(*aggs)


def pair_service(panel: DataFrame, rules: list[PeriodRule], this_year: int, last_year: int) -> DataFrame:
    """Both years side by side for the given rules: one row per agency, mode and metric, and one per agency
    for the missing-data check (all kinds, blanks as they are).

    Year-over-year metrics keep agencies with operating rows in both years and modes present this year;
    the missing-data check keeps every agency of the panel.  The few rows that each agency has left are
    brought together once.  A mode stays one row with all its metrics until both years are paired, so
    no task sorts or groups a row for each rule.
    """
    year, operating = F.col("fiscal_year"), F.col("operating")
    rows = (mode_figures(panel).where(year.isin(this_year, last_year)).repartition("org")
            .withColumn("fares_per_agency", F.sum("fares_per_mode").over(per_agency())))
    sides = {"cur": operating & (year == F.lit(this_year)), "prev": operating & (year == F.lit(last_year))}
    shared = {"miles_per_veh": ("vrm_per_mode", "voms"), "fare_rev_per_trip": ("fares_per_agency", "upt")}

    aggs = [F.bool_or("blank").alias("blank"), *[F.bool_or(held).alias(f"{side}_present") for side, held in sides.items()]]
    for metric in [r.metric for r in rules if r.test != "missing"]:
        if metric in shared:
            total, den = shared[metric]
            value = F.least(*[safe_ratio(F.col(total), F.col(f"{den}_{end}.value")) for end in ("low", "high")])
            unbounded = F.col(f"{den}_zero") & is_unbounded(F.col(total), F.lit(0.0))
        else:
            value = F.col(metric)
            unbounded = F.col(f"{metric}_unbounded") if f"{metric}_unbounded" in rows.columns else F.lit(False)
        for side, held in sides.items():
            aggs += [F.min(F.when(held, value)).alias(f"{side}_{metric}"), F.bool_or(held & unbounded).alias(f"{side}_{metric}_unbounded")]

    per_org = Window.partitionBy("org")
    paired = rows.groupBy("org", "mode").agg(*aggs).select(
        "*", (F.max("cur_present").over(per_org) & F.max("prev_present").over(per_org)).alias("both_years"),
        F.max("blank").over(per_org).alias("any_blank"), F.col("mode").eqNullSafe(F.min("mode").over(per_org)).alias("first_mode"))

    def item(metric, mode, blank, figure):
        return F.struct(F.lit(metric).alias("metric"), mode.cast("string").alias("mode"), blank.alias("blank"),
                        F.col("prev_present").alias("prev_present"),
                        *[figure(f"{side}_{metric}").cast("double").alias(f"{side}_value") for side in sides],
                        *[figure(f"{side}_{metric}_unbounded").cast("boolean").alias(f"{side}_unbounded") for side in sides])

    items = [F.when(F.col("first_mode"), item(r.metric, F.lit(None), F.col("any_blank"), lambda _: F.lit(None))) if r.test == "missing"
             else F.when(F.col("both_years") & F.col("cur_present"), item(r.metric, F.col("mode"), F.lit(False), F.col)) for r in rules]
    return paired.select("org", F.inline(F.array_compact(F.array(*items))))


def period_checks(panel: DataFrame, rules: list[PeriodRule], this_year: int = THIS_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Findings of the given service rules, with a ``check`` column, from one pass over the panel."""
    paired = pair_service(panel, rules, this_year, last_year)
    found = period_findings(paired, rules, ["org", "mode"])
    return found.select("check", *as_findings(found).columns)


def missing_service(panel: DataFrame) -> DataFrame:
    """RR20F-179: per agency, fail when any panel row of either year has a blank required value."""
    return as_findings(period_checks(panel, [MISSING_RULE]))


def validate_service_frames(service: DataFrame, expenses: DataFrame, finance: DataFrame,
                            roster: DataFrame, this_year: int = THIS_YEAR,
                            last_year: int = LAST_YEAR) -> DataFrame:
    """All service findings with a ``check`` column naming the check that produced each row."""
    panel = service_panel(service, expenses, finance, roster, this_year, last_year)
    return period_checks(panel, ALL_SERVICE_RULES, this_year, last_year)


# ---- entry points over a folder of stored tables -------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "service"), read_table(spark, data_dir, "expenses"),
            read_table(spark, data_dir, "finance"), read_table(spark, data_dir, "roster"))


def build_service_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-year RR-20 panel the service checks read."""
    return service_panel(*_inputs(spark, data_dir))


def build_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five service ratios on every operating row of the panel."""
    return service_metrics(service_panel(*_inputs(spark, data_dir)))


def _single_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    panel = service_panel(*_inputs(spark, data_dir))
    return as_findings(period_checks(panel, [RULES_BY_NAME[name]]))


def check_missing_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-179: agencies with a blank service value in either year."""
    return missing_service(service_panel(*_inputs(spark, data_dir)))


def check_cost_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-005: operating cost per revenue hour moved 30% or more."""
    return _single_rule(spark, data_dir, "check_cost_per_hour")


def check_miles_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-146: revenue miles per peak vehicle moved 20% or more."""
    return _single_rule(spark, data_dir, "check_miles_per_vehicle")


def check_revenue_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue miles switched to or from zero, or moved 30% or more."""
    return _single_rule(spark, data_dir, "check_revenue_miles")


def check_fare_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare revenue per trip moved 25% or more."""
    return _single_rule(spark, data_dir, "check_fare_per_trip")


def check_revenue_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue speed moved 15% or more."""
    return _single_rule(spark, data_dir, "check_revenue_speed")


def check_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per revenue hour moved 30% or more."""
    return _single_rule(spark, data_dir, "check_trips_per_hour")


def check_vehicles_zero_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak vehicles switched to or from zero."""
    return _single_rule(spark, data_dir, "check_vehicles_zero_flip")


def check_fare_zero_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare revenue per trip switched to or from zero."""
    return _single_rule(spark, data_dir, "check_fare_zero_flip")


def peer_ratios(panel: DataFrame, year: int = THIS_YEAR) -> DataFrame:
    """Each agency mode's service ratios next to those of all agencies that run the mode.

    A group's ratio divides its total numerator by its total denominator.
    """
    names = {"cost_per_hr": ("mode_expenses", "vrh"), "rev_speed": ("vrm", "vrh"), "trips_per_hr": ("upt", "vrh"),
             "miles_per_veh": ("vrm", "voms")}
    columns = ["mode_expenses", "vrm", "vrh", "upt", "voms"]
    rows = panel.where((F.col("kind") == "Operating") & (F.col("fiscal_year") == year))
    own = rows.groupBy("org", "mode").agg(*[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in columns])
    peers = own.groupBy(F.col("mode").alias("of")).agg(*[F.sum(c).alias(f"all_{c}") for c in columns])
    ratios = F.array(*[F.struct(F.lit(m).alias("metric"), safe_ratio(F.col(a), F.col(b)).alias("own"),
                                safe_ratio(F.col(f"all_{a}"), F.col(f"all_{b}")).alias("peers")) for m, (a, b) in names.items()])
    both = own.join(peers, F.col("mode").eqNullSafe(F.col("of"))).select("org", "mode", F.inline(ratios))
    return both.withColumn("relative", safe_ratio(F.col("own"), F.col("peers")))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's service ratios of every agency mode against its peers."""
    return peer_ratios(service_panel(*_inputs(spark, data_dir)))


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each finding between two validations of the same agencies."""
    sides = [frame.select("check", "org", "mode", F.lit(side).alias("side"), "status")
             for side, frame in (("before", before), ("after", after))]
    status = {side: F.max(F.when(F.col("side") == side, F.col("status"))).alias(f"status_{side}") for side in ("before", "after")}
    both = sides[0].unionByName(sides[1]).groupBy("check", "org", "mode").agg(*status.values())
    old, new = F.col("status_before"), F.col("status_after")
    effect = (F.when(old.isNull(), "added").when(new.isNull(), "dropped").when(old == new, F.concat(F.lit("still_"), new))
              .when(new == "pass", "fixed").otherwise("broken"))
    return both.withColumn("effect", effect)


def resubmission_effect(spark: SparkSession, data_dir: str,
                        since: dt.datetime = dt.datetime(2024, 5, 1)) -> DataFrame:
    """What the uploads from ``since`` on changed in the service findings."""
    *forms, roster = _inputs(spark, data_dir)
    earlier = [f.where(F.col("uploaded_at").isNull() | (F.col("uploaded_at") < F.lit(since).cast("timestamp_ntz"))) for f in forms]
    return status_changes(validate_service_frames(*earlier, roster), validate_service_frames(*forms, roster))


def validate_service(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """All RR-20 service findings for this year against last year, stored for the run date."""
    root = f"{run_dir(spark, 'service-findings')}/findings"
    return write_findings_table(validate_service_frames(*_inputs(spark, data_dir)), root, run_date)
