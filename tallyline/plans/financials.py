"""RR-20 financial checks and the new-fleet capital cross-check.

One conditional aggregate per agency over the latest finance revisions feeds
every funding and balance rule; one aggregate per agency of the current
vehicle inventory feeds the capital cross-check.  No roster filter applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exactly_one, is_multiple_of, round_half_even
from ..operators.revisions import latest_revision
from ..operators.rules import as_findings
from ..session import run_dir
from ..sources.sinks import write_findings_table
from ..sources.tables import read_table

THIS_YEAR, LAST_YEAR = 2023, 2022
RUN_DATE = dt.date(2024, 6, 1)
FINANCE_VALUES = ["revenues_expended", "total_expenses", "fare_revenues", "other_direct_funds",
                  "rural_grants", "state_funds", "local_funds", "other_federal_funds"]
# Funding variables tested year over year, in report order.
FUNDING_VARIABLES = ["rural_grants", "other_direct_funds", "fare_revenues"]
# Capital funding sources: every amount column from other directly generated funds onward.
CAPITAL_FUNDING = ["other_direct_funds", "rural_grants", "state_funds", "local_funds",
                   "other_federal_funds"]
# Amounts are added as decimals, so sums do not depend on the order of the rows.
EXACT = "decimal(38,10)"
# Variables whose switch to or from zero is not a finding.
ZERO_FLIP_EXEMPT = {"other_direct_funds"}


def finance_current(finance: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Latest finance revision per (org, fiscal_year), exact repeats removed, numeric nulls as 0."""
    latest = latest_revision(finance.where(F.col("fiscal_year").isin(*years)))
    return latest.na.fill(0.0, subset=FINANCE_VALUES)


def _distinct_amounts(fin: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """Each different amount of a funding variable once per agency and year, as an exact ``amount``.

    Of each column in ``carried`` the least value comes along.  Repeats are combined before the
    shuffle, and no task holds the amounts of a whole agency.
    """
    carried = carried or {}
    amounts = F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).try_cast(EXACT).alias("amount")) for v in FUNDING_VARIABLES]))
    rows = fin.select("org", "fiscal_year", *[c.alias(name) for name, c in carried.items()], amounts)
    return rows.groupBy("org", "fiscal_year", "variable", "amount").agg(F.count("*").alias("n"), *[F.min(name).alias(name) for name in carried])


def funding_sums(finance: DataFrame) -> DataFrame:
    """Per (org, fiscal_year): the sum of the distinct non-null amounts of each funding variable."""
    return _distinct_amounts(latest_revision(finance)).groupBy("org", "fiscal_year").agg(
        *[F.coalesce(F.sum(F.when(F.col("variable") == v, F.col("amount"))).cast("double"), F.lit(0.0)).alias(v) for v in FUNDING_VARIABLES])


def agency_finance(fin: DataFrame, this_year: int, last_year: int) -> DataFrame:
    """One row per agency: presence per year, rounded distinct-sum funding, balance rows."""
    cur, prev = F.col("fiscal_year") == this_year, F.col("fiscal_year") == last_year
    funding = sum((F.col(c) for c in CAPITAL_FUNDING[1:]), F.col(CAPITAL_FUNDING[0]))
    op = F.when(cur & (F.col("kind") == "Operating"), F.struct(F.col("revenues_expended").alias("a"), F.col("total_expenses").alias("b")))
    cap = F.when(cur & (F.col("kind") == "Capital"), F.struct(F.col("total_expenses").alias("a"), funding.alias("b")))
    aggs: list[Column] = [F.max(cur).alias("has_cur"), F.max(prev).alias("has_prev")]
    for v in FUNDING_VARIABLES:
        for year, name in ((cur, "cur"), (prev, "prev")):
            total = F.sum(F.when(year & (F.col("variable") == v), F.col("amount")))
            aggs.append(round_half_even(total.cast("double")).alias(f"{name}_{v}"))
    aggs += [F.min("op").alias("op"), F.min("cap").alias("cap")]
    return _distinct_amounts(fin, {"op": op, "cap": cap}).groupBy("org").agg(*aggs)


def _finding(check: str, metric, status, reason, value, compared_to, description, check_id=None,
             when: Column | None = None) -> Column:
    """One finding of an agency-level rule as a struct, or null when ``when`` is false."""
    item = F.struct(
        F.lit(check).alias("check"), F.col("org").alias("org"), F.lit(None).cast("string").alias("mode"),
        F.lit(check_id).cast("string").alias("check_id"), F.lit(metric).cast("string").alias("metric"),
        status.cast("string").alias("status"), reason.cast("string").alias("reason"),
        value.cast("double").alias("value"), compared_to.cast("double").alias("compared_to"),
        F.lit(None).cast("double").alias("pct_change"), description.cast("string").alias("description"))
    return item if when is None else F.when(when, item)


def required_funding(check: str = "check_required_funding") -> list[Column]:
    """RR20F-070: fail when this year's rural formula grants are 0."""
    cur = F.col("cur_rural_grants")
    fail = cur == 0
    return [_finding(check, "rural_grants", F.when(fail, "fail").otherwise("pass"), F.when(fail, "no_funds"),
                     cur, F.lit(None),
                     F.when(fail, "no rural formula grant funds reported this year")
                      .otherwise("rural formula grant funds reported"), "RR20F-070", F.col("has_cur"))]


def rounded_amount(check: str = "check_rounded_amount") -> list[Column]:
    """Fail when this year's amount is a non-zero multiple of 1000."""
    out = []
    for v in FUNDING_VARIABLES:
        cur = F.col(f"cur_{v}")
        fail = (cur != 0) & is_multiple_of(cur, 1000)
        out.append(_finding(check, v, F.when(fail, "fail").otherwise("pass"), F.when(fail, "rounded"), cur,
                            F.lit(None),
                            F.when(fail, "amount is an exact multiple of 1,000 and may be an estimate")
                             .otherwise("amount is not rounded to thousands"), None, F.col("has_cur")))
    return out


def _repeated(cur: Column, prev: Column) -> Column:
    return (F.abs(cur) == F.abs(prev)) & (cur != 0) & (prev != 0)


def funding_zero_flip(check: str = "check_funding_zero_flip") -> list[Column]:
    """Fail on a switch to or from zero (other directly generated funds exempt), else on a repeat."""
    out = []
    for v in FUNDING_VARIABLES:
        cur, prev = F.col(f"cur_{v}"), F.col(f"prev_{v}")
        flip = exactly_one(cur == 0, prev == 0) & F.lit(v not in ZERO_FLIP_EXEMPT)
        reason = F.when(flip, "zero_flip").when(_repeated(cur, prev), "repeated_amount")
        text = (F.when(flip, "amount switched to or from zero since last year")
                .when(_repeated(cur, prev), "amount equals last year's amount")
                .otherwise("amount changed plausibly since last year"))
        out.append(_finding(check, v, F.when(reason.isNull(), "pass").otherwise("fail"), reason, cur, prev,
                            text, None, F.col("has_cur") & F.col("has_prev")))
    return out


def repeated_amount(check: str = "check_repeated_amount") -> list[Column]:
    """Fail when this year's amount equals last year's in absolute value, both non-zero."""
    out = []
    for v in FUNDING_VARIABLES:
        cur, prev = F.col(f"cur_{v}"), F.col(f"prev_{v}")
        fail = _repeated(cur, prev)
        out.append(_finding(check, v, F.when(fail, "fail").otherwise("pass"), F.when(fail, "repeated_amount"),
                            cur, prev,
                            F.when(fail, "amount equals last year's amount")
                             .otherwise("amount differs from last year"), None,
                            F.col("has_cur") & F.col("has_prev")))
    return out


def _balance(check: str, row: str, metric: str, check_id: str, what: str) -> list[Column]:
    a, b = F.col(f"{row}.a"), F.col(f"{row}.b")
    missing = F.col(row).isNull()
    balanced = round_half_even(a) == round_half_even(b)
    status = F.when(missing, "warning").when(balanced, "pass").otherwise("fail")
    reason = F.when(missing, "missing_row").when(~balanced, "unbalanced")
    text = (F.when(missing, f"no {what} row reported this year")
            .when(balanced, f"{what} totals balance")
            .otherwise(f"{what} totals do not balance"))
    return [_finding(check, metric, status, reason, a, b, text, check_id, F.col("has_cur"))]


def operating_balance(check: str = "check_operating_balance") -> list[Column]:
    """RR20F-001OA: operating revenues expended equal operating expenses by mode."""
    return _balance(check, "op", "operating_balance", "RR20F-001OA", "Operating")


def capital_balance(check: str = "check_capital_balance") -> list[Column]:
    """RR20F-001C: capital expenses by mode equal the sum of capital funding sources."""
    return _balance(check, "cap", "capital_balance", "RR20F-001C", "Capital")


def current_inventory(vehicles: DataFrame) -> DataFrame:
    """Each agency's rows at its greatest upload stamp, exact repeats removed, stamp kept."""
    return latest_revision(vehicles, keys=["org"], keep_stamp=True)


def new_fleet(vehicles: DataFrame, this_year: int) -> DataFrame:
    """Per agency with inventory rows: publicly owned (OOPA) vehicles put in service this year.

    Counts the different rows of the agency's latest upload, or of its unstamped rows if it has no
    other.  Only new vehicles are told apart, all other rows of an upload are combined before the
    shuffle, and no task holds an agency's inventory.
    """
    new = (F.year("in_service_date") == this_year) & F.col("ownership_type").contains("OOPA")
    vehicle = F.struct(*[c for c in vehicles.columns if c not in ("org", "uploaded_at")])
    different = vehicles.select("org", "uploaded_at", F.when(new, vehicle).alias("vehicle")).distinct()
    uploads = different.groupBy("org", "uploaded_at").agg(F.count("vehicle").alias("n_new"))
    unstamped = F.max(F.when(F.col("uploaded_at").isNull(), F.col("n_new")))
    return uploads.groupBy("org").agg(F.coalesce(F.max_by("n_new", "uploaded_at"), unstamped).alias("n_new"))


def new_fleet_capital(check: str = "check_new_fleet_capital") -> list[Column]:
    """RR20F-182: agencies with new public vehicles must report capital expenses.

    Reads ``n_new`` from the inventory counts joined to the agency row; agencies
    without inventory rows (``n_new`` null) get no finding.
    """
    n, cap = F.col("n_new"), F.col("cap.a")
    missing = F.col("cap").isNull()
    status = (F.when(missing, "warning").when((n > 0) & (cap != 0), "pass")
              .when(n > 0, "fail").otherwise("warning"))
    reason = (F.when(missing, "missing_row").when((n > 0) & (cap != 0), None)
              .when(n > 0, "no_capital").otherwise("no_new_fleet"))
    text = (F.when(missing, "no Capital row reported this year")
            .when((n > 0) & (cap != 0), "new public vehicles and capital expenses reported")
            .when(n > 0, "new public vehicles in service but no capital expenses reported")
            .otherwise("no new publicly owned vehicles in service this year"))
    return [_finding(check, "new_fleet_capital", status, reason, n, cap, text, "RR20F-182",
                     F.col("has_cur") & n.isNotNull())]


RULES = {
    "check_required_funding": required_funding,
    "check_rounded_amount": rounded_amount,
    "check_funding_zero_flip": funding_zero_flip,
    "check_repeated_amount": repeated_amount,
    "check_operating_balance": operating_balance,
    "check_capital_balance": capital_balance,
    "check_new_fleet_capital": new_fleet_capital,
}
FINANCIAL_CHECKS = ["check_required_funding", "check_rounded_amount", "check_funding_zero_flip",
                    "check_operating_balance", "check_capital_balance", "check_new_fleet_capital"]


def financial_findings(agg: DataFrame, checks: list[str], fleet_counts: DataFrame | None = None) -> DataFrame:
    """Findings of the named checks, all from one pass over the per-agency rows.

    Each agency row yields an array of finding structs (null where a rule does
    not apply), exploded once, so adding a check adds no scan or shuffle.
    """
    rows = agg.join(fleet_counts, "org", "left") if fleet_counts is not None else agg
    items = [item for name in checks for item in RULES[name](name)]
    return rows.select(F.inline(F.array_compact(F.array(*items))))


def validate_financials_frames(finance: DataFrame, vehicles: DataFrame, this_year: int = THIS_YEAR,
                               last_year: int = LAST_YEAR) -> DataFrame:
    """All financial findings, with a ``check`` column."""
    agg = agency_finance(finance_current(finance, (this_year, last_year)), this_year, last_year)
    return financial_findings(agg, FINANCIAL_CHECKS, new_fleet(vehicles, this_year))


# ---- entry points over a folder of stored tables -------------------------------------------

def _agg(spark: SparkSession, data_dir: str) -> DataFrame:
    fin = finance_current(read_table(spark, data_dir, "finance"), (THIS_YEAR, LAST_YEAR))
    return agency_finance(fin, THIS_YEAR, LAST_YEAR)


def _single(spark: SparkSession, data_dir: str, name: str, fleet_counts: DataFrame | None = None) -> DataFrame:
    return as_findings(financial_findings(_agg(spark, data_dir), [name], fleet_counts))


def check_required_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-070: agencies reporting no rural formula grant funds this year."""
    return _single(spark, data_dir, "check_required_funding")


def check_rounded_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding amounts that are exact multiples of one thousand."""
    return _single(spark, data_dir, "check_rounded_amount")


def check_funding_zero_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding that switched to or from zero, or repeats last year's amount."""
    return _single(spark, data_dir, "check_funding_zero_flip")


def check_repeated_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding equal to last year's amount in absolute value."""
    return _single(spark, data_dir, "check_repeated_amount")


def check_operating_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-001OA: operating revenues expended against operating expenses by mode."""
    return _single(spark, data_dir, "check_operating_balance")


def check_capital_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-001C: capital expenses by mode against the capital funding sources."""
    return _single(spark, data_dir, "check_capital_balance")


def check_new_fleet_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """RR20F-182: new publicly owned vehicles require capital expenses."""
    counts = new_fleet(read_table(spark, data_dir, "vehicles"), THIS_YEAR)
    return _single(spark, data_dir, "check_new_fleet_capital", counts)


def group_sum_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and year, the distinct-amount sum of each funding variable."""
    return funding_sums(read_table(spark, data_dir, "finance"))


def current_vehicle_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's current vehicle inventory: its latest upload without repeats."""
    return current_inventory(read_table(spark, data_dir, "vehicles"))


def validate_financials(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """All RR-20 financial findings for this year, stored for the run date."""
    findings = validate_financials_frames(read_table(spark, data_dir, "finance"),
                                          read_table(spark, data_dir, "vehicles"))
    return write_findings_table(findings, f"{run_dir(spark, 'financial-findings')}/findings", run_date)
