"""Feeding the service history from the nested report feed, and comparing the two before the switch.

A report's latest submission holds the agency's rural service rows of one year. Together, the
distinct rows of an agency and year are one revision. It is appended only if it says something
else than the latest stored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import compare_row_sets
from ..operators.joins import roster_semi_join
from ..operators.nested import explode_sections, unwrap_lookup_text
from ..operators.revisions import latest_rows
from ..sources.history import RevisionHistory
from ..sources.tables import read_table
from .feed import MEASURES, modified_pacific
from .ingest import HISTORY_COLUMNS

RURAL = "NTDReportingRR20_Rural"
SERVICE_TYPES = {"Directly Operated": "DO", "Purchased Transportation": "PT"}
KEYS = ["org", "fiscal_year"]
COMPARED = ["mode", *MEASURES.values()]
#: Values closer than this are equal.
TOLERANCE = 0.005


def feed_revisions(reports: DataFrame, roster: DataFrame) -> DataFrame:
    """The distinct service rows of roster agencies in each report's latest submission: ``KEYS`` and ``COMPARED``.

    The mode is written as the stored ones are, such as ``MB - DO``; it is null if the feed gives no
    mode or another type of service.
    """
    timed = reports.select("ReportId", "Organization", "ReportPeriod", RURAL, modified_pacific().alias("_modified"))
    latest = latest_rows(timed, ["ReportId"], "_modified")
    rows = unwrap_lookup_text(explode_sections(latest, [RURAL], ["Organization", "ReportPeriod"]).select("Organization", "ReportPeriod", "item.*"))
    kind = F.lit(None).cast("string")
    for name, code in SERVICE_TYPES.items():
        kind = F.when(F.col("Type") == name, code).otherwise(kind)
    named = rows.select(F.trim("Organization").alias("org"), F.col("ReportPeriod").alias("fiscal_year"), F.concat("Mode", F.lit(" - "), kind).alias("mode"),
                        *[F.col(source).alias(name) for source, name in MEASURES.items()])
    return roster_semi_join(named, roster).distinct()


def stored_revisions(service: DataFrame) -> DataFrame:
    """Each agency-year's latest stored revision, names trimmed and exact repeats removed."""
    named = service.withColumn("org", F.trim("org"))
    return latest_rows(named, KEYS).drop("uploaded_at").distinct()


def feed_history(reports: DataFrame, roster: DataFrame, history: RevisionHistory, run_time: dt.datetime) -> DataFrame:
    """Append the feed's new and changed revisions, stamped with ``run_time``; returns the appended rows.

    A second run with the same feed appends nothing, also after a run that broke off.
    """
    incoming = feed_revisions(reports, roster)
    compared = compare_row_sets(incoming, stored_revisions(history.read()), KEYS, COMPARED)
    changed = compared.where((F.col("n_incoming") > 0) & ~F.col("same")).select(KEYS)
    return history.append(incoming.join(changed, KEYS, "left_semi").select(
        "*", F.lit(None).cast("string").alias("dba"), F.lit(None).cast("double").alias("sponsored_upt"),
        F.lit(run_time).cast("timestamp_ntz").alias("uploaded_at")).select(HISTORY_COLUMNS))


def compare_sources(feed: DataFrame, stored: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per agency-year on both sides, mode and measure: the sum on each side and how they compare.

    ``outcome`` is ``feed_only`` or ``stored_only`` where the other side lacks the mode, else
    ``equal`` or ``different``; a missing value equals only a missing one. A null mode is a mode.
    """
    sides = []
    for side, rows in (("feed", feed), ("stored", stored)):
        sides.append(rows.select(*KEYS, *COMPARED, F.lit(side).alias("side")))
    both = sides[0].union(sides[1])
    # Counted apart from the modes, so that an agency's other modes never meet in one task.
    shared = both.groupBy(KEYS).agg(F.count_distinct("side").alias("n")).where("n = 2").select(KEYS)
    sums = both.groupBy(*KEYS, "mode").agg(
        *[F.bool_or(F.col("side") == s).alias(f"in_{s}") for s in ("feed", "stored")],
        *[F.sum(F.when(F.col("side") == s, F.col(m))).alias(f"{s}_{m}") for s in ("feed", "stored") for m in MEASURES.values()])
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"feed_{m}").alias("feed_value"), F.col(f"stored_{m}").alias("stored_value"))
                              for m in MEASURES.values()]))
    rows = sums.join(shared, KEYS, "left_semi").select(*KEYS, "mode", "in_feed", "in_stored", each)
    a, b = F.col("feed_value"), F.col("stored_value")
    equal = (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) < tolerance, F.lit(False))
    outcome = (F.when(~F.col("in_stored"), "feed_only").when(~F.col("in_feed"), "stored_only").when(equal, "equal").otherwise("different"))
    return rows.select(*KEYS, "mode", "measure", "feed_value", "stored_value", outcome.alias("outcome"))


def reconcile_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report feed against the stored service history, value by value."""
    feed = feed_revisions(read_table(spark, data_dir, "reports"), read_table(spark, data_dir, "roster"))
    return compare_sources(feed, stored_revisions(read_table(spark, data_dir, "service")))
