"""The nested RR-20 report feed and the hosted agency-records extract.

Reports arrive as records with header fields and three sections, each holding
a ``Data`` list of service rows whose mode and type are lookup objects with a
``Text`` member.  The jobs flatten them, count section rows, parse the
modification time, keep each report's latest submission and compare the fields
present between report periods.  Hosted records get their lists made safe and
their nested fields lifted to columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import fill_array_nulls
from ..functions.time import PACIFIC, iso_with_offset, parse_us_time, to_zone
from ..operators.nested import explode_sections, flatten_structs, present_paths, unwrap_lookup_text
from ..operators.revisions import latest_rows
from ..sources.tables import read_table

SECTIONS = ["NTDReportingRR20_Rural", "NTDReportingRR20_Intercity", "NTDReportingRR20_Urban_Tribal"]
HEADER = ["ReportId", "Organization", "ReportPeriod", "ReportStatus", "ReportLastModifiedDate"]

MEASURES = {"AnnualVehicleRevenueMiles": "vrm", "AnnualVehicleRevenueHours": "vrh", "AnnualUnlinkedTrips": "upt",
            "VehiclesOperatedMaxService": "voms"}
FLAT_COLUMNS = [*HEADER, "section", "position", "row_id", "mode", "type", *MEASURES.values()]


def flatten(reports: DataFrame) -> DataFrame:
    """One row per service row of each section, lookup objects reduced to their text.

    Members of the section rows beyond the declared ones follow under their own names.
    """
    rows = explode_sections(reports, SECTIONS, HEADER).select(*HEADER, "section", "position", "item.*")
    flat = unwrap_lookup_text(rows)
    declared = {"section", "position", "Id", "Mode", "Type", *MEASURES, *HEADER}
    more = [F.col(f"`{c}`") for c in flat.columns if c not in declared]
    return flat.select(
        *HEADER, "section", F.col("position").cast("int").alias("position"), F.col("Id").alias("row_id"),
        F.col("Mode").alias("mode"), F.col("Type").alias("type"),
        *[F.col(c).alias(name) for c, name in MEASURES.items()], *more)


def modified_pacific(source_zone: str = "UTC"):
    """The modification time as Pacific wall-clock time."""
    return to_zone(parse_us_time(F.col("ReportLastModifiedDate")), source_zone, PACIFIC)


def report_times(reports: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Parsed modification times in Pacific time, also as ISO 8601 text with the offset."""
    parsed = parse_us_time(F.col("ReportLastModifiedDate"))
    local = to_zone(parsed, source_zone, PACIFIC)
    source = to_zone(parsed, source_zone, "UTC")
    return reports.select("ReportId", "ReportLastModifiedDate", local.alias("modified_pacific"),
                          iso_with_offset(local, source).alias("modified_iso"))


def section_counts(reports: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """One row per report: header, parsed time and the row count of each section."""
    counts = [F.when(F.col(s).getField("Data").isNull(), F.lit(0)).otherwise(
        F.size(F.col(s).getField("Data"))).cast("int").alias(n)
        for s, n in zip(SECTIONS, ["n_rural", "n_intercity", "n_urban_tribal"])]
    return reports.select("ReportId", "Organization", "ReportPeriod", "ReportStatus",
                          modified_pacific(source_zone).alias("modified_pacific"), *counts)


def latest_submission(reports: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Each report's submissions at its greatest parsed modification time (all if none parse)."""
    timed = reports.select("ReportId", "Organization", "ReportPeriod", "ReportStatus",
                           modified_pacific(source_zone).alias("modified_pacific"))
    return latest_rows(timed, ["ReportId"], "modified_pacific")


def schema_drift_paths(reports: DataFrame, first: int = 2022, second: int = 2023) -> DataFrame:
    """Field paths with a value in exactly one of two report periods."""
    flags = present_paths(reports.where(F.col("ReportPeriod").isin(first, second)), SECTIONS,
                          "ReportPeriod")
    per_path = flags.groupBy("path").agg(
        F.max(F.when(F.col("ReportPeriod") == first, F.col("present"))).alias("_a"),
        F.max(F.when(F.col("ReportPeriod") == second, F.col("present"))).alias("_b"))
    a, b = F.coalesce("_a", F.lit(False)), F.coalesce("_b", F.lit(False))
    return per_path.where(a != b).select(
        "path", F.when(a, F.lit(first)).otherwise(F.lit(second)).cast("long").alias("present_in"),
        F.when(a, F.lit(second)).otherwise(F.lit(first)).cast("long").alias("absent_in"))


def safe_lists(records: DataFrame) -> DataFrame:
    """Hosted records with null list elements replaced and all-null lists emptied."""
    fields = F.col("fields")
    return records.withColumn("fields", fields.withField(
        "Modes", fill_array_nulls(fields.getField("Modes"), "")).withField(
        "VehicleCounts", fill_array_nulls(fields.getField("VehicleCounts"), -1)))


def record_lists(records: DataFrame) -> DataFrame:
    """The two safe lists of each hosted record."""
    fields = F.col("fields")
    return records.select("id", fill_array_nulls(fields.getField("Modes"), "").alias("modes"),
                          fill_array_nulls(fields.getField("VehicleCounts"), -1)
                          .cast("array<bigint>").alias("vehicle_counts"))


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the nested report feed as one row per section service row; return its declared columns."""
    from ..session import run_dir

    path = f"{run_dir(spark, 'flat-reports')}/rows"
    flat = flatten(read_table(spark, data_dir, "reports", declared=False))
    flat.write.parquet(path)
    return spark.read.schema(flat.schema).parquet(path).select(*FLAT_COLUMNS)


def report_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per report with section row counts."""
    return section_counts(read_table(spark, data_dir, "reports"))


def parse_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report modification times in Pacific time."""
    return report_times(read_table(spark, data_dir, "reports"))


def latest_report_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's latest submission."""
    return latest_submission(read_table(spark, data_dir, "reports"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields present in one period and absent in the other."""
    return schema_drift_paths(read_table(spark, data_dir, "reports", declared=False))


def fill_record_array_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosted records' lists made safe for stores rejecting null elements."""
    return record_lists(read_table(spark, data_dir, "agency_records"))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosted records with nested fields lifted to columns."""
    return flatten_structs(read_table(spark, data_dir, "agency_records", declared=False))


def export_records(records: DataFrame, base: str, run_date, run_time) -> DataFrame:
    """Write the hosted records, lists made safe, as gzipped JSON lines; return them read back."""
    from ..sources.sinks import JSON_TIMES, write_jsonl_extract

    safe = safe_lists(records)
    path = write_jsonl_extract(safe, base, "agency_records", run_date, run_time)
    from pyspark.sql import types as T

    schema = T.StructType([*records.schema.fields, T.StructField("dt", T.StringType()),
                           T.StructField("ts", T.StringType())])
    back = records.sparkSession.read.schema(schema).option("timestampNTZFormat", JSON_TIMES).json(path)
    this_run = (F.col("dt") == run_date.isoformat()) & (F.col("ts") == run_time.strftime("%H:%M:%S"))
    return back.where(this_run).select(*records.columns)


def export_records_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hosted agency records as gzipped JSON lines and read them back."""
    import datetime as dt

    from ..session import run_dir

    base = f"{run_dir(spark, 'records-extract')}/hosted"
    return export_records(read_table(spark, data_dir, "agency_records", declared=False), base,
                          dt.date(2024, 6, 1), dt.time(12, 0, 0))
