"""Reading the stored report tables by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_SECTION = ("struct<Data: array<struct<Id: bigint, Mode: struct<Text: string>, Type: struct<Text: string>, "
            "AnnualVehicleRevenueMiles: double, AnnualVehicleRevenueHours: double, "
            "AnnualUnlinkedTrips: double, VehiclesOperatedMaxService: double>>>")

# Declared schemas of the stored report tables, in column order.
DECLARED_SCHEMAS = {
    "roster": "org string, ntd_id bigint",
    "landed_files": "path string, size_bytes bigint, modified_at timestamp_ntz",
    "service_landed": ("source_file string, organization_legal_name string, common_name_acronym_dba string, "
                       "fiscal_year bigint, mode string, annual_vrm double, annual_vrh double, "
                       "annual_upt double, sponsored_upt double, vomx double"),
    "service": ("org string, dba string, fiscal_year bigint, mode string, vrm double, vrh double, upt double, "
                "sponsored_upt double, voms double, uploaded_at timestamp_ntz"),
    "expenses": ("org string, dba string, fiscal_year bigint, mode string, kind string, mode_expenses double, "
                 "uploaded_at timestamp_ntz"),
    "finance": ("org string, dba string, fiscal_year bigint, kind string, revenues_expended double, "
                "total_expenses double, fare_revenues double, other_direct_funds double, rural_grants double, "
                "state_funds double, local_funds double, other_federal_funds double, uploaded_at timestamp_ntz"),
    "vehicles": ("org string, vin string, status string, in_service_date timestamp_ntz, ownership_type string, "
                 "license_plate string, agency_vehicle_id string, category string, vehicle_type string, "
                 "uploaded_at timestamp_ntz"),
    "fleet": ("organization string, vin string, rvi_id string, ada_accessible string, vehicle_type_code string, "
              "funding_source string, avg_estimated_service_years double, avg_expected_service_years bigint, "
              "year_of_manufacture bigint, useful_life_remaining bigint, vehicle_length_ft string, "
              "seating_capacity double, ownership_type string, modes_operated string"),
    "facilities": ("agency string, city string, state string, organization_type string, reporter_type string, "
                   "mode string, tos string, under_200_vehicles double, vehicles_200_to_300 double, "
                   "over_300_vehicles double, heavy_maintenance_facilities double, total_facilities double, "
                   "owned_outright double, leased_under_lease_purchase double, leased_from_public_agency double, "
                   "leased_from_private_entity double, owned_by_service_contractor double, "
                   "provided_by_public_agency double, report_year bigint"),
    "issues": ("issue_id bigint, year int, check_id string, reporter string, description string, "
               "comment_history string, status string, created_at timestamp_ntz"),
    "reports": (f"ReportId bigint, Organization string, ReportPeriod bigint, ReportStatus string, "
                f"ReportLastModifiedDate string, NTDReportingRR20_Rural {_SECTION}, "
                f"NTDReportingRR20_Intercity {_SECTION}, NTDReportingRR20_Urban_Tribal {_SECTION}"),
    "agency_records": ("id string, createdTime timestamp_ntz, fields struct<Name: string, NTD_ID: string, "
                       "Modes: array<string>, VehicleCounts: array<bigint>, "
                       "Contact: struct<Text: string, Email: string>, Notes: string, Active: boolean>"),
}


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``data_dir``.

    Known report tables are read with their declared schema, so no file footer
    is inspected to plan the query and a column that drifts in type fails
    loudly; other tables, or ``declared=False``, have every column that any of
    their files has.  Files that disagree on a column's type fail with its name.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if declared and name in DECLARED_SCHEMAS:
        return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_form_table(spark: SparkSession, data_dir: str, sheet: str, fiscal_year: int) -> DataFrame:
    """One form sheet's stored history for one fiscal year.

    The year filter is pushed into the Parquet scan (and prunes partitions when
    the history is partitioned by ``fiscal_year``).
    """
    from pyspark.sql import functions as F

    return read_table(spark, data_dir, sheet).where(F.col("fiscal_year") == F.lit(fiscal_year))
