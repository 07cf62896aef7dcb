"""Landed report-feed files: nested JSON reports read with their declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import DECLARED_SCHEMAS


def scan_report_json(spark: SparkSession, path: str, array_files: bool = False,
                     schema: str = DECLARED_SCHEMAS["reports"]) -> DataFrame:
    """Read landed report files: JSON lines, or files each holding one JSON array of reports.

    The declared schema keeps the nested sections typed; members the schema
    does not name are ignored rather than failing the read.
    """
    return spark.read.schema(schema).option("multiLine", array_files).json(path)


def parse_report_text(df: DataFrame, column: str, schema: str = DECLARED_SCHEMAS["reports"]) -> Column:
    """A report stored as JSON text in ``column``, parsed into the declared struct."""
    return F.from_json(F.col(column), schema)
