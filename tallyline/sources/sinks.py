"""Writers: form tables, revision history, findings reports, CSV and JSON-lines extracts.

Every writer takes its target folder as an argument and writes with one
DataFrame write, whatever the number of agencies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import normalized_names


def create_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` with normalized column names as a new Parquet table; fail if it exists.

    Returns the table read back.
    """
    renamed = df.toDF(*normalized_names(df.columns))
    renamed.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_revision(rows: DataFrame, history: str, uploaded_at: dt.datetime,
                    partition_by: str = "fiscal_year") -> None:
    """Stamp ``rows`` with the caller's upload time and append them to the history.

    The history is partitioned by fiscal year; appending adds files to the
    touched partitions and leaves existing files untouched.
    """
    stamped = rows.withColumn("uploaded_at", F.lit(uploaded_at).cast("timestamp_ntz"))
    stamped.write.mode("append").partitionBy(partition_by).parquet(history)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields with commas, quotes or line breaks are quoted, nulls left empty."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


#: What agencies fill in, with types.
RESPONSE_COLUMNS = {"agency_response": "string", "response_date": "date"}


def write_findings_report(findings: DataFrame, root: str, run_date: dt.date,
                          section_col: str = "family") -> None:
    """Publish findings for ``run_date`` partitioned by run date and section.

    Adds blank agency-response columns unless the findings bring answers; rows within a section are written in
    agency order (each file sorted, files covering disjoint agency ranges).
    A rewrite replaces everything stored for the run date, and nothing else.
    """
    blank = [F.lit(None).cast(kind).alias(name) for name, kind in RESPONSE_COLUMNS.items() if name not in findings.columns]
    report = findings.select(F.col(section_col).alias("section"), "*", *blank)
    # Range partitioning splits a large section across tasks, each writing a sorted, disjoint
    # range of agencies, instead of sending a whole section to one task.
    ordered = report.repartitionByRange("section", "org").sortWithinPartitions("section", "org")
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("section").parquet(f"{root}/run_date={run_date.isoformat()}"))


JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def hive_jsonl_path(base: str, table: str) -> str:
    """Folder of a JSON-lines extract: ``<base>__<table>``; partitions go below it."""
    return f"{base.rstrip('/')}__{table}"


def write_jsonl_extract(df: DataFrame, base: str, table: str, run_date: dt.date,
                        run_time: dt.time) -> str:
    """Write gzipped JSON lines under ``<base>__<table>/dt=<date>/ts=<time>/``; refuse empty input.

    A repeated run replaces the extract of the same date and time.
    """
    if df.isEmpty():
        raise ValueError(f"refusing to write an empty extract of {table}")
    path = hive_jsonl_path(base, table)
    # A colon in a partition value is stored as %3A.
    (df.write.mode("overwrite").option("compression", "gzip").option("timestampNTZFormat", JSON_TIMES)
     .json(f"{path}/dt={run_date.isoformat()}/ts={run_time.strftime('%H%%3A%M%%3A%S')}"))
    return path


def write_findings_table(findings: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Store a run's findings under ``root`` partitioned by run date; return that date's rows read back.

    Rewriting a run date replaces that date's findings, also when there are none any more.
    """
    path = f"{root}/run_date={run_date.isoformat()}"
    findings.write.mode("overwrite").parquet(path)
    return findings.sparkSession.read.schema(findings.schema).parquet(path)
