"""CSV sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType([T.StructField("org", T.StringType()),
                              T.StructField("ntd_id", T.LongType())])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, index_column: bool = True) -> DataFrame:
    """Read CSV with a header row, quoted fields and an optional leading unnamed index column.

    The header (which carries any byte-order mark) is skipped and the declared
    schema applies by position, so a mark or an unnamed first column never
    leaks into the names; values keep their spaces and non-ASCII letters.
    """
    fields = ([T.StructField("_index", T.StringType())] if index_column else []) + list(schema.fields)
    df = (spark.read.schema(T.StructType(fields)).option("header", True).option("encoding", "UTF-8")
          .option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.drop("_index") if index_column else df


def write_indexed_csv(df: DataFrame, path: str) -> None:
    """Write CSV whose files start with a byte-order mark and a leading unnamed index column.

    The mark is the index column's header, so every part file opens with it,
    as spreadsheet exports do.
    """
    from pyspark.sql import functions as F

    indexed = df.select(F.monotonically_increasing_id().alias("﻿"), *df.columns)
    (indexed.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
