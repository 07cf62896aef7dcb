"""A stored history of revisions in which only finished appends count."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_or_empty

LOAD = "load_id"


class RevisionHistory:
    """The table below ``path``: its rows, partitioned by fiscal year and load, and a record of finished loads.

    An append first writes its rows, then one line in the record. Readers take only rows of recorded
    loads, so an append that breaks off at any point leaves the table as it was and can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str = "fiscal_year"):
        self.spark, self.rows, self.record = spark, f"{path}/rows", f"{path}/loads"
        self.schema, self.partition_by = T.StructType.fromDDL(schema), partition_by

    def _written(self) -> DataFrame:
        return read_or_empty(self.spark, self.rows, T.StructType([*self.schema.fields, T.StructField(LOAD, T.StringType())]))

    def read(self) -> DataFrame:
        """All rows of finished loads."""
        loads = read_or_empty(self.spark, self.record, f"{LOAD} string")
        # One row for each append: few, and as partition values they spare reading the files of broken ones.
        return self._written().join(F.broadcast(loads), LOAD, "left_semi").select(self.schema.fieldNames())

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows``, which may be computed from the history itself; returns them as stored."""
        load = uuid.uuid4().hex
        named = rows.select(self.schema.fieldNames()).withColumn(LOAD, F.lit(load))
        named.write.mode("append").partitionBy(self.partition_by, LOAD).parquet(self.rows)
        self._record(load)
        return self._written().where(F.col(LOAD) == load).select(self.schema.fieldNames())

    def _record(self, load: str) -> None:
        self.spark.range(1).select(F.lit(load).alias(LOAD)).coalesce(1).write.mode("append").parquet(self.record)
