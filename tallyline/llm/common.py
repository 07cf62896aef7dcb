"""What the text operators share: reading documents, word patterns, intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import run_dir

#: How intermediate tables are written: shuffle files go when the action that made them ends, and the
#: driver keeps short descriptions of the plans, also of those that hold a lookup table.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.maxPlanStringLength": "10000"}
WORDS = r"[^\x20\x09-\x0D]+"
#: The column that ``with_row_keys`` adds.
ROW = "__row"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the shared folder and read it back.

    Cuts the lineage: several readers share one computation, a lost executor costs
    no recomputation, and joins see the table's true size. Spark deletes the shuffle files
    behind the table once it is written, not when the driver next collects garbage.
    """
    spark = frame.sparkSession
    path = run_dir(spark, purpose)
    before = {key: spark.conf.get(key, None) for key in WRITING}
    try:
        for key, value in WRITING.items():
            spark.conf.set(key, value)
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def same(left: Column, right: Column) -> Column:
    """Equality that also matches null with null."""
    return left.eqNullSafe(right)


def with_row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds ``ROW``, a long that no other row has and that stays the same when the rows are read again.

    A hash of id and text will do if it is unique. Otherwise the rows are stored with numbers,
    in the order of that hash, so only rows with equal ids and texts can change places.
    """
    rows = docs.withColumn(ROW, F.xxhash64(id_col, text_col))
    if rows.groupBy(ROW).count().where("count > 1").isEmpty():
        return rows
    # The second sort key lets many equal rows spread over tasks.
    rows = rows.withColumn("__nth", F.monotonically_increasing_id()).orderBy(ROW, "__nth").drop("__nth")
    return stored(rows.withColumn(ROW, F.monotonically_increasing_id()), "rows")
