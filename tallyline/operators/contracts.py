"""Column contracts: inference and validation that report every failure in one pass.

A contract is declared types plus ``Column`` predicates.  Value rules are all
evaluated in one projection: each row yields an array of its failures, which
is exploded, so the table is scanned once however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import skew_join

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def infer(df: DataFrame) -> DataFrame:
    """Per column: type name, nullability, null count and numeric bounds, from one aggregation."""
    aggs, items = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        numeric = isinstance(field.dataType, NUMERIC)
        if numeric:
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
        items.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            (F.col(f"n{i}") > 0).alias("nullable"), F.col(f"n{i}").alias("n_null"),
            (F.col(f"lo{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"hi{i}") if numeric else F.lit(None).cast("double")).alias("max_value")))
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def column_sources(df: DataFrame) -> DataFrame:
    """Per column of a stored table: how many of its files hold a value there, of how many, and the first of them.

    ``df`` is read with the columns of all files, so one that few files brought shows by its count.
    """
    names = df.columns
    file = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    files = df.groupBy(file.alias("_file")).agg(*[F.bool_or(F.col(f"`{c}`").isNotNull()).alias(f"c{i}") for i, c in enumerate(names)])
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled")) for i, c in enumerate(names)]))
    return files.select("_file", cells).groupBy("column_name").agg(
        F.count_if("filled").alias("n_files"), F.count("*").alias("n_all_files"), F.min(F.when(F.col("filled"), F.col("_file"))).alias("first_file"))


@dataclass(frozen=True)
class ValueRule:
    """A rule on one column: ``not_null``, ``in_range`` (inclusive), ``min_value`` or ``equals``."""

    column: str
    check: str
    low: float | None = None
    high: float | None = None
    value: object = None

    def failed(self) -> Column:
        c = F.col(self.column)
        if self.check == "not_null":
            return c.isNull()
        if self.check == "in_range":
            return c.isNotNull() & ~c.between(self.low, self.high)
        if self.check == "min_value":
            return c.isNotNull() & (c < self.low)
        if self.check == "equals":
            return c.isNotNull() & (c != F.lit(self.value))
        raise ValueError(self.check)

    def failure_case(self) -> Column:
        if self.check == "not_null":
            return F.lit(None).cast("string")
        return F.col(self.column).cast("string")


def value_failures(df: DataFrame, rules: Sequence[ValueRule], key: Sequence[str]) -> DataFrame:
    """One row per (row, failed rule): column, check, offending value as text and the row key."""
    failures = F.array_compact(F.array(*[
        F.when(r.failed(), F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check"),
                                    r.failure_case().alias("failure_case")))
        for r in rules]))
    return (df.select(*key, F.explode(failures).alias("_f"))
            .select("_f.column_name", "_f.check", "_f.failure_case", *key))


def duplicate_values(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Every row whose value in one of ``columns`` occurs on two or more rows (nulls ignored).

    Values of all columns are counted in one aggregation over (column, value),
    combined map-side, then joined back to the rows holding them with hot
    values split over several tasks.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = df.select(*carry, F.inline(cells)).where(F.col("value").isNotNull())
    counts = (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2))
    return skew_join(long, counts, ["column_name", "value"], "n").select("column_name", "value", *carry, "n")


def structure_failures(df: DataFrame, declared: dict[str, str], strict: bool = True) -> DataFrame:
    """Missing and (when strict) extra columns, and values not coercible to the declared type."""
    spark = df.sparkSession
    present = set(df.columns)
    fixed = [(c, "missing_column") for c in declared if c not in present]
    if strict:
        fixed += [(c, "extra_column") for c in df.columns if c not in declared]
    schema = "column_name string, failure string, n_rows bigint"
    fixed_df = spark.createDataFrame([(c, f, 0) for c, f in fixed], schema)
    checked = [c for c in declared if c in present]
    if not checked:
        return fixed_df
    bad = [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(declared[c]).isNull()).alias(c)
           for c in checked]
    items = [F.struct(F.lit(c).alias("column_name"), F.lit("not_coercible").alias("failure"),
                      F.col(c).alias("n_rows")) for c in checked]
    coercion = df.agg(*bad).select(F.inline(F.array(*items))).where(F.col("n_rows") > 0)
    return fixed_df.unionByName(coercion)
