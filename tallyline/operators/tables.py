"""Small table operators used by the jobs and exposed for reuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_labels(df: DataFrame, labels: DataFrame, key: str, label: str, fallback: str) -> DataFrame:
    """Add ``label`` from a keyed lookup table, falling back to ``fallback`` where it has none."""
    lookup = labels.select(F.col(key).alias("_label_key"), F.col(label).alias("_label"))
    joined = df.join(lookup, df[key] == F.col("_label_key"), "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce("_label", fallback).alias(label))


def ratio_column(df: DataFrame, numerator: str, denominator: str, name: str, keys: Sequence[str],
                 operation: str = "sum") -> DataFrame:
    """Add ``name``: the group sum of ``numerator`` over ``keys`` divided by the row's ``denominator``,
    or with ``operation="mean"`` the group means of both; null on a zero denominator.

    Refuses to overwrite an existing column.
    """
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    group = Window.partitionBy(*keys)
    if operation == "sum":
        value = F.try_divide(F.sum(numerator).over(group), F.col(denominator))
    elif operation == "mean":
        value = F.try_divide(F.avg(numerator).over(group), F.avg(denominator).over(group))
    else:
        raise ValueError(operation)
    return df.withColumn(name, value)


def except_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` lacks."""
    return a.select(*keys).distinct().join(b.select(*keys), list(keys), "left_anti")


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean of ``value`` per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order (a report limit, not a sample)."""
    return df.orderBy(*order).limit(k)


def sort_findings(findings: DataFrame) -> DataFrame:
    """Findings ordered by agency, then check and mode, the order agencies read them in."""
    cols = [c for c in ("org", "check", "mode", "metric") if c in findings.columns]
    return findings.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
