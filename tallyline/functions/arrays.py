"""Array column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_array_nulls(arr: Column, filler) -> Column:
    """Make a list safe for stores that reject null elements.

    A null list stays null, a list of only nulls becomes empty, and otherwise
    each null element becomes ``filler``; order and length are kept.
    """
    return (F.when(arr.isNull(), arr)
            .when(F.forall(arr, lambda x: x.isNull()), F.slice(arr, 1, 0))
            .otherwise(F.transform(arr, lambda x: F.coalesce(x, F.lit(filler)))))


def nonzero_labels(columns: list[str]) -> Column:
    """Names of the columns that are set on a row (blank or non-zero), in order."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull() | (F.col(c) != 0), F.lit(c)) for c in columns]))
