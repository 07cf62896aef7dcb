"""Set comparison of an agency's rows between two versions.

Rows are compared as distinct sets: order and repeats are ignored, values are
compared exactly and a null equals a null.  The comparison is one grouped pass
over the union of both sides, keyed by the agency and the row itself, instead of
sorting and diffing each agency's frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_row_sets(incoming: DataFrame, stored: DataFrame, keys: Sequence[str],
                     row_cols: Sequence[str]) -> DataFrame:
    """Per key present on either side: ``n_incoming``, ``n_stored`` distinct rows and ``same``.

    ``same`` is true when both distinct row sets are equal.
    """
    cols = [*keys, *row_cols]
    tagged = (incoming.select(*cols).distinct().withColumn("_side", F.lit(1))
              .unionByName(stored.select(*cols).distinct().withColumn("_side", F.lit(2))))
    per_row = tagged.groupBy(*cols).agg(F.bit_or("_side").alias("_sides"))
    return per_row.groupBy(*keys).agg(
        F.count_if(F.col("_sides") != 2).alias("n_incoming"),
        F.count_if(F.col("_sides") != 1).alias("n_stored"),
        F.bool_and(F.col("_sides") == 3).alias("same"),
    )
