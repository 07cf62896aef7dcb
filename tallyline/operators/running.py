"""Running totals and positions over a total order, computed in parallel.

A running share over a sorted tally is a global prefix sum.  Instead of a
window without partitions (one task for the whole table) the rows are
range-partitioned on the order, summed within each partition, and offset by the
totals of the earlier partitions.  The offsets table has one row per partition,
a bound fixed by the partition count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str],
                   position: str = "position") -> DataFrame:
    """Add ``position`` (1-based), ``cum_<c>`` and ``all_<c>`` for each column in ``sums``.

    ``order`` must be a total order (break every tie) so the result is unique.
    The range-partitioned rows are checkpointed to the shared folder so the
    partition numbers used by both branches are the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = (df.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select("*", F.row_number().over(within).alias("_lpos"),
                          *[F.sum(c).over(upto).alias(f"_lcum_{c}") for c in sums])
    parts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n__pos"),
                                        *[F.sum(c).alias(f"_s_{c}") for c in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_n__pos").over(before), F.lit(0)).alias("_off__pos"),
        *[F.sum(f"_s_{c}").over(before).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_s_{c}").over(everything).alias(f"all_{c}") for c in sums],
    )
    joined = local.join(F.broadcast(offsets), "_part")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off__pos") + F.col("_lpos")).cast("int").alias(position),
        *[(F.coalesce(F.col(f"_off_{c}"), F.lit(0)) + F.col(f"_lcum_{c}")).alias(f"cum_{c}")
          for c in sums],
        *[F.col(f"all_{c}") for c in sums],
    )
    return out
