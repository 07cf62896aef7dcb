"""What was observed at successive times, as periods in which it stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_times(times: DataFrame, owner: str, at: str) -> DataFrame:
    """The distinct times of each owner with ``step``, from 1, and ``next_at``, null for the last.

    A null time comes first. Only the times themselves are ordered, not the rows observed then.
    """
    order = Window.partitionBy(owner).orderBy(F.col(at).asc_nulls_first())
    return times.select(owner, at).distinct().select(
        owner, F.col(at).alias("at"), F.row_number().over(order).alias("step"), F.lead(at).over(order).alias("next_at"))


def unchanged_periods(observed: DataFrame, things: Sequence[str], state: str) -> DataFrame:
    """One row per longest run of successive steps at which a thing was observed in the same state.

    ``observed`` has one row per thing and step, with ``step``, ``at`` and ``next_at``. The result has
    ``valid_from``, ``valid_to`` (the time after the run, null if there is none) and ``goes_on``: whether the
    thing is observed then, in another state. Null things and states equal each other.
    """
    order = Window.partitionBy(*things).orderBy("step")
    goes_on = F.coalesce(F.lag("step").over(order) == F.col("step") - 1, F.lit(False)) & F.col(state).eqNullSafe(F.lag(state).over(order))
    marked = observed.select(
        *things, state, "step", "at", "next_at", (~goes_on).cast("int").alias("_starts"),
        F.coalesce(F.lead("step").over(order) == F.col("step") + 1, F.lit(False)).alias("_seen_next"))
    runs = marked.withColumn("_run", F.sum("_starts").over(order)).groupBy(*things, "_run").agg(
        F.max(state).alias(state), F.min(F.struct("step", "at")).alias("_first"),
        F.max(F.struct("step", "next_at", "_seen_next")).alias("_last"))
    return runs.select(*things, state, F.col("_first.at").alias("valid_from"), F.col("_last.next_at").alias("valid_to"),
                       F.col("_last._seen_next").alias("goes_on"))
