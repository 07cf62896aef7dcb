"""Revision history operators.

A revision is every row of one key (an agency, or an agency and year) that
shares one upload stamp.  The latest revision keeps all rows at the greatest
stamp; rows of a key whose stamps are all null (older bulk loads) are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import HOT_KEY_ROWS, skew_join


def _latest_paths(df: DataFrame, keys: Sequence[str], stamp: str,
                  hot_rows: int | None) -> tuple[DataFrame, DataFrame]:
    """Latest rows split in two: (rows of ordinary keys, rows of hot or null keys with ``_salt``).

    One grouped ``max`` per key, combined map-side, also counts each key's rows.
    Ordinary keys join back with a plain equi-join, so the join and a following
    ``distinct`` reuse the aggregate's partitioning by key.  Hot keys (more than
    ``hot_rows`` rows; their list is at most total rows / ``hot_rows`` long and
    is broadcast) and null keys take a salted, null-safe join that spreads each
    key over several tasks.
    """
    latest = df.groupBy(*keys).agg(F.max(stamp).alias("_latest_stamp"), F.count(F.lit(1)).alias("_key_rows"))
    limit = HOT_KEY_ROWS if hot_rows is None else hot_rows
    special = F.col("_key_rows") > F.lit(limit)
    for k in keys:
        special = special | F.col(k).isNull()
    special_keys = F.broadcast(latest.where(special).select(*[F.col(k).alias(f"_x_{k}") for k in keys]))
    on_special = [F.col(k).eqNullSafe(F.col(f"_x_{k}")) for k in keys]
    keep = (F.col(stamp) == F.col("_latest_stamp")) | F.col("_latest_stamp").isNull()

    ordinary = df.join(special_keys, on_special, "left_anti").join(latest.where(~special), list(keys))
    hot = skew_join(df.join(special_keys, on_special, "left_semi"), latest.where(special), keys, "_key_rows",
                    hot_rows=-1, rows_per_task=limit, keep_salt=True)
    return (ordinary.where(keep).select(*df.columns), hot.where(keep).select(*df.columns, "_salt"))


def latest_rows(df: DataFrame, keys: Sequence[str], stamp: str = "uploaded_at",
                hot_rows: int | None = None) -> DataFrame:
    """Rows at the greatest non-null ``stamp`` of each key; all rows of an unstamped key.

    Written as a grouped ``max`` joined back on the key rather than a window, and
    a key holding a large share of the rows is split over several tasks, so it
    never lands whole in one task (see ``_latest_paths``).
    """
    ordinary, hot = _latest_paths(df, keys, stamp, hot_rows)
    return ordinary.unionByName(hot.drop("_salt"))


def latest_revision(df: DataFrame, keys: Sequence[str] = ("org", "fiscal_year"),
                    stamp: str = "uploaded_at", keep_stamp: bool = False, hot_rows: int | None = None) -> DataFrame:
    """Current state of a history table: latest rows per key, exact repeats removed.

    Repeats are removed on each path before the two are stacked: a key's rows
    are all on one path, the ordinary path is already partitioned by key, and
    on the hot path equal rows share a salt, so neither ``distinct`` reshuffles
    the bulk of the rows.
    """
    ordinary, hot = _latest_paths(df, keys, stamp, hot_rows)
    if not keep_stamp:
        ordinary, hot = ordinary.drop(stamp), hot.drop(stamp)
    return ordinary.distinct().unionByName(hot.distinct().drop("_salt"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed; nulls compare equal."""
    return df.distinct()
