"""Join helpers: roster filtering, membership flags and null-safe keyed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_semi_join(df: DataFrame, roster: DataFrame, name_col: str = "org",
                     roster_col: str = "org", buckets: int = 1) -> DataFrame:
    """Rows of ``df`` whose trimmed name is a trimmed roster name.

    A semi join never repeats a row, however many roster entries match.  For
    rows not yet reduced per agency (a raw history), pass ``buckets`` > 1: the
    roster, one row per agency, is replicated once per salt and each ``df`` row
    is salted by a deterministic hash of the row, so an agency holding a large
    share of the rows is matched by ``buckets`` tasks instead of one when the
    roster is too large to broadcast.
    """
    if buckets <= 1:
        names = roster.select(F.trim(F.col(roster_col)).alias("_roster_name"))
        return df.join(names, F.trim(df[name_col]) == F.col("_roster_name"), "left_semi")
    names = (roster.select(F.trim(F.col(roster_col)).alias("_roster_name")).distinct()
             .withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)).cast("int"))
    cond = (F.trim(F.col(name_col)) == F.col("_roster_name")) & (F.col("_salt") == F.col("_salt_r"))
    return salted.join(names, cond, "left_semi").drop("_salt")


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
               null_safe: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Join on ``keys`` keeping one copy of each key column (the left one).

    Keys in ``null_safe`` match null to null.
    """
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) if k in null_safe else F.col(k) == F.col(f"_r_{k}")
            for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def mark_membership(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    flag: str = "present") -> DataFrame:
    """Each distinct left key with a flag telling whether the right side has it."""
    left_keys = left.select(*keys).distinct()
    right_keys = right.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = keyed_join(left_keys, right_keys, keys, how="left")
    return joined.select(*keys, F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def anti_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``."""
    return left.join(right.select(*keys), list(keys), "left_anti")


# A key with more rows than this is split over several tasks of about so many rows.
HOT_KEY_ROWS = 100_000


def skew_join(big: DataFrame, small: DataFrame, keys: Sequence[str], rows_col: str, how: str = "inner",
              hot_rows: int = HOT_KEY_ROWS, rows_per_task: int = HOT_KEY_ROWS, keep_salt: bool = False) -> DataFrame:
    """Join a large table to a table with one row per key, splitting hot keys into parts of about ``rows_per_task`` rows.

    ``small[rows_col]`` holds each key's row count on the large side (the
    aggregate that built ``small`` counts it for free).  Keys above
    ``hot_rows`` are hot: there are at most ``total rows / hot_rows`` of them,
    so their list is broadcast to flag large-side rows without a shuffle.  A
    hot key's rows get a salt from a deterministic hash of the whole row (a
    retried task salts the same way) and its small-side row is replicated once
    per salt; cold keys keep salt 0 and are not replicated.  A key has more
    salts the more rows it has, so no task grows with it.  Keys match
    null-safely.  With ``keep_salt`` the ``_salt`` column is kept; equal rows
    share a salt.
    """
    hot = F.col(rows_col) > F.lit(hot_rows)
    parts = F.ceil(F.col(rows_col) / F.lit(rows_per_task)).cast("int")
    hot_keys = small.where(hot).select(*[F.col(k).alias(f"_h_{k}") for k in keys], parts.alias("_parts"))
    flagged = big.join(F.broadcast(hot_keys), [F.col(k).eqNullSafe(F.col(f"_h_{k}")) for k in keys], "left")
    salt = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_parts")).cast("int"), F.lit(0))
    salted_big = flagged.select(*big.columns, salt.alias("_salt"))
    salts = F.when(hot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumnsRenamed({k: f"_s_{k}" for k in keys}).withColumn("_salt_r", F.explode(salts))
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys] + [F.col("_salt") == F.col("_salt_r")]
    joined = salted_big.join(salted_small, cond, how)
    right_only = [] if how in ("left_semi", "left_anti") else ["_salt_r", *[f"_s_{k}" for k in keys]]
    return joined.drop(*right_only) if keep_salt else joined.drop("_salt", *right_only)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name; duplicates kept, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
