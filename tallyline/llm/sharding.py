"""Split documents into contiguous shards of near-equal bytes.

Documents are laid on one line in the order of their text's hash, so equal texts lie
together. Prefix sums over the line come from per-bucket totals and a running sum inside
each bucket; equal cuts of the line are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import documents, stored, text_or_empty

#: Buckets of the line, by the top bits of the text hash: one row each in the only global sum.
BUCKET_BITS = 12
#: Parts of a group of equal texts, so that a group with most of the rows spreads over tasks.
CELLS = 4096
ROW_OVERHEAD = 8


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0).

    ``size`` is the UTF-8 length of the text plus a fixed row overhead; a null text counts as
    an empty one. Equal texts always share a shard. A group of copies larger than an equal
    share of what is left gets a shard to itself, and the others split the rest evenly.
    Repeated rows and null ids each keep a slot of their own; an empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group")), "shard-rows")
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(CELLS)).cast("int"))

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    largest = groups.orderBy(F.desc("bytes"), "group").limit(shards).collect()
    alone, rest, left = {}, total, shards
    for g in largest:
        if g["bytes"] * left <= rest:
            break
        alone[g["group"]] = len(alone)
        rest, left = rest - g["bytes"], left - 1

    own = F.lit(None).cast("int")
    for group, shard in alone.items():
        own = F.when(F.col("group") == group, F.lit(shard)).otherwise(own)
    units = (rows.groupBy("group", "cell").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
             .withColumn("own", own)
             .withColumn("bucket", F.shiftright("group", 64 - BUCKET_BITS))
             .withColumn("line_n", F.when(F.col("own").isNull(), F.col("n")).otherwise(0))
             .withColumn("line_bytes", F.when(F.col("own").isNull(), F.col("bytes")).otherwise(0)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (units.groupBy("bucket").agg(F.sum("line_n").alias("bn"), F.sum("line_bytes").alias("bb"))
              .select("bucket", F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("bb").over(before), F.lit(0)).alias("bytes_before")))
    inside = Window.partitionBy("bucket").orderBy("group", "cell").rowsBetween(Window.unboundedPreceding, 0)
    group_all = Window.partitionBy("bucket", "group")
    placed = (units
              .withColumn("n_to", F.sum("line_n").over(inside))
              .withColumn("bytes_to", F.sum("line_bytes").over(inside))
              .withColumn("group_end", F.max("bytes_to").over(group_all))
              .withColumn("group_bytes", F.sum("line_bytes").over(group_all))
              .withColumn("own_start", F.sum("n").over(
                  group_all.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
              .join(F.broadcast(starts), "bucket"))
    middle = F.col("bytes_before") + F.col("group_end") - F.col("group_bytes") / 2
    cut = F.least(F.floor(middle * left / F.lit(float(max(rest, 1)))), F.lit(left - 1)).cast("int") + len(alone)
    placed = stored(placed.select(
        "group", "cell", F.coalesce("own", cut).alias("shard"),
        F.when(F.col("own").isNull(), F.col("n_before") + F.col("n_to") - F.col("n"))
         .otherwise(F.col("own_start")).alias("start")), "shard-units")
    first = placed.groupBy("shard").agg(F.min("start").alias("first"))
    in_unit = F.row_number().over(Window.partitionBy("group", "cell").orderBy("id", "size"))
    return (rows.join(placed.join(F.broadcast(first), "shard"), ["group", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") - F.col("first") + in_unit - 1).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; one more shard would move the cuts."""
    shards = shard_by_bytes(documents(spark, data_dir), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
