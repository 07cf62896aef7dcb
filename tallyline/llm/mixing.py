"""Mix sources to target weights by balanced sampling (the cube method).

Every document of a source has the same expected number of copies, target over size. The
whole part is certain; the fractional parts are inclusion probabilities. They move through
the null space of two constraints, the source's word total and its document total, until
each is 0 or 1. Blocks of documents do so side by side and leave at most two undecided
documents each; these form the blocks of the next level, until one block per source lands.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import WORDS, documents, same, stored, text_or_empty

#: Weights of the sources in code-point order, repeated.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own size.
MOST_REPEATS = 3
#: Documents of one source that one task balances at a time.
BLOCK = 8192
#: Probabilities this near 0 or 1 count as decided.
NEAR = 1e-9


def source_targets(units: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Per source: ``source_size``, document count and ``target``.

    Targets share the total size by weight. A source whose share exceeds ``most`` times its
    size stops there and the others share the excess: target = min(most * size, weight *
    level), where the level is the largest of (total - what the first k sources give at most)
    / (weights of the others) over the sources ordered by most * size / weight.
    """
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("level", (F.sum("source_size").over(everything) - given) / others)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "n",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def fly(size: np.ndarray, chance: np.ndarray, random: np.ndarray) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum; at most two stay between."""
    chance, size, random = chance.tolist(), size.tolist(), random.tolist()
    moving: list[int] = []
    for i, p in enumerate(chance):
        if not NEAR < p < 1 - NEAR:
            continue
        moving.append(i)
        while len(moving) == 3:
            a, b, c = moving
            # The only direction that changes neither total.
            u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(u):
                u = (1.0, -1.0, 0.0)
            up = min(((1 - chance[k]) / d if d > 0 else -chance[k] / d) for k, d in zip(moving, u) if d)
            down = min((chance[k] / d if d > 0 else (chance[k] - 1) / d) for k, d in zip(moving, u) if d)
            step = up if random[i] * (up + down) < down else -down
            for k, d in zip(moving, u):
                q = chance[k] + step * d
                chance[k] = 0.0 if q < NEAR else 1.0 if q > 1 - NEAR else q
            moving = [k for k in moving if 0.0 < chance[k] < 1.0]
    return np.array(chance)


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last one or two documents so that the word total moves least, then the count."""
    left = np.flatnonzero((chance > NEAR) & (chance < 1 - NEAR))
    best = min(product((0.0, 1.0), repeat=len(left)), key=lambda x: (
        abs(float(((np.array(x) - chance[left]) * size[left]).sum())), abs(sum(x) - chance[left].sum()), x))
    chance = chance.copy()
    chance[left] = best
    return np.rint(chance)


def balance(units: DataFrame, seed: int = 0) -> DataFrame:
    """Decide the chance of every unit (source, size, n, chance, key), source by source."""
    def one_block(final: bool):
        def decide(rows: pd.DataFrame) -> pd.DataFrame:
            # Small documents come last, so that what is left to land weighs little.
            rows = rows.sort_values(["size", "turn", "key"], ascending=[False, True, True], kind="stable")
            chance = fly(rows["size"].to_numpy(float), rows["chance"].to_numpy(float),
                         (rows["turn"].to_numpy(np.int64).view(np.uint64) >> np.uint64(11)) / 2.0**53)
            return rows.assign(chance=land(rows["size"].to_numpy(float), chance) if final else chance)
        return decide

    most = units.agg(F.max("n")).first()[0] or 0
    decided, level = [], 0
    while True:
        final = most <= BLOCK
        turned = units.withColumn("turn", F.xxhash64("key", F.lit(seed), F.lit(level)))
        blocks = F.lit(1) if final else F.ceil(F.col("n") / BLOCK)
        flown = stored(turned.withColumn("block", F.pmod("turn", blocks).cast("long"))
                       .groupBy("source", "block").applyInPandas(one_block(final), turned.withColumn(
                           "block", F.lit(0).cast("long")).schema), "mixing").drop("turn", "block")
        if final:
            decided.append(flown)
            break
        undecided = F.col("chance").between(NEAR, 1 - NEAR)
        decided.append(flown.where(~undecided))
        # Each block leaves at most two.
        units = flown.where(undecided).withColumn("n", F.ceil(F.col("n") / BLOCK) * 2)
        most, level = -(-most // BLOCK) * 2, level + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix_to_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: ``size`` in words, ``source_size``, ``target`` and ``copies`` the mix takes.

    A null text has size 0. A null source is a source of its own, ordered last. Rows that share
    id and source are taken together, and each returns once. The same rows always give the same
    mix. An empty table gives no rows.
    """
    sized = stored(docs.select(F.col(id_col).alias("key"), F.col(source_col).cast("string").alias("source"),
                               F.regexp_count(text_or_empty(text_col), F.lit(WORDS)).cast("long").alias("size")),
                   "mixing-sizes")
    targets = stored(source_targets(sized, weights, most), "mixing-targets")
    units = sized.groupBy("key", "source").agg(F.sum("size").alias("size"))
    right = targets.select(F.col("source").alias("from"), "source_size", "target", "n")
    units = units.join(right, same(F.col("source"), F.col("from"))).drop("from")
    share = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    whole = F.floor(share + NEAR)
    units = units.withColumn("whole", whole).withColumn("chance", F.greatest(share - whole, F.lit(0.0)))
    taken = balance(units).select(F.col("key").alias("k"), F.col("source").alias("s"), "source_size", "target",
                                  (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    return (sized.join(taken, same(F.col("key"), F.col("k")) & same(F.col("source"), F.col("s")))
            .select(F.col("key").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                    "target", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each as often as the mix takes it."""
    taken = (mix_to_weights(docs, **options).where("copies > 0")
             .groupBy("doc_id", "source").agg(F.max("copies").alias("copies")))
    taken = taken.select(F.struct("doc_id", "source", "copies").alias("__mix"))
    each = docs.join(taken, same(docs["doc_id"], F.col("__mix.doc_id")) & same(docs["source"], F.col("__mix.source")))
    return (each.withColumn("__mix", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))))
            .drop("__mix").select(docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to the default weights, with the words taken of each."""
    mixed = mix_to_weights(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source")
