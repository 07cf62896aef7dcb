"""Nearest vectors by collision-counting hashing.

Each random projection of a block's vectors is one sorted array. A query opens a window around
its own value in every array; a vector collides as often as it lies in a window. The windows
widen (virtual rehashing) until enough vectors collide in more than a threshold of the arrays;
those are verified by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import stored

#: Vectors indexed, and queries asked, by one task.
BLOCK, QUERIES = 16_384, 4_096
PROJECTIONS = 64
#: Share of the projections in which a vector must collide.
THRESHOLD = 0.7
#: Windows widen until this share of the block, and at least so many vectors, are to be verified.
VERIFIED, FEWEST = 0.25, 1_000
#: Half width of the first windows, and how much they widen at a time.
FIRST, WIDEN = 0.35, 1.1
#: Vectors of a block that tell where its queries start.
SAMPLED = 16
SEED = 7


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        # One more dimension gives all vectors one length: then the largest inner product is the nearest.
        length = np.linalg.norm(vectors, axis=1)
        longest = length.max() or 1.0
        flat = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - length**2, 0))]) / longest
        self.n = len(vectors)
        self.short = flat[:, :-1].astype(np.float32)
        self.lines = np.random.default_rng(SEED).standard_normal((flat.shape[1], PROJECTIONS))
        values = (flat @ self.lines).T
        order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=1)
        # A vector lies in a window if its place in the sorted array does: small numbers, compared many at a time.
        self.places = np.empty(order.shape, np.uint16 if self.n <= 65_535 else np.uint64)
        np.put_along_axis(self.places, order, np.arange(self.n, dtype=self.places.dtype)[None], axis=1)
        # Queries start with windows that were enough for half of some of the block's own vectors.
        self.first = FIRST
        self.first = sorted(self.search(v, FEWEST)[1] for v in vectors[:SAMPLED])[min(self.n, SAMPLED) // 2]

    def search(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, float]:
        """Rows that collide with the query in enough projections, and the half width of the windows."""
        enough = min(self.n, max(wanted + FEWEST, int(VERIFIED * self.n)))
        least = int(np.ceil(THRESHOLD * PROJECTIONS))
        at = np.append(query / (np.linalg.norm(query) or 1.0), 0.0) @ self.lines
        width = self.first
        while True:
            ends = [s.searchsorted(window) for s, window in zip(self.sorted, np.column_stack([at - width, at + width]))]
            low, high = np.array(ends).astype(self.places.dtype).T[:, :, None]
            # Places before the window wrap around to large numbers.
            inside = (self.places - low) < high - low
            found = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= least)
            if len(found) >= enough:
                return found, width
            width *= WIDEN


def nearest(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of the block for each query."""
    out = []
    if len(block) and len(queries):
        vectors = np.stack(block["vector"].to_numpy()).astype(float)
        ids, index = block["id"].to_numpy(), CollisionIndex(vectors)
        for own, query in zip(queries["id"], queries["vector"]):
            query = np.asarray(query, float)
            found, _ = index.search(query, k + 1)
            found = found[ids[found] != own]
            if len(found) > k:
                # Single precision errs by less than the slack and leaves few for the exact products.
                rough = index.short[found] @ (query / np.linalg.norm(query)).astype(np.float32)
                found = found[rough >= np.partition(rough, -k)[-k] - 1e-4]
            # Summed row by row, so that equal vectors have equal scores.
            scores = (vectors[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -scores))[:k]
            out.append((np.full(len(best), own), ids[found][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k vectors of largest inner product, nearest first.

    Both frames hold an id and a vector. Ties go to the smaller id; a query never finds its own
    id. Rows whose id or vector is null, or whose vector is all zero or has a null or non-finite
    component, take no part; vectors of another length than the query are not compared. Of rows
    that repeat an id one counts. Every vector is indexed; approximate: recall is tested.
    """
    def usable(frame: DataFrame):
        each = F.col(vector_col).cast("array<double>")
        rows = frame.select(F.col(id_col).cast("long").alias("id"), each.alias("vector")).where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0))
        return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))

    def dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        blocks = max(1, -(-rows.count() // size))
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    base, blocks = dealt(stored(usable(vectors), "vectors"), "block", BLOCK)
    asked, groups = dealt(stored(usable(queries), "vectors"), "part", QUERIES)
    # Every block of vectors meets every group of queries once.
    base = base.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["length", "block", "part"]
    found = base.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(
        lambda b, q: nearest(b, q, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
