"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

The distinct fingerprints are dealt out by a vantage-point tree: at each node, the Hamming
distance to the vantage point says on which side a fingerprint is at home. By the triangle
inequality a fingerprint can only have neighbours across the boundary if its own distance is
within the search radius of it; then it visits the other side too. Each leaf is a shard, in
which a tree of the same kind finds all pairs within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import ROW, documents, same, stored, text_or_empty, with_row_keys
from tallyline.llm.components import connected_components, forest

SHINGLE = 4
MOST_BITS = 4
#: Distinct fingerprints at home in one shard, about.
SHARD = 65_536
#: Fingerprints that the driver sees to choose vantage points from.
SAMPLE = 8_192
#: Below this many fingerprints a branch is compared directly.
LEAF = 256
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: per bit, whether over half of its word shingles' XXH64 set it; no words: 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    count = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part: part + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, bits``: every document's fingerprint as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], names=["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {dict(rows.dtypes)['id']}, bits long")


def plant(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and radius of each inner node, level by level; node i has the children 2i + 1 and 2i + 2."""
    nodes, groups = [], [sample]
    for _ in range(depth):
        below = []
        for group in groups:
            # Of a few candidates, the one whose distances spread most leaves the fewest near the boundary.
            few = group[:16] if len(group) else sample[:1]
            far = [np.bitwise_count(group ^ v) for v in few]
            best = max(range(len(few)), key=lambda i: far[i].std() if len(group) else 0)
            radius = int(np.median(far[best])) if len(group) else 32
            nodes.append((int(few[best]), radius))
            below += [group[far[best] <= radius], group[far[best] > radius]]
        groups = below
    return nodes


def deal(bits: np.ndarray, nodes: list[tuple[int, int]], reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, fingerprints, at home there or visiting) for every leaf that a fingerprint can have neighbours in."""
    todo = [(0, bits, np.ones(len(bits), bool))]
    while todo:
        node, own, home = todo.pop()
        if not len(own):
            continue
        if node >= len(nodes):
            yield node - len(nodes), own, home
            continue
        vantage, radius = nodes[node]
        far = np.bitwise_count(own ^ np.uint64(vantage)).astype(np.int16)
        # Two that part here meet on the inner side, so nothing at home there visits the outer one.
        inner, outer = far - reach <= radius, np.where(home, far, far + reach) > radius
        todo += [(2 * node + 1, own[inner], home[inner] & (far[inner] <= radius)),
                 (2 * node + 2, own[outer], home[outer])]


def near_pairs(home: np.ndarray, others: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within reach of which one is at home; ``others`` visit."""
    todo = [(home, others, 0)]
    while todo:
        home, others, depth = todo.pop()
        if len(home) <= LEAF or depth > 24:
            both = np.concatenate([home, others])
            for i in range(0, len(home), 64):
                a, b = np.nonzero(np.bitwise_count(home[i: i + 64, None] ^ both[None, :]) <= reach)
                apart = b > a + i
                if apart.any():
                    yield forest(home[i: i + 64][a[apart]], both[b[apart]])
            continue
        few = home[:: max(1, len(home) // 8)][:8]
        vantage = max(few, key=lambda v: np.bitwise_count(home[:512] ^ v).std())
        near, far = np.bitwise_count(home ^ vantage).astype(np.int16), np.bitwise_count(others ^ vantage).astype(np.int16)
        radius = int(np.median(near))
        if (near <= radius).all():
            radius = int(near.max()) - 1
        inside = near <= radius
        # Home pairs across the boundary are found on the inner side, where the outer ones visit.
        todo += [(home[inside], np.concatenate([others[far - reach <= radius], home[~inside & (near - reach <= radius)]]),
                  depth + 1),
                 (home[~inside], others[far + reach > radius], depth + 1)]


def near_links(bits: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``bits`` within ``reach`` bits of each other."""
    many = bits.count()
    depth = max(0, int(np.ceil(np.log2(max(many, 1) / SHARD))))
    sample = bits.orderBy(F.xxhash64("bits")).limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64) if depth else np.zeros(1, np.int64)
    nodes = plant(sample.view(np.uint64), depth)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, own, home in deal(batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64), nodes, reach):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), leaf, np.int32)), pa.array(own.view(np.int64)),
                                                  pa.array(home)], names=["shard", "bits", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own, home = shard["bits"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool)
        links = [*near_pairs(own[home], own[~home], reach)]
        a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.uint64)]) for i in (0, 1))
        a, b = forest(a, b)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (bits.mapInArrow(route, "shard int, bits long, home boolean")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked; the component
    is the smallest id reachable over links. Texts without words, null ones too, have the
    fingerprint 0 and are linked to each other. Documents with a null id belong to a component
    but never name one, unless all of it lacks ids. An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    owners = stored(rows.groupBy("bits").agg(F.min("id").alias("first")), "fingerprints")
    parts = connected_components(near_links(owners.select("bits"), most_bits))
    owners = owners.join(parts, same(F.col("bits"), F.col("node")), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    named = owners.groupBy("component").agg(F.min("first").alias("component_id"))
    named = owners.select("bits", "component").join(named, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id come last. Rows that share an id are documents of their own.
    """
    rows = with_row_keys(docs, id_col, text_col)
    name = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    groups = near_duplicates(rows.withColumn("__name", name), id_col="__name", text_col=text_col, **options)
    rest = groups.where(F.col("__name.row") != F.col("component_id.row")).select(F.col("__name.row").alias(ROW))
    return rows.join(rest, ROW, "left_anti").select(docs.columns)
