"""Exact deduplication with Patricia tries.

Each task of the first pass inserts the full byte strings of its texts into a compressed
radix trie, so copies inside a task meet there and only one text per task and string travels
on. The second pass deals these representatives out by length and content hash and inserts
them into tries again; the terminal node they share is the class, whose owner is the smallest
or largest identifier. Groups of copies of any size thus cost each task one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, stored, text_or_empty

#: Bytes of text a task's trie holds before it gives up its largest subtree.
TRIE_BYTES = 96_000_000


class PatriciaTrie:
    """A compressed radix trie from byte strings to the value given at their first insertion."""

    def __init__(self, most_bytes: int = TRIE_BYTES):
        self.roots: dict[bytes, list] = {}  # by first two bytes: [node, bytes held]
        self.held, self.most_bytes = 0, most_bytes

    def insert(self, key: bytes, value: object) -> object:
        """The value of the key's terminal node; ``value`` itself if the key is new."""
        root = self.roots.setdefault(key[:2], [[b"", {}, None], 0])
        node, at = root[0], 0  # a node: edge label, children by first byte, value
        while True:
            if at == len(key):
                if node[2] is None:
                    node[2] = value
                return node[2]
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                self.grow(root, len(key) - at)
                return value
            if key.startswith(child[0], at):
                node, at = child, at + len(child[0])
                continue
            same = shared(child[0], key[at: at + len(child[0])])
            upper = [child[0][:same], {child[0][same]: child}, None]
            child[0] = child[0][same:]
            node[1][key[at]] = upper
            node, at = upper, at + same

    def grow(self, root: list, size: int) -> None:
        """Count new bytes; over the limit, drop the largest subtree, whose strings then count as new."""
        root[1] += size + 200
        self.held += size + 200
        if self.held > self.most_bytes:
            largest = max(self.roots, key=lambda k: self.roots[k][1])
            self.held -= self.roots.pop(largest)[1]


def shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def find_representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns row, text -> rep, text: the row of this task that first had the text; the text only there."""
    trie, base, row = PatriciaTrie(), TaskContext.get().partitionId() << 36, 0
    for batch in batches:
        reps, texts = [], []
        for text in batch.column("text").to_pylist():
            reps.append(rep := trie.insert(text, base + row))
            texts.append(text if rep == base + row else None)
            row += 1
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(reps, pa.int64()), pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names[:-1], "rep", "text"])


def find_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns n_bytes, hash, rep, text, sorted by the first two -> rep, class."""
    trie, key = PatriciaTrie(1 << 62), None
    for batch in batches:
        reps, classes = batch.column("rep").to_pylist(), []
        keys = zip(batch.column("n_bytes").to_pylist(), batch.column("hash").to_pylist())
        for k, rep, text in zip(keys, reps, batch.column("text")):
            if k != key:
                trie, key = PatriciaTrie(1 << 62), k
            classes.append(trie.insert(text.as_py(), rep))
        yield pa.RecordBatch.from_arrays([pa.array(reps, pa.int64()), pa.array(classes, pa.int64())], names=["rep", "class"])


def exact_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the
    smallest (or ``keep="largest"``) id stays. Null ids lose to any other; rows repeating the
    staying id are all marked kept. An empty table gives no rows.
    """
    best = F.max if keep == "largest" else F.min
    text = text_or_empty(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("hash"),
                       F.sha2(text, 256).alias("text_sha256"), text.alias("text"))
    id_type = dict(rows.dtypes)["id"]
    rows = stored(rows.mapInArrow(find_representatives, f"id {id_type}, n_bytes int, hash long, text_sha256 string, "
                                                        "rep long, text binary"), "copies")
    classes = (rows.where("text is not null").select("n_bytes", "hash", "rep", "text")
               .repartition("n_bytes", "hash").sortWithinPartitions("n_bytes", "hash")
               .mapInArrow(find_classes, "rep long, class long"))
    owned = (rows.groupBy("rep").agg(best("id").alias("keep_id"), F.count("*").alias("n"))
             .join(classes, "rep"))
    owners = owned.groupBy("class").agg(best("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    owners = owned.select("rep", "class").join(owners, "class").drop("class")
    return rows.drop("text", "hash", "n_bytes").join(owners, "rep").select(
        F.col("id").alias(id_col), "keep_id", "group_size", stays().alias("kept"), "text_sha256")


def stays() -> Column:
    return F.col("id").eqNullSafe(F.col("keep_id"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the one with the largest id stays."""
    return exact_copies(documents(spark, data_dir), keep="largest")
