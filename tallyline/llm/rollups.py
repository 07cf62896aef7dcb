"""Token counts kept up to date by signed changes.

A batch of inserted, deleted and revised documents is reduced to additive totals by source,
language and tokenizer version, and added to the rollup once, however often it is committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.bpe import ByteBpe, read_vocabulary, slices
from tallyline.llm.common import documents
from tallyline.session import run_dir

KEYS = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """``source, lang, tokenizer, tokens`` of each document; a null text has none."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(spec.value)
        for batch in batches:
            tokens = [len(ids) for _, part in slices(batch.column(2)) for ids in bpe.encode(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens[: batch.num_rows], pa.int64())],
                                             names=["source", "lang", "tokens"])

    rows = docs.select(*(F.col(c).cast("string").alias(c) for c in ("source", "lang")),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "source string, lang string, tokens long").withColumn("tokenizer", F.lit(tokenizer))


def signed(rows: DataFrame, sign: int) -> DataFrame:
    """Counted documents as contributions to the totals: +1 for inserted ones, -1 for deleted ones."""
    return rows.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """A revision takes back what the old rows gave and adds what the new ones give."""
    return signed(old, -1).unionByName(signed(new, 1))


class TokenRollup:
    """Totals below ``path``: the changes of each committed batch, and the list of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.changes, self.commits = spark, f"{path}/changes", f"{path}/commits"

    def committed(self) -> DataFrame:
        """``batch, attempt``: of attempts that ran at the same time, the first by name counts."""
        files = self.spark.read.schema("batch string, attempt string")
        try:
            rows = files.parquet(self.commits)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            rows = self.spark.createDataFrame([], "batch string, attempt string")
        return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed contributions; False if it was added before.

        The changes are written first and count once the commit names them, so an attempt
        that breaks off leaves the totals as they were and can be repeated.
        """
        if self.committed().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        totals = changes.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(self.changes)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode(
            "append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``; groups without documents are left out.

        Null sources and languages are groups of their own. Without commits there are no rows.
        """
        attempts = self.committed()
        if attempts.isEmpty():
            return self.spark.createDataFrame([], DELTA)
        rows = self.spark.read.schema(f"{DELTA}, attempt string").parquet(self.changes).join(attempts, "attempt")
        sums = rows.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def count_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every document into a new rollup as one batch and return its totals."""
    rollup = TokenRollup(spark, run_dir(spark, "token-rollup"))
    rollup.commit("first load", signed(count_tokens(documents(spark, data_dir), "byte_bpe_50k"), 1))
    return rollup.totals()
