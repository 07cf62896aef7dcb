"""Quality classifier: evidence from a document's words, priors from its site.

The evidence is a logistic model over marks (runs of letters or of signs) that labelled
documents contain. Grouped over all documents, it gives every site and every section of a site
a posterior share of good documents, by empirical Bayes: a site with few documents is drawn to
the global share, a section with few to its site's. A document is judged by its own evidence
with its section's posterior as the prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, same, stored, text_or_empty

#: Labelled documents the model is fitted on, at most: those of smallest id hash.
MOST_LABELLED = 12_000
#: Marks that fewer of them contain are no evidence.
LEAST_DOCUMENTS = 8
#: So many standard errors must lie between a mark's shares among good and bad documents.
SIGNIFICANT = 4.0
#: A text of this many words with a smaller share of distinct ones carries a mark of its own.
LONG, DISTINCT, REPETITIVE = 20, 0.3, "repetitive text"
#: Documents below this probability of being good are rejected.
LEAST_GOOD = 0.5
MARKS = re.compile(r"[^\W_]+|[^\w\s]+")
MOST_CACHED = 400_000


def marks(text: str) -> set[str]:
    found = MARKS.findall(text)
    distinct = set(found)
    if len(found) >= LONG and len(distinct) < min(DISTINCT * len(found), 200):
        distinct.add(REPETITIVE)
    return distinct


class Weights(dict):
    """Weight of each mark, by its hash; remembers the marks it has seen."""

    def __init__(self, by_hash: dict[int, float]):
        super().__init__()
        self.by_hash = by_hash

    def __missing__(self, mark: str) -> float:
        if len(self) > MOST_CACHED:
            self.clear()
        self[mark] = weight = self.by_hash.get(xxhash.xxh3_64_intdigest(mark), 0.0)
        return weight


def fit(hashes: list[np.ndarray], good: np.ndarray, rounds: int = 300) -> tuple[dict[int, float], float]:
    """Logistic weights by mark hash, and the bias, fitted by gradient steps over all rows."""
    rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    found, column, count = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    many, part = max(len(good), 1), max(good.sum(), 1)
    in_good = np.bincount(column, good[rows], len(found))
    error = np.sqrt(count / many * (1 - count / many) * (1 / part + 1 / max(many - part, 1)))
    apart = np.abs(in_good / part - (count - in_good) / max(many - part, 1))
    known = (count >= LEAST_DOCUMENTS) & (apart > SIGNIFICANT * error)
    place = np.cumsum(known) - 1
    rows, column, found = rows[known[column]], place[column[known[column]]], found[known]
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    weight, bias, power = np.zeros(len(found)), float(np.log(share / (1 - share))), np.full(len(found), 1e-8)
    balance = np.where(good, 0.5 / share, 0.5 / (1 - share))
    for _ in range(rounds if len(found) else 0):
        score = bias + np.bincount(rows, weight[column], len(good))
        miss = balance * (good - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) / len(good)
        slope = np.bincount(column, miss[rows], len(found))
        power += slope**2
        weight += 0.3 * slope / np.sqrt(power)
        bias += miss.sum()
    return dict(zip(found.tolist(), weight.tolist())), bias


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[dict[int, float], float]:
    """Fit the evidence on labelled documents; ``labels`` has the id and a boolean ``good``.

    Without usable labels the model has no weights and every document counts as good.
    """
    known = labels.where(F.col("good").isNotNull()).select(F.col(id_col).alias("id"), "good").dropDuplicates(["id"])
    known = stored(known.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED), "labels")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array([*map(xxhash.xxh3_64_intdigest, marks(t.as_py()))], np.uint64).tobytes()
                      for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(packed, pa.binary())], names=["good", "marks"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(F.broadcast(known), "id")
    rows = rows.select("good", "text").mapInArrow(hashed, "good boolean, marks binary").toPandas()
    if not len(rows):
        return {}, 5.0
    return fit([np.frombuffer(m, np.uint64) for m in rows["marks"]], rows["good"].to_numpy(bool))


def evidence(spark: SparkSession, model: tuple[dict[int, float], float]):
    """A function of a text column: the log odds that a document is good, from its marks alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def log_odds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        by_hash, bias = shared.value
        weight = Weights(by_hash).__getitem__
        for texts in batches:
            yield pd.Series([bias + sum(map(weight, marks(t))) for t in texts], dtype="float64")

    return log_odds


def strength(groups: DataFrame) -> float:
    """How many documents a prior weighs, from how far the shares of ``groups (above, n, good)`` lie apart.

    Method of moments for a beta prior: the shares are held against that of the group above them,
    so sites that differ do not make the sections within them seem to. Shares no further apart
    than chance give a heavy prior.
    """
    square = F.sum(F.pow("good", F.lit(2)) / F.col("n")).alias("square")
    own = groups.agg(square, F.count("*").alias("groups")).first()
    above = groups.groupBy("above").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).agg(
        square, F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups")).first()
    if own["groups"] <= above["groups"]:
        return 100.0
    chance = (above["good"] - above["square"]) / above["n"]
    apart = (own["square"] - above["square"] - (own["groups"] - above["groups"]) * chance) / above["n"]
    return float(np.clip(chance / apart - 1 if apart > 0 else 1e4, 1.0, 1e4))


def site_priors(sections: DataFrame) -> DataFrame:
    """``site, section, prior``: posterior share of good documents, from ``site, section, n, good``."""
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    everything = sites.agg(F.sum("site_n"), F.sum("site_good")).first()
    share = (everything[1] or 0.0) / (everything[0] or 1)
    of_site = strength(sites.select(F.lit(0).alias("above"), F.col("site_n").alias("n"), F.col("site_good").alias("good")))
    of_section = strength(sections.withColumn("above", F.col("site")))
    sites = sites.select(F.col("site").alias("of"), (
        (F.col("site_good") + F.lit(of_site * share)) / (F.col("site_n") + of_site)).alias("site_prior"))
    return sections.join(sites, same(F.col("site"), F.col("of"))).select(
        "site", "section", ((F.col("good") + F.col("site_prior") * of_section) / (F.col("n") + of_section)).alias("prior"),
        F.lit(share).alias("overall"))


def odds(share: Column) -> Column:
    inside = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(inside / (1 - inside))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
          section_col: str = "lang", result_col: str = "judged") -> DataFrame:
    """The documents with one more column, the struct ``result_col``: ``site_prior``, ``p_good``, ``keep``.

    Null texts count as empty; null sites and sections are groups of their own; rows are judged
    one by one, so repeated ids do no harm. An own column named ``result_col`` is replaced. Very long
    texts are read whole; an empty table stays empty.
    """
    score = evidence(docs.sparkSession, train(docs, labels, id_col, text_col))(text_or_empty(text_col))
    good = 1 / (1 + F.exp(-score))
    seen = docs.select(F.col(site_col).alias("site"), F.col(section_col).alias("section"), good.alias("good"))
    sections = stored(seen.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("good").alias("good")), "sites")
    priors = stored(site_priors(sections), "sites").select(F.struct("site", "section", "prior", "overall").alias("__prior"))
    prior = F.col("__prior")
    judged = docs.join(priors, same(docs[site_col], prior["site"]) & same(docs[section_col], prior["section"]))
    p_good = 1 / (1 + F.exp(-(score + odds(prior["prior"]) - odds(prior["overall"]))))
    judged = judged.withColumn("__prior", F.struct(prior["prior"].alias("site_prior"), p_good.alias("p_good")))
    return judged.withColumn(result_col, prior.withField("keep", prior["p_good"] >= LEAST_GOOD)).drop("__prior")


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether it is kept."""
    judged = judge(documents(spark, data_dir), good_labels(spark, data_dir))
    return judged.select("doc_id", "source", "lang", "judged.site_prior", "judged.p_good", "judged.keep")
