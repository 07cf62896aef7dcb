"""Phrase mining: word sequences that belong together, from a weighted de Bruijn graph.

Each position of a piece of text gives one row, the longest gram that begins there. Full-length
grams are the edges of the graph, weighted by their count, between the nodes that overlap in all
words but one. A shorter phrase needs no counting of its own: as often as it occurs, the text goes
on along an edge or the piece ends, so its count is the flow out of its node plus those ends. Where
(nearly) all flow of a node runs through one edge, the node lies on an unary path and is folded
into the longer phrase.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import documents, stored, text_or_empty

#: Words in the longest phrases, occurrences that a candidate needs, phrases listed per language.
LONGEST, LEAST, LISTED = 4, 30, 2000
#: A phrase is folded into a longer one that has this percentage of its occurrences.
SAME_PATH = 80
SCALE = 2_000_000
UNKNOWN = "und"
PIECE, WORD = re.compile(r"[.,;:!?\n-\r]"), re.compile(r"[^ \t]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
#: Different grams that a task counts before it passes them on.
MOST_HELD = 400_000


#: Places of the table of gram hashes, as powers of two: about one for 16 bytes of text, at most 2**30 (128 MB).
FEWEST_BITS, MOST_BITS = 16, 30
#: Places are counted in segments of this many; a task counts so many grams before it passes them on.
SEGMENT, MOST_COUNTED = 1 << 16, 2_000_000


class WordHashes(dict):
    """A 64-bit hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_HELD:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: str) -> tuple[list[str], np.ndarray]:
    """All words of a text in lower case, and how many words each piece has left from each of them on."""
    pieces = [WORD.findall(piece) for piece in PIECE.split(text.translate(LOWER))]
    sizes = np.array([len(p) for p in pieces])
    words = [word for piece in pieces for word in piece]
    return words, np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))


def gram_places(words: list[str], left: np.ndarray, lang: str, hashes: WordHashes, longest: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size from 2 on: the words that begin a gram of that size, and the grams' places in the table."""
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    every = single + np.uint64(hashes[lang])
    for size in range(2, longest + 1):
        begins = np.flatnonzero(left >= size)
        every = every[: len(words) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + single[size - 1:]
        mixed = every[begins]
        yield size, begins, ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)


def common_places(texts: DataFrame, longest: int, least: int, bits: int) -> np.ndarray:
    """A bit for each place of the table where at least ``least`` grams fall."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, many = WordHashes(), [], 0

        def rows() -> pa.RecordBatch:
            places, counts = np.unique(np.concatenate(held), return_counts=True)
            cells = np.rec.fromarrays([places % SEGMENT, np.minimum(counts, 65_535)], dtype="<u2,<u2")
            segments, starts = np.unique(places // SEGMENT, return_index=True)
            parts = [cells[i:j].tobytes() for i, j in zip(starts, [*starts[1:], len(cells)])]
            return pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(parts, pa.binary())], names=["segment", "cells"])

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for _, _, places in gram_places(*split_words(text), lang, hashes, longest, bits):
                    held.append(places)
                    many += len(places)
                if many > MOST_COUNTED:
                    yield rows()
                    held, many = [], 0
        if many:
            yield rows()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(SEGMENT, np.int64)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(total >= least).tobytes()])], names=["segment", "cells"])

        for batch in batches:
            for segment, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if segment != current:
                    if current is not None:
                        yield row()
                    current, total = segment, np.zeros(SEGMENT, np.int64)
                places, counts = np.frombuffer(cells, "<u2").reshape(-1, 2).T
                total[places] += counts
        if current is not None:
            yield row()

    kind = "segment int, cells binary"
    counted = texts.mapInArrow(count, kind).repartition("segment").sortWithinPartitions("segment").mapInArrow(add, kind)
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in counted.toLocalIterator():
        table[row["segment"] * SEGMENT // 8:][: SEGMENT // 8] = np.frombuffer(row["cells"], np.uint8)
    return table


def count_grams(docs: DataFrame, longest: int, least: int, text_col: str, lang_col: str) -> DataFrame:
    """``lang, gram, size, n``: the longest gram from each word on that may be common, counted within tasks."""
    texts = docs.select(text_or_empty(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    size_of_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(FEWEST_BITS, (size_of_all // 16).bit_length()))
    table = docs.sparkSession.sparkContext.broadcast(common_places(texts, longest, least, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, hashes, held = table.value, WordHashes(), {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, grams in held.items():
                sizes = [g.count(" ") + 1 for g in grams]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.keys()), pa.array(sizes, pa.int32()),
                                                  pa.array(grams.values(), pa.int64())], names=["lang", "gram", "size", "n"])
            held.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, left = split_words(text)
                sizes = np.ones(len(words), np.int64)
                for size, begins, places in gram_places(words, left, lang, hashes, longest, bits):
                    sizes[begins[common[places >> 3] >> (7 - (places & 7)) & 1 == 1]] = size
                grams = held.setdefault(lang, Counter())
                for size in range(1, longest + 1):
                    grams.update([" ".join(words[i: i + size]) for i in np.flatnonzero(sizes == size).tolist()])
                if sum(map(len, held.values())) > MOST_HELD:
                    yield from rows()
        yield from rows()

    return texts.mapInArrow(count, "lang string, gram string, size int, n long")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All words in each language, ``lang, n``; and phrases of at least ``least`` occurrences.

    The phrases have ``lang, phrase, size, a``, and ``on``: the count of the commonest phrase that
    goes on from them by one word.
    """
    # The tasks have counted already: another count before the shuffle would only fill their memory.
    grams = count_grams(docs, longest, least, text_col, lang_col).repartition("lang", "gram")
    grams = stored(grams.groupBy("lang", "gram", "size").agg(F.sum("n").alias("a")), "phrases")
    level = grams.where(F.col("size") == longest).select("lang", F.col("gram").alias("phrase"), "a", F.lit(0).cast("long").alias("on"))
    levels = []
    for size in range(longest, 0, -1):
        if size < longest:
            ends = grams.where(F.col("size") == size).select("lang", F.col("gram").alias("phrase"), "a", F.lit(0).cast("long").alias("on"))
            flow = level.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "a", F.col("a").alias("on"))
            level = stored(flow.union(ends).groupBy("lang", "phrase").agg(F.sum("a").alias("a"), F.max("on").alias("on")), "phrases")
        levels.append(level.where(F.col("a") >= least).withColumn("size", F.lit(size)))
    common = levels[0]
    for part in levels[1:]:
        common = common.union(part)
    return level.groupBy("lang").agg(F.sum("a").alias("n")), stored(common, "phrases")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, listed: int = LISTED, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Per language its ``listed`` best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences scores ``SCALE * a / (l + r)``, rounded down, where it is cut into
    parts of ``l`` and ``r`` occurrences; the cut of the lowest score counts, of equal ones the
    first. Phrases that mostly occur within one longer phrase are left out. Equal scores are listed
    by ``a``, then by the bytes of the phrase.

    A null text counts as empty, a null language as ``und``. Repeated rows count each time, ids do
    not matter, very long texts are read whole; an empty table gives no rows.
    """
    totals, common = phrase_counts(docs, longest, least, text_col, lang_col)
    # The commonest phrase that leads into each one by a word before it.
    before = common.where("size > 2").groupBy("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase")).agg(F.max("a").alias("into"))
    alone = common.where("size > 1").join(before, ["lang", "phrase"], "left")
    longer = F.greatest(F.when(F.col("on") >= least, F.col("on")), F.col("into"))
    exact = "decimal(38,0)"
    folded = longer.cast(exact) * 100 >= F.col("a").cast(exact) * SAME_PATH
    alone = alone.where(~F.coalesce(folded, F.lit(False))).select("lang", "phrase", "a", F.split("phrase", " ").alias("words"))
    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    # Frequent words begin many phrases; adaptive execution splits such keys.
    parts = cuts.join(common.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        common.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr(f"cast(a as {exact}) * {SCALE} div (cast(l as {exact}) + r)")
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= listed)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def list_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of two to four words in each language of the documents."""
    return mine_phrases(documents(spark, data_dir))
