"""Remove lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the words of all distinct lines. Each line's words are
ordered by rarity; two lines of Jaccard similarity t must share a word among the rarest few of
both (prefix filter), at places that leave room for enough common words (positional filter),
and be of like length. Parity sketches of the words bound their difference from below.
What passes is verified on the full word sets. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.common import ROW, documents, stored, text_or_empty, with_row_keys

SIMILARITY = 0.8
#: Trimmed from both ends of a line.
BLANKS = " \t\x0b\x0c\r"
#: Entries of the word-frequency table and of the table of lines to verify: fixed, at any size of input.
TABLE = 65_536


def fixed_table(rows: DataFrame) -> Column:
    """An array of ``TABLE`` longs from rows of (place, value); absent places are 0."""
    values = [0] * TABLE
    for place, value in rows.collect():
        values[place] = value
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def all_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``at`` (document id, row key and line number) and the trimmed ``line`` of every line that has words."""
    # The outer form splits a text once; the other form also splits it in a filter of its own.
    rows = docs.select(F.col(id_col).alias("id"), F.col(ROW).alias("row"), F.posexplode_outer(F.split(text_or_empty(text_col), "\n")).alias("pos", "line"))
    line = F.btrim("line", F.lit(BLANKS))
    return rows.where(line != "").select(F.struct("id", "row", "pos").alias("at"), line.alias("line"))


def frequency_place(word: Column | str) -> Column:
    """Where the table of word frequencies has a word."""
    return F.hash(word).bitwiseAND(TABLE - 1)


def with_codes(lines: DataFrame, frequency: Column) -> DataFrame:
    """Adds ``codes``: the distinct words, split at spaces, as longs, the rarest first, and ``n``, their number.

    ``frequency`` has the highest bits of a word's code at the word's ``frequency_place``.
    """
    def code(word: Column) -> Column:
        # Without nulls, longs are sorted and compared as primitive values.
        rarity = F.coalesce(F.get(frequency, frequency_place(word)), F.lit(0).cast("long"))
        return rarity.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))

    codes = F.transform(F.array_remove(F.split("line", " "), ""), code)
    return lines.select("at", F.sort_array(F.array_distinct(codes)).alias("codes")).withColumn("n", F.size("codes"))


def least_common(n: Column, m: Column, similarity: float) -> Column:
    """How many words sets of n and m words share at least, if they are similar."""
    return F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-9)


def one_bit(place: Column) -> Column:
    """A long with the one bit set that the last six bits of ``place`` name."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))


def sketches(codes: str) -> list[Column]:
    """Two longs, 128 places, with a bit for every place where an odd number of words fall.

    The lowest bit of a word's code says which long has its place.
    """
    def sketch(chosen: Callable[[Column], Column]) -> Column:
        def add(seen: Column, code: Column) -> Column:
            place = F.shiftright(code, 1).bitwiseAND(63).cast("int")
            return seen.bitwiseXOR(F.call_function("shiftleft", chosen(code).bitwiseAND(1), place))

        return F.aggregate(codes, F.lit(0).cast("long"), add)

    return [sketch(lambda code: code).alias("sketch"), sketch(F.bitwise_not).alias("sketch2")]


def postings(lines: DataFrame) -> DataFrame:
    """One row for each of a line's rarest words, so many that similar lines share one."""
    return lines.select("at", "n", "sketch", "sketch2", F.posexplode("rarest").alias("place", "word"))


def may_match(similarity: float) -> Column:
    """Word equality, length and sketch filters for postings x and y.

    Each place where the sketches differ takes a word that only one of the lines has.
    """
    n, m = F.col("x.n"), F.col("y.n")
    common = least_common(n, m, similarity)
    first, second = (F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in ("sketch", "sketch2"))
    return ((F.col("x.word") == F.col("y.word")) & (n >= m * similarity - 1e-9) & (m >= n * similarity - 1e-9)
            & (first + second <= n + m - 2 * common))


def has_room(similarity: float) -> Column:
    """Positional filter: true for the first word that two similar lines share."""
    n, m = F.col("x.n"), F.col("y.n")
    return F.least(n - F.col("x.place"), m - F.col("y.place")) >= (n + m) * (similarity / (1 + similarity)) - 1e-9


def verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``at`` of the later lines in pairs (later, earlier) whose word sets are similar."""
    later = lines.select(F.col("at").alias("later"), F.col("codes").alias("a"))
    earlier = lines.select(F.col("at").alias("earlier"), F.col("codes").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(later, "later").join(earlier, "earlier")
            .where(common >= least_common(F.size("a"), F.size("b"), similarity))
            .select(F.col("later").alias("at")).distinct())


def lines_to_keep(docs: DataFrame, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``at`` of every line with words that no earlier line repeats or nearly repeats.

    ``docs`` has row keys.
    """
    lines = all_lines(docs, id_col, text_col)
    words = docs.select(F.explode_outer(F.split(text_or_empty(text_col), " ")).alias("word"))
    counts = words.groupBy(frequency_place("word").alias("place")).count()
    frequency = fixed_table(counts.select("place", F.shiftleft(F.floor(F.log2("count")), 57)))
    coded = with_codes(lines, frequency)

    # Exact repeats: the first line of each word set stays.
    rarest = F.slice("codes", F.lit(1), F.col("n") - F.ceil(F.col("n") * similarity - 1e-9).cast("int") + 1)
    rarest = F.transform(rarest, lambda c: c.bitwiseAND(0x7FFFFFFF).cast("int"))  # enough to find candidates
    keyed = coded.select("at", "n", *sketches("codes"), rarest.alias("rarest"),
                         F.xxhash64("codes").alias("key"), F.xxhash64(F.lit(1), "codes").alias("key2"))
    nth = F.row_number().over(Window.partitionBy("key", "key2").orderBy("at"))
    first = keyed.withColumn("nth", nth).where("nth = 1").drop("nth", "key", "key2")
    distinct = stored(first.withColumn("number", F.monotonically_increasing_id()), "lines")

    # Lines with a possible partner on either side: a semi join makes at most one row of each posting.
    # Numbers stand for the lines: they travel and compare faster than ids with positions.
    words = postings(distinct.withColumn("at", F.col("number")))
    near = words.alias("x").join(words.alias("y"), has_room(similarity) & may_match(similarity)
                                 & (F.col("x.at") != F.col("y.at")), "left_semi").select(F.col("at").alias("number")).distinct()
    near = stored(distinct.select("number", "at").join(near, "number", "left_semi").select("at"), "lines")
    # Only their word sets are fetched. The bitmap spares most other lines the shuffle.
    place = F.xxhash64("at")
    slot = F.pmod(F.shiftright(place, 6), F.lit(TABLE)).cast("int")
    bitmap = fixed_table(near.groupBy(slot.alias("place")).agg(F.bit_or(one_bit(place))))
    marked = F.element_at(bitmap, slot + 1).bitwiseAND(one_bit(place)) != 0
    sets = stored(with_codes(lines.where(marked), frequency).select("at", "n", *sketches("codes"), rarest.alias("rarest"), "codes")
                  .join(near, "at", "left_semi"), "lines")

    # In a large group of near copies almost every line matches the first line with its rare
    # words; each line is compared with the one that leads most of them. The few that don't match
    # are compared with all earlier lines.
    words = postings(sets)
    leaders = words.groupBy("word").agg(F.min(F.struct("at", "n", "place", "sketch", "sketch2")).alias("first")).select("word", "first.*")

    def earlier(others: DataFrame, lines: DataFrame) -> DataFrame:
        pairs = others.alias("x").join(lines.alias("y"), may_match(similarity) & (F.col("y.at") < F.col("x.at")))
        return pairs.groupBy(F.col("x.at").alias("later"), F.col("y.at").alias("earlier"), F.col("x.n").alias("n"),
                             F.col("y.n").alias("m")).agg(F.count("*").alias("shared"))

    most = earlier(words, leaders).groupBy("later").agg(F.max_by("earlier", "shared").alias("earlier"))
    removed = stored(verified(most, sets, similarity), "lines")
    others = postings(sets.join(removed, "at", "left_anti"))
    # Common words are rare in both lines, and counted, or come after the rarest ones of one line.
    after = F.ceil(F.greatest("n", "m") * similarity - 1e-9) - 1
    enough = F.col("shared") >= least_common(F.col("n"), F.col("m"), similarity) - after
    removed = removed.union(verified(earlier(others, words).where(enough), sets, similarity))
    return distinct.select("at").join(removed, "at", "left_anti")


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents without the lines that have nearly the same words as an earlier line.

    Lines are ordered by document id, then by position. A line goes if an earlier one, itself
    removed or not, has a Jaccard similarity of at least ``similarity`` over distinct words.
    Lines without words stay, and so do documents that lose all their lines; null texts stay
    null. Rows that share an id, or have none, are documents of their own; null ids come first.
    """
    rows = with_row_keys(docs, id_col, text_col)
    keep = stored(lines_to_keep(rows, similarity, id_col, text_col).groupBy(F.col("at.row").alias(ROW)).agg(
        F.collect_list("at.pos").alias("__keep")), "lines")
    kept = F.coalesce("__keep", F.array().cast("array<int>"))
    lines = F.filter(F.split(text_col, "\n"), lambda line, pos: F.array_contains(kept, pos) | (F.btrim(line, F.lit(BLANKS)) == ""))
    return rows.join(keep, ROW, "left").withColumn(text_col, F.array_join(lines, "\n")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated lines."""
    return without_repeated_lines(documents(spark, data_dir))
