"""Files of token ids: every document's ids in the order of the documents, compressed and checksummed.

A file set is a Parquet folder. Each row is one section: whole documents of one part of the id
order, their token counts, where the section begins, and the coded ids (see ``rangecoder``). Any
section can be read alone, and only a section at a time is held in memory.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.bpe import gather, read_vocabulary, slices
from tallyline.llm.common import documents, text_or_empty
from tallyline.llm.rangecoder import BLOCK, LANES, decode_ids, encode_ids
from tallyline.session import run_dir

#: A section ends with the document that fills it up to so many ids.
SECTION = BLOCK * LANES
#: Encoded words kept between batches and tasks; beyond it the table starts anew.
MOST_WORDS = 1_000_000
#: Words given to the tokenizers library at once.
AT_ONCE = 5_000
#: Words of plain letters. A byte-level vocabulary writes these as they are and a blank as BLANK.
PLAIN, BLANK = re.compile(" ?[A-Za-z]+"), "\u0120"
#: Marks the places where texts are cut. Texts that hold it are not cut.
MARK = "\x01"
#: A token of a byte-level vocabulary never reaches over a blank before a visible character,
CUT = re.compile(r" (?=\S)")
#: from a letter to another kind of character, or from a single line break to a letter.
AFTER_WORD, AFTER_LINE = r"(\p{L})([\x02-\x1f!-@\[-`{-\x7f])", r"([!-~\x01]\n)(\p{L})"
#: Finds texts with a blank that isn't before a visible character, or with the mark.
ODD = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)|\x01"


def word_tokenizer(vocabulary: str) -> Tokenizer:
    """The library's tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut(texts: list[str], whole: list[str]) -> pa.ListArray:
    """The pieces of each text, so cut that each can be encoded alone; ``whole`` are words that must not be cut."""
    column = pa.array(texts, pa.string())
    odd = pc.match_substring_regex(column, "|".join([ODD, *map(re.escape, whole)])).to_numpy(zero_copy_only=False)
    marked = pc.replace_substring(column.filter(pa.array(~odd)), " ", MARK + " ")
    for place in (AFTER_WORD, AFTER_LINE):
        marked = pc.replace_substring_regex(marked, place, rf"\1{MARK}\2")
    pieces = pc.split_pattern(marked, MARK)
    if not odd.any():
        return pieces
    others = [CUT.sub(MARK + " ", text).split(MARK) if MARK not in text else [text] for text in (texts[i] for i in np.flatnonzero(odd))]
    return pa.concat_arrays([pieces, pa.array(others, pa.list_(pa.string()))]).take(pa.array(np.argsort(np.argsort(odd, kind="stable"))))


class WordEncoder:
    """Encodes texts with the tokenizers library, each different word once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = word_tokenizer(vocabulary)
        self.model = self.tokenizer.model
        self.whole = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # The model alone takes half the time, but knows neither added tokens nor a normalizer.
        self.direct = self.tokenizer.normalizer is None and not any(map(PLAIN.fullmatch, self.whole))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        tokenize = self.model.tokenize
        found = [[token.id for token in tokenize(word.replace(" ", BLANK))] if self.direct and PLAIN.fullmatch(word) else None for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, coded in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = coded.ids
        return found

    def places(self, words: list[str]) -> np.ndarray:
        """Where the table of encoded words has each of the different ``words``; new ones are encoded first."""
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(found < 0)
        new = [words[i] for i in at.tolist()]
        if new:
            coded, counts = [self.ids], []
            for i in range(0, len(new), AT_ONCE):
                ids = self.encode_words(new[i: i + AT_ONCE])
                counts += map(len, ids)
                coded.append(np.fromiter(chain.from_iterable(ids), np.int32))
            lengths = np.array(counts, np.int64)
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
            self.lengths, self.ids = np.r_[self.lengths, lengths], np.concatenate(coded)
            found[at] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(new, found[at].tolist()))
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        pieces = cut(texts, self.whole)
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy(), dtype=np.int64)
        coded = pieces.flatten().dictionary_encode()
        every = self.places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        lengths = self.lengths[every]
        return gather(self.ids, self.starts[every], lengths), np.diff(np.r_[0, np.cumsum(lengths)][ends], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a process: a task finds the words that earlier tasks have encoded."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each document and write the ids to ``path``.

    Documents are stored in ascending order of their id, null ids first, rows that share an id in
    the order of a hash of their texts. A null text counts as empty and leaves only the end id. An
    empty table gives an empty file set. A very long text makes its section larger, nothing else.
    ``vocabulary`` is the path of a byte-level BPE file, by default the 50k one in TOKENIZER_DIR.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema[id_col].dataType
    # The last two keys let rows with equal ids, and equal rows, spread over tasks.
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"), F.monotonically_increasing_id().alias("nth"))
    rows = rows.repartitionByRange("id", "tie", "nth").sortWithinPartitions("id", "tie", "nth").select(
        "id", "text", F.spark_partition_id().alias("part"))
    names = ["part", "first_id", "n_ids", "doc_ids", "n_tokens", "ids"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part = word_encoder(spec.value), 0, None
        docs_of, lengths_of, ids_of, held = [], [], [], 0

        def section() -> pa.RecordBatch:
            nonlocal first, docs_of, lengths_of, ids_of, held
            ids, lengths, own = np.concatenate(ids_of), np.concatenate(lengths_of), pa.concat_arrays(docs_of)
            docs_of, lengths_of, ids_of, held = [], [], [], 0
            whole = [pa.ListArray.from_arrays([0, len(x)], x) for x in (own, pa.array(lengths, pa.int64()))]
            row = pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                                              *whole, pa.array([encode_ids(ids)], pa.binary())], names=names)
            first += len(ids)
            return row

        for batch in batches:
            for start, texts in slices(batch.column(1)):
                part = batch.column(2)[0].as_py()
                ids, lengths = encoder.encode(texts)
                ids_of.append(np.insert(ids, np.cumsum(lengths), end_id))
                lengths_of.append(lengths + 1)
                docs_of.append(batch.column(0).slice(start, len(texts)))
                held += len(ids_of[-1])
                if held >= SECTION:
                    yield section()
        if held:
            yield section()

    schema = (f"part int, first_id long, n_ids long, doc_ids array<{kind.simpleString()}>, n_tokens array<long>, ids binary")
    rows.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", digests: bool = False) -> DataFrame:
    """Per document of a file set: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    With ``digests``, ``ids_crc32`` takes the place of the ids: the CRC-32 of them as little-endian
    unsigned 32-bit integers. A damaged section raises an error.
    """
    sections = spark.read.parquet(path)
    # One row for each part of the file set.
    parts = sections.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rows = sections.join(F.broadcast(parts), "part").select(
        "doc_ids", "n_tokens", (F.col("before") + F.col("first_id")).alias("start"), "ids")
    kind = sections.schema["doc_ids"].dataType.elementType.simpleString()
    last = ("ids_crc32", "long") if digests else ("ids", "array<long>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column(1)[i].values.to_numpy()
                ids, ends = decode_ids(batch.column(3)[i].as_py()), np.cumsum(lengths)
                if digests:
                    packed = memoryview(ids.astype("<u4").tobytes())
                    values = pa.array([zlib.crc32(packed[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64())
                else:
                    values = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, pa.array(batch.column(2)[i].as_py() + ends - lengths),
                                                  pa.array(lengths), values], names=["id", "start", "n_tokens", last[0]])

    found = rows.mapInArrow(read, f"id {kind}, start long, n_tokens long, {last[0]} {last[1]}")
    return found.withColumnRenamed("id", id_col)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents found in them."""
    path = f"{run_dir(spark, 'token-ids')}/ids"
    write_token_files(documents(spark, data_dir), path)
    return read_token_files(spark, path, digests=True)
