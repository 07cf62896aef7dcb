"""Byte-level BPE: encode texts to token ids and decode them again.

A batch's texts are cut into words; the words not seen before are encoded together. Their
symbols lie in one flat array, and each round merges, in every word, the pair of lowest rank,
found by binary search over the sorted pair keys. The ids of a text are then gathered from
the table of encoded words.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.common import documents

#: The split pattern of byte-level vocabularies: contractions, letters, digits, others, blanks.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words kept between batches; beyond it the table starts anew.
MOST_WORDS = 200_000
#: Bytes encoded at a time.
SLICE = 2_000_000
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length], one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class ByteBpe:
    """A byte-level BPE vocabulary as numpy tables."""

    def __init__(self, vocabulary: str):
        """vocabulary: the JSON text of a tokenizer file with a byte-level BPE model."""
        spec = json.loads(vocabulary)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *added.values()]) + 1
        texts = [b""] * size
        for token, i in vocab.items():
            texts[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in added.items():
            texts[i] = token.encode()
        self.token_lengths = np.array([len(x) for x in texts])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        merges = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        self.words = regex.compile(WORD_PATTERN)
        self.forget()

    def forget(self) -> None:
        self.known: dict[object, int] = {("added", t): k for k, t in enumerate(self.added)}
        self.flat = np.array([*self.added.values()], np.int64)
        self.lengths = np.ones(len(self.added), np.int64)
        self.starts = np.arange(len(self.added))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's merge rank, by binary search over the sorted pair keys."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_PAIR)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each word has."""
        sizes = np.array([len(w) for w in words])
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_word = [], []
        ranks = np.full(len(symbols), NO_PAIR)
        inner = word[1:] == word[:-1]
        ranks[:-1][inner] = self.rank(symbols[:-1][inner], symbols[1:][inner])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[first, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), counts)
            if (over := lowest == NO_PAIR).any():
                done_ids.append(symbols[over])
                done_word.append(word[over])
                symbols, word, ranks, lowest = (x[~over] for x in (symbols, word, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # Where pairs of one symbol overlap (aaa), every second one merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], changed[keep]
            changed[:-1] |= changed[1:]
            renew = np.flatnonzero(changed)
            ranks[renew] = NO_PAIR
            renew = renew[renew + 1 < len(symbols)]
            renew = renew[word[renew] == word[renew + 1]]
            ranks[renew] = self.rank(symbols[renew], symbols[renew + 1])
        ids, of = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_ids, done_word))
        order = np.argsort(of, kind="stable")
        return ids[order], np.bincount(of, minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; added tokens that a text spells out become their own ids."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        known, new, indexes = self.known, [], []
        find = known.get
        for text in texts:
            parts = self.split_added.split(text) if any(t in text for t in self.added) else [text]
            own: list[int] = []
            for k, part in enumerate(parts):
                if k % 2:
                    own.append(known["added", part])
                    continue
                words = self.words.findall(part)
                found = list(map(find, words))
                if None in found:
                    for i, x in enumerate(found):
                        if x is None:
                            if (x := find(words[i])) is None:
                                x = known[words[i]] = len(known)
                                new.append(words[i].encode())
                            found[i] = x
                own += found
            indexes.append(np.array(own, np.int64))
        if new:
            ids, counts = self.encode_words(new)
            self.starts = np.r_[self.starts, len(self.flat) + np.cumsum(counts) - counts]
            self.flat, self.lengths = np.r_[self.flat, ids], np.r_[self.lengths, counts]
        return [gather(self.flat, self.starts[x], self.lengths[x]) for x in indexes]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes().decode(
            "utf-8", "replace")


def slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column, null as empty, in lists of bounded size, each with the row that it begins at."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield start, [text or "" for text in column.slice(start, end - start).to_pylist()]


def read_vocabulary(path: str | None) -> str:
    """The tokenizer file at ``path``; by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", digests: bool = False) -> DataFrame:
    """Per document its ``ids`` and the ``decoded`` text, or with ``digests`` their SHA-256 only.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers. A null text counts as
    empty: no tokens. Null ids, repeated rows and extra columns do no harm; an empty table gives
    no rows. ``vocabulary`` is the path of a byte-level BPE file, read once by the caller.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(spec.value)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids = [x.astype("<u4") for x in bpe.encode(texts)]
                counts = np.array([len(x) for x in ids])
                if digests:
                    columns = [pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                               pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids])]
                else:
                    ends = np.cumsum(counts, dtype=np.int32)
                    columns = [pa.ListArray.from_arrays(np.r_[np.int32(0), ends], np.concatenate(ids).view(np.int32)),
                               pa.array([bpe.decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()), *columns], names=names)

    names = [id_col, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    rows = docs.select(id_col, docs[text_col].cast("string").alias("text"))
    schema = f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_tokens long, " + (
        "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string")
    return rows.mapInArrow(encode, schema)


def encode_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_documents(documents(spark, data_dir), digests=True)
