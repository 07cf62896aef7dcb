"""Remove passages that occur more than once, byte for byte, by a depth-limited radix sort.

A repeated passage is a group of suffixes that agree in their first ``length`` bytes. The sort
goes by most significant digits and drops a suffix as soon as it is alone in its bucket:

1. The first digit is a gram of 64 bytes. Each window of ``length`` bytes is sorted under the gram
   of smallest hash inside it, so neighbouring windows share one entry, a run, and equal windows
   always meet in one bucket. Grams that occur once drop out.
2. The second digit is the whole stretch of bytes under a run. Equal stretches are repeated
   throughout.
3. Stretches that differ but share a gram are sorted through the full ``length`` bytes; equal
   groups are exactly the repeated windows. Where very many stretches share a gram, as at the
   edges of a common passage, their windows are counted one by one, over all tasks.

Bitmaps of fixed size tell the scans which runs can matter; joins then decide exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, same, stored, text_or_empty

LENGTH = 200
GRAM = 64
#: Bytes hashed at a time; positions inside a piece fit in 20 bits.
PIECE = 400_000
#: Words of 64 bits in a bitmap.
BITMAP = 1 << 19
#: Bytes of stretches sorted at a time, unless one group has more.
SORTED = 2_000_000
#: Stretches under one gram that a task sorts together; the windows of more are counted one by one.
TOGETHER = 8_000
LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, the order counting."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram and of the ``length`` bytes that start at each place, by doubling."""
    h, size, at, whole = LETTERS[data], 1, 0, None
    gram = h
    while size <= length:
        if length & size:
            part = h[at: at + len(data) - length + 1]
            whole = part if whole is None else mix(whole, part)
            at += size
        if size == GRAM:
            gram = h
        h, size = mix(h[:-size], h[size:]), size * 2
    return gram, whole


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1: n])


def runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with one lowest gram: ``gram``, ``whole``, ``start``, ``n``, ``before`` (the gram).

    ``data`` holds the texts one after another, ``ends`` their ends; no window crosses one.
    """
    for begin in range(0, max(len(data) - length + 1, 0), PIECE):
        part = data[begin: begin + PIECE + length - 1]
        gram, whole = window_hashes(part, length)
        place = np.arange(len(gram), dtype=np.uint64)
        low = np.uint64((1 << 20) - 1)
        at = (sliding_minimum(gram & ~low | place, length - GRAM + 1) & low).astype(np.int64)
        start = np.arange(len(at))
        end = ends[np.searchsorted(ends, start + begin, "right")]
        inside = np.flatnonzero(start + begin + length <= end)
        if not len(inside):
            continue
        new = np.r_[True, (np.diff(at[inside]) != 0) | (np.diff(inside) > 1)]
        first = inside[new]
        last = inside[np.r_[np.flatnonzero(new)[1:] - 1, len(inside) - 1]]
        yield {"gram": gram[at[first]], "whole": mix(whole[first], whole[last]) ^ (last - first).astype(np.uint64),
               "start": first + begin, "n": last - first + 1, "before": at[first] - first}


def texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the text column one after another, and where each text ends."""
    column = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets[1:] - offsets[0]


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with the place of every hash set."""
    place = F.col(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = hashes.groupBy(F.pmod(F.shiftright(place, 6), F.lit(BITMAP)).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(BITMAP, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bits[(hashes >> np.uint64(6)) % np.uint64(BITMAP)] >> (hashes & np.uint64(63)) & np.uint64(1) == 1


def long_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def repeated_runs(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs whose gram occurs more than once, and their distinct stretches with ``copies``.

    ``docs`` has ``doc``, a struct that names the text, ``spot``, its hash, and ``text``.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r["gram"] for r in runs(*texts(batch), length)]
            values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([long_array(values), pa.array(counts)], names=["gram", "n"])

    several = docs.select("text").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
    known = docs.sparkSession.sparkContext.broadcast(bitmap(several, "gram"))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = texts(batch)
            for r in runs(data, ends, length):
                r = {k: v[chosen] for k, v in r.items()} if not (chosen := marked(known.value, r["gram"])).all() else r
                row = np.searchsorted(ends, r["start"], "right")
                start = r["start"] - np.r_[0, ends][row]
                spot = mix(batch.column("spot").to_numpy().view(np.uint64)[row], start.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row)), long_array(r["gram"]), long_array(r["whole"]), long_array(spot),
                     pa.array(start.astype(np.int32)), pa.array(r["n"].astype(np.int32))],
                    names=["doc", "gram", "whole", "spot", "start", "n"])

    kind = docs.schema["doc"].dataType.simpleString()
    found = stored(docs.select("doc", "spot", "text").mapInArrow(
        entries, f"doc {kind}, gram long, whole long, spot long, start int, n int"), "passages")
    stretches = found.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min("spot").alias("spot"))
    return found, stored(stretches, "passages")


def stretches_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``spot, before, stretch``: the bytes under the runs that ``wanted`` names by their spot."""
    known = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, "spot"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = texts(batch)
            for r in runs(data, ends, length):
                row = np.searchsorted(ends, r["start"], "right")
                spot = mix(batch.column("spot").to_numpy().view(np.uint64)[row],
                           (r["start"] - np.r_[0, ends][row]).astype(np.uint64))
                chosen = np.flatnonzero(marked(known.value, spot))
                bytes_ = [data[a: a + n + length - 1].tobytes() for a, n in zip(r["start"][chosen], r["n"][chosen])]
                yield pa.RecordBatch.from_arrays([long_array(spot[chosen]), pa.array(r["before"][chosen].astype(np.int32)),
                                                  pa.array(bytes_, pa.binary())], names=["spot", "before", "stretch"])

    return docs.select("spot", "text").mapInArrow(cut, "spot long, before int, stretch binary")


def windows(stretches: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window in the stretches: the stretch's number, the place in it and the hash."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = stretches.str.len().to_numpy(np.int64) if len(stretches) else np.zeros(0, np.int64)
    n = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    whole = window_hashes(data, length)[1] if len(data) else np.zeros(0, np.uint64)
    return row, place, whole[(np.cumsum(sizes) - sizes)[row] + place]


def shared_windows(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """``gram, whole, from, to``: windows of the stretches that also start in another stretch, or twice in one."""
    row, window, hashes = windows(rows["stretch"], length)
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count[group] > 1
    row, window = row[again], window[again]
    # Neighbouring windows are one span.
    new = np.r_[True, (np.diff(row) != 0) | (np.diff(window) != 1)][: len(row)]
    begins = np.flatnonzero(new)
    ends = np.r_[begins[1:], len(row)] - 1 if len(row) else begins
    return pd.DataFrame({"gram": rows["gram"].to_numpy()[row[begins]], "whole": rows["whole"].to_numpy()[row[begins]],
                         "from": window[begins].astype(np.int32), "to": window[ends].astype(np.int32)})


def sorted_spans(cut: DataFrame, length: int) -> DataFrame:
    """``gram, whole, from, to``: spans of repeated windows, each gram's stretches sorted in one task."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            # Repeated rows of the input bring the same stretch many times.
            batch = batch.drop_duplicates(["gram", "whole"])
            waiting.append(batch)
            size += int(batch["stretch"].str.len().sum())
            if size > SORTED:
                rows = pd.concat(waiting, ignore_index=True)
                whole = rows["gram"] != rows["gram"].iloc[-1]  # all but the last group, which may go on
                if whole.any():
                    yield shared_windows(rows[whole], length)
                waiting, size = [rows[~whole]], 0
        if waiting:
            yield shared_windows(pd.concat(waiting, ignore_index=True), length)

    return (cut.select("gram", "whole", "stretch").repartition("gram").sortWithinPartitions("gram", "whole")
            .mapInPandas(sort, "gram long, whole long, from int, to int"))


def counted_spans(cut: DataFrame, length: int) -> DataFrame:
    """The same as ``sorted_spans`` for grams with any number of stretches: counts are combined before they travel."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, window, hashes = windows(batch["stretch"], length)
            yield pd.DataFrame({"gram": batch["gram"].to_numpy()[row], "whole": batch["whole"].to_numpy()[row],
                                "window": window.astype(np.int32), "hash": hashes.view(np.int64)})

    every = stored(cut.select("gram", "whole", "stretch").mapInPandas(split, "gram long, whole long, window int, hash long"), "passages")
    again = every.groupBy("gram", "hash").count().where("count > 1")
    places = every.join(again, ["gram", "hash"], "left_semi").groupBy("gram", "whole").agg(
        F.sort_array(F.collect_set("window")).alias("places"))
    # Neighbouring windows are one span.
    begins = F.array_except("places", F.transform("places", lambda p: p + 1)).alias("from")
    ends = F.array_except("places", F.transform("places", lambda p: p - 1)).alias("to")
    return places.select("gram", "whole", begins, ends).select("gram", "whole", F.inline(F.arrays_zip("from", "to")))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc, spans``: starts and ends of all repeated windows' bytes in each text that has any."""
    found, stretches = repeated_runs(docs, length)
    groups = stretches.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("copies").alias("runs")).where("runs > 1")
    differ = stored(stretches.join(groups.where("kinds > 1"), "gram"), "passages")
    few, many = differ.where(F.col("kinds") <= TOGETHER), differ.where(F.col("kinds") > TOGETHER)
    spans = sorted_spans(stretches_of(docs, few, length).join(few, "spot"), length)
    if not many.isEmpty():
        spans = spans.unionByName(counted_spans(stretches_of(docs, many, length).join(many, "spot"), length))
    everywhere = stretches.where("copies > 1").select("gram", "whole", F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))
    spans = spans.join(everywhere, ["gram", "whole"], "left_anti").unionByName(everywhere)
    spans = spans.groupBy("gram", "whole").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    last = F.coalesce("span.to", F.col("n") - 1)
    return (found.join(spans, ["gram", "whole"]).withColumn("span", F.explode("spans"))
            .select("doc", F.struct((F.col("start") + F.col("span.from")).alias("from"),
                                    (F.col("start") + last + length).alias("to")).alias("span"))
            .groupBy("doc").agg(F.collect_list("span").alias("spans")))


def remove_bytes(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The bytes outside the spans, how many are gone, and in how many maximal runs."""
    kept, at, removed, count = [], 0, 0, 0
    for begin, end in sorted((s["from"], s["to"]) for s in spans):
        if begin > at or not count:
            kept.append(text[at:begin])
            count, removed, at = count + 1, removed + end - begin, end
        elif end > at:
            removed, at = removed + end - at, end
    return b"".join([*kept, text[at:]]), removed, count


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary) and ``kept_sha256``.

    Every byte goes that lies in ``length`` bytes which also start at any other place of any
    document, the same one included; ``length`` is at least 64. Null texts count as empty; texts
    shorter than ``length`` stay whole. Repeated rows are copies of each other. What is left may
    cut a character in two, so it is returned as bytes. An empty table gives no rows.
    """
    text = text_or_empty(text_col).cast("binary")
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), text.alias("text"))
    rows = rows.withColumn("spot", F.xxhash64("doc"))
    spans = repeated_spans(rows, length).select(F.col("doc").alias("of"), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [remove_bytes(t.as_py(), s.as_py() or []) for t, s in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(k) + r for k, r, _ in out], pa.int64()), pa.array([r for _, r, _ in out], pa.int64()),
                 pa.array([c for *_, c in out], pa.int64()), pa.array([k for k, *_ in out], pa.binary()),
                 pa.array([hashlib.sha256(k).hexdigest() for k, *_ in out], pa.string())],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = rows.join(spans, same(F.col("doc"), F.col("of")), "left").select("doc", "text", "spans")
    kind = rows.schema["doc"].dataType.simpleString()
    out = joined.mapInArrow(remove, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return out.select(F.col("doc.id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere too."""
    return without_repeated_passages(documents(spark, data_dir)).drop("kept")
