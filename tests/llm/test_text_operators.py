"""Text operators against brute-force versions on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import bpe, components, lines, mixing, neighbours, passages, quality, rollups, sharding, simhash, tries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, shard int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [None, None, "", " \t\n", "one", "One", "two words", "é" * 150, "x" * 700, "<|endoftext|> a", "a\r\nb\r\n\n"]
    for _ in range(40):
        texts.append("\n".join(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))))
    for text in texts[15:30]:
        texts += [text, text.replace(" ", "  ", 1), text + " more", text[10:] + texts[31]]
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "edited"
        texts.append(" ".join(parts))
    texts.append(" ".join(rng.choices(words, k=20_000)))
    return [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", "é", None]), 1, 5, "x", 9)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = {r.doc_id: r for r in tries.exact_copies(docs, keep).collect()}
        assert len(got) == len(rows)
        for i, text, *_ in rows:
            group = groups[text or ""]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(group), len(group), i == best(group))
            assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert tries.exact_copies(empty).count() == 0


def test_trie_finds_prefixes_and_gives_up_subtrees():
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"abc", b""]
    trie = tries.PatriciaTrie()
    assert [trie.insert(k, i) for i, k in enumerate(keys)] == [0, 1, 2, 3, 4, 5, 2, 3, 0]
    small = tries.PatriciaTrie(500)
    assert {small.insert(b"%d" % i * 50, i) for i in range(20)} == set(range(20)) and small.held <= 800


def test_simhash_components(docs, rows, empty):
    def slow(text):
        words = [w.lower() for w in (text or "").encode().split()]
        shingles = [b" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = {i: slow(t) for i, t, *_ in rows}
    part = {i: i for i in bits}
    for _ in bits:
        new = {i: min(part[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
        if new == part:
            break
        part = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", part[i]) for i in bits}
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.one_of_each_group(docs).count() == len(set(part.values()))


def test_one_of_each_group_of_rows_without_own_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(30)) for w in "abcd")
    table = [(1, one), (1, one), (2, two), (2, one), (None, two), (None, three), (None, three), (7, four), (7, three)]
    for part in (table, table[2:6]):  # with and without equal rows
        docs = spark.createDataFrame(part, "doc_id long, text string").repartition(3)
        got = sorted(((r.text, r.doc_id) for r in simhash.one_of_each_group(docs).collect()), key=str)
        want = {}
        for i, text in part:
            want[text] = i if want.get(text) is None else min(want[text], i or want[text])
        assert got == sorted(want.items(), key=str)


def test_vantage_tree_misses_no_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    bits = np.unique(np.concatenate([base, base[:900] ^ np.uint64(0b1001), base[:50] ^ np.uint64(1 << 63)]))
    nodes = simhash.plant(bits[::7], 3)
    links = [p for _, own, home in simhash.deal(bits, nodes, 4) for p in simhash.near_pairs(own[home], own[~home], 4)]
    got = components.forest(*(np.concatenate([x[i] for x in links]) for i in (0, 1)))
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4)
    want = components.forest(bits[a[a != b]], bits[b[a != b]])
    assert sorted(zip(*got)) == sorted(zip(*want))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_repeated_lines(docs, rows, empty):
    seen, want = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in line.strip(" \t\v\f\r").split(" ") if w}
            if not words or not any(len(words & s) / len(words | s) >= 0.8 for s in seen):
                kept.append(line)
            seen += [words] if words else []
        want[i] = None if text is None else "\n".join(kept)
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns and {r.doc_id: r.text for r in out.collect()} == want
    assert lines.without_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("again", [0, 2])
def test_repeated_lines_of_rows_without_own_ids(spark, again):
    first = "one two three four five six"
    table = [(None, "a b c\n" + first), (None, "d e f\ng h i"), (None, "j k l\n" + first + " seven"),
             (5, "m n o\np q r"), (5, "s t u\n" + first), (5, "v w x\ny z"), (5, None)]
    docs = spark.createDataFrame(table + table[1:2] * again + table[3:4] * again, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.text) for r in lines.without_repeated_lines(docs).collect()]
    left = [line for _, text in got for line in (text or "").split("\n") if line]
    once = {"a b c", "d e f", "g h i", "j k l", "m n o", "p q r", "s t u", "v w x", "y z"}
    assert len(got) == docs.count() and sorted(line for line in left if line in once) == sorted(once)
    assert len(left) == len(once) + 1 and set(left) - once <= {first, first + " seven"}
    assert sorted(i or 0 for i, text in got if text == "") == [0] * again + [5] * again


@pytest.mark.parametrize("length", [64, 100])
def test_repeated_passages(docs, rows, empty, length):
    count, texts = {}, {i: (t or "").encode() for i, t, *_ in rows}
    for text in texts.values():
        for a in range(len(text) - length + 1):
            count[text[a: a + length]] = count.get(text[a: a + length], 0) + 1
    got = {r.doc_id: r for r in passages.without_repeated_passages(docs, length).collect()}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, int)
        for a in range(len(text) - length + 1):
            if count[text[a: a + length]] > 1:
                gone[a: a + length] = 1
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), kept)
    assert passages.without_repeated_passages(empty).count() == 0


def test_edges_of_a_common_passage_are_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(5)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(121))
    table = [(i, a[:150] + passage + a[150:]) for i, a in enumerate(around)]
    table += [(500, around[0]), (501, around[1][:120] + passage[:90]), (None, table[3][1]), (None, table[3][1])]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)

    def removed():
        return sorted(map(str, passages.without_repeated_passages(docs, 100).drop("kept").collect()))

    want, sort = removed(), passages.shared_windows

    def sort_few(rows, length):
        assert rows.groupby("gram").size().max() <= 20 or not len(rows)
        return sort(rows, length)

    monkeypatch.setattr(passages, "TOGETHER", 20)
    monkeypatch.setattr(passages, "shared_windows", sort_few)
    assert removed() == want


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    got = sharding.shard_by_bytes(docs, 5).collect()
    text, sizes = {i: t or "" for i, t, *_ in rows}, {}
    slots, homes = {}, {}
    for r in got:
        assert r["size"] == len(text[r.doc_id].encode()) + 8
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(rows)
    assert all(len(h) == 1 for h in homes.values())
    # The one very long text fills a shard; the others share the rest evenly.
    rest = sorted(sizes.values())[:-1]
    assert len(rest) == 4 and max(rest) - min(rest) < 4_000
    assert sharding.shard_by_bytes(empty, 5).count() == 0


def test_mix_meets_targets(spark, empty):
    rng = random.Random(1)
    table = [(i, "w " * rng.randint(0, 60), rng.choices(["a", "b", "c", None], [50, 1, 9, 9])[0]) for i in range(12_000)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    taken = mixing.mix_to_weights(docs).cache()
    assert taken.count() == len(table) and sorted(taken.collect()) == sorted(mixing.mix_to_weights(docs).collect())
    total = sum(t.count("w") for _, t, _ in table)
    sums = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in sums) - total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 60 and r.target <= 3 * r["size"] + 1e-6 and r.most <= 3 for r in sums)
    assert mixing.mix_to_weights(empty).count() == 0 and mixing.mixed_documents(empty).columns == empty.columns


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    for i, text, *_ in rows:
        assert got[i].ids == library.encode(text or "", add_special_tokens=False).ids and got[i].decoded == (text or "")
    assert bpe.encode_documents(empty, digests=True).count() == 0


def test_rollup_counts_each_batch_once(spark, docs, rows, empty):
    rollup = rollups.TokenRollup(spark, tempfile.mkdtemp(prefix="tallyline-test-"))
    assert rollup.totals().count() == 0
    counted = rollups.count_tokens(docs, "v1").cache()
    assert rollup.commit("load", rollups.signed(counted, 1)) and not rollup.commit("load", rollups.signed(counted, 1))
    assert rollup.totals().agg(F.sum("documents")).first()[0] == len(rows)
    old = spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows if r[0] % 2], "doc_id long, text string, lang string, source string")
    new = old.withColumn("text", F.lit("one two"))
    rollup.commit("revise", rollups.revised(rollups.count_tokens(old, "v1"), rollups.count_tokens(new, "v1")))
    rollup.commit("delete", rollups.signed(rollups.count_tokens(new, "v1"), -1))
    rest = rollups.signed(rollups.count_tokens(docs.where("doc_id % 2 = 0"), "v1"), 1).groupBy(rollups.KEYS).agg(
        F.sum("documents"), F.sum("tokens"))
    assert sorted(map(str, rollup.totals().collect())) == sorted(str(r) for r in rest.toDF(*rollup.totals().columns).collect())
    assert rollups.count_tokens(empty, "v1").count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    vectors = (centres[rng.integers(0, 60, 3000)] + 0.3 * rng.standard_normal((3000, 16))).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    table = [*enumerate(vectors), *((9000 + i, v) for i, v in enumerate(odd)), (9100, vectors[0]), (None, vectors[1])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    data, found = np.array([*vectors, vectors[0]]), {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for i in range(0, 3000, 20):
        scores = (data * data[i]).sum(axis=1)
        scores[i] = -np.inf
        best = np.argsort(-scores, kind="stable")[:10]
        hits += len({9100 if b == 3000 else b for b in best.tolist()} & set(found[i].values()))
    assert hits / 1500 >= 0.9 and not {v for q in found.values() for v in q.values()} & set(range(9000, 9100))
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0), 10).count() == 0


def test_classifier_on_held_out_documents(spark, empty):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2000)]

    def text(good: bool) -> str:
        return " ".join(w if good or rng.random() < 0.7 else w + "%%%" for w in rng.choices(words, k=60))

    table = [(i, text(i % 4 > 0), f"s{i % 3}", rng.choice(["en", None]), i % 4 > 0) for i in range(3000)]
    table += [(3000, None, None, None, True), (3001, "", "rare", "en", True)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string, lang string, good boolean")
    judged = quality.judge(docs, docs.where("doc_id < 1500").select("doc_id", "good")).where("doc_id >= 1500")
    assert judged.where("judged.keep = good").count() >= 0.99 * judged.count() and judged.count() == 1502
    assert quality.judge(empty, docs.select("doc_id", "good")).count() == 0
    assert quality.judge(docs, docs.limit(0).select("doc_id", "good")).where("judged.keep").count() == len(table)
