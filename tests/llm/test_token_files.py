"""Files of token ids: exact round trips, order and damage. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import rangecoder, tokenfiles
from tallyline.llm.bpe import read_vocabulary
from tallyline.session import run_dir

TEXTS = [None, "", " ", "a", "A  b \n c\t d ", " lead", "trail ", "\n \n x", "it's <|endoftext|> here<|endoftext|>",
         "é ü 　 漢字 ok", "x" * 3000, "one two one two one two", "a ​ b\x1c c", "12 345  6.7%"]


def test_range_coder_round_trip():
    rng = np.random.default_rng(5)
    cases = [np.zeros(0, int), np.array([7]), np.zeros(5000, int), rng.integers(0, 2**32, 3000), rng.zipf(1.3, 9000) % 50_000,
             np.tile(rng.integers(0, 300, 70), 200), np.arange(100_000) % 65_537]
    for ids in cases:
        section = rangecoder.encode_ids(ids)
        assert (rangecoder.decode_ids(section) == ids).all()
    assert len(rangecoder.encode_ids(cases[2])) < 300 and len(rangecoder.encode_ids(cases[5])) < 14_000 * 0.4


def test_blocks_coded_side_by_side_in_groups(monkeypatch):
    ids = np.random.default_rng(6).zipf(1.2, 40_000) % 1000
    monkeypatch.setattr(rangecoder, "LANES", 7)
    monkeypatch.setattr(rangecoder, "BLOCK", 600)
    assert (rangecoder.decode_ids(rangecoder.encode_ids(ids)) == ids).all()


def test_writer_foresees_what_the_reader_predicts():
    rng = np.random.default_rng(8)
    ids = np.stack([rng.zipf(1.3, 700) % 90, np.tile(rng.integers(0, 90, 35), 20), np.zeros(700, int), np.arange(700) % 90]).astype(np.int32)
    starts, shares = rangecoder.scaled(np.bincount(ids.ravel(), minlength=90))
    begin, size, total = rangecoder.all_spans(ids, starts, shares)
    mixer, all_shares = rangecoder.Mixer(len(ids)), int(shares.sum())
    for step, now in enumerate(ids.T.astype(np.int64)):
        two, one, none = mixer.predict()
        by_two = now == mixer.second
        by_one = (now == mixer.first) & ~by_two
        want = rangecoder.spans(two, one, none, by_two, by_one, starts[now], shares[now], all_shares)
        assert (begin[:, step] == want[0]).all() and (size[:, step] == want[1]).all()
        assert (total[:, step] == (two + one + none) * all_shares).all()
        mixer.learn(now, by_two, by_one)


def test_damage_is_found():
    section = bytearray(rangecoder.encode_ids(np.arange(9000) % 777))
    section[-4000] ^= 1
    with pytest.raises(ValueError):
        rangecoder.decode_ids(bytes(section))
    with pytest.raises(ValueError):
        rangecoder.decode_ids(bytes(section[:-4]))
    with pytest.raises(ValueError):
        rangecoder.encode_ids(np.array([-1]))


@pytest.mark.parametrize("section", [50, tokenfiles.SECTION])
def test_files_hold_what_the_tokenizer_gives(spark, section, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SECTION", section)
    rng = random.Random(1)
    words = "an old bus, stops here. (twice) 3.5".split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    table = [(i * 7 % 101, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (None, "no id", 1, "x"), (7, "again", 1, "x")]
    docs = spark.createDataFrame(table, "doc_id long, text string, start int, id string").repartition(4)
    path = f"{run_dir(spark, 'test')}/ids"
    tokenfiles.write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = tokenfiles.read_token_files(spark, path).collect()
    want = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, *_ in table)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in rows) == want
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.ids) for r in rows[:-1]]]).tolist()
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    sums = {r.start: (r.n_tokens, r.ids_crc32) for r in tokenfiles.read_token_files(spark, path, digests=True).collect()}
    assert sums == {r.start: (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows}


def test_words_are_encoded_once_whatever_follows_them():
    words, marks = ["bus", "stop", "café", "route", "漢字"], [",", ".", ";", "!", ".\n", "\n", "1", "'s"]
    texts = [*[" ".join(w + m + other for w in words for m in marks) for other in words], "a\x01b, c", "x,\n\nB", "\nA", "be.\nHe\n \nA", "a\n\u00a0\nB"]
    encoder = tokenfiles.WordEncoder(read_vocabulary(None))
    ids, lengths = encoder.encode(texts)
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(x) for x in want]
    assert len(encoder.known) < 100  # of 200 different words between blanks


def test_tasks_of_a_process_share_encoded_words():
    encoder = tokenfiles.word_encoder(read_vocabulary(None))
    encoder.encode(["the bus stops"])
    again = tokenfiles.word_encoder(read_vocabulary(None))
    assert {"the", " bus", " stops"} <= set(again.known)


def test_added_token_of_letters():
    spec = json.loads(read_vocabulary(None))
    spec["added_tokens"].append({**spec["added_tokens"][0], "id": 50257, "content": "qzx"})
    encoder = tokenfiles.WordEncoder(json.dumps(spec))
    texts = ["a bus qzxs, nonqzx", "qzx", "go on"]
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert 50257 in want[0] and encoder.encode(texts)[0].tolist() == sum(want, [])


def test_no_documents(spark):
    path = f"{run_dir(spark, 'test')}/ids"
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert tokenfiles.read_token_files(spark, path).count() == 0
