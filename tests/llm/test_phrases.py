"""Phrase mining against counting every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tallyline.llm import phrases


def slow(table, least, listed):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in table:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(words[i: i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i: i + size]] = max(inside[p[i: i + size]], a)
        best = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:listed], 1)]
    return sorted(out)


def table():
    rng = random.Random(8)
    words = ["Old", "bus", "stop", "é", "line x", "a", "B", "of", "ÄB", "\x1c", "漢"]
    texts = []
    for _ in range(500):
        part = rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            part.insert(rng.randint(0, len(part)), rng.choice(["new york city hall", "north  side\tgate", "as well as", "etc.", ", and", "\r\n"]))
        texts.append((" ".join(part), rng.choice(["en", "en", "de", None, ""])))
    return texts + [(None, "en"), ("", None), ("  \t", "fr"), ("solo " * 4000, "fr"), ("x y z " * 50, "en")] + texts[:20]


def test_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_HELD", 500)
    texts = table()
    docs = spark.createDataFrame([(t, lang, 1, "x", 2) for t, lang in texts], "text string, lang string, n long, phrase string, a int").repartition(5)
    for least, listed in ((30, 2000), (4, 25)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, least=least, listed=listed).select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))
        want = slow(texts, least, listed)
        assert got == want and len(want) > 20
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
