"""The classifier's priors by hand, and the pipeline's stages one by one. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tallyline.llm import quality


def test_sparse_sections_are_drawn_to_their_site(spark):
    # Sites at 10% or 90%, all sections of a site alike, and one section of two documents.
    sections = [(f"site{i}", f"part{j}", 1000, 100.0 if i % 2 else 900.0) for i in range(20) for j in range(5)]
    frame = spark.createDataFrame([*sections, ("site0", "new", 2, 0.0)], "site string, section string, n long, good double")
    found = {(r.site, r.section): r.prior for r in quality.site_priors(frame).collect()}
    assert found["site0", "new"] > 0.85 and found["site1", "part0"] < 0.15


def test_posteriors_by_hand(spark):
    sections = [("a", "x", 100, 90.0), ("a", "y", 100, 50.0), ("b", "x", 100, 40.0), ("b", None, 100, 20.0)]

    def weight(groups, above):
        """Beta prior from moments: the spread of shares around those above them, less what chance gives."""
        n = sum(g[0] for g in groups)
        chance = sum(m * s / m * (1 - s / m) for m, s in above) / n
        spread = sum(m * (s / m) ** 2 for m, s in groups) / n - sum(m * (s / m) ** 2 for m, s in above) / n
        return chance / (spread - (len(groups) - len(above)) * chance / n) - 1

    sites, share = {"a": (200, 140.0), "b": (200, 60.0)}, 0.5
    of_site = weight([*sites.values()], [(400, 200.0)])
    of_section = weight([s[2:] for s in sections], [*sites.values()])
    frame = spark.createDataFrame(sections, "site string, section string, n long, good double")
    found = {(r.site, r.section): r.prior for r in quality.site_priors(frame).collect()}
    for site, section, n, good in sections:
        total, all_good = sites[site]
        prior = (all_good + of_site * share) / (total + of_site)
        assert found[site, section] == pytest.approx((good + of_section * prior) / (n + of_section))


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(4)
    good, bad = ([f"{p}{i}x" for i in range(400)] for p in "gb")
    lines = [" ".join(rng.choices(good, k=12)) for _ in range(700)]
    texts = ["\n".join(rng.sample(lines, 1) + [" ".join(rng.choices(good, k=30)) for _ in range(3)]) for _ in range(300)]
    texts += [" ".join(rng.choices(bad, k=60)) for _ in range(100)] + texts[:20] + [None, ""]
    rows = [(i, t, "en", rng.choice("ab"), len(t or ""), "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, judged string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == columns, name
        seen.append({r.doc_id for r in docs.collect()})
    assert not seen[0] & set(range(300, 400)) and len(seen[0] & set(range(300))) >= 297
    assert seen[1] == seen[0]
    # The copies lost all their lines, so of them and the empty texts one is left.
    assert len(seen[2] & set(range(400, 422))) == 1 and seen[2] >= seen[0] & set(range(300))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.decoded for r in tokens.collect()} == {i: t or "" for i, t in texts.items()}
