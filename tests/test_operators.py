"""Generic operators: revisions, running totals, change sets, text and time functions.

Names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyline.functions.names import normalize_name
from tallyline.functions.text import mask_outer, mask_values, numeric_tokens, strip_reporter_prefix, value_tokens
from tallyline.functions.time import parse_us_time, to_zone
from tallyline.operators.changes import compare_row_sets
from tallyline.operators.joins import skew_join
from tallyline.operators.revisions import latest_revision, latest_rows
from tallyline.operators.running import running_totals


def test_latest_revision_keeps_ties_and_unstamped(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("a", 2023, 1.0, t1), ("a", 2023, 2.0, t2), ("a", 2023, 3.0, t2), ("a", 2023, 3.0, t2),
            ("a", 2022, 4.0, None), ("a", 2022, 5.0, None), ("b", 2023, 6.0, None), ("b", 2023, 7.0, t1)]
    df = spark.createDataFrame(rows, "org string, fiscal_year bigint, v double, uploaded_at timestamp_ntz")
    got = sorted((r.org, r.fiscal_year, r.v) for r in latest_revision(df).collect())
    assert got == [("a", 2022, 4.0), ("a", 2022, 5.0), ("a", 2023, 2.0), ("a", 2023, 3.0), ("b", 2023, 7.0)]


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:03d}", rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n bigint").repartition(7)
    out = running_totals(df, [F.col("n").desc(), F.col("k").asc()], ["n"]).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum, want = 0, {}
    for pos, (k, n) in enumerate(ordered, start=1):
        cum += n
        want[k] = (pos, cum, sum(r[1] for r in rows))
    assert {r.k: (r.position, r.cum_n, r.all_n) for r in out} == want


def test_running_totals_empty(spark):
    df = spark.createDataFrame([], "k string, n bigint")
    assert running_totals(df, [F.col("k")], ["n"]).count() == 0


def test_compare_row_sets(spark):
    schema = "org string, a string, b double"
    incoming = spark.createDataFrame([("x", None, 1.0), ("x", None, 1.0), ("y", "p", 2.0), ("z", "q", 1.0)], schema)
    stored = spark.createDataFrame([("x", None, 1.0), ("y", "p", 2.5), ("w", "r", 1.0)], schema)
    got = {r.org: (r.n_incoming, r.n_stored, r.same)
           for r in compare_row_sets(incoming, stored, ["org"], ["a", "b"]).collect()}
    assert got == {"x": (1, 1, True), "y": (1, 1, False), "z": (1, 0, False), "w": (0, 1, False)}


def test_templates_and_tokens(spark):
    text = "x {MB - PT} is {4.1}, was {9.5}.\nnext {10,529.55} and {N/A} {}"
    df = spark.createDataFrame([(text,), ("99999 - 12345 - Foo ",)], "t string")
    r = df.select(mask_values(F.col("t")).alias("a"), mask_outer(F.col("t")).alias("b"),
                  value_tokens(F.col("t")).alias("c"), numeric_tokens(value_tokens(F.col("t"))).alias("d"),
                  strip_reporter_prefix(F.col("t")).alias("e")).collect()
    assert r[0].a == "x {MB - PT} is {}, was {}.\nnext {} and {} {}"
    assert r[0].b == "x {}.\nnext {}"
    assert r[0].c == ["4.1", "9.5", "10,529.55", "N/A", ""]
    assert r[0].d == [4.1, 9.5, 10529.55]
    assert r[1].e == "12345 - Foo "


def test_us_time_parsing(spark):
    rows = [("3/14/2024 1:05:09 PM",), ("3/14/2024 13:05:09",), ("7/4/2024 12:00:00 AM",), ("garbage",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.p for r in df.select(to_zone(parse_us_time(F.col("s")), "UTC").alias("p")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 3, 14, 6, 5, 9)
    assert got[2] == dt.datetime(2024, 7, 3, 17, 0, 0)
    assert got[3] is None and got[4] is None


def test_normalize_name_examples():
    assert normalize_name("Common Name/Acronym/DBA") == "Common_Name_Acronym_DBA"
    assert normalize_name("Vehicle Length (ft.)") == "Vehicle_Length_ft_"
    assert normalize_name("Unit #") == "Unit_num"
    assert normalize_name("Avg. Expected Service Years When New") == "Avg__Expected_Service_Years_When_New"
    assert normalize_name(" Sub-Total ") == "SubTotal"


def test_table_operators(spark):
    from tallyline.operators.tables import attach_labels, except_keys, group_mean, ratio_column, top_k

    df = spark.createDataFrame([("a", "m", 2.0, 1.0), ("a", "m", 4.0, 2.0), ("b", "m", 1.0, 0.0)],
                               "org string, mode string, x double, y double")
    r = {(row.org, row.y): row.r for row in ratio_column(df, "x", "y", "r", ["org", "mode"]).collect()}
    assert r == {("a", 1.0): 6.0, ("a", 2.0): 3.0, ("b", 0.0): None}
    labels = spark.createDataFrame([("a", "A")], "org string, short string")
    got = {row.org: row.short for row in attach_labels(df, labels, "org", "short", "org").collect()}
    assert got == {"a": "A", "b": "b"}
    assert [tuple(x) for x in except_keys(df, labels, ["org"]).collect()] == [("b",)]
    assert {row.org: row.mean for row in group_mean(df, ["org"], "x").collect()} == {"a": 3.0, "b": 1.0}
    assert [row.org for row in top_k(df, [F.col("x").desc()], 1).collect()] == ["a"]


def test_sort_findings_and_anti_join(spark):
    from tallyline.operators.joins import anti_join_keys
    from tallyline.operators.tables import sort_findings

    df = spark.createDataFrame([("b", "c1", None), ("a", "c2", "M"), ("a", "c1", "M")],
                               "org string, check string, mode string")
    assert [(r.org, r.check) for r in sort_findings(df).collect()] == [("a", "c1"), ("a", "c2"), ("b", "c1")]
    other = spark.createDataFrame([("a",)], "org string")
    assert [r.org for r in anti_join_keys(df, other, ["org"]).collect()] == ["b"]


def test_report_text_parses_to_declared_struct(spark, data_dir):
    import os

    from tallyline.sources.reports import parse_report_text

    reports = spark.read.parquet(os.path.join(data_dir, "reports.parquet"))
    text = reports.select(F.to_json(F.struct(*reports.columns)).alias("raw"))
    parsed = text.select(parse_report_text(text, "raw").alias("r")).select("r.*")
    assert sorted(map(repr, parsed.collect())) == sorted(map(repr, reports.collect()))


def test_hot_keys_split_without_changing_results(spark):
    rows = [("hot", i % 3, float(i)) for i in range(60)] + [("cold", 1, 1.0), ("cold", 2, 2.0), (None, 1, 3.0)]
    df = spark.createDataFrame(rows, "org string, uploaded_at int, v double")
    plain = sorted(map(tuple, latest_rows(df, ["org"]).collect()), key=repr)
    split = latest_rows(df, ["org"], hot_rows=5)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan
    assert sorted(map(tuple, split.collect()), key=repr) == plain
    assert len(plain) == 20 + 1 + 1


def test_a_key_is_split_into_more_parts_the_more_rows_it_has(spark):
    big = spark.range(3000).select(F.lit("hot").alias("org"), "id")
    small = spark.createDataFrame([("hot", 3000)], "org string, n long")
    parts = skew_join(big, small, ["org"], "n", hot_rows=50, rows_per_task=50, keep_salt=True).groupBy("_salt").count().collect()
    assert sum(r["count"] for r in parts) == 3000 and max(r["count"] for r in parts) < 100


def test_roster_filter_trims_and_never_repeats_rows(spark):
    from tallyline.operators.joins import roster_semi_join

    rows = [("Hot Transit", i) for i in range(200)] + [(" Cold Transit ", 1), ("Cold Transit", 1), ("Other", 1)]
    df = spark.createDataFrame(rows, "org string, v int")
    roster = spark.createDataFrame([("Hot Transit ",), ("Hot Transit",), ("Cold Transit",)], "org string")
    got = roster_semi_join(df, roster, buckets=4).collect()
    assert sorted(map(tuple, roster_semi_join(df, roster).collect())) == sorted(map(tuple, got))
    assert sorted(map(tuple, got)) == sorted(r for r in rows if r[0] != "Other")
