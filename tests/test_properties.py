"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.plans import financials, issues, service
from tallyline.sources.tables import read_table

from .compare import rows_of_spark


def _inputs(spark, data_dir, parts):
    def read(name):
        return read_table(spark, data_dir, name).repartition(parts)
    return read


def test_service_findings_independent_of_partitioning(spark, data_dir):
    results = []
    for parts in (1, 7):
        read = _inputs(spark, data_dir, parts)
        df = service.validate_service_frames(read("service"), read("expenses"), read("finance"), read("roster"))
        results.append(sorted(rows_of_spark(df), key=repr))
    assert results[0] == results[1]


def test_financial_findings_independent_of_partitioning(spark, data_dir):
    results = []
    for parts in (1, 5):
        read = _inputs(spark, data_dir, parts)
        results.append(sorted(rows_of_spark(financials.validate_financials_frames(read("finance"), read("vehicles"))),
                              key=repr))
    assert results[0] == results[1]


def test_template_ranks_independent_of_partitioning(spark, data_dir):
    results = []
    for parts in (1, 6):
        df = issues.template_tally(read_table(spark, data_dir, "issues").repartition(parts, F.col("issue_id")),
                                   issues.mask_outer)
        results.append(sorted(rows_of_spark(df), key=repr))
    assert results[0] == results[1]


def test_unmatched_vins_are_the_n_rows(spark, data_dir):
    from tallyline.plans import fleet

    full = fleet.check_vins_full(spark, data_dir).where(F.col("in_inventory") == "N")
    assert sorted(rows_of_spark(full), key=repr) == sorted(rows_of_spark(fleet.check_vins_unmatched(spark, data_dir)),
                                                           key=repr)


def test_table_passes_its_inferred_contract(spark, data_dir):
    from tallyline.operators.contracts import ValueRule, infer, value_failures

    fleet_rows = read_table(spark, data_dir, "fleet")
    rules = []
    for c in infer(fleet_rows).collect():
        if not c.nullable:
            rules.append(ValueRule(c.column_name, "not_null"))
        if c.min_value is not None:
            rules.append(ValueRule(c.column_name, "in_range", c.min_value, c.max_value))
    assert rules and value_failures(fleet_rows, rules, ["organization", "vin"]).count() == 0



@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abc", min_size=1, max_size=3), st.integers(0, 4)),
                min_size=0, max_size=40, unique_by=lambda r: r[0]))
def test_running_totals_any_input(spark, rows):
    from tallyline.operators.running import running_totals

    df = spark.createDataFrame(rows, "k string, n bigint").repartition(3)
    got = {r.k: (r.position, r.cum_n) for r in running_totals(df, [F.col("n").desc(), F.col("k").asc()], ["n"]).collect()}
    cum, want = 0, {}
    for pos, (k, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        cum += n
        want[k] = (pos, cum)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([None, "x", "y"]),
                          st.sampled_from([None, 1.0, 2.0]), st.booleans()), max_size=30))
def test_row_set_comparison_matches_python_sets(spark, rows):
    from tallyline.operators.changes import compare_row_sets

    schema = "org string, a string, b double"
    incoming = [(o, a, b) for o, a, b, side in rows if side]
    stored = [(o, a, b) for o, a, b, side in rows if not side]
    got = {r.org: (r.n_incoming, r.n_stored, r.same) for r in compare_row_sets(
        spark.createDataFrame(incoming, schema), spark.createDataFrame(stored, schema), ["org"], ["a", "b"]).collect()}
    want = {}
    for org in {r[0] for r in incoming + stored}:
        i = {r[1:] for r in incoming if r[0] == org}
        s = {r[1:] for r in stored if r[0] == org}
        want[org] = (len(i), len(s), i == s)
    assert got == want
