"""Loading uploads of all forms: outcomes against a plain loop over the rows, and repeated runs."""

from __future__ import annotations

import datetime as dt
import tempfile

from tallyline.plans import uploads
from tallyline.sources.tables import read_table


def test_outcomes_match_a_plain_loop_and_a_second_run_adds_nothing(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tallyline-uploads-")
    got = {(r.sheet, r.org, r.year, r.uploaded_at): (r.outcome, r.n_rows) for r in uploads.ingest_all_forms(spark, data_dir, root).collect()}
    roster, want = {r.org.strip(" ") for r in read_table(spark, data_dir, "roster").collect() if r.org}, {}
    for table, (_, name, year) in uploads.SHEETS.items():
        sets = {}
        for r in read_table(spark, data_dir, table, declared=False).collect():
            row = r.asDict()
            stamp, org = row.pop("uploaded_at", None), (row[name] or "").strip(" ")
            if row[name] is not None and org in roster:
                row[name] = org
                sheet = table if row.get("tos") is None else f"{table}_{row['tos']}"
                sets.setdefault((sheet, org, row[year] if year else None), {}).setdefault(stamp, set()).add(tuple(row.values()))
        for key, by_stamp in sets.items():
            last = None
            for stamp in sorted(by_stamp, key=lambda s: (s is not None, s or dt.datetime.min)):
                rows = by_stamp[stamp]
                want[*key, stamp] = ("new" if last is None else "unchanged" if rows == last else "changed", len(rows))
                last = rows
    assert got == want
    sizes = {s: uploads.stored_history(spark, f"{root}/{s}").count() for s in {k[0] for k in want}}
    again = uploads.ingest_all_forms(spark, data_dir, root)
    assert again.where("outcome <> 'unchanged'").count() == 0
    assert sizes == {s: uploads.stored_history(spark, f"{root}/{s}").count() for s in sizes}


def test_a_new_column_makes_a_new_upload_and_is_stored(spark):
    path = f"{tempfile.mkdtemp(prefix='tallyline-uploads-')}/sheet"
    roster = spark.createDataFrame([("a ",)], "org string")
    times = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]

    def load(rows, columns):
        frame = spark.createDataFrame(rows, columns + ", uploaded_at timestamp_ntz")
        return {r.uploaded_at: r.outcome for r in uploads.load_uploads(frame, roster, path, "org", None).collect()}

    assert load([(" a", 1, times[0]), ("b", 1, times[0])], "org string, n int") == {times[0]: "new"}
    assert load([("a", 1, times[0]), ("a", 1, times[1])], "org string, n int") == {times[1]: "unchanged"}
    assert load([("a", 1, "x", times[2])], "org string, n int, `More Text` string") == {times[2]: "changed"}
    stored = uploads.stored_history(spark, path)
    assert sorted(map(tuple, stored.select("n", "more_text").collect()), key=str) == [(1, "x"), (1, None)]
