"""Rows that land late, exports of two years, and tables whose files differ. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import pathlib
import shutil
import tempfile

import pytest

from tallyline.plans import  uploads
from tallyline.sources.tables import read_table

LANDED = ("source_file string, organization_legal_name string, common_name_acronym_dba string, fiscal_year long, "
          "mode string, annual_vrm double, annual_vrh double, annual_upt double, sponsored_upt double, vomx double")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyline-test-")


def row(day, org, mode, vrm, year=2023):
    return f"landing/d1/RR20_2024-{day}.xlsx", org, None, year, mode, vrm, 1.0, 1.0, None, 1.0


def test_sheets_without_a_stamp_load_again_when_changed(spark):
    path, roster = f"{scratch()}/sheet", spark.createDataFrame([("a",)], "org string")

    def load(value, day):
        frame = spark.createDataFrame([("a", value)], "organization string, n int")
        return [r.outcome for r in uploads.load_uploads(frame, roster, path, "organization", None, dt.datetime(2024, 1, day)).collect()]

    assert [load(1, 1), load(1, 2), load(2, 3), load(2, 3)] == [["new"], ["unchanged"], ["changed"], []]
    assert sorted(r.n for r in uploads.stored_history(spark, path).collect()) == [1, 2]


def unlike_files(spark, data_dir, name, extra):
    """The table in two files, of which one has a column more."""
    folder = scratch()
    whole = read_table(spark, data_dir, name)
    for i, part in enumerate((whole, whole.selectExpr("*", f"{extra} AS extra"), whole)):
        part.limit(20).coalesce(1).write.parquet(f"{folder}/{i}")
        for file in pathlib.Path(folder, str(i)).glob("part-*.parquet"):
            target = pathlib.Path(folder, f"{name}.parquet")
            target.mkdir(exist_ok=True)
            shutil.copy(file, target / f"file-{i}.parquet")
    return folder


def test_files_that_disagree_on_a_type_fail_with_the_types(spark):
    folder = scratch()
    spark.createDataFrame([("a", 1)], "vin string, n int").write.parquet(f"{folder}/fleet.parquet")
    spark.createDataFrame([("a", "x")], "vin string, n string").write.mode("append").parquet(f"{folder}/fleet.parquet")
    with pytest.raises(Exception, match="(?i)merge"):
        read_table(spark, folder, "fleet", declared=False)
