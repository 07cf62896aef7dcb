"""The combined run, its summaries and the full contracts against their reference SQL."""

from __future__ import annotations

import pytest

from tallyline.plans import  run, run_sql

from .compare import assert_same_rows


def test_csv_export_round_trip(spark, data_dir, duck_for):
    assert_same_rows(run.export_findings_csv(spark, data_dir), duck_for(data_dir), run_sql.VALIDATION_RUN_ALL_SQL)
