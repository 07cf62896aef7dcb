"""RR-20 service queries against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tallyline.plans import history, service
from tallyline.plans import service_sql as sql

from .compare import assert_same_rows


def test_panel(spark, data_dir, duck_for):
    assert_same_rows(service.build_service_panel(spark, data_dir), duck_for(data_dir), sql.SERVICE_PANEL_SQL)


def test_metrics(spark, data_dir, duck_for):
    assert_same_rows(service.build_service_metrics(spark, data_dir), duck_for(data_dir),
                     sql.SERVICE_METRICS_SQL)


def test_missing_service(spark, data_dir, duck_for):
    assert_same_rows(service.check_missing_service(spark, data_dir), duck_for(data_dir),
                     sql.MISSING_SERVICE_SQL)


@pytest.mark.parametrize("name", [r.name for r in service.SERVICE_RULES])
def test_single_rule(spark, data_dir, duck_for, name):
    df = getattr(service, name)(spark, data_dir)
    assert_same_rows(df, duck_for(data_dir), sql.single_check_sql(name))


def test_validate_service(spark, data_dir, duck_for):
    assert_same_rows(service.validate_service(spark, data_dir), duck_for(data_dir), sql.VALIDATE_SERVICE_SQL)


def test_latest_revision(spark, data_dir, duck_for):
    assert_same_rows(history.service_latest_revision(spark, data_dir), duck_for(data_dir),
                     sql.LATEST_REVISION_SQL)


def test_roster_semi_join(spark, data_dir, duck_for):
    assert_same_rows(history.service_on_roster(spark, data_dir), duck_for(data_dir), sql.ROSTER_SEMI_JOIN_SQL)


def test_pair_periods(spark, data_dir, duck_for):
    assert_same_rows(history.pair_service_hours(spark, data_dir), duck_for(data_dir), sql.PAIR_PERIODS_SQL)
