"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import bisect

from tallyline.plans import fleet, run, service_sql

EXACT_COUNTS = """
WITH latest AS (SELECT * FROM (SELECT *, max(uploaded_at) OVER (PARTITION BY org) AS mx FROM vehicles)
                WHERE uploaded_at = mx OR mx IS NULL),
a AS (SELECT organization AS org, count(DISTINCT vin) AS a FROM fleet GROUP BY 1),
i AS (SELECT org, count(DISTINCT vin) FILTER (WHERE status = 'Active') AS i FROM latest GROUP BY org)
SELECT coalesce(a.org, i.org) AS org, coalesce(a, 0) AS a, coalesce(i, 0) AS i FROM a FULL JOIN i ON a.org = i.org
"""


def test_fleet_count_estimates(spark, data_dir, duck_for):
    exact = {r[0]: (r[1], r[2]) for r in duck_for(data_dir).sql(EXACT_COUNTS).fetchall()}
    est = {r.org: (r.a_est, r.i_est) for r in fleet.approx_fleet_vehicle_counts(spark, data_dir).collect()}
    assert set(est) == set(exact)
    close = 0
    for org, (a, i) in exact.items():
        ea, ei = est[org]
        assert abs(ea - a) <= 0.2 * a and abs(ei - i) <= 0.2 * i
        close += abs(ea - a) <= 0.05 * a and abs(ei - i) <= 0.05 * i
    assert close >= 0.99 * len(exact)


def test_cost_quartiles_rank_error(spark, data_dir, duck_for):
    sql = (f"SELECT mode, cost_per_hr FROM ({service_sql.SERVICE_METRICS_SQL}) "
           "WHERE fiscal_year = 2023 AND cost_per_hr IS NOT NULL")
    values: dict[str, list[float]] = {}
    for mode, v in duck_for(data_dir).sql(sql).fetchall():
        values.setdefault(mode, []).append(v)
    got = {r.mode: r for r in run.cost_per_hour_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for mode, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[mode].n == n
        for q, est in ((0.25, got[mode].q25), (0.5, got[mode].q50), (0.75, got[mode].q75)):
            lo, hi = bisect.bisect_left(vs, est), bisect.bisect_right(vs, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
