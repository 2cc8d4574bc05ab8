"""Approximate queries checked against exact answers within their stated error."""

from __future__ import annotations

import bisect

import pytest

from concourse.plans import reads
from airport_tables import data_dir, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_passengers_within_five_percent(spark, scale):
    path = data_dir(scale)
    exact = dict(duck(path).sql("SELECT customer_nationality, COUNT(DISTINCT customer_id_number) "
                                "FROM customers GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reads.approx_distinct_passengers_per_nationality(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_users_within_five_percent(spark, scale):
    path = data_dir(scale)
    exact = {(o, p): n for o, p, n in duck(path).sql(
        "SELECT object_name, privilege, COUNT(DISTINCT user_name) FROM access_log GROUP BY 1, 2").fetchall()}
    got = {(r[0], r[1]): r[2] for r in reads.approx_distinct_users_per_object(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


LEAD_SQL = """
SELECT d.terminal_number,
       (epoch(d.take_off_time) - epoch(strptime(c.date_time_entry, '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS lead
FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
JOIN secondary_flight_details d ON f.general_flight_num = d.general_flight_num
WHERE regexp_full_match(c.date_time_entry, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(c.date_time_entry, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND d.terminal_number IS NOT NULL AND d.take_off_time IS NOT NULL
UNION ALL
SELECT d.terminal_number, (epoch(d.take_off_time) - epoch(strptime(c.date_time_entry, '%Y-%m-%d'))) / 3600.0
FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
JOIN secondary_flight_details d ON f.general_flight_num = d.general_flight_num
WHERE regexp_full_match(c.date_time_entry, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(c.date_time_entry, '%Y-%m-%d') IS NOT NULL
  AND d.terminal_number IS NOT NULL AND d.take_off_time IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_lead_time_quantiles_within_rank_bound(spark, scale):
    path = data_dir(scale)
    groups: dict = {}
    for t, lead in duck(path).sql(LEAD_SQL).fetchall():
        groups.setdefault(t, []).append(lead)
    got = {r[0]: r for r in reads.approx_entry_lead_time_quantiles(spark, path).collect()}
    assert got.keys() == groups.keys()
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t]["n_rows"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            v = got[t][col]
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
