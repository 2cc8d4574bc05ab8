"""Integrity checks compared with SQL over the same tables, on clean and odd rows."""

from __future__ import annotations

import pytest

from concourse.operators import integrity
from concourse.plans import maintenance
from airport_tables import assert_same_rows, data_dir, duck

CASES = [
    (maintenance.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    (maintenance.check_unique, integrity.CHECK_UNIQUE_SQL),
    (maintenance.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    (maintenance.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (maintenance.check_domains, integrity.CHECK_DOMAINS_SQL),
    (maintenance.integrity_report, integrity.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_checks_find_planted_faults(spark, sf_odd):
    report = maintenance.integrity_report(spark, sf_odd)
    rules = {r["rule"] for r in report.select("rule").distinct().collect()}
    assert {"duplicate_key", "null_key", "duplicate_unique", "not_null", "orphan",
            "too_long", "out_of_range", "bad_type"} <= rules
