"""Net rights and access audits compared with SQL, plus interval properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from concourse.operators import entitlements
from concourse.plans import reads
from concourse.sources.tables import Tables
from airport_tables import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", [(reads.effective_privileges, entitlements.EFFECTIVE_PRIVILEGES_SQL),
                                     (reads.audit_access, entitlements.AUDIT_ACCESS_SQL)],
                         ids=["effective_privileges", "audit_access"])
def test_matches_sql(spark, job, sql, scale):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_merged_intervals_are_disjoint(spark, sf_small):
    specific, any_privilege = entitlements.audit_intervals(Tables(spark, sf_small))
    for frame, key in ((specific, ["user_name", "privilege", "object_name"]), (any_privilege, ["user_name", "object_name"])):
        a = frame.toDF(*[f"a_{c}" for c in frame.columns])
        b = frame.toDF(*[f"b_{c}" for c in frame.columns])
        cond = [a[f"a_{k}"] == b[f"b_{k}"] for k in key] + [
            a["a_valid_from"] < b["b_valid_from"], b["b_valid_from"] < a["a_valid_to"]]
        assert a.join(b, cond).count() == 0


def test_revoked_role_right_is_lost(spark):
    # Made-up grant log for the test: a role gains and loses a right; a user holds the role.
    rows = [(1, "2026-01-01 00:00:00", "grant", "ops", True, "Update", "hangars", None),
            (2, "2026-01-02 00:00:00", "grant", "amy", False, None, None, "OPS "),
            (3, "2026-01-05 00:00:00", "revoke", "ops", True, "update", "hangars", None),
            (4, "2026-01-03 00:00:00", "grant", "bob", False, "all", "*", None)]
    grant_log = spark.createDataFrame(rows, "seq long, grant_time string, action string, grantee string, "
                                            "grantee_is_role boolean, privilege string, object_name string, "
                                            "role_name string").withColumn("grant_time", F.col("grant_time")
                                                                           .cast("timestamp_ntz"))
    access = spark.createDataFrame(
        [(1, "2026-01-04 00:00:00", "amy", "UPDATE", "hangars"), (2, "2026-01-06 00:00:00", "amy", "update", "hangars"),
         (3, "2026-01-01 12:00:00", "amy", "update", "hangars"), (4, "2026-01-04 00:00:00", "bob", "delete", "staff"),
         (5, "2026-01-04 00:00:00", "bob", "execute", "update_take_off_time"),
         (6, "2026-01-04 00:00:00", "bob", "select", "parking")],
        "access_id long, access_time string, user_name string, privilege string, object_name string"
    ).selectExpr("access_id", "cast(access_time as timestamp_ntz) access_time", "user_name", "privilege", "object_name")
    db = Tables(spark, None, {"grant_log": grant_log, "access_log": access})
    allowed = {r["access_id"]: r["allowed"] for r in entitlements.audit_access(db).collect()}
    assert allowed == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False}
    assert {tuple(r) for r in entitlements.effective_privileges(db).collect()} == {("bob", "all", "*")}
