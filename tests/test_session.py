"""Session helpers: the bounded broadcast and the shared folder for writes."""

from __future__ import annotations

from concourse.session import bounded_broadcast, job_dir, shared_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(100000).withColumnRenamed("id", "k")
    small = spark.range(50).withColumnRenamed("id", "k")
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, 100), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, 10), "k"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = job_dir(spark, "job"), job_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/"))
