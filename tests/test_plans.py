"""Physical plans: no cartesian or nested-loop joins, no Python evaluation, and filters
and column selections that reach the Parquet scans."""

from __future__ import annotations

import inspect
import re

import pytest

from concourse.plans import maintenance, reads
from airport_tables import data_dir

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|"
                       r"FlatMapGroupsInPandas|MapInPandas")

READ_JOBS = [f for _, f in inspect.getmembers(reads, inspect.isfunction)
             if f.__module__ == reads.__name__ and not f.__name__.startswith("_")]
READ_JOBS += [maintenance.check_primary_keys, maintenance.check_unique, maintenance.check_not_null,
              maintenance.check_foreign_keys, maintenance.check_domains, maintenance.take_off_change_errors,
              maintenance.add_staff_id_columns, maintenance.add_hangar_name_column]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_JOBS, ids=[f.__name__ for f in READ_JOBS])
def test_no_forbidden_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not FORBIDDEN.search(plan), plan


def test_passenger_scan_reads_only_needed_columns(spark):
    plan = _plan(reads.your_flight_details(spark, data_dir("sf0.01")))
    assert "customer_phone" not in plan and "customer_address" not in plan


def test_retention_filter_reaches_the_scan(spark):
    from concourse.operators import mutations
    from concourse.sources.tables import Tables
    kept, _ = mutations.purge_departures(Tables(spark, data_dir("sf0.01")), "2026-06-09 12:00:00")
    plan = kept["secondary_flight_details"]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(take_off_time", plan), plan


def test_departure_filter_reaches_the_scan(spark):
    plan = _plan(reads.passengers_on_departure(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(general_flight_num,D0000000\)", plan), plan


def test_hot_flight_partition_is_split(spark, sf_small):
    """One flight holding a third of all passengers: the itinerary join splits its partition.

    The passenger rows are made up for the test; thresholds are scaled down so that a
    few thousand rows count as skewed, as gigabytes would on a cluster.
    """
    from pyspark.sql import functions as F

    from concourse.operators import itineraries
    from concourse.sources.tables import Tables

    n = 60000
    customers = spark.range(n).select(
        F.concat(F.lit("Name "), F.col("id").cast("string")).alias("customer_name"),
        F.lit("1").alias("customer_phone"), F.lit("a").alias("customer_address"),
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id_number"),
        F.lit(None).cast("string").alias("customer_id_type"), F.lit(None).cast("string").alias("customer_nationality"),
        F.lit(None).cast("string").alias("date_time_entry"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT1"))
        .otherwise(F.concat(F.lit("F"), (F.col("id") % 5000).cast("string"))).alias("primary_flight_num"))
    flights = spark.range(5000).select(
        F.concat(F.lit("F"), F.col("id").cast("string")).alias("primary_flight_num"),
        F.lit("D1").alias("general_flight_num"), F.lit("AAA").alias("airline_name_abbr")).unionByName(
        spark.createDataFrame([("HOT1", "D1", "AAA")],
                              "primary_flight_num string, general_flight_num string, airline_name_abbr string"))
    db = Tables(spark, sf_small).replace(customers=customers, flight_details=flights)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = itineraries.your_flight_details(db)
        assert df.count() == n
        df.collect()
        plan = _plan(df)
        assert "SortMergeJoin(skew=true)" in plan, plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
