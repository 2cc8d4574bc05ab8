"""Joins and duplicate searches that leave the rows not concerned where they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airport_tables import rows_of_spark
from concourse.operators import merging, mutations, rare_matches, repair
from concourse.session import checkpointed
from concourse.sources import load
from concourse.sources.schemas import AIRPORT_TABLES, CHANGE_LOG


def _airport(spark):
    """2,000 passengers made up for the test, whose address is the partition that holds them."""
    db = {name: spark.createDataFrame([], spec.schema) for name, spec in AIRPORT_TABLES.items()}
    db["flight_details"] = checkpointed(spark.createDataFrame([("F1", None, None), ("F2", None, None)],
                                                              AIRPORT_TABLES["flight_details"].schema))
    text = {c: F.lit(None).cast("string") for c in db["customers"].columns}
    text |= {"customer_id_number": F.concat(F.lit("P"), "id"), "primary_flight_num": F.lit("F1"),
             "customer_address": F.spark_partition_id().cast("string")}
    db["customers"] = checkpointed(spark.range(0, 2000, 1, 4).select(*(c.alias(n) for n, c in text.items())))
    change = (1, None, "update", "customers", "P7", "F2", None)
    return db | {"change_log": checkpointed(spark.createDataFrame([change], CHANGE_LOG))}


@pytest.mark.parametrize("job", [
    lambda db: repair.repair_tables(db)[0]["customers"],
    lambda db: merging.latest_passenger_records(db["customers"])[0],
    lambda db: load.tag_rows(db["customers"], AIRPORT_TABLES["customers"], db),
    mutations.apply_passenger_changes,
], ids=["repair", "latest record", "load", "changes"])
def test_rows_that_need_nothing_are_not_shuffled(spark, job):
    result = job(_airport(spark))
    stayed = result.select((F.col("customer_address") == F.spark_partition_id().cast("string")).alias("stayed")).collect()
    assert len(stayed) == 2000 and sum(row["stayed"] for row in stayed) >= 1990


def test_same_rows_as_plain_joins(spark):
    rows = spark.createDataFrame([(i % 70 or None, str(i % 3) if i % 5 else None, i % 2) for i in range(400)],
                                 "a int, b string, c int")
    few = spark.createDataFrame([(3, "x"), (3, "y"), (None, "z"), (99, "w")], "a int, d string")
    pairs = spark.createDataFrame([(5, "1", True), (6, None, True)], "a int, b string, e boolean")
    joined = rare_matches.left_join(rows, (few, ["a"]), (pairs, ["a", "b"]))
    plain = rows.join(few, "a", "left").join(pairs, ["a", "b"], "left").select(*joined.columns)
    assert joined.columns == ["a", "b", "c", "d", "e"] and rows_of_spark(joined) == rows_of_spark(plain)
    assert rows_of_spark(rare_matches.distinct(rows)) == rows_of_spark(rows.distinct())
    single, several = rare_matches.split_repeated(rows, ["a", "b", "c"])
    assert rows_of_spark(single.unionByName(several)) == rows_of_spark(rows)
