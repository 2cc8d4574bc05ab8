"""Committed table sets: a failed write leaves the previous commit visible."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from concourse.sources.publish import latest_run, read_table_set, write_table_set


def test_failed_set_is_never_visible(spark):
    root = tempfile.mkdtemp(prefix="sets-")
    first = write_table_set(spark, {"a": spark.range(3), "b": spark.range(2)}, root)
    assert latest_run(spark, root) == first
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("write failed")))
                                    .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_table_set(spark, {"a": spark.range(10), "b": failing}, root)
    assert latest_run(spark, root) == first
    tables = read_table_set(spark, root, ["a", "b"])
    assert tables["a"].count() == 3 and tables["b"].count() == 2


def test_derived_table_reads_written_rows(spark):
    root = tempfile.mkdtemp(prefix="sets-")
    run = write_table_set(spark, {"base": spark.range(4),
                                  "doubled": lambda w: w["base"].select((F.col("id") * 2).alias("id"))}, root)
    assert sorted(r[0] for r in spark.read.parquet(f"{run}/doubled").collect()) == [0, 2, 4, 6]
    second = write_table_set(spark, {"base": spark.range(1), "doubled": lambda w: w["base"]}, root)
    assert latest_run(spark, root) == second
