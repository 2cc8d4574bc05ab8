"""One row for what was listed several times: airlines under shared names, passengers under one id.

Loading quarantines every row of a repeated key and then all rows that refer to it. Merging
beforehand keeps them: an airline's flights and hangars follow it to its one code, and of a
passenger's records the latest stays.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.parse import strict_timestamp
from concourse.operators import rare_matches
from concourse.session import checkpointed


def latest_passenger_records(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest record of each passenger, and all other rows as stored.

    Ids that differ only in surrounding spaces or in the case of a-z are one passenger, who
    gets the folded id. An entry time that is NULL or does not convert is earlier than all
    others; equally late records are settled by their other columns. Rows without an id belong
    to no passenger and are among the others.
    """
    fields = [c for c in customers.columns if c != "customer_id_number"]
    folded_id = F.translate(F.trim("customer_id_number"), ascii_lowercase, ascii_uppercase)
    named = customers.where("customer_id_number is not null").withColumn("folded_id", folded_id)
    single, several = rare_matches.split_repeated(named, ["folded_id"])
    # A maximum is taken before the shuffle too, so an id sent very often stays small.
    latest = checkpointed(
        several.groupBy("folded_id")
        .agg(F.max(F.struct(strict_timestamp("date_time_entry").alias("entered"), *fields, "customer_id_number")).alias("row"))
        .select("folded_id", "row.*"))
    kept = single.unionByName(latest.select(*single.columns)).withColumn("customer_id_number", F.col("folded_id"))
    superseded = several.select(*customers.columns).exceptAll(latest.select(*customers.columns))
    return kept.select(*customers.columns), superseded.unionByName(customers.where("customer_id_number is null"))


def _groups(pairs: DataFrame) -> DataFrame:
    """``code`` and ``lead``, the smallest code that a chain of (``code``, ``name``) pairs reaches.

    Every round takes the smallest lead among the codes that share a name, then that code's
    own lead, so the rounds grow with the logarithm of a chain's length.
    """
    pairs = checkpointed(pairs.distinct())
    groups = pairs.select("code", F.col("code").alias("lead")).distinct()
    while True:
        by_name = pairs.join(groups, "code").groupBy("name").agg(F.min("lead").alias("lead"))
        nearest = checkpointed(pairs.join(by_name, "name").groupBy("code").agg(F.min("lead").alias("lead")))
        onward = nearest.select(F.col("code").alias("lead"), F.col("lead").alias("onward"))
        after = checkpointed(nearest.join(onward, "lead").select("code", F.col("onward").alias("lead")))
        if after.join(groups, ["code", "lead"], "left_anti").isEmpty():
            return after
        groups = after


def merged_airlines(airline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per airline with its ``airline_rows``, and the codes replaced (``old_code``, ``new_code``).

    Rows that share a code or a name, directly or through other rows, are one airline. It keeps
    its smallest code, smallest name and largest number of planes. A row with neither code nor
    name is an airline of its own.
    """
    code, name = F.concat(F.lit("code "), "name_abbr"), F.concat(F.lit("name "), "airline_name")
    named = airline.where("name_abbr is not null or airline_name is not null") \
        .select("*", F.coalesce(code, name).alias("code"), F.coalesce(name, code).alias("name"))
    grouped = named.join(_groups(named.select("code", "name")), "code")
    merged = checkpointed(grouped.groupBy("lead").agg(
        F.min("airline_name").alias("airline_name"), F.min("name_abbr").alias("name_abbr"),
        F.max("number_of_planes").alias("number_of_planes"), F.count(F.lit(1)).alias("airline_rows")))
    replaced = (grouped.select("lead", F.col("name_abbr").alias("old_code")).where("old_code is not null").distinct()
                .join(merged.select("lead", F.col("name_abbr").alias("new_code")), "lead")
                .where("old_code != new_code").select("old_code", "new_code"))
    nameless = airline.where("name_abbr is null and airline_name is null").withColumn("airline_rows", F.lit(1).cast("long"))
    return merged.drop("lead").unionByName(nameless), checkpointed(replaced)


def with_new_codes(table: DataFrame, replaced: DataFrame, column: str = "airline_name_abbr") -> DataFrame:
    """``table`` with replaced airline codes in ``column``; NULL and other values stay."""
    return (table.join(replaced, F.col(column) == F.col("old_code"), "left")
            .withColumn(column, F.coalesce("new_code", column)).select(*table.columns))


def airline_references(merged: DataFrame, flights: DataFrame, hangars: DataFrame) -> DataFrame:
    """Each merged airline with the rows it had and the flights and hangars that refer to it."""
    report = merged.select("name_abbr", "airline_name", "airline_rows")
    for name, table in (("flights", flights), ("hangars", hangars)):
        counts = table.groupBy(F.col("airline_name_abbr").alias("name_abbr")).agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "name_abbr", "left").fillna(0, [name])
    return report


LATEST_PASSENGER_RECORDS_SQL = """
SELECT customer_name, customer_phone, customer_address, folded_id AS customer_id_number,
       customer_id_type, customer_nationality, date_time_entry, primary_flight_num
FROM (SELECT *,
        translate(trim(customer_id_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_id,
        CASE WHEN regexp_full_match(date_time_entry, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN COALESCE(try_strptime(date_time_entry, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(date_time_entry, '%Y-%m-%d')) END AS entered
      FROM customers WHERE customer_id_number IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY folded_id ORDER BY entered DESC NULLS LAST,
  customer_name DESC NULLS LAST, customer_phone DESC NULLS LAST, customer_address DESC NULLS LAST,
  customer_id_type DESC NULLS LAST, customer_nationality DESC NULLS LAST,
  date_time_entry DESC NULLS LAST, primary_flight_num DESC NULLS LAST) = 1
"""
