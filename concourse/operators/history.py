"""What each change of the feed did: passenger moves between departures and hangar leases.

A stored row counts as an insert before the first change. Then the last insert or delete
before a change tells whether its key existed, and the reference it replaced is that of the
change before it. Both come from windows over one key's changes, so each feed is
shuffled once by key and nothing is replayed row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concourse.operators.changes import changes_for
from concourse.operators.mutations import hangar_events, passenger_events


def effective_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The changes that took effect, with ``old_ref`` and ``rows``, the stored rows they set.

    ``stored`` has ``key`` and ``ref_key``, ``events`` the valid changes. Stored rows come
    back as inserts without ``seq``. Rows that share a key but not a reference have histories
    of their own, told apart by ``variant``, until a delete removes them all.
    """
    by_ref = Window.partitionBy("key").orderBy("ref_key")
    variants = stored.groupBy("key", "ref_key").agg(F.count("*").alias("held")) \
        .withColumn("variant", F.row_number().over(by_ref))
    later = events.join(variants.select("key", "variant"), "key", "left").fillna(1, ["variant"])
    changes = variants.withColumn("op", F.lit("insert")).unionByName(later, allowMissingColumns=True)

    order = Window.partitionBy("key", "variant").orderBy("seq")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    exists = F.last(F.when(F.col("op") != "update", F.col("op") == "insert"), ignorenulls=True).over(before)
    deleted = F.max(F.col("op") == "delete").over(before)
    known = changes.withColumn("existed", F.coalesce(exists, F.lit(False))) \
        .withColumn("deleted", F.coalesce(deleted, F.lit(False))) \
        .where(((F.col("op") == "insert") != F.col("existed")) & ((F.col("variant") == 1) | ~F.col("deleted"))) \
        .withColumn("ref_key", F.when(F.col("op") != "delete", F.col("ref_key")))
    held = F.when(~F.col("deleted"), F.first("held").over(order))
    return known.withColumn("old_ref", F.lag("ref_key").over(order)) \
        .withColumn("rows", F.coalesce(held, F.lit(1).cast("long"))).drop("held", "existed", "deleted")


def passenger_flight_moves(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per passenger update, how many rows left which departure and which one they joined.

    An update without effect has one row, with both departures NULL and no passengers.
    """
    updates = changes_for(db["change_log"], "customers", ("update",))
    events = passenger_events(db)
    stored = db["customers"].select(F.col("customer_id_number").alias("key"),
                                    F.col("primary_flight_num").alias("ref_key")) \
        .join(events.select("key"), "key", "left_semi")
    moves = effective_changes(stored, events).where(F.col("op") == "update").select("seq", "ref_key", "old_ref", "rows")
    flights = db["flight_details"].select("primary_flight_num", "general_flight_num")
    for flight, departure in (("old_ref", "old_general_flight_num"), ("ref_key", "new_general_flight_num")):
        moves = moves.join(flights.toDF(flight, departure), flight, "left")
    moved = moves.groupBy("seq", "old_general_flight_num", "new_general_flight_num").agg(F.sum("rows").alias("passengers"))
    return updates.select("seq", "change_time", F.col("row_key").alias("customer_id_number")).join(moved, "seq", "left") \
        .select("seq", "change_time", "customer_id_number", "old_general_flight_num", "new_general_flight_num",
                F.coalesce("passengers", F.lit(0).cast("long")).alias("passengers"))


def hangar_lease_history(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per hangar, each unbroken stretch with one airline, and the changes that began and ended it.

    A lease that stood before the feed has no start, one that still stands has no end.
    """
    stored = db["hangars"].select(F.col("hangar_id").alias("key"), F.col("airline_name_abbr").alias("ref_key"))
    order = Window.partitionBy("key", "variant").orderBy("seq")
    turns = effective_changes(stored, hangar_events(db)).where(~F.col("ref_key").eqNullSafe(F.col("old_ref")))
    return turns.withColumn("end_seq", F.lead("seq").over(order)) \
        .withColumn("end_time", F.lead("change_time").over(order)).where(F.col("ref_key").isNotNull()) \
        .select(F.col("key").alias("hangar_id"), F.col("ref_key").alias("airline_name_abbr"),
                F.col("seq").alias("start_seq"), F.col("change_time").alias("start_time"), "end_seq", "end_time")
