"""Approximate distinct counts and quantiles with bounded-memory sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style quantile
summary (``percentile_approx``) are partial aggregates: each task keeps a fixed-size
sketch per group and only sketches are shuffled, so a group holding a third of all
rows costs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.parse import strict_timestamp
from concourse.functions.time import wall_seconds

# Relative standard deviation of the distinct-count sketch; 5 sigma stays within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy; the rank error is at most 1/accuracy of the group size
# (0.1%, a tenth of the 1% allowed), and the summary's memory grows with it.
QUANTILE_ACCURACY = 1_000


def distinct_passengers_per_nationality(db: Mapping[str, DataFrame]) -> DataFrame:
    return (db["customers"].groupBy("customer_nationality")
            .agg(F.approx_count_distinct("customer_id_number", DISTINCT_RSD)
                 .cast("double").alias("passengers_estimate")))


def distinct_users_per_object(db: Mapping[str, DataFrame]) -> DataFrame:
    return (db["access_log"].groupBy("object_name", "privilege")
            .agg(F.approx_count_distinct("user_name", DISTINCT_RSD)
                 .cast("double").alias("users_estimate")))


def entry_lead_time_quantiles(db: Mapping[str, DataFrame]) -> DataFrame:
    """Hours from entry to take-off per terminal: exact count, approximate p50 and p90."""
    departures = (db["secondary_flight_details"]
                  .where(F.col("terminal_number").isNotNull() & F.col("take_off_time").isNotNull())
                  .select("general_flight_num", "terminal_number", "take_off_time"))
    flights = (db["flight_details"].select("primary_flight_num", "general_flight_num")
               .join(departures, "general_flight_num").drop("general_flight_num"))
    entries = (db["customers"].select("primary_flight_num",
                                      strict_timestamp("date_time_entry").alias("entry"))
               .where(F.col("entry").isNotNull()))
    lead = (entries.join(flights, "primary_flight_num")
            .select("terminal_number",
                    ((wall_seconds("take_off_time") - wall_seconds("entry")) / 3600.0)
                    .alias("lead_hours")))
    q = F.percentile_approx("lead_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (lead.groupBy("terminal_number")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("terminal_number", "n_rows", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))
