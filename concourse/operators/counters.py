"""Derived counters: passengers booked per departure and hangars leased per airline.

Counters are recounted, never incremented, so one recount over any set of keys gives
the same state as maintaining them row by row. Passengers are first counted per
flight number, so a flight holding a large share of all bookings collapses to one
row in the map-side partial aggregate before anything is shuffled; only then are the
per-flight counts joined to flights and summed per departure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.session import bounded_broadcast


def bookings_per_flight(customers: DataFrame) -> DataFrame:
    """(primary_flight_num, n): customers rows per non-NULL flight number."""
    return (customers.where(F.col("primary_flight_num").isNotNull())
            .groupBy("primary_flight_num").agg(F.count(F.lit(1)).alias("n")))


def bookings_per_departure(flights: DataFrame, customers: DataFrame) -> DataFrame:
    """(general_flight_num, n) for departures with at least one booking."""
    per_flight = bookings_per_flight(customers)
    return (flights.where(F.col("general_flight_num").isNotNull())
            .select("primary_flight_num", "general_flight_num")
            .join(per_flight, "primary_flight_num")
            .groupBy("general_flight_num").agg(F.sum("n").alias("n")))


def passengers_per_departure(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per departure row: general_flight_num, customers_in_airport (0 if none)."""
    per_dep = bookings_per_departure(db["flight_details"], db["customers"])
    return (db["secondary_flight_details"].select("general_flight_num")
            .join(per_dep, "general_flight_num", "left")
            .select("general_flight_num",
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("customers_in_airport")))


def with_passenger_counter(db: Mapping[str, DataFrame]) -> DataFrame:
    """Departures as stored plus a freshly recounted customers_in_airport."""
    per_dep = bookings_per_departure(db["flight_details"], db["customers"])
    departures = db["secondary_flight_details"].drop("customers_in_airport")
    return (departures.join(per_dep, "general_flight_num", "left")
            .select(*departures.columns,
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("customers_in_airport")))


def hangars_per_code(hangars: DataFrame) -> DataFrame:
    """(airline_name_abbr, n) for leased hangars."""
    return (hangars.where(F.col("airline_name_abbr").isNotNull())
            .groupBy("airline_name_abbr").agg(F.count(F.lit(1)).alias("n")))


def with_hangar_counter(db: Mapping[str, DataFrame]) -> DataFrame:
    """Airlines as stored plus a freshly recounted number_of_hangars_leased."""
    airline = db["airline"].drop("number_of_hangars_leased")
    counts = hangars_per_code(db["hangars"])
    return (airline.join(counts, airline["name_abbr"] == counts["airline_name_abbr"], "left")
            .select(*[airline[c] for c in airline.columns],
                    F.coalesce(counts["n"], F.lit(0)).cast("int").alias("number_of_hangars_leased")))


def hangar_counter_by_code(airline: DataFrame, hangars: DataFrame) -> DataFrame:
    """One row per distinct non-NULL name_abbr: name_abbr, number_of_hangars_leased."""
    codes = airline.where(F.col("name_abbr").isNotNull()).select("name_abbr").distinct()
    counts = hangars_per_code(hangars).withColumnRenamed("airline_name_abbr", "name_abbr")
    return (codes.join(counts, "name_abbr", "left")
            .select("name_abbr",
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("number_of_hangars_leased")))


def refresh_counters(db: Mapping[str, DataFrame]) -> DataFrame:
    """Both counters over all keys: (table_name, row_key, counter)."""
    departures = (passengers_per_departure(db).groupBy("general_flight_num")
                  .agg(F.first("customers_in_airport").alias("counter"))
                  .select(F.lit("secondary_flight_details").alias("table_name"),
                          F.col("general_flight_num").alias("row_key"), "counter"))
    airlines = (hangar_counter_by_code(bounded_broadcast(db["airline"]), db["hangars"])
                .select(F.lit("airline").alias("table_name"), F.col("name_abbr").alias("row_key"),
                        F.col("number_of_hangars_leased").alias("counter")))
    return departures.unionByName(airlines)


def stored_counters(departures: DataFrame, airline: DataFrame) -> DataFrame:
    """The rows of ``refresh_counters``, from tables that were just written with their counters."""
    by_departure = departures.select(F.lit("secondary_flight_details").alias("table_name"),
                                     F.col("general_flight_num").alias("row_key"),
                                     F.col("customers_in_airport").alias("counter"))
    by_airline = airline.where("name_abbr is not null").select(
        F.lit("airline").alias("table_name"), F.col("name_abbr").alias("row_key"),
        F.col("number_of_hangars_leased").alias("counter"))
    return by_departure.unionByName(by_airline).dropDuplicates(["table_name", "row_key"])


PASSENGERS_PER_DEPARTURE_SQL = """
SELECT d.general_flight_num, CAST(COALESCE(p.n, 0) AS INTEGER) AS customers_in_airport
FROM secondary_flight_details d
LEFT JOIN (SELECT f.general_flight_num, COUNT(*) AS n
           FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
           GROUP BY f.general_flight_num) p
  ON d.general_flight_num = p.general_flight_num
"""

SCAN_DEPARTURES_SQL = """
SELECT d.*, CAST(COALESCE(p.n, 0) AS INTEGER) AS customers_in_airport
FROM secondary_flight_details d
LEFT JOIN (SELECT f.general_flight_num, COUNT(*) AS n
           FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
           GROUP BY f.general_flight_num) p
  ON d.general_flight_num = p.general_flight_num
"""

SCAN_AIRLINE_SQL = """
SELECT a.airline_name, a.name_abbr, a.number_of_planes,
       CAST(COALESCE(h.n, 0) AS INTEGER) AS number_of_hangars_leased
FROM airline a
LEFT JOIN (SELECT airline_name_abbr, COUNT(*) AS n FROM hangars GROUP BY airline_name_abbr) h
  ON a.name_abbr = h.airline_name_abbr
"""

REFRESH_COUNTERS_SQL = """
SELECT 'secondary_flight_details' AS table_name, d.general_flight_num AS row_key,
       CAST(COALESCE(p.n, 0) AS INTEGER) AS counter
FROM (SELECT DISTINCT general_flight_num FROM secondary_flight_details) d
LEFT JOIN (SELECT f.general_flight_num, COUNT(*) AS n
           FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
           GROUP BY f.general_flight_num) p ON d.general_flight_num = p.general_flight_num
UNION ALL
SELECT 'airline', a.name_abbr, CAST(COALESCE(h.n, 0) AS INTEGER)
FROM (SELECT DISTINCT name_abbr FROM airline WHERE name_abbr IS NOT NULL) a
LEFT JOIN (SELECT airline_name_abbr, COUNT(*) AS n FROM hangars GROUP BY airline_name_abbr) h
  ON a.name_abbr = h.airline_name_abbr
"""
