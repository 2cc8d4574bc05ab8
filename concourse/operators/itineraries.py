"""Passenger itineraries and lookups.

The dimension side of every itinerary (flight, departure, airline) is joined first,
at flight granularity, and passengers are joined last, so the largest table takes
part in exactly one join. Airlines and lounges are bounded by the airport and are
broadcast after a bounded size check; the flight-level side is left to the planner,
which broadcasts it while it is small and otherwise sort-merges, splitting the
partition of a very busy flight number through adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.keys import folded
from concourse.functions.parse import digits_to_int
from concourse.session import bounded_broadcast

ITINERARY_COLUMNS = ["customer_name", "primary_flight_num", "customer_id_number", "airline_name",
                     "terminal_number", "gate_number", "boarding_time_start", "boarding_time_end",
                     "take_off_time"]
LOUNGE_COLUMNS = ["customer_name", "primary_flight_num", "customer_id_number", "terminal_number",
                  "lounge_name"]


def flight_itinerary(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per flight (per matching airline row): departure and airline details."""
    departures = db["secondary_flight_details"].select(
        "general_flight_num", "terminal_number", "gate_number",
        "boarding_time_start", "boarding_time_end", "take_off_time")
    airline = bounded_broadcast(db["airline"].select("name_abbr", "airline_name"))
    flights = db["flight_details"].select("primary_flight_num", "general_flight_num",
                                          "airline_name_abbr")
    return (flights.join(departures, "general_flight_num", "left")
            .join(airline, flights["airline_name_abbr"] == airline["name_abbr"], "left")
            .drop("name_abbr", "airline_name_abbr", "general_flight_num"))


def your_flight_details(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each passenger row with airline, terminal, gate, boarding window and take-off.

    Exactly one row per passenger row (one per airline row if an airline code is
    repeated), NULL-padded where a link is missing.
    """
    customers = db["customers"].select("customer_name", "primary_flight_num", "customer_id_number")
    return customers.join(flight_itinerary(db), "primary_flight_num", "left").select(*ITINERARY_COLUMNS)


def flight_terminal(db: Mapping[str, DataFrame]) -> DataFrame:
    """(primary_flight_num, terminal_number) of each flight's departure."""
    departures = db["secondary_flight_details"].select("general_flight_num", "terminal_number")
    return (db["flight_details"].select("primary_flight_num", "general_flight_num")
            .join(departures, "general_flight_num", "left").drop("general_flight_num"))


def your_lounge(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each passenger row with every lounge in its departure's terminal.

    A passenger with no lounge (or no flight, departure or terminal) gets one row
    with NULL lounge_name. Identical lounge names give identical rows.
    """
    customers = db["customers"].select("customer_name", "primary_flight_num", "customer_id_number")
    lounges = bounded_broadcast(db["lounges"].select("terminal_number", "lounge_name"))
    return (customers.join(flight_terminal(db), "primary_flight_num", "left")
            .join(lounges, "terminal_number", "left")
            .select(*LOUNGE_COLUMNS))


def _restrict_ids(df: DataFrame, ids: Iterable[str] | DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("customer_id_number")).distinct()
        return df.join(wanted, "customer_id_number", "left_semi")
    return df.where(F.col("customer_id_number").isin(list(ids)))


def customer_login_lookup(db: Mapping[str, DataFrame],
                          ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Itinerary of each requested passenger paired with every lounge row of that id.

    ``ids`` is a list of ids, a DataFrame whose first column holds ids, or None for
    every passenger. An unknown id gives no rows.
    """
    itinerary = _restrict_ids(your_flight_details(db), ids)
    lounges = _restrict_ids(your_lounge(db), ids).select("customer_id_number", "lounge_name")
    return itinerary.join(lounges, "customer_id_number").select(*ITINERARY_COLUMNS, "lounge_name")


def resolve_departure(db: Mapping[str, DataFrame]) -> DataFrame:
    """The departure of the flight named by each passenger change (one row per seq)."""
    changes = (db["change_log"].where(F.col("table_name") == "customers")
               .select("seq", "row_key", "ref_key").dropDuplicates(["seq"]))
    flights = db["flight_details"].select("primary_flight_num", "general_flight_num")
    return (changes.join(flights, changes["ref_key"] == flights["primary_flight_num"], "left")
            .select("seq", "row_key", "ref_key", "general_flight_num"))


def busiest_flight(db: Mapping[str, DataFrame]) -> DataFrame:
    """One-row frame: the flight_details flight number named by most passenger rows.

    Ties go to the smallest number in binary order.
    """
    flights = db["flight_details"].select("primary_flight_num")
    per_flight = (db["customers"].where(F.col("primary_flight_num").isNotNull())
                  .groupBy("primary_flight_num").agg(F.count(F.lit(1)).alias("n"))
                  .join(flights, "primary_flight_num", "left_semi"))
    return per_flight.orderBy(F.col("n").desc(), F.col("primary_flight_num").asc()) \
        .limit(1).select("primary_flight_num")


def passengers_on_flight(db: Mapping[str, DataFrame], flight: str | None = None) -> DataFrame:
    """Name and phone (as int) of passengers holding exactly ``flight``.

    Codeshare partners of the same departure are not included. With no flight
    given, the busiest flight number is used.
    """
    customers = db["customers"]
    if flight is None:
        # One row (limit 1): bounded by construction.
        chosen = customers.join(F.broadcast(busiest_flight(db)), "primary_flight_num", "left_semi")
        chosen = chosen.select(*customers.columns)
    else:
        chosen = customers.where(F.col("primary_flight_num") == F.lit(flight))
    return chosen.select("customer_name", digits_to_int("customer_phone").alias("customer_phone"))


def passengers_on_departure(db: Mapping[str, DataFrame], departure: str = "D0000000") -> DataFrame:
    """All passenger columns, as stored, for one departure across its codeshares."""
    flights = bounded_broadcast(
        db["flight_details"].where(F.col("general_flight_num") == F.lit(departure))
        .select("primary_flight_num"))
    customers = db["customers"]
    return customers.join(flights, "primary_flight_num", "left_semi").select(*customers.columns)


def your_flight_details_ci(db: Mapping[str, DataFrame]) -> DataFrame:
    """The itinerary view with keys matched ignoring letter case and accents.

    Spaces still count, NULL matches nothing and values are output as stored. Every
    parent row that matches ignoring case gives its own row.
    """
    customers = db["customers"].select("customer_name", "primary_flight_num", "customer_id_number")
    flights = db["flight_details"].select(
        F.col("primary_flight_num").alias("f_flight"), F.col("general_flight_num").alias("f_dep"),
        F.col("airline_name_abbr").alias("f_code"))
    departures = db["secondary_flight_details"].select(
        F.col("general_flight_num").alias("d_dep"), "terminal_number", "gate_number",
        "boarding_time_start", "boarding_time_end", "take_off_time")
    airline = bounded_broadcast(db["airline"].select(F.col("name_abbr").alias("a_code"), "airline_name"))
    dimension = (flights
                 .join(departures, folded("f_dep") == folded("d_dep"), "left")
                 .join(airline, folded("f_code") == folded("a_code"), "left"))
    return (customers.join(dimension, folded("primary_flight_num") == folded("f_flight"), "left")
            .select(*ITINERARY_COLUMNS))


YOUR_FLIGHT_DETAILS_SQL = """
SELECT c.customer_name, c.primary_flight_num, c.customer_id_number, a.airline_name,
       d.terminal_number, d.gate_number, d.boarding_time_start, d.boarding_time_end, d.take_off_time
FROM customers c
LEFT JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
LEFT JOIN secondary_flight_details d ON f.general_flight_num = d.general_flight_num
LEFT JOIN airline a ON a.name_abbr = f.airline_name_abbr
"""

YOUR_FLIGHT_DETAILS_CI_SQL = """
SELECT c.customer_name, c.primary_flight_num, c.customer_id_number, a.airline_name,
       d.terminal_number, d.gate_number, d.boarding_time_start, d.boarding_time_end, d.take_off_time
FROM customers c
LEFT JOIN flight_details f
  ON lower(strip_accents(c.primary_flight_num)) = lower(strip_accents(f.primary_flight_num))
LEFT JOIN secondary_flight_details d
  ON lower(strip_accents(f.general_flight_num)) = lower(strip_accents(d.general_flight_num))
LEFT JOIN airline a ON lower(strip_accents(a.name_abbr)) = lower(strip_accents(f.airline_name_abbr))
"""

YOUR_LOUNGE_SQL = """
SELECT c.customer_name, c.primary_flight_num, c.customer_id_number, d.terminal_number, l.lounge_name
FROM customers c
LEFT JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
LEFT JOIN secondary_flight_details d ON f.general_flight_num = d.general_flight_num
LEFT JOIN lounges l ON d.terminal_number = l.terminal_number
"""

CUSTOMER_LOGIN_LOOKUP_SQL = f"""
SELECT i.*, l.lounge_name
FROM ({YOUR_FLIGHT_DETAILS_SQL}) i
JOIN ({YOUR_LOUNGE_SQL}) l ON i.customer_id_number = l.customer_id_number
"""

RESOLVE_DEPARTURE_SQL = """
SELECT c.seq, c.row_key, c.ref_key, f.general_flight_num
FROM (SELECT DISTINCT seq, row_key, ref_key FROM change_log WHERE table_name = 'customers') c
LEFT JOIN flight_details f ON c.ref_key = f.primary_flight_num
"""

PASSENGERS_ON_FLIGHT_SQL = """
WITH busiest AS (
  SELECT c.primary_flight_num
  FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  GROUP BY c.primary_flight_num
  ORDER BY COUNT(*) DESC, c.primary_flight_num ASC
  LIMIT 1)
SELECT c.customer_name,
       CASE WHEN regexp_full_match(c.customer_phone, '[0-9]+')
             AND TRY_CAST(c.customer_phone AS HUGEINT) <= 2147483647
            THEN CAST(c.customer_phone AS INTEGER) END AS customer_phone
FROM customers c JOIN busiest b ON c.primary_flight_num = b.primary_flight_num
"""

PASSENGERS_ON_DEPARTURE_SQL = """
SELECT c.* FROM customers c
WHERE c.primary_flight_num IN (SELECT primary_flight_num FROM flight_details
                               WHERE general_flight_num = 'D0000000')
"""
