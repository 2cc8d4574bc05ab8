"""Read-only jobs: each reads the airport tables under ``path`` and returns a lazy frame.

Every function takes ``(spark, path)`` plus optional parameters with the defaults a
data team runs daily, reads only the tables it needs (Parquet prunes their columns),
and returns a DataFrame without triggering any action unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concourse.operators import approx, counters, entitlements, gates, history, itineraries, mutations, reports
from concourse.sources.ingest import fill_defaults
from concourse.sources.publish import open_tables
from concourse.sources.tables import Tables, scan_table


def _db(spark: SparkSession, path: str) -> Tables:
    return open_tables(spark, path)


def scan_terminal(spark: SparkSession, path: str) -> DataFrame:
    """All terminals as stored: number, type text exactly as recorded, gate count."""
    return scan_table(_db(spark, path), "terminal")


def scan_lounges(spark: SparkSession, path: str) -> DataFrame:
    """All lounges as stored; a NULL name stays NULL, orphan terminals are kept."""
    return scan_table(_db(spark, path), "lounges")


def scan_hangars(spark: SparkSession, path: str) -> DataFrame:
    """All hangars with the airline code leasing each (NULL = unleased)."""
    return scan_table(_db(spark, path), "hangars")


def scan_staff(spark: SparkSession, path: str) -> DataFrame:
    """All staff rows as stored, repeats and NULLs kept."""
    return scan_table(_db(spark, path), "staff")


def scan_staff_terminal(spark: SparkSession, path: str) -> DataFrame:
    """All staff-to-terminal assignments as stored."""
    return scan_table(_db(spark, path), "staff_terminal")


def scan_airline(spark: SparkSession, path: str) -> DataFrame:
    """Airlines with a current count of the hangars each leases."""
    return counters.with_hangar_counter(_db(spark, path))


def scan_departures(spark: SparkSession, path: str) -> DataFrame:
    """Departures with a current count of passengers booked across codeshares."""
    return counters.with_passenger_counter(_db(spark, path))


def fill_airline_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Raw airline rows completed with the declared default hangar counter (0)."""
    return fill_defaults(_db(spark, path)["airline"], "airline")


def fill_departure_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Raw departure rows completed with the declared default passenger counter (0)."""
    return fill_defaults(_db(spark, path)["secondary_flight_details"], "secondary_flight_details")


def your_flight_details(spark: SparkSession, path: str) -> DataFrame:
    """The itinerary view (also registered as a temporary view of that name)."""
    view = itineraries.your_flight_details(_db(spark, path))
    view.createOrReplaceTempView("your_flight_details")
    return view


def your_lounge(spark: SparkSession, path: str) -> DataFrame:
    """The lounge view (also registered as a temporary view of that name)."""
    view = itineraries.your_lounge(_db(spark, path))
    view.createOrReplaceTempView("your_lounge")
    return view


def your_flight_details_ci(spark: SparkSession, path: str) -> DataFrame:
    """The itinerary view with keys matched ignoring case and accents."""
    return itineraries.your_flight_details_ci(_db(spark, path))


def customer_login_lookup(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Self-service lookup: each requested passenger's itinerary with every lounge row."""
    return itineraries.customer_login_lookup(_db(spark, path), ids)


def resolve_departure(spark: SparkSession, path: str) -> DataFrame:
    """The departure of the flight named by each passenger change on the feed."""
    return itineraries.resolve_departure(_db(spark, path))


def passengers_on_flight(spark: SparkSession, path: str, flight: str | None = None) -> DataFrame:
    """Name and phone of passengers on one flight number (default: the busiest)."""
    return itineraries.passengers_on_flight(_db(spark, path), flight)


def passengers_on_departure(spark: SparkSession, path: str, departure: str = "D0000000") -> DataFrame:
    """All passenger records on one departure across its codeshares."""
    return itineraries.passengers_on_departure(_db(spark, path), departure)


def passengers_per_departure(spark: SparkSession, path: str) -> DataFrame:
    """Passengers booked per departure, 0 for departures with none."""
    return counters.passengers_per_departure(_db(spark, path))


def total_gates(spark: SparkSession, path: str) -> DataFrame:
    """Total gates over all terminals."""
    return reports.total_gates(_db(spark, path))


def staff_per_job(spark: SparkSession, path: str) -> DataFrame:
    """Headcount per job type."""
    return reports.staff_per_job(_db(spark, path))


def staff_per_terminal(spark: SparkSession, path: str) -> DataFrame:
    """Staff assignments per terminal."""
    return reports.staff_per_terminal(_db(spark, path))


def terminals_per_employee(spark: SparkSession, path: str) -> DataFrame:
    """Terminal assignments per employee."""
    return reports.terminals_per_employee(_db(spark, path))


def passenger_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of passenger records."""
    return reports.passenger_count(_db(spark, path))


def hangars_per_airline(spark: SparkSession, path: str) -> DataFrame:
    """Hangars per airline code as recorded on the hangars."""
    return reports.hangars_per_airline(_db(spark, path))


def flights_per_departure(spark: SparkSession, path: str) -> DataFrame:
    """Codeshare flight numbers per departure."""
    return reports.flights_per_departure(_db(spark, path))


def earliest_departures(spark: SparkSession, path: str, k: int = 2) -> DataFrame:
    """The k earliest take-offs with current passenger counts."""
    return reports.earliest_departures(_db(spark, path), k)


def terminal_capacity_report(spark: SparkSession, path: str) -> DataFrame:
    """Per terminal: gates, lounges, staffing, departures and booked passengers."""
    return reports.terminal_capacity_report(_db(spark, path))


def airline_activity_report(spark: SparkSession, path: str) -> DataFrame:
    """Per airline: flights, departures served, passengers booked, hangars leased."""
    return reports.airline_activity_report(_db(spark, path))


def staff_coverage_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Distinct staff per terminal and job type, for rostering."""
    return reports.staff_coverage_matrix(_db(spark, path))


def lounge_demand(spark: SparkSession, path: str) -> DataFrame:
    """Potential visitors per lounge: passengers leaving from its terminal."""
    return reports.lounge_demand(_db(spark, path))


def departures_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Departures, flight numbers and booked passengers per take-off date."""
    return reports.departures_per_day(_db(spark, path))


def unassigned_staff(spark: SparkSession, path: str) -> DataFrame:
    """Staff assigned to no terminal."""
    return reports.unassigned_staff(_db(spark, path))


def deletable_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Airline codes no flight or hangar refers to."""
    return reports.deletable_airlines(_db(spark, path))


def boarding_window_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Departures whose boarding window contradicts itself or the take-off."""
    return reports.boarding_window_anomalies(_db(spark, path))


def gate_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of departures boarding at the same gate at overlapping times."""
    return gates.gate_conflicts(_db(spark, path))


def approx_distinct_passengers_per_nationality(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct passengers per nationality (within 5%)."""
    return approx.distinct_passengers_per_nationality(_db(spark, path))


def approx_distinct_users_per_object(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct users per object and privilege (within 5%)."""
    return approx.distinct_users_per_object(_db(spark, path))


def approx_entry_lead_time_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Hours from entry to take-off per terminal: count, median and 90th percentile."""
    return approx.entry_lead_time_quantiles(_db(spark, path))


def effective_privileges(spark: SparkSession, path: str) -> DataFrame:
    """Net rights of every user after all grants and revokes, directly or via roles."""
    return entitlements.effective_privileges(_db(spark, path))


def audit_access(spark: SparkSession, path: str) -> DataFrame:
    """Every logged access marked allowed or denied by the rights held at its time."""
    return entitlements.audit_access(_db(spark, path))


def privilege_usage_review(spark: SparkSession, path: str) -> DataFrame:
    """How often and when last each user exercised each right they hold, unused ones too."""
    return entitlements.privilege_usage_review(_db(spark, path))


def terminal_occupancy_by_hour(spark: SparkSession, path: str) -> DataFrame:
    """Passengers entering, leaving and present in each terminal, hour by hour."""
    return reports.terminal_occupancy_by_hour(_db(spark, path))


def reschedule_notices(spark: SparkSession, path: str) -> DataFrame:
    """Whom to tell about a changed take-off, with the old and the new time."""
    return mutations.reschedule_notices(_db(spark, path))


def passenger_flight_moves(spark: SparkSession, path: str) -> DataFrame:
    """Audit of counter changes: the departure each passenger update left and the one it joined."""
    return history.passenger_flight_moves(_db(spark, path))


def hangar_lease_history(spark: SparkSession, path: str) -> DataFrame:
    """Who leased each hangar from when to when, for billing."""
    return history.hangar_lease_history(_db(spark, path))
