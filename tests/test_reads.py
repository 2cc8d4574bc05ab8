"""Read-only queries compared with their SQL statements, on clean and on odd rows."""

from __future__ import annotations

import pytest

from concourse.operators import counters, entitlements, gates, itineraries, mutations, reports
from concourse.plans import maintenance, reads
from concourse.sources import ingest
from airport_tables import assert_same_rows, duck

CASES = [
    (reads.your_flight_details, itineraries.YOUR_FLIGHT_DETAILS_SQL),
    (reads.your_lounge, itineraries.YOUR_LOUNGE_SQL),
    (reads.your_flight_details_ci, itineraries.YOUR_FLIGHT_DETAILS_CI_SQL),
    (reads.customer_login_lookup, itineraries.CUSTOMER_LOGIN_LOOKUP_SQL),
    (reads.resolve_departure, itineraries.RESOLVE_DEPARTURE_SQL),
    (reads.passengers_on_flight, itineraries.PASSENGERS_ON_FLIGHT_SQL),
    (reads.passengers_on_departure, itineraries.PASSENGERS_ON_DEPARTURE_SQL),
    (reads.passengers_per_departure, counters.PASSENGERS_PER_DEPARTURE_SQL),
    (reads.scan_departures, counters.SCAN_DEPARTURES_SQL),
    (reads.scan_airline, counters.SCAN_AIRLINE_SQL),
    (reads.scan_terminal, "SELECT * FROM terminal"),
    (reads.scan_lounges, "SELECT * FROM lounges"),
    (reads.scan_hangars, "SELECT * FROM hangars"),
    (reads.scan_staff, "SELECT * FROM staff"),
    (reads.scan_staff_terminal, "SELECT * FROM staff_terminal"),
    (reads.fill_airline_defaults, ingest.FILL_AIRLINE_DEFAULTS_SQL),
    (reads.fill_departure_defaults, ingest.FILL_DEPARTURE_DEFAULTS_SQL),
    (reads.total_gates, reports.TOTAL_GATES_SQL),
    (reads.staff_per_job, reports.STAFF_PER_JOB_SQL),
    (reads.staff_per_terminal, reports.STAFF_PER_TERMINAL_SQL),
    (reads.terminals_per_employee, reports.TERMINALS_PER_EMPLOYEE_SQL),
    (reads.passenger_count, reports.PASSENGER_COUNT_SQL),
    (reads.hangars_per_airline, reports.HANGARS_PER_AIRLINE_SQL),
    (reads.flights_per_departure, reports.FLIGHTS_PER_DEPARTURE_SQL),
    (reads.earliest_departures, reports.EARLIEST_DEPARTURES_SQL),
    (reads.terminal_capacity_report, reports.TERMINAL_CAPACITY_REPORT_SQL),
    (reads.airline_activity_report, reports.AIRLINE_ACTIVITY_REPORT_SQL),
    (reads.staff_coverage_matrix, reports.STAFF_COVERAGE_MATRIX_SQL),
    (reads.lounge_demand, reports.LOUNGE_DEMAND_SQL),
    (reads.departures_per_day, reports.DEPARTURES_PER_DAY_SQL),
    (reads.unassigned_staff, reports.UNASSIGNED_STAFF_SQL),
    (reads.deletable_airlines, reports.DELETABLE_AIRLINES_SQL),
    (reads.boarding_window_anomalies, reports.BOARDING_WINDOW_ANOMALIES_SQL),
    (reads.gate_conflicts, gates.GATE_CONFLICTS_SQL),
    (reads.terminal_occupancy_by_hour, reports.TERMINAL_OCCUPANCY_BY_HOUR_SQL),
    (reads.reschedule_notices, mutations.RESCHEDULE_NOTICES_SQL),
    (reads.privilege_usage_review, entitlements.PRIVILEGE_USAGE_REVIEW_SQL),
    (maintenance.update_take_off_time, mutations.UPDATE_TAKE_OFF_TIME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    from airport_tables import data_dir
    path = data_dir(scale)
    assert_same_rows(job(spark, path), duck(path), sql)
