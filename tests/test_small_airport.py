"""A small airfield built in the test, with answers worked out by hand.

All names, ids and phone numbers are made up for the test. Two departures board at one
gate at overlapping times, one of them under two flight numbers; a third closes boarding
before it opens, and a fourth has neither terminal nor times.
"""

from __future__ import annotations

import datetime as dt

import pytest

from concourse.operators import counters, gates, itineraries, mutations, reports
from concourse.operators.changes import hangar_id_of
from concourse.sources.schemas import AIRPORT_TABLES, CHANGE_LOG
from concourse.sources.tables import Tables


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute)


ROWS = {
    "terminal": [(1, "domestic", 6), (2, "cargo", 3), (3, "international", None)],
    "airline": [("Kite Lines", "KTL", 4), ("Osprey Air", "OSP", 7), ("Heron Jet", "HRJ", None), ("Idle Wings", "IDL", 1)],
    "lounges": [(10, "Cove", 1), (11, "Reef", 1), (12, "Dune", 3)],
    "secondary_flight_details": [
        ("G1", "Lakeside", 1, "A1", at(10, 8), at(10, 8, 40), at(10, 9)),
        ("G2", "Hilltop", 1, "A1", at(10, 8, 30), at(10, 9, 10), at(10, 9, 30)),
        ("G3", "Seaview", 3, "C2", at(11, 6), at(11, 5, 30), at(11, 7)),
        ("G4", None, None, None, None, None, None)],
    "flight_details": [("KTL1", "G1", "KTL"), ("OSP1", "G1", "OSP"), ("OSP2", "G2", "OSP"), ("HRJ3", "G3", "HRJ"), ("KTL9", None, "KTL")],
    "customers": [(f"Traveller {i}", "5550", "Harbour Row", f"P{i}", "Passport", "Nowhere", "2026-05-01", flight)
                  for i, flight in enumerate(["KTL1", "KTL1", "OSP1", "OSP2", "XXX0", None])],
    "hangars": [(501, "KTL"), (502, "KTL"), (503, None), (504, "HRJ")],
    "staff": [(7001, "Pat", "Quay 1", 5551, "Pilot"), (7002, "Sam", "Quay 2", 5552, "Porter"), (7003, "Lee", "Quay 3", 5553, "Porter")],
    "staff_terminal": [(7001, 1), (7002, 1), (7002, 3)],
}


@pytest.fixture
def airfield(spark) -> Tables:
    frames = {name: spark.createDataFrame(rows, AIRPORT_TABLES[name].schema) for name, rows in ROWS.items()}
    return Tables(spark, None, frames | {"change_log": spark.createDataFrame([], CHANGE_LOG)})


def rows(df, *columns) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_itineraries(airfield):
    assert itineraries.your_flight_details(airfield).count() == 6
    # Four passengers leave from the terminal with two lounges; two have no departure.
    assert itineraries.your_lounge(airfield).count() == 10
    assert itineraries.passengers_on_flight(airfield, "KTL1").count() == 2
    assert itineraries.passengers_on_departure(airfield, "G1").count() == 3


def test_reports(airfield):
    assert reports.total_gates(airfield).first()[0] == 9
    assert rows(reports.staff_per_job(airfield), "job_type", "people_in_department") == [("Pilot", 1), ("Porter", 2)]
    assert rows(counters.passengers_per_departure(airfield), "general_flight_num", "customers_in_airport") == \
        [("G1", 3), ("G2", 1), ("G3", 0), ("G4", 0)]
    assert rows(reports.unassigned_staff(airfield), "employee_id") == [(7003,)]
    assert rows(reports.deletable_airlines(airfield), "name_abbr") == [("IDL",)]
    assert rows(gates.gate_conflicts(airfield), "departure_a", "departure_b", "overlap_start", "overlap_end") == \
        [("G1", "G2", at(10, 8, 30), at(10, 8, 40))]


def test_purge_goes_by_calendar_day(airfield):
    kept, summary = mutations.purge_departures(airfield, "2026-05-10 00:00:01")
    assert [row["rows_removed"] for row in summary.collect()] == [2, 3, 4]
    assert rows(kept["secondary_flight_details"], "general_flight_num") == [("G3",), ("G4",)]


def test_restricted_deletes(airfield):
    blockers, remaining = mutations.delete_restrict(airfield, "terminal", [3])
    assert remaining is None and {row["child_table"] for row in blockers.collect()} >= {"lounges", "staff_terminal"}
    _, remaining = mutations.delete_restrict(airfield, "terminal", [2])
    assert rows(remaining, "terminal_number") == [(1,), (3,)]


def test_inserts_are_all_or_nothing(spark, airfield):
    schema = "customer_name string, customer_phone string, customer_id_number string, primary_flight_num string"
    good = ("New", "5559", "Q1", "OSP2")
    table, violations = mutations.insert_rows(airfield, "customers", spark.createDataFrame([good], schema))
    assert violations.count() == 0 and table.count() == 7
    for bad in [("Again", "1", "P0", "OSP2"), ("Lost", "1", "Q2", "XXX9"), ("Broken", "5559\n", "Q3", None)]:
        table, violations = mutations.insert_rows(airfield, "customers", spark.createDataFrame([good, bad], schema))
        assert table is None and violations.count() == 1


def test_reschedules_need_a_real_time(spark, airfield):
    changes = [(1, at(1, 0), "reschedule", "flight_details", "OSP1", None, "2026-06-01 10:00:00"),
               (2, at(1, 0), "reschedule", "flight_details", "KTL1", None, "2026-06-01 10:00:60"),
               (3, at(1, 0), "reschedule", "flight_details", "OSP2", None, "2026-06-31")]
    db = airfield.replace(change_log=spark.createDataFrame(changes, CHANGE_LOG))
    moved = dict(rows(mutations.apply_take_off_changes(db).where("take_off_time is not null"), "general_flight_num", "take_off_time"))
    assert moved == {"G1": dt.datetime(2026, 6, 1, 10), "G2": at(10, 9, 30), "G3": at(11, 7)}
    assert rows(mutations.take_off_change_errors(db), "seq") == [(2,), (3,)]


def test_hangar_ids_use_the_whole_range(spark):
    ids = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("7\n",)], "row_key string")
    assert [row[0] for row in ids.select(hangar_id_of()).collect()] == [9223372036854775807, None, None]


def test_one_flight_rescheduled(airfield):
    departures, moved, failed = mutations.update_take_off_time(airfield, "2026-05-10 12:00:00", "KTL1")
    assert rows(moved, "primary_flight_num", "old_take_off_time", "take_off_time") == \
        [("KTL1", at(10, 9), at(10, 12)), ("OSP1", at(10, 9), at(10, 12))]
    assert rows(departures.where("take_off_time is not null"), "general_flight_num", "take_off_time") == \
        [("G1", at(10, 12)), ("G2", at(10, 9, 30)), ("G3", at(11, 7))]
    assert failed.isEmpty()
    for time, flight, failures in (("2026-04-31", "KTL1", 1), ("2026-05-10", "KTL12345678", 1), ("2026-05-10", "KTL9", 0)):
        departures, moved, failed = mutations.update_take_off_time(airfield, time, flight)
        assert (moved.count(), failed.count()) == (0, failures)


def test_hourly_occupancy(airfield):
    # Four passengers enter nine days ahead; three leave at nine, the last half an hour later.
    assert rows(reports.terminal_occupancy_by_hour(airfield), "terminal_number", "hour_start", "entered", "departed", "present") == \
        [(1, at(1, 0), 4, 0, 4), (1, at(10, 9), 0, 4, 0)]
