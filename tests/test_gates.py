"""Gate conflicts and new gates, on built terminals and on the given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from airport_tables import data_dir
from concourse.operators import gates
from concourse.plans import maintenance
from concourse.sources.publish import open_tables

SCHEMA = ("general_flight_num string, next_destination string, terminal_number bigint, gate_number string, "
          "boarding_time_start timestamp_ntz, boarding_time_end timestamp_ntz, take_off_time timestamp_ntz")
START = dt.datetime(2026, 5, 1)


def departures(spark, rows):
    """(terminal, gate, first minute, last minute) rows as departures; a minute may be a whole date."""
    def time(at):
        return START + dt.timedelta(minutes=at) if isinstance(at, int) else at

    data = [(f"D{i:04}", None, terminal, gate, time(a), time(b), None) for i, (terminal, gate, a, b) in enumerate(rows)]
    return {"secondary_flight_details": spark.createDataFrame(data, SCHEMA)}


def check_laws(before, resolved):
    """The rows of departures before, and the gates they got."""
    windows = {r[0]: r for r in before if None not in (r[2], r[3], r[4], r[5]) and r[4] <= r[5]}
    got = {r["general_flight_num"]: r["new_gate_number"] for r in resolved}
    assert set(got) == set(windows) and len(resolved) == len(got)
    for r in resolved:
        assert (r["terminal_number"], r["gate_number"]) == windows[r["general_flight_num"]][2:4]
    at_terminal = defaultdict(list)
    for row in windows.values():
        at_terminal[row[2]].append(row)
    for rows in at_terminal.values():
        known = {r[3] for r in rows}
        for a in rows:
            overlapping = [b for b in rows if b[0] != a[0] and a[4] < b[5] and b[4] < a[5]]
            held = {got[b[0]] for b in overlapping}
            new = got[a[0]]
            assert new is None or new in known and new not in held
            if all(b[3] != a[3] for b in overlapping):
                assert new == a[3]
            if new != a[3]:
                assert a[3] in held
            if new is None:
                assert known <= held
    return got


def test_a_full_terminal(spark):
    pick = random.Random(2)
    rows = [(1, f"A{pick.randrange(4)}", at := pick.randrange(900), at + pick.choice([0, 10, 40, 90, 2_000])) for _ in range(40)]
    rows += [(2, pick.choice(["B1", "b1", "B2", "B3"]), 5, 50) for _ in range(9)] + [(3, "C1", 0, 30), (3, "C1", 30, 60)]
    rows += [(None, "A1", 0, 50), (1, None, 0, 50), (1, "A1", 50, 0), (1, "A9", 10_000, dt.datetime(9999, 12, 31))]
    db = departures(spark, rows)
    got = check_laws([tuple(r) for r in db["secondary_flight_details"].collect()], gates.resolve_gate_conflicts(db).collect())
    assert None in got.values()


def test_an_endless_window_takes_few_cells(spark):
    db = departures(spark, [(1, "A1", 0, dt.datetime(9999, 12, 31)), (1, "A1", 60, 90), (1, "A1", 600_000, 600_030), (1, "A2", 0, 9)])
    windows = gates.boarding_windows(db["secondary_flight_details"])
    assert gates._in_cells(windows, gates.cell_sizes(windows)).count() < 20
    pairs = {(r["departure_a"], r["departure_b"]) for r in gates.gate_conflicts(db).collect()}
    assert pairs == {("D0000", "D0001"), ("D0000", "D0002")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, scale, tmp_path):
    path = data_dir(scale)
    resolved = maintenance.resolve_gate_conflicts(spark, path, out_dir=str(tmp_path)).collect()
    before = [tuple(r) for r in open_tables(spark, path)["secondary_flight_details"].collect()]
    check_laws(before, resolved)
    after = open_tables(spark, f"{tmp_path}/resolve_gate_conflicts")
    assert gates.gate_conflicts(after).isEmpty()
    assert after["secondary_flight_details"].drop("gate_number").exceptAll(
        open_tables(spark, path)["secondary_flight_details"].drop("gate_number")).isEmpty()
