"""Jobs that go on from what an earlier job committed."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airport_tables import data_dir, duck, rows_of_spark
from concourse.plans import maintenance, reads
from concourse.sources.publish import open_tables
from test_mutations import _feed, _hangar_id, _replay

AS_OF = "2026-06-09 12:00:00"


def test_added_passengers_are_read_with_the_old_ones(spark, sf_odd):
    out = tempfile.mkdtemp(prefix="chain-")
    maintenance.add_passengers(spark, sf_odd, out_dir=out).collect()
    before = open_tables(spark, sf_odd)["customers"]
    after = open_tables(spark, f"{out}/add_passengers")["customers"]
    added = after.exceptAll(before)
    assert before.exceptAll(after).isEmpty() and added.count() == after.count() - before.count() > 0
    assert reads.passenger_count(spark, f"{out}/add_passengers").first()[0] == after.count()
    purged = {r["table_name"]: r["rows_before"] for r in
              maintenance.purge_departures(spark, f"{out}/add_passengers", out_dir=out).collect()}
    assert purged["customers"] == after.count()
    left = open_tables(spark, f"{out}/purge_departures")
    assert left["customers"].count() < after.count()
    assert rows_of_spark(left["terminal"]) == rows_of_spark(open_tables(spark, sf_odd)["terminal"])


def test_added_hangars_are_read_with_the_old_ones(spark, sf_small):
    out = tempfile.mkdtemp(prefix="chain-")
    counted = maintenance.add_hangars(spark, sf_small, out_dir=out)
    hangars = open_tables(spark, f"{out}/add_hangars")["hangars"]
    leased = Counter(r["airline_name_abbr"] for r in hangars.collect())
    assert hangars.count() > open_tables(spark, sf_small)["hangars"].count()
    assert all(r["number_of_hangars_leased"] == leased[r["name_abbr"]] for r in counted.collect())


def _time(text):
    for form in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            if len(text or "") in (10, 19):
                return dt.datetime.strptime(text, form)
        except ValueError:
            pass
    return None


class Airport:
    """The same operations on plain rows, one change at a time."""

    def __init__(self, con):
        def query(sql):
            return con.sql(sql).fetchall()

        self.customers = query("SELECT customer_id_number, primary_flight_num FROM customers")
        self.hangars = query("SELECT hangar_id, airline_name_abbr FROM hangars")
        self.flights = query("SELECT primary_flight_num, general_flight_num FROM flight_details")
        self.times = dict(query("SELECT general_flight_num, take_off_time FROM secondary_flight_details"))
        self.codes = {r[0] for r in query("SELECT name_abbr FROM airline WHERE name_abbr IS NOT NULL")}
        self.requests = query("SELECT DISTINCT seq, row_key, new_value FROM change_log "
                              "WHERE op = 'reschedule' ORDER BY seq")
        self.passenger_feed, self.hangar_feed = _feed(con, "customers"), _feed(con, "hangars")

    def run(self, take, as_of=dt.date(2026, 6, 9)):
        flights = dict(self.flights)
        self.customers = _replay(self.customers, [e for e in self.passenger_feed if take(e[0])], set(flights))
        self.hangars = _replay(self.hangars, [e for e in self.hangar_feed if take(e[0])], self.codes, _hangar_id)
        for seq, flight, text in self.requests:
            departure, time = flights.get(flight), _time(text)
            if take(seq) and departure in self.times and time and len(flight) <= 10:
                self.times[departure] = time
        gone = {d for d, time in self.times.items() if time and time.date() <= as_of}
        self.times = {d: time for d, time in self.times.items() if d not in gone}
        dropped = {f for f, d in self.flights if d in gone}
        self.flights = [(f, d) for f, d in self.flights if f not in dropped]
        self.customers = [c for c in self.customers if c[1] not in dropped]

    def counters(self):
        flights = dict(self.flights)
        booked = Counter(flights.get(flight) for _, flight in self.customers)
        leased = Counter(code for _, code in self.hangars)
        return sorted([("secondary_flight_details", d, booked[d]) for d in self.times]
                      + [("airline", code, leased[code]) for code in self.codes])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_operations_run_goes_on_from_an_earlier_run(spark, scale):
    """The first feed lacks some low and all high seq values; the second run takes just those."""
    path, out = data_dir(scale), tempfile.mkdtemp(prefix="operations-")
    airport = Airport(duck(path))
    middle = sorted(seq for seq, *_ in airport.passenger_feed)[len(airport.passenger_feed) // 2]

    def early(seq):
        return seq <= middle and seq % 7 != 0

    part = tempfile.mkdtemp(prefix="early-feed-")
    spark.read.parquet(f"{path}/change_log.parquet").where((F.col("seq") <= middle) & (F.col("seq") % 7 != 0)) \
        .write.mode("overwrite").parquet(f"{part}/change_log.parquet")
    for name in ("customers", "hangars", "flight_details", "secondary_flight_details", "airline"):
        spark.read.parquet(f"{path}/{name}.parquet").write.parquet(f"{part}/{name}.parquet")

    first = maintenance.run_airport_operations(spark, part, as_of="2026-04-01", out_dir=out)
    airport.run(early, dt.date(2026, 4, 1))
    assert sorted(tuple(r) for r in first.collect()) == airport.counters()
    runs = f"{out}/run_airport_operations"
    second = maintenance.run_airport_operations(spark, path, previous=runs, out_dir=out)
    airport.run(lambda seq: not early(seq))
    want = airport.counters()
    assert sorted(tuple(r) for r in second.collect()) == want
    held = rows_of_spark(open_tables(spark, runs)["customers"])
    third = maintenance.run_airport_operations(spark, path, previous=runs, out_dir=out)
    assert sorted(tuple(r) for r in third.collect()) == want
    assert rows_of_spark(open_tables(spark, runs)["customers"]) == held
