"""Deletes, retention, reschedules and change application.

Set-based results are compared with SQL; feed-order results are compared with a
plain sequential replay of the change feed over the same rows.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from concourse.operators import mutations
from concourse.plans import maintenance
from concourse.sources import evolution, ingest
from concourse.sources.schemas import schema_of
from airport_tables import assert_same_rows, data_dir, duck

CASES = [
    (maintenance.delete_cascade, mutations.DELETE_CASCADE_SQL),
    (maintenance.purge_departures, mutations.PURGE_DEPARTURES_SQL),
    (maintenance.delete_restrict, mutations.DELETE_RESTRICT_SQL),
    (maintenance.take_off_change_errors, mutations.TAKE_OFF_CHANGE_ERRORS_SQL),
    (maintenance.apply_take_off_changes, mutations.APPLY_TAKE_OFF_CHANGES_SQL),
    (maintenance.update_rows, mutations.UPDATE_ROWS_SQL),
    (maintenance.add_passengers, mutations.ADD_PASSENGERS_SQL),
    (maintenance.remove_passengers, mutations.REMOVE_PASSENGERS_SQL),
    (maintenance.add_hangars, mutations.ADD_HANGARS_SQL),
    (maintenance.remove_hangars, mutations.REMOVE_HANGARS_SQL),
    (maintenance.coerce_passenger_rows, ingest.COERCE_PASSENGER_ROWS_SQL),
    (maintenance.retype_terminal_type, evolution.RETYPE_TERMINAL_TYPE_SQL),
    (maintenance.add_staff_id_columns, evolution.ADD_STAFF_ID_COLUMNS_SQL),
    (maintenance.add_hangar_name_column, evolution.ADD_HANGAR_NAME_COLUMN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), duck(path), sql)


def _feed(con, table):
    return con.sql(f"SELECT DISTINCT seq, op, row_key, ref_key FROM change_log "
                   f"WHERE table_name = '{table}' ORDER BY seq").fetchall()


def _replay(rows, events, known_refs, parse_key=lambda k: k):
    """Apply inserts, deletes and updates one at a time, as a row store would."""
    rows = [list(r) for r in rows]
    for _, op, row_key, ref in events:
        key = parse_key(row_key)
        if key is None:
            continue
        present = any(r[0] == key for r in rows)
        if op == "insert":
            if not present and (ref is None or ref in known_refs):
                rows.append([key, ref])
        elif op == "delete":
            rows = [r for r in rows if r[0] != key]
        elif op == "update":
            if ref is None or ref in known_refs:
                for r in rows:
                    if r[0] == key:
                        r[1] = ref
    return sorted((tuple(r) for r in rows), key=lambda t: (str(t[0]), str(t[1])))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_apply_passenger_changes_replays_feed(spark, scale):
    path = data_dir(scale)
    con = duck(path)
    rows = con.sql("SELECT customer_id_number, primary_flight_num FROM customers").fetchall()
    flights = {r[0] for r in con.sql("SELECT primary_flight_num FROM flight_details").fetchall()}
    want = _replay(rows, _feed(con, "customers"), flights)
    got = sorted((tuple(r) for r in maintenance.apply_passenger_changes(spark, path).collect()),
                 key=lambda t: (str(t[0]), str(t[1])))
    assert got == want


def _hangar_id(text):
    return int(text) if text is not None and text.lstrip("-").isdigit() and text.isascii() else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_apply_hangar_changes_replays_feed(spark, scale):
    path = data_dir(scale)
    con = duck(path)
    rows = con.sql("SELECT hangar_id, airline_name_abbr FROM hangars").fetchall()
    codes = {r[0] for r in con.sql("SELECT name_abbr FROM airline WHERE name_abbr IS NOT NULL").fetchall()}
    want = _replay(rows, _feed(con, "hangars"), codes, _hangar_id)
    got = sorted((tuple(r) for r in maintenance.apply_hangar_changes(spark, path).collect()),
                 key=lambda t: (str(t[0]), str(t[1])))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_insert_passenger_rows_replays_batches(spark, scale):
    path = data_dir(scale)
    con = duck(path)
    stored = {r[0] for r in con.sql("SELECT customer_id_number FROM customers").fetchall()}
    flights = {r[0] for r in con.sql("SELECT primary_flight_num FROM flight_details").fetchall()}
    batches = defaultdict(list)
    for _, day, key, ref in con.sql(
            "SELECT DISTINCT seq, CAST(change_time AS DATE), row_key, ref_key FROM change_log "
            "WHERE table_name = 'customers' AND op = 'insert'").fetchall():
        batches[day].append((key, ref))
    want, taken = [], set()
    for day in sorted(batches):
        ids = [k for k, _ in batches[day]]
        ok = (len(ids) == len(set(ids))
              and all(len(k) <= 20 and k not in stored and k not in taken for k in ids)
              and all(ref is None or ref in flights for _, ref in batches[day]))
        if ok:
            taken |= set(ids)
        want.append((day, len(ids), ok))
    got = sorted(tuple(r) for r in maintenance.insert_passenger_rows(spark, path).collect())
    assert got == want


def test_restricted_delete_goes_through_when_nothing_refers(spark, sf_small):
    blockers = maintenance.delete_restrict(spark, sf_small, parent="airline", keys=["ZZZZZ"])
    assert blockers.count() == 0


def test_purge_is_idempotent(spark, sf_small):
    from concourse.sources.tables import Tables
    db = Tables(spark, sf_small)
    kept, _ = mutations.purge_departures(db, "2026-06-09 12:00:00")
    _, again = mutations.purge_departures(db.replace(**kept), "2026-06-09 12:00:00")
    assert [r["rows_removed"] for r in again.collect()] == [0, 0, 0]


def test_a_busy_flights_notices_come_from_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(mutations, "BUSY_FLIGHT", 100, raising=False)
    # Shuffled joins and no merging of small partitions, as with large tables.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    # Passengers made up for the test: 1,000 on F1 and 5 on F2, the first 50 listed twice.
    passengers = [("A", "1", None, f"P{i}", None, None, None, "F1" if i < 1000 else "F2") for i in range(1005)]
    departure, changed = ("D1", None, None, None, None, None, None), (1, None, "reschedule", "flight_details", "F2", None, "2026-01-01")
    db = {name: spark.createDataFrame(rows, schema_of(name)) for name, rows in {
        "customers": passengers + passengers[:50], "secondary_flight_details": [departure],
        "flight_details": [("F1", "D1", None), ("F2", "D1", None)], "change_log": [changed]}.items()}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        notices = mutations.reschedule_notices(db).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r["customer_id_number"], r["primary_flight_num"]) for r in notices) == sorted((p[3], p[7]) for p in passengers)
    assert len({r["task"] for r in notices if r["primary_flight_num"] == "F1"}) > 2
