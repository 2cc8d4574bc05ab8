"""Airlines and passengers that were listed several times."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from airport_tables import assert_same_rows, data_dir, duck, rows_of_spark
from concourse.operators import counters, integrity, merging
from concourse.plans import maintenance
from concourse.sources.publish import open_tables
from concourse.sources.schemas import AIRPORT_TABLES

AIRLINE = "airline_name string, name_abbr string, number_of_planes int"


def _merged_by_hand(rows):
    """(code, name, number of rows) of each airline, by joining overlapping groups one row at a time."""
    groups = []
    for row in rows:
        marks = {(kind, row[kind]) for kind in ("name_abbr", "airline_name") if row[kind] is not None}
        touching = [group for group in groups if group[0] & marks]
        groups = [group for group in groups if not group[0] & marks]
        groups.append((marks.union(*(g[0] for g in touching)), 1 + sum(g[1] for g in touching)))
    return Counter((min((v for k, v in marks if k == "name_abbr"), default=None),
                    min((v for k, v in marks if k == "airline_name"), default=None), n) for marks, n in groups)


def test_airlines_merge_through_chains(spark):
    chain = [(f"N{(i * 7) % 40:02}", f"C{(i * 7 + shift) % 40:02}", i) for i in range(39) for shift in (0, 7)]
    rows = chain + [("Solo", None, 1), ("Solo", None, 3), (None, "X", 1), ("Xen", "X", None), ("xen", "x", 2),
                    (None, None, 1), (None, None, 1), ("X", "Solo", 5)]
    table = spark.createDataFrame(rows, AIRLINE)
    merged, replaced = merging.merged_airlines(table)
    assert Counter((r["name_abbr"], r["airline_name"], r["airline_rows"]) for r in merged.collect()) == \
        _merged_by_hand(table.collect())
    assert {r["new_code"] for r in replaced.collect()} == {"C00"}
    empty, none = merging.merged_airlines(table.limit(0))
    assert empty.isEmpty() and none.isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_follow_merged_airlines(spark, scale):
    out = tempfile.mkdtemp(prefix="merge-")
    report = maintenance.merge_airlines(spark, data_dir(scale), out_dir=out).collect()
    before, after = open_tables(spark, data_dir(scale)), open_tables(spark, f"{out}/merge_airlines")
    assert Counter((r["name_abbr"], r["airline_name"], r["airline_rows"]) for r in report) == \
        _merged_by_hand(before["airline"].collect())
    for name in ("flights", "hangars"):
        table = after["flight_details" if name == "flights" else name]
        held = Counter(r["airline_name_abbr"] for r in table.collect())
        assert all(r[name] == (held[r["name_abbr"]] if r["name_abbr"] is not None else 0) for r in report)
    assert integrity.check_unique(after).isEmpty()
    assert rows_of_spark(integrity.check_foreign_keys(after)) == rows_of_spark(integrity.check_foreign_keys(before))
    maintenance.merge_airlines(spark, f"{out}/merge_airlines", out_dir=out)
    again = open_tables(spark, f"{out}/merge_airlines")
    assert all(rows_of_spark(again[name]) == rows_of_spark(after[name]) for name in ("airline", "flight_details", "hangars"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_record_of_each_passenger(spark, scale):
    out = tempfile.mkdtemp(prefix="latest-")
    latest = maintenance.latest_passenger_records(spark, data_dir(scale), out_dir=out)
    assert_same_rows(latest, duck(data_dir(scale)), merging.LATEST_PASSENGER_RECORDS_SQL)
    root = f"{out}/latest_passenger_records"
    again = maintenance.latest_passenger_records(spark, root, out_dir=out)
    assert rows_of_spark(again) == rows_of_spark(latest)


def test_superseded_records_are_kept_apart(spark):
    def row(id_number, entered, name="A"):
        return name, "1", None, id_number, None, None, entered, "F1"

    rows = [row("ab1", "2026-01-02"), row(" AB1 ", "2026-01-01 23:59:59"), row("AB1", "2026-13-01"), row("AB1", None),
            row("É", None), row("é", None), row("T", "2026-01-01", None), row("t", "2026-01-01 00:00:00", None),
            row("R", None), row("R", None), row("\tR", None), row(None, "2026-01-01")]
    table = spark.createDataFrame(rows, AIRPORT_TABLES["customers"].schema)
    kept, others = merging.latest_passenger_records(table)
    assert {(r["customer_id_number"], r["date_time_entry"]) for r in kept.collect()} == {
        ("AB1", "2026-01-02"), ("É", None), ("é", None), ("T", "2026-01-01 00:00:00"), ("R", None), ("\tR", None)}
    assert Counter(r["customer_id_number"] for r in others.collect()) == Counter([" AB1 ", "AB1", "AB1", "T", "R", None])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_database_is_sound(spark, scale):
    out, name = tempfile.mkdtemp(prefix="rebuild-"), f"rebuilt_{scale.replace('.', '_')}"
    report = maintenance.rebuild_airport_database(spark, data_dir(scale), out_dir=out, namespace=name)
    first = {r["table_name"]: r for r in report.collect()}
    assert set(first) == set(AIRPORT_TABLES)
    db = {table: spark.table(f"{name}.{table}") for table in AIRPORT_TABLES}
    given = open_tables(spark, data_dir(scale))
    for table, row in first.items():
        assert row["rows_read"] == given[table].count() and row["rows_published"] == db[table].count()
    for check in (integrity.check_primary_keys, integrity.check_unique, integrity.check_not_null, integrity.check_foreign_keys):
        assert check(db).isEmpty()
    for table, recount in (("secondary_flight_details", counters.with_passenger_counter), ("airline", counters.with_hangar_counter)):
        stored = db[table]
        counter = stored.columns[-1]
        assert rows_of_spark(recount(db | {table: stored.drop(counter)}).select(stored.columns)) == rows_of_spark(stored)
    assert spark.table(f"{name}.your_flight_details").count() == db["customers"].count() > 0
    again = maintenance.rebuild_airport_database(spark, data_dir(scale), out_dir=out, namespace=name)
    assert rows_of_spark(again) == rows_of_spark(report)
