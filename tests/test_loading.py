"""Validated load, publishing by name, export by date and counter refresh."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from concourse.operators import counters, integrity
from concourse.operators.itineraries import YOUR_FLIGHT_DETAILS_SQL, YOUR_LOUNGE_SQL
from concourse.plans import maintenance
from concourse.sources.tables import Tables
from airport_tables import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

NINE = ["terminal", "airline", "secondary_flight_details", "lounges", "hangars", "staff",
        "flight_details", "staff_terminal", "customers"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_quarantines_every_broken_row_and_only_those(spark, scale):
    path = data_dir(scale)
    out = tempfile.mkdtemp(prefix="load-")
    summary = {r["table_name"]: r for r in
               maintenance.load_airport_tables(spark, path, out_dir=out, namespace="loaded_t").collect()}
    con = duck(path)
    for name in NINE:
        row = summary[name]
        assert row["rows_read"] == con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert row["rows_read"] == row["rows_loaded"] + row["rows_quarantined"]
        assert spark.table(f"loaded_t.{name}").count() == row["rows_loaded"]
    loaded = Tables(spark, None, {n: spark.table(f"loaded_t.{n}") for n in NINE})
    assert integrity.integrity_report(loaded).count() == 0
    recount = counters.with_passenger_counter(loaded).select("general_flight_num", "customers_in_airport")
    stored = loaded["secondary_flight_details"].select("general_flight_num", "customers_in_airport")
    assert recount.exceptAll(stored).count() == 0
    assert spark.table("loaded_t.your_flight_details").count() == summary["customers"]["rows_loaded"]
    if scale == "odd":
        assert sum(r["rows_quarantined"] for r in summary.values()) > 0


def test_publish_reads_back_by_name(spark, sf_small):
    out = tempfile.mkdtemp(prefix="publish-")
    first = {r["object_name"]: (r["object_kind"], r["row_count"]) for r in
             maintenance.publish_airport_tables(spark, sf_small, out_dir=out, namespace="pub_t").collect()}
    con = duck(sf_small)
    for name in NINE:
        assert first[name] == ("table", con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0])
    assert first["your_flight_details"][1] == len(rows_of_duck(con, YOUR_FLIGHT_DETAILS_SQL))
    assert first["your_lounge"][1] == len(rows_of_duck(con, YOUR_LOUNGE_SQL))
    assert_same_rows(spark.table("pub_t.customers"), con, "SELECT * FROM customers")
    again = {r["object_name"]: (r["object_kind"], r["row_count"]) for r in
             maintenance.publish_airport_tables(spark, sf_small, out_dir=out, namespace="pub_t").collect()}
    assert again == first


def test_export_splits_by_date_and_reads_back(spark, sf_odd):
    out = tempfile.mkdtemp(prefix="export-")
    counts = maintenance.export_itineraries(spark, sf_odd, out_dir=out).collect()
    con = duck(sf_odd)
    want = rows_of_duck(con, YOUR_FLIGHT_DETAILS_SQL)
    assert sum(r["rows_written"] for r in counts) == len(want)
    assert any(r["take_off_date"] is None for r in counts)
    from concourse.sources.publish import read_table_set
    back = read_table_set(spark, out, ["itineraries"])["itineraries"]
    assert rows_of_spark(back.drop("take_off_date").select(
        "customer_name", "primary_flight_num", "customer_id_number", "airline_name", "terminal_number",
        "gate_number", "boarding_time_start", "boarding_time_end", "take_off_time")) == want
    maintenance.export_itineraries(spark, sf_odd, out_dir=out).collect()
    again = read_table_set(spark, out, ["itineraries"])["itineraries"]
    assert again.count() == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_counters(spark, scale):
    path = data_dir(scale)
    assert_same_rows(maintenance.refresh_counters(spark, path), duck(path), counters.REFRESH_COUNTERS_SQL)


def test_mutations_keep_loaded_tables_clean(spark, sf_odd):
    from concourse.operators import mutations

    out = tempfile.mkdtemp(prefix="load-")
    maintenance.load_airport_tables(spark, sf_odd, out_dir=out, namespace="clean_t").collect()
    loaded = Tables(spark, None, {n: spark.table(f"clean_t.{n}") for n in NINE})
    loaded = loaded.replace(secondary_flight_details=loaded["secondary_flight_details"].drop("customers_in_airport"),
                            airline=loaded["airline"].drop("number_of_hangars_leased"))
    busiest = (loaded["customers"].groupBy("primary_flight_num").count()
               .orderBy(F.desc("count")).first()["primary_flight_num"])
    for kept, _ in (mutations.purge_departures(loaded, "2026-06-09 12:00:00"),
                    mutations.delete_cascade(loaded, "flight_details", [busiest])):
        after = loaded.replace(**kept)
        assert integrity.integrity_report(after).count() == 0
    kept, _ = mutations.delete_cascade(loaded, "flight_details", [busiest])
    assert kept["customers"].where(F.col("primary_flight_num") == busiest).count() == 0
