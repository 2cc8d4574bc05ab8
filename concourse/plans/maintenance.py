"""Jobs that validate, load, publish, export and change the airport tables.

Each takes ``(spark, path)`` plus parameters and an optional ``out_dir`` (default:
``<spark.checkpoint.dir>/concourse``). Changed tables go to a new run folder and are
committed together (see ``sources.publish``), and the returned frame is read back
from what was written, so the answer a caller sees is exactly what was persisted.

``path`` is a folder of tables or the folder ``<out_dir>/<job>`` of an earlier job; jobs
then go on from its newest run, which also leads to the tables that it left alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.operators import counters, gates, integrity, itineraries, merging, mutations, repair
from concourse.plans.reads import _db
from concourse.session import job_dir, job_root
from concourse.sources import evolution, ingest, load, publish
from concourse.sources.schemas import AIRPORT_TABLES
from concourse.sources.tables import TAKEN_CHANGES, Tables

NINE = list(AIRPORT_TABLES)


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    """NULL and repeated primary keys of the nine tables."""
    return integrity.check_primary_keys(_db(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Airline names carried by more than one airline row."""
    return integrity.check_unique(_db(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    """NULLs in required non-key columns."""
    return integrity.check_not_null(_db(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """References to missing parents on every declared link."""
    return integrity.check_foreign_keys(_db(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    """Over-long text, integers beyond int and passenger text that does not convert."""
    return integrity.check_domains(_db(spark, path))


def integrity_report(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write every violation of every declared rule and return the written report."""
    root = job_root(spark, "integrity_report", out_dir)
    run = publish.write_table_set(spark, {"violations": integrity.integrity_report(_db(spark, path))}, root)
    return publish.read_back(spark, run, "violations")


def load_airport_tables(spark: SparkSession, path: str, out_dir: str | None = None,
                        namespace: str = "airport_loaded") -> DataFrame:
    """Validate, quarantine and load the nine tables; publish the itinerary views.

    Writes the typed tables (departures and airlines with counters recounted from
    loaded rows only) and the quarantined rows with their rules, registers the
    loaded tables and both views under ``namespace``, and returns
    (table_name, rows_read, rows_loaded, rows_quarantined).
    """
    tagged = load.validate_tables(_db(spark, path))
    loaded = {n: t.where(F.size("rules") == 0).drop("rules") for n, t in tagged.items()}
    typed = {n: load.typed(df, AIRPORT_TABLES[n]) for n, df in loaded.items()
             if n not in ("secondary_flight_details", "airline")}
    departures = load.typed(loaded["secondary_flight_details"], AIRPORT_TABLES["secondary_flight_details"])
    airline = load.typed(loaded["airline"], AIRPORT_TABLES["airline"])
    typed["secondary_flight_details"] = lambda w: counters.with_passenger_counter(
        {"secondary_flight_details": departures, "flight_details": w["flight_details"],
         "customers": w["customers"]})
    typed["airline"] = lambda w: counters.with_hangar_counter({"airline": airline, "hangars": w["hangars"]})
    quarantine = {f"quarantine_{n}": t.where(F.size("rules") > 0) for n, t in tagged.items()}
    root = job_root(spark, "load_airport_tables", out_dir)
    run = publish.write_table_set(spark, {**typed, **quarantine}, root)
    publish.register(spark, namespace, run, NINE)
    return load.load_summary(tagged)


def publish_airport_tables(spark: SparkSession, path: str, out_dir: str | None = None,
                           namespace: str = "airport") -> DataFrame:
    """Persist the nine tables as given (counters added) and the two views by name."""
    db = _db(spark, path)
    tables = {n: db[n] for n in NINE}
    tables["secondary_flight_details"] = counters.with_passenger_counter(db)
    tables["airline"] = counters.with_hangar_counter(db)
    return publish.publish_tables(spark, tables, namespace, job_root(spark, "publish_airport_tables", out_dir))


def export_itineraries(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write every itinerary into one sub-folder per take-off date; count rows per folder."""
    root = (out_dir or job_root(spark, "export_itineraries")).rstrip("/")
    _, counts = publish.export_by_date(spark, itineraries.your_flight_details(_db(spark, path)), root)
    return counts


def refresh_counters(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Recount both counters over all keys; write departures and airlines with them."""
    db = _db(spark, path)
    root = job_root(spark, "refresh_counters", out_dir)
    run = publish.write_table_set(spark, {
        "secondary_flight_details": counters.with_passenger_counter(db),
        "airline": counters.with_hangar_counter(db),
        "counters": counters.refresh_counters(db)}, root, base=db)
    return publish.read_back(spark, run, "counters")


def _write_chain(spark, db: Tables, kept: dict, job: str, out_dir: str | None) -> str:
    """Write the three chained tables together, departures last with counters recounted
    from the written flights and passengers."""
    tables = {n: df for n, df in kept.items() if n != "secondary_flight_details"}
    departures = kept["secondary_flight_details"]
    tables["secondary_flight_details"] = lambda w: counters.with_passenger_counter(
        {"secondary_flight_details": departures, "flight_details": w["flight_details"],
         "customers": w["customers"]})
    return publish.write_table_set(spark, tables, job_root(spark, job, out_dir), base=db)


def purge_departures(spark: SparkSession, path: str, as_of: str | dt.datetime = "2026-06-09 12:00:00",
                     out_dir: str | None = None) -> DataFrame:
    """Retention: drop departures dated on or before as_of's day, with flights and passengers."""
    db = _db(spark, path)
    kept, summary = mutations.purge_departures(db, as_of)
    run = _write_chain(spark, db, {**kept, "summary": summary}, "purge_departures", out_dir)
    return publish.read_back(spark, run, "summary").orderBy("_order").drop("_order")


def delete_cascade(spark: SparkSession, path: str, level: str = "secondary_flight_details",
                   keys=("D0000000",), out_dir: str | None = None) -> DataFrame:
    """Delete departures or flights by key, cascading to flights and passengers."""
    db = _db(spark, path)
    kept, summary = mutations.delete_cascade(db, level, keys)
    run = _write_chain(spark, db, {**kept, "summary": summary}, "delete_cascade", out_dir)
    return publish.read_back(spark, run, "summary")


def delete_restrict(spark: SparkSession, path: str, parent: str = "terminal", keys=(15, 16),
                    out_dir: str | None = None) -> DataFrame:
    """Blockers of the requested delete; the parent table is rewritten only if none."""
    db = _db(spark, path)
    blockers, remaining = mutations.delete_restrict(db, parent, keys)
    tables = {"blockers": blockers}
    if remaining is not None:
        tables[parent] = remaining
    run = publish.write_table_set(spark, tables, job_root(spark, "delete_restrict", out_dir), base=db)
    return publish.read_back(spark, run, "blockers")


def take_off_change_errors(spark: SparkSession, path: str) -> DataFrame:
    """Reschedule requests with a missing or bad time or an over-long flight number."""
    return mutations.take_off_change_errors(_db(spark, path))


def apply_take_off_changes(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Departures after the feed's valid reschedule requests (latest seq per departure)."""
    db = _db(spark, path)
    run = publish.write_table_set(spark, {
        "secondary_flight_details": mutations.apply_take_off_changes(db),
        "rejected_requests": mutations.take_off_change_errors(db)},
        job_root(spark, "apply_take_off_changes", out_dir), base=db)
    return publish.read_back(spark, run, "secondary_flight_details")


def update_take_off_time(spark: SparkSession, path: str, flight: str | None = None,
                         new_take_off_time: str = "2022-05-26 14:35:53", out_dir: str | None = None) -> DataFrame:
    """Move one flight's departure, and so all its flight numbers, to another take-off time.

    Writes the departures, the moved flight numbers (returned) and a failed call, whose
    message is logged too.
    """
    db = _db(spark, path)
    departures, moved, failed = mutations.update_take_off_time(db, new_take_off_time, flight)
    run = publish.write_table_set(spark, {"secondary_flight_details": departures, "moved_flights": moved,
                                          "rejected_requests": failed},
                                  job_root(spark, "update_take_off_time", out_dir), base=db)
    for row in publish.read_back(spark, run, "rejected_requests").collect():
        logging.getLogger(__name__).error("%s: %s", row["row_key"], row["message"])
    return publish.read_back(spark, run, "moved_flights")


def _write_customers(spark, db, customers: DataFrame, job: str, out_dir: str | None) -> str:
    """Write changed passengers, then departures recounted from the written passengers."""
    return publish.write_table_set(spark, {
        "customers": customers,
        "secondary_flight_details": lambda w: counters.with_passenger_counter(
            db.replace(customers=w["customers"]))},
        job_root(spark, job, out_dir), base=db)


def apply_passenger_changes(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Passengers after the feed's inserts, deletes and flight changes, in feed order."""
    db = _db(spark, path)
    run = _write_customers(spark, db, mutations.apply_passenger_changes(db), "apply_passenger_changes", out_dir)
    return publish.read_back(spark, run, "customers").select("customer_id_number", "primary_flight_num")


def update_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Passengers moved to other flights by the feed's updates; both departures recounted."""
    db = _db(spark, path)
    run = _write_customers(spark, db, mutations.update_rows(db), "update_rows", out_dir)
    return publish.read_back(spark, run, "customers").select("customer_id_number", "primary_flight_num")


def add_passengers(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Append the feed's new passengers and return the recounted departure counters."""
    db = _db(spark, path)
    run = publish.write_table_set(spark, {"secondary_flight_details": lambda w: counters.with_passenger_counter(
        db.replace(customers=w["customers"]))},
        job_root(spark, "add_passengers", out_dir), base=db, added={"customers": mutations.added_passengers(db)})
    return publish.read_back(spark, run, "secondary_flight_details").select(
        "general_flight_num", "customers_in_airport")


def remove_passengers(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Remove passengers named by the feed's deletes; return recounted departures."""
    db = _db(spark, path)
    customers, _ = mutations.remove_passengers(db)
    run = _write_customers(spark, db, customers, "remove_passengers", out_dir)
    return publish.read_back(spark, run, "secondary_flight_details").select(
        "general_flight_num", "customers_in_airport")


def _write_hangars(spark, db, job: str, out_dir: str | None, hangars: DataFrame | None = None,
                   added: DataFrame | None = None) -> str:
    """Write changed or added hangars, then airlines and counters recounted from the written hangars."""
    tables = {} if hangars is None else {"hangars": hangars}
    return publish.write_table_set(spark, tables | {
        "airline": lambda w: counters.with_hangar_counter(db.replace(hangars=w["hangars"])),
        "hangar_counters": lambda w: counters.hangar_counter_by_code(db["airline"], w["hangars"])},
        job_root(spark, job, out_dir), base=db, added={} if added is None else {"hangars": added})


def apply_hangar_changes(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Hangars after the feed's leases, releases and transfers, in feed order."""
    db = _db(spark, path)
    run = _write_hangars(spark, db, "apply_hangar_changes", out_dir, mutations.apply_hangar_changes(db))
    return publish.read_back(spark, run, "hangars")


def add_hangars(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Lease new hangars from the feed; return each airline's recounted hangar counter."""
    db = _db(spark, path)
    run = _write_hangars(spark, db, "add_hangars", out_dir, added=mutations.added_hangars(db))
    return publish.read_back(spark, run, "hangar_counters")


def remove_hangars(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Release hangars named by the feed; return each airline's recounted hangar counter."""
    db = _db(spark, path)
    hangars, _ = mutations.remove_hangars(db)
    run = _write_hangars(spark, db, "remove_hangars", out_dir, hangars)
    return publish.read_back(spark, run, "hangar_counters")


def insert_passenger_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject each day's passenger inserts as one batch, in date order.

    Faults are found per row in Spark; what reaches the driver is one row per calendar date.
    Accepted rows are appended to customers, and the counters of the departures each
    accepted batch touches are recounted after it.
    """
    db = _db(spark, path)
    batches = [(r["batch_date"], r["rows_in_batch"], r["ok"]) for r in mutations.insert_batches(db).collect()]
    accepted = mutations.accept_batches(db, {date for date, _, ok in batches if ok})
    result = spark.createDataFrame([(d, n, d in accepted) for d, n, _ in batches],
                                   "batch_date date, rows_in_batch bigint, accepted boolean")
    inserts = (mutations.changes_for(db["change_log"], "customers", ("insert",))
               .withColumn("batch_date", F.to_date("change_time")))
    # One row per calendar date at most: bounded by the calendar.
    added = inserts.join(F.broadcast(result.where("accepted").select("batch_date")), "batch_date", "left_semi")
    new_rows = mutations.customers_rows(db, added.select(F.col("row_key").alias("customer_id_number"),
                                                           F.col("ref_key").alias("primary_flight_num")))
    base = counters.passengers_per_departure(db)
    per_batch = (added.join(db["flight_details"].select("primary_flight_num", "general_flight_num"),
                            added["ref_key"] == F.col("primary_flight_num"))
                 .groupBy("batch_date", "general_flight_num").agg(F.count(F.lit(1)).alias("added")))
    running = (per_batch.join(base, "general_flight_num")
               .withColumn("customers_in_airport",
                           (F.col("customers_in_airport") + F.sum("added").over(
                               Window.partitionBy("general_flight_num").orderBy("batch_date")
                               .rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
               .select("batch_date", "general_flight_num", "customers_in_airport"))
    run = publish.write_table_set(spark, {
        "counters_after_batch": running, "batches": result,
        "secondary_flight_details": lambda w: counters.with_passenger_counter(db.replace(customers=w["customers"]))},
        job_root(spark, "insert_passenger_rows", out_dir), base=db, added={"customers": new_rows})
    return publish.read_back(spark, run, "batches")


def run_airport_operations(spark: SparkSession, path: str, as_of: str | dt.datetime = "2026-06-09 12:00:00",
                           previous: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply the whole change feed, then drop expired departures; return both counters.

    Passenger changes come first, then hangars, then take-off times, then the purge by
    ``as_of``, each on the tables that the one before left. All changed tables are committed
    together, so a run that fails leaves the earlier state. ``previous`` is the folder of
    earlier runs to go on from: the newest one's tables are taken, and of the feed under
    ``path`` only the changes that no run before has taken, however low their ``seq``. Every
    ``seq`` on the feed counts as taken, whether its change was applied or skipped.
    """
    feed = _db(spark, path)["change_log"]
    start = _db(spark, path if previous is None else previous)
    if TAKEN_CHANGES in start.all_folders():
        feed = feed.join(start[TAKEN_CHANGES], "seq", "left_anti").select(*feed.columns)
    kept, changed_hangars = mutations.operations(start.replace(change_log=feed), as_of)
    departures = kept.pop("secondary_flight_details")
    run = publish.write_table_set(spark, {
        **kept, "hangars": changed_hangars,
        "secondary_flight_details": lambda w: counters.with_passenger_counter({**w, "secondary_flight_details": departures}),
        "airline": lambda w: counters.with_hangar_counter({"airline": start["airline"], "hangars": w["hangars"]})},
        job_root(spark, "run_airport_operations", out_dir), base=start,
        added={TAKEN_CHANGES: feed.select("seq").distinct()})
    return counters.stored_counters(publish.read_back(spark, run, "secondary_flight_details"),
                                    publish.read_back(spark, run, "airline"))


def repair_airport_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine tables with misspelt references mended and exact copies of rows dropped.

    Returns per table the rows read, the references mended, the copies removed and the rows
    written. ``load_airport_tables`` can read the result from this job's folder.
    """
    db = _db(spark, path)
    tables, mended = repair.repair_tables(db)
    run = publish.write_table_set(spark, {**tables, "repairs": lambda w: repair.repair_summary(db, w, mended)},
                                  job_root(spark, "repair_airport_tables", out_dir), base=db)
    return publish.read_back(spark, run, "repairs")


def merge_airlines(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Merge airlines listed under shared names or codes; their flights and hangars follow.

    Writes the three tables and the codes replaced. Returns per airline its rows before, and
    the flights and hangars that refer to it.
    """
    db = _db(spark, path)
    merged, replaced = merging.merged_airlines(db["airline"])
    run = publish.write_table_set(spark, {
        "airline": merged.drop("airline_rows"), "replaced_codes": replaced,
        "flight_details": merging.with_new_codes(db["flight_details"], replaced),
        "hangars": merging.with_new_codes(db["hangars"], replaced),
        "merged_airlines": lambda w: merging.airline_references(merged, w["flight_details"], w["hangars"])},
        job_root(spark, "merge_airlines", out_dir), base=db)
    return publish.read_back(spark, run, "merged_airlines")


def latest_passenger_records(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write customers with the latest record of each passenger; superseded rows go to a table of their own."""
    db = _db(spark, path)
    kept, superseded = merging.latest_passenger_records(db["customers"])
    run = publish.write_table_set(spark, {"customers": kept, "superseded_customers": superseded},
                                  job_root(spark, "latest_passenger_records", out_dir), base=db)
    return publish.read_back(spark, run, "customers")


def rebuild_airport_database(spark: SparkSession, path: str, as_of: str | dt.datetime = "2026-06-09 12:00:00",
                             out_dir: str | None = None, namespace: str = "airport_rebuilt") -> DataFrame:
    """From raw tables to a published database: repair, merge, load, apply the change feed, purge, publish.

    Every step reads what the one before committed, all in one new folder. Hangar changes that
    name a replaced airline code count for the new one. The published names change only in
    the last step. Returns per table the rows given, loaded and published.
    """
    steps = job_dir(spark, "rebuild_airport_database", out_dir)
    repair_airport_tables(spark, path, steps)
    merge_airlines(spark, f"{steps}/repair_airport_tables", steps)
    latest_passenger_records(spark, f"{steps}/merge_airlines", steps)
    given, merged = _db(spark, path), _db(spark, f"{steps}/latest_passenger_records")
    loaded = load_airport_tables(spark, f"{steps}/latest_passenger_records", steps, f"{namespace}_loaded")

    replaced = publish.read_table_set(spark, f"{steps}/merge_airlines", ["replaced_codes"])["replaced_codes"]
    feed = merged["change_log"]
    hangar_changes = F.col("table_name") == "hangars"
    feed = merging.with_new_codes(feed.where(hangar_changes), replaced, "ref_key").unionByName(
        feed.where(~hangar_changes | hangar_changes.isNull()))
    typed = publish.read_table_set(spark, f"{steps}/load_airport_tables", NINE)
    publish.write_table_set(spark, {**typed, "customers": ingest.customers_as_text(typed["customers"]), "change_log": feed},
                            f"{steps}/loaded")
    run_airport_operations(spark, f"{steps}/loaded", as_of, out_dir=steps)
    published = publish_airport_tables(spark, f"{steps}/run_airport_operations", steps, namespace)

    read = [given[name].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
            for name in NINE]
    return (reduce(DataFrame.unionByName, read).join(loaded.select("table_name", "rows_loaded"), "table_name")
            .join(published.select(F.col("object_name").alias("table_name"), F.col("row_count").alias("rows_published")),
                  "table_name"))


def resolve_gate_conflicts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Give departures that share a gate at overlapping times other gates; write the departures with them."""
    db = _db(spark, path)
    departures = db["secondary_flight_details"]
    run = publish.write_table_set(spark, {
        "new_gates": gates.resolve_gate_conflicts(db),
        "secondary_flight_details": lambda w: gates.with_new_gates(departures, w["new_gates"])},
        job_root(spark, "resolve_gate_conflicts", out_dir), base=db)
    return publish.read_back(spark, run, "new_gates")


def coerce_passenger_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Convert passenger text; rows that fail are also written apart with their text."""
    customers = _db(spark, path)["customers"]
    rejected_text = customers.where(ingest.passenger_text_fails())
    publish.write_table_set(spark, {"rejected_customers": rejected_text},
                            job_root(spark, "coerce_passenger_rows", out_dir))
    return ingest.coerce_passenger_rows(customers)


def retype_terminal_type(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """terminal_type as int with a rejected flag; the table is replaced only if none fail."""
    db = _db(spark, path)
    result = evolution.retype_column(db["terminal"], "terminal_type")
    if result.where("rejected").isEmpty():
        publish.write_table_set(spark, {"terminal": result.drop("rejected")},
                                job_root(spark, "retype_terminal_type", out_dir))
    return result


def add_staff_id_columns(spark: SparkSession, path: str) -> DataFrame:
    """Staff with two new nullable identity-document columns."""
    return evolution.add_columns(_db(spark, path)["staff"],
                                 [("national_id_number", 10), ("national_id_type", 10)])


def add_hangar_name_column(spark: SparkSession, path: str) -> DataFrame:
    """Hangars with a new nullable hangar_name column."""
    return evolution.add_columns(_db(spark, path)["hangars"], [("hangar_name", 20)])
