"""Deletes, updates, retention and change application on immutable tables.

Parquet tables cannot be updated in place, so every mutation returns new frames
(to be written to a fresh location) and a small summary. Rows to remove are found
as key sets and removed with anti-joins, never with ``where(~predicate)``, because a
NULL predicate would silently drop rows that a delete keeps. Changes from the feed
are resolved per key with grouped aggregates (``max``/``min`` of ``struct(seq, ...)``),
which combine map-side, so a key with many changes is never gathered into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concourse.operators import rare_matches
from concourse.operators.changes import changes_for, hangar_id_of, reschedule_requests
from concourse.operators.counters import bookings_per_flight, hangar_counter_by_code, passengers_per_departure
from concourse.operators.itineraries import busiest_flight
from concourse.session import bounded_broadcast, checkpointed
from concourse.sources.ingest import coerce_rows
from concourse.sources.load import tag_rows
from concourse.sources.schemas import AIRPORT_TABLES

DEPARTURES, FLIGHTS, CUSTOMERS = "secondary_flight_details", "flight_details", "customers"
# Passengers of one flight that a single task takes.
BUSY_FLIGHT = 50_000
TAKE_OFF_ERROR = "Error Occurred. Could Not Update Take Off Time"


def _spark(db: Mapping[str, DataFrame]):
    return db.spark if hasattr(db, "spark") else next(iter(db.values())).sparkSession


def _replaced(db: Mapping[str, DataFrame], **frames: DataFrame) -> Mapping[str, DataFrame]:
    """``db`` with some tables replaced (lazy databases stay lazy)."""
    if hasattr(db, "replace"):
        return db.replace(**frames)
    return {**db, **frames}


def _key_frame(db: Mapping[str, DataFrame], keys: Iterable | DataFrame, table: str) -> DataFrame:
    """Requested keys of ``table`` as a one-column frame of the key's type."""
    (column,) = AIRPORT_TABLES[table].key
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).alias(column)).distinct()
    dtype = dict(AIRPORT_TABLES[table].columns)[column]
    return _spark(db).createDataFrame([(k,) for k in keys], T.StructType([T.StructField(column, dtype)]))


def _cascade(db: Mapping[str, DataFrame], removed_departures: DataFrame | None,
             removed_flights: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Survivors and removed rows of the departure -> flight -> passenger chain."""
    customers = db[CUSTOMERS]
    flights = db[FLIGHTS]
    departures = db[DEPARTURES]
    if removed_departures is not None:
        dep_keys = removed_departures.select("general_flight_num").distinct()
        gone_flights = flights.join(dep_keys, "general_flight_num", "left_semi")
        kept_departures = departures.join(dep_keys, "general_flight_num", "left_anti")
        kept_flights = flights.join(dep_keys, "general_flight_num", "left_anti")
        gone_departures = removed_departures
    else:
        gone_flights = removed_flights
        kept_departures = departures
        kept_flights = flights.join(removed_flights.select("primary_flight_num").distinct(),
                                    "primary_flight_num", "left_anti")
        gone_departures = departures.limit(0)
    flight_keys = gone_flights.select("primary_flight_num").distinct()
    gone_customers = customers.join(flight_keys, "primary_flight_num", "left_semi")
    kept_customers = customers.join(flight_keys, "primary_flight_num", "left_anti")
    kept = {DEPARTURES: kept_departures.select(*departures.columns),
            FLIGHTS: kept_flights.select(*flights.columns),
            CUSTOMERS: kept_customers.select(*customers.columns)}
    gone = {DEPARTURES: gone_departures, FLIGHTS: gone_flights, CUSTOMERS: gone_customers}
    return kept, gone


def _counts(frames: Mapping[str, DataFrame], column: str) -> DataFrame:
    parts = [frames[t].agg(F.count(F.lit(1)).alias(column)).select(
        F.lit(t).alias("table_name"), F.lit(i).alias("_order"), column)
        for i, t in enumerate((DEPARTURES, FLIGHTS, CUSTOMERS))]
    return reduce(DataFrame.unionByName, parts)


def delete_cascade(db: Mapping[str, DataFrame], level: str = DEPARTURES,
                   keys: Iterable | DataFrame = ("D0000000",)) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete departures or flights by key, cascading to flights and passengers.

    Returns the surviving three tables and (table_name, rows_removed). Unknown keys
    remove nothing; NULL, unknown and other-case references survive.
    """
    if level == DEPARTURES:
        key_df = _key_frame(db, keys, DEPARTURES)
        removed = db[DEPARTURES].join(key_df, "general_flight_num", "left_semi")
        kept, gone = _cascade(db, removed, None)
    elif level == FLIGHTS:
        key_df = _key_frame(db, keys, FLIGHTS)
        removed = db[FLIGHTS].join(key_df, "primary_flight_num", "left_semi")
        kept, gone = _cascade(db, None, removed)
    else:
        raise ValueError(f"cascading deletes start at {DEPARTURES} or {FLIGHTS}, not {level}")
    summary = _counts(gone, "rows_removed").orderBy("_order").drop("_order")
    return kept, summary


def delete_restrict(db: Mapping[str, DataFrame], parent: str = "terminal",
                    keys: Iterable | DataFrame = (15, 16)) -> tuple[DataFrame, DataFrame]:
    """Rows that block deleting parent keys, and the parent table after the delete.

    Blockers are (parent_key, child_table, child_column, n_rows) for requested keys
    that exist. The parent frame without the keys is returned only when nothing
    blocks (else None); deciding that takes one action on the small blocker summary.
    """
    spec = AIRPORT_TABLES[parent]
    (key_column,) = spec.key
    key_df = _key_frame(db, keys, parent)
    existing = bounded_broadcast(db[parent].select(key_column).join(key_df, key_column, "left_semi").distinct())
    blockers = []
    for child in AIRPORT_TABLES.values():
        for fk in child.foreign_keys:
            if fk.parent != parent:
                continue
            refs = (db[child.name].select(F.col(fk.column).alias(key_column))
                    .join(existing, key_column, "left_semi")
                    .groupBy(key_column).agg(F.count(F.lit(1)).alias("n_rows")))
            blockers.append(refs.select(F.col(key_column).cast("string").alias("parent_key"),
                                        F.lit(child.name).alias("child_table"),
                                        F.lit(fk.column).alias("child_column"), "n_rows"))
    blocking = reduce(DataFrame.unionByName, blockers)
    if not blocking.isEmpty():
        return blocking, None
    return blocking, db[parent].join(key_df, key_column, "left_anti").select(*db[parent].columns)


def purge_departures(db: Mapping[str, DataFrame], as_of: str | dt.datetime = "2026-06-09 12:00:00"
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Retention: drop departures dated on or before as_of's calendar day, with cascade.

    Time of day is ignored, so departures later on the same day go too; NULL
    take-off times are kept. The test is written as ``take_off_time < next midnight``
    so it reaches the Parquet scan as a pushed filter.
    """
    when = dt.datetime.fromisoformat(str(as_of)) if not isinstance(as_of, dt.datetime) else as_of
    next_midnight = dt.datetime.combine(when.date() + dt.timedelta(days=1), dt.time())
    cutoff = F.lit(next_midnight.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    removed = db[DEPARTURES].where(F.col("take_off_time") < cutoff)
    kept, gone = _cascade(db, removed, None)
    before = _counts(db, "rows_before")
    removed_n = _counts(gone, "rows_removed")
    summary = (before.join(removed_n, ["table_name", "_order"])
               .withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))
               .orderBy("_order").select("table_name", "rows_before", "rows_removed", "rows_after", "_order"))
    return kept, summary


def take_off_change_errors(db: Mapping[str, DataFrame]) -> DataFrame:
    """Reschedule requests with a missing or unparseable time or an over-long flight number."""
    return (reschedule_requests(db["change_log"]).where(~F.col("well_formed"))
            .select("seq", "row_key", "new_value", F.lit(TAKE_OFF_ERROR).alias("message")))


def take_off_winners(db: Mapping[str, DataFrame], requests: DataFrame | None = None) -> DataFrame:
    """Per departure, the valid request with the highest seq: (general_flight_num, seq, time)."""
    requests = reschedule_requests(db["change_log"]) if requests is None else requests
    flights = db[FLIGHTS].select("primary_flight_num", "general_flight_num") \
        .join(db[DEPARTURES].select("general_flight_num"), "general_flight_num", "left_semi")
    valid = (requests.where(F.col("well_formed"))
             .join(flights, requests["row_key"] == flights["primary_flight_num"]))
    return (valid.groupBy("general_flight_num")
            .agg(F.max(F.struct("seq", "new_take_off_time")).alias("w"))
            .select("general_flight_num", F.col("w.seq").alias("seq"),
                    F.col("w.new_take_off_time").alias("new_take_off_time")))


def apply_take_off_changes(db: Mapping[str, DataFrame]) -> DataFrame:
    """Departures with each requested flight's departure moved to its latest valid time.

    Every codeshare moves together; boarding times never change; a departure
    with no valid request keeps its time (NULL stays NULL).
    """
    return apply_take_off_winners(db[DEPARTURES], take_off_winners(db))


def apply_take_off_winners(departures: DataFrame, winners: DataFrame) -> DataFrame:
    w = winners.select("general_flight_num", F.lit(True).alias("_matched"), "new_take_off_time")
    return (departures.join(w, "general_flight_num", "left")
            .withColumn("take_off_time", F.when(F.col("_matched"), F.col("new_take_off_time"))
                        .otherwise(F.col("take_off_time")))
            .select(*departures.columns))


def reschedule_notices(db: Mapping[str, DataFrame]) -> DataFrame:
    """Passengers of each departure whose take-off time the reschedule requests changed.

    Only the stored time and the last one count. Repeated passenger rows give one notice; an
    id booked on two moved flights gets one for each. A busy flight's passengers are dealt by
    their ids over several tasks, so the largest task does not grow with the busiest flight.
    """
    moved = (db[DEPARTURES].select("general_flight_num", F.col("take_off_time").alias("old_take_off_time"))
             .join(take_off_winners(db), "general_flight_num")
             .where(~F.col("old_take_off_time").eqNullSafe(F.col("new_take_off_time"))))
    flights = (db[FLIGHTS].select("primary_flight_num", "general_flight_num").join(moved, "general_flight_num")
               .select("primary_flight_num", "old_take_off_time", "new_take_off_time"))
    # Copies go before the join: few rows have any, and the joined rows need no grouping.
    passengers = rare_matches.distinct(
        db[CUSTOMERS].select("customer_id_number", "customer_name", "customer_phone", "primary_flight_num"))
    # At most one row for every BUSY_FLIGHT passengers.
    busy = F.broadcast(bookings_per_flight(db[CUSTOMERS]).where(F.col("n") > BUSY_FLIGHT)
                       .select("primary_flight_num", F.ceil(F.col("n") / BUSY_FLIGHT).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (passengers.join(busy, "primary_flight_num", "left")
             .withColumn("part", F.pmod(F.xxhash64("customer_id_number"), parts)).drop("parts"))
    flights = (flights.distinct().join(busy, "primary_flight_num", "left")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts"))
    return (dealt.join(flights, ["primary_flight_num", "part"])
            .select(*passengers.columns, "old_take_off_time", "new_take_off_time"))


def update_take_off_time(db: Mapping[str, DataFrame], new_take_off_time: str, flight: str | None = None
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One reschedule call: (departures, moved flight numbers, the call if it failed).

    The flight's departure takes the new time, and every codeshare moves with it. With no
    flight given, the busiest flight number is used. The call is judged by the same rules as
    a request on the change feed; a failed one, or an unknown flight, moves nothing.
    """
    named = busiest_flight(db) if flight is None else _spark(db).range(1).select(F.lit(flight).alias("primary_flight_num"))
    call = reschedule_requests(named.select(F.lit(0).alias("seq"), F.lit("reschedule").alias("op"),
                                            F.col("primary_flight_num").alias("row_key"),
                                            F.lit(new_take_off_time).cast("string").alias("new_value")))
    winners = take_off_winners(db, call)
    stored = db[DEPARTURES].select("general_flight_num", F.col("take_off_time").alias("old_take_off_time"))
    moved = (db[FLIGHTS].join(stored, "general_flight_num").join(winners, "general_flight_num")
             .select("primary_flight_num", "general_flight_num", "old_take_off_time",
                     F.col("new_take_off_time").alias("take_off_time")))
    failed = call.where(~F.col("well_formed")).select("row_key", "new_value", F.lit(TAKE_OFF_ERROR).alias("message"))
    return apply_take_off_winners(db[DEPARTURES], winners), moved, failed


def _known_refs(changes: DataFrame, refs: DataFrame) -> DataFrame:
    """Keep changes whose ref_key is NULL or one of ``refs`` (binary), in one join."""
    marked = refs.select(F.col(refs.columns[0]).alias("ref_key")).where(F.col("ref_key").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    return (changes.join(marked, "ref_key", "left")
            .where(F.col("ref_key").isNull() | F.col("_known").isNotNull()).drop("_known"))


def _valid_flight_ref(db: Mapping[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Keep changes whose ref_key is NULL or an existing flight number (binary)."""
    return _known_refs(changes, db[FLIGHTS].select("primary_flight_num"))


def _valid_airline_ref(db: Mapping[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Keep changes whose ref_key is NULL or an existing airline code (binary)."""
    return _known_refs(changes, bounded_broadcast(db["airline"].select("name_abbr")))


def update_rows(db: Mapping[str, DataFrame]) -> DataFrame:
    """Passengers moved to other flights by the feed's updates (latest valid per id wins)."""
    updates = _valid_flight_ref(db, changes_for(db["change_log"], CUSTOMERS, ("update",)))
    moves = updates.select(F.col("row_key").alias("customer_id_number"), "seq",
                           F.col("ref_key").alias("primary_flight_num"))
    return update_by_key(db[CUSTOMERS], ["customer_id_number"], moves, ["primary_flight_num"])


def added_passengers(db: Mapping[str, DataFrame]) -> DataFrame:
    """Customers rows the feed's inserts add: first valid insert per new id, other columns NULL."""
    inserts = _valid_flight_ref(db, changes_for(db["change_log"], CUSTOMERS, ("insert",)))
    existing = db[CUSTOMERS].select(F.col("customer_id_number").alias("row_key"))
    fresh = inserts.join(existing, "row_key", "left_anti")
    first = (fresh.groupBy("row_key").agg(F.min(F.struct("seq", "ref_key")).alias("w"))
             .select(F.col("row_key").alias("customer_id_number"),
                     F.col("w.ref_key").alias("primary_flight_num"), F.col("w.seq").alias("seq")))
    return customers_rows(db, first)


def customers_rows(db: Mapping[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Passenger rows with only id and flight known, other columns NULL, in table order."""
    columns = db[CUSTOMERS].columns
    return rows.select(*[F.col(c) if c in ("customer_id_number", "primary_flight_num")
                         else F.lit(None).cast("string").alias(c) for c in columns])


def add_passengers(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customers after the feed's inserts, and the recounted departure counters."""
    customers = db[CUSTOMERS].unionByName(added_passengers(db))
    return customers, passengers_per_departure(_replaced(db, customers=customers))


def remove_passengers(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customers after the feed's deletes (every row of each id), and recounted counters."""
    deletes = changes_for(db["change_log"], CUSTOMERS, ("delete",)) \
        .select(F.col("row_key").alias("customer_id_number")).distinct()
    customers = db[CUSTOMERS].join(deletes, "customer_id_number", "left_anti").select(*db[CUSTOMERS].columns)
    return customers, passengers_per_departure(_replaced(db, customers=customers))


def added_hangars(db: Mapping[str, DataFrame]) -> DataFrame:
    inserts = _valid_airline_ref(db, changes_for(db["change_log"], "hangars", ("insert",)))
    inserts = inserts.withColumn("hangar_id", hangar_id_of()).where(F.col("hangar_id").isNotNull())
    fresh = inserts.join(db["hangars"].select("hangar_id"), "hangar_id", "left_anti")
    return (fresh.groupBy("hangar_id").agg(F.min(F.struct("seq", "ref_key")).alias("w"))
            .select("hangar_id", F.col("w.ref_key").alias("airline_name_abbr")))


def add_hangars(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    hangars = db["hangars"].unionByName(added_hangars(db))
    return hangars, hangar_counter_by_code(db["airline"], hangars)


def remove_hangars(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    deletes = (changes_for(db["change_log"], "hangars", ("delete",))
               .select(hangar_id_of().alias("hangar_id")).where(F.col("hangar_id").isNotNull()).distinct())
    hangars = db["hangars"].join(deletes, "hangar_id", "left_anti").select(*db["hangars"].columns)
    return hangars, hangar_counter_by_code(db["airline"], hangars)


def _seq_ref():
    return F.struct("seq", "ref_key")


def _resolve_keyed_changes(base_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Final state per touched key after inserts, deletes and updates in seq order.

    ``events`` holds valid changes only: (key, seq, op, ref_key); ``base_ids`` the
    keys stored before. Returns per touched key: ``keep_rows`` (stored rows survive:
    the key existed and was never deleted), ``has_new_ref`` / ``new_ref`` (the
    reference those rows take), and ``inserted`` / ``insert_ref`` (a fresh row, when
    the key was absent or deleted and a later insert re-created it). Three grouped
    passes: the last delete and update; the first insert after the last delete; the
    last update after that insert.
    """
    last = (events.groupBy("key").agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete"),
        F.max(F.when(F.col("op") == "update", _seq_ref())).alias("last_update")))
    # Whether a touched key existed: a key-only scan semi-joined to the touched keys.
    existed = base_ids.join(last.select("key"), "key", "left_semi").distinct() \
        .withColumn("present0", F.lit(True))
    last = last.join(existed, "key", "left").withColumn("present0", F.coalesce("present0", F.lit(False)))
    keep = F.col("present0") & F.col("last_delete").isNull()
    fresh_start = F.coalesce(F.col("last_delete"), F.lit(-(2 ** 62)))
    first_insert = (events.where(F.col("op") == "insert")
                    .join(last.where(~keep).select("key", "last_delete"), "key")
                    .where(F.col("seq") > fresh_start)
                    .groupBy("key").agg(F.min(_seq_ref()).alias("first_insert")))
    later_update = (events.where(F.col("op") == "update").join(first_insert, "key")
                    .where(F.col("seq") > F.col("first_insert.seq"))
                    .groupBy("key").agg(F.max(_seq_ref()).alias("update_after_insert")))
    state = last.join(first_insert, "key", "left").join(later_update, "key", "left")
    return state.select(
        "key",
        keep.alias("keep_rows"),
        F.col("last_update").isNotNull().alias("has_new_ref"),
        F.col("last_update.ref_key").alias("new_ref"),
        (~keep & F.col("first_insert").isNotNull()).alias("inserted"),
        F.when(F.col("update_after_insert").isNotNull(), F.col("update_after_insert.ref_key"))
        .otherwise(F.col("first_insert.ref_key")).alias("insert_ref"))


def _apply_keyed(base: DataFrame, key: str, ref: str, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply resolved changes to ``base`` (rows keyed by ``key`` with reference ``ref``).

    The valid events and the per-key state are each checkpointed once, so the feed is
    read once and the stored table twice (its key column, then one full pass), whatever
    the number of consumers of the state.
    """
    events = checkpointed(events)
    state = checkpointed(_resolve_keyed_changes(base.select(F.col(key).alias("key")), events))
    touched = state.where("has_new_ref or not keep_rows").select(F.col("key").alias(key), "keep_rows", "has_new_ref", "new_ref")
    kept = (rare_matches.left_join(base, (touched, [key]))
            .where(F.col("keep_rows").isNull() | F.col("keep_rows"))
            .withColumn(ref, F.when(F.col("has_new_ref") & F.col("keep_rows"), F.col("new_ref"))
                        .otherwise(F.col(ref)))
            .select(*base.columns))
    fresh = state.where("inserted").select(F.col("key").alias(key), F.col("insert_ref").alias(ref))
    return kept, fresh


def passenger_events(db: Mapping[str, DataFrame]) -> DataFrame:
    """The feed's passenger changes that name no unknown flight, one row per seq."""
    changes = changes_for(db["change_log"], CUSTOMERS, ("insert", "delete", "update"))
    valid = (_valid_flight_ref(db, changes.where(F.col("op") != "delete"))
             .unionByName(changes.where(F.col("op") == "delete")))
    return valid.select(F.col("row_key").alias("key"), "seq", "change_time", "op", "ref_key")


def hangar_events(db: Mapping[str, DataFrame]) -> DataFrame:
    """The feed's hangar changes that name a hangar and no unknown airline, one row per seq."""
    changes = changes_for(db["change_log"], "hangars", ("insert", "delete", "update"))
    valid = (_valid_airline_ref(db, changes.where(F.col("op") != "delete"))
             .unionByName(changes.where(F.col("op") == "delete")))
    return (valid.select(hangar_id_of().alias("key"), "seq", "change_time", "op", "ref_key")
            .where(F.col("key").isNotNull()))


def apply_passenger_changes(db: Mapping[str, DataFrame]) -> DataFrame:
    """Customers after the feed's passenger inserts, deletes and flight changes, in seq order."""
    events = passenger_events(db).drop("change_time")
    kept, fresh = _apply_keyed(db[CUSTOMERS], "customer_id_number", "primary_flight_num", events)
    return kept.unionByName(customers_rows(db, fresh))


def apply_hangar_changes(db: Mapping[str, DataFrame]) -> DataFrame:
    """Hangars after the feed's leases, releases and transfers, in seq order."""
    events = hangar_events(db).drop("change_time")
    kept, fresh = _apply_keyed(db["hangars"], "hangar_id", "airline_name_abbr", events)
    return kept.unionByName(fresh)


def insert_batches(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per calendar date of the feed's passenger inserts: the batch and its static faults.

    Returns (batch_date, rows_in_batch, ok, ids) where ``ok`` covers the rules that
    do not depend on other batches: ids over 20 characters, ids already stored, an
    id twice in the batch, and unknown flights.
    """
    inserts = (changes_for(db["change_log"], CUSTOMERS, ("insert",))
               .withColumn("batch_date", F.to_date("change_time")))
    flights = db[FLIGHTS].select(F.col("primary_flight_num").alias("ref_key"), F.lit(True).alias("_known")).distinct()
    stored = db[CUSTOMERS].select(F.col("customer_id_number").alias("row_key"), F.lit(True).alias("_stored")).distinct()
    per_row = (inserts.join(flights, "ref_key", "left").join(stored, "row_key", "left")
               .withColumn("bad", F.coalesce(F.char_length("row_key") > 20, F.lit(False))
                           | F.col("_stored").isNotNull()
                           | (F.col("ref_key").isNotNull() & F.col("_known").isNull())))
    per_id = (per_row.groupBy("batch_date", "row_key")
              .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("bad").cast("int")).alias("bad")))
    return (per_id.groupBy("batch_date")
            .agg(F.sum("copies").alias("rows_in_batch"),
                 (F.max(F.greatest(F.col("bad"), (F.col("copies") > 1).cast("int"))) == 0).alias("ok")))


def accept_batches(db: Mapping[str, DataFrame], sound: set[dt.date]) -> set[dt.date]:
    """The dates accepted when batches are taken in date order.

    ``sound`` has the dates without a fault of their own. A sound batch is still refused when
    an earlier accepted one holds an id of its own. Dates are settled in rounds: one is
    accepted once it is the first date left for each of its ids, and refused once an accepted
    date comes first for any. Each round settles the earliest open date at least. Only ids
    on several sound dates take part, and only one row per date reaches the driver.
    """
    inserts = (changes_for(db["change_log"], CUSTOMERS, ("insert",))
               .select("row_key", F.to_date("change_time").alias("batch_date")))
    shared = checkpointed(inserts.where(F.col("batch_date").isin(sound)).groupBy("row_key")
                          .agg(F.sort_array(F.collect_set("batch_date")).alias("dates")).where(F.size("dates") > 1)
                          .select("dates").distinct()) if sound else None
    accepted: set[dt.date] = set()
    open_dates = set(sound)
    while open_dates:
        left = F.filter("dates", lambda date: date.isin(accepted | open_dates))
        state = (shared.select(left.alias("dates")).select(F.col("dates")[0].alias("first"), F.explode("dates").alias("date"))
                 .groupBy("date").agg(F.min(F.col("first") == F.col("date")).alias("leads"),
                                      F.max((F.col("first") != F.col("date")) & F.col("first").isin(accepted)).alias("beaten"))
                 .collect())
        waiting = {row["date"] for row in state if not row["leads"]}
        beaten = {row["date"] for row in state if row["beaten"]}
        accepted |= open_dates - waiting
        open_dates = (open_dates & waiting) - beaten
    return accepted


def operations(db: Mapping[str, DataFrame], as_of: str | dt.datetime) -> tuple[dict[str, DataFrame], DataFrame]:
    """Departures, flights and passengers, and hangars, after the whole feed and then the purge.

    Passenger and hangar changes are judged by the flights and airlines stored at the start;
    the purge goes by the take-off times that the feed left.
    """
    changed = _replaced(db, **{CUSTOMERS: apply_passenger_changes(db),
                               DEPARTURES: apply_take_off_winners(db[DEPARTURES], checkpointed(take_off_winners(db)))})
    kept, _ = purge_departures(changed, as_of)
    return kept, apply_hangar_changes(db)


_PER_DEP_SQL = """(SELECT f.general_flight_num, COUNT(*) AS n
  FROM {customers} c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  GROUP BY f.general_flight_num)"""


def _recount_sql(customers: str) -> str:
    return f"""
SELECT d.general_flight_num, CAST(COALESCE(p.n, 0) AS INTEGER) AS customers_in_airport
FROM secondary_flight_details d LEFT JOIN {_PER_DEP_SQL.format(customers=customers)} p
  ON d.general_flight_num = p.general_flight_num"""


DELETE_CASCADE_SQL = """
WITH gone_d AS (SELECT * FROM secondary_flight_details WHERE general_flight_num IN ('D0000000')),
gone_f AS (SELECT * FROM flight_details WHERE general_flight_num IN (SELECT general_flight_num FROM gone_d)),
gone_c AS (SELECT * FROM customers WHERE primary_flight_num IN (SELECT primary_flight_num FROM gone_f))
SELECT 'secondary_flight_details' AS table_name, (SELECT COUNT(*) FROM gone_d) AS rows_removed
UNION ALL SELECT 'flight_details', (SELECT COUNT(*) FROM gone_f)
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM gone_c)
"""

PURGE_DEPARTURES_SQL = """
WITH gone_d AS (SELECT * FROM secondary_flight_details
                WHERE CAST(take_off_time AS DATE) <= DATE '2026-06-09'),
gone_f AS (SELECT * FROM flight_details WHERE general_flight_num IN (SELECT general_flight_num FROM gone_d)),
gone_c AS (SELECT * FROM customers WHERE primary_flight_num IN (SELECT primary_flight_num FROM gone_f)),
s AS (
  SELECT 1 AS o, 'secondary_flight_details' AS table_name, (SELECT COUNT(*) FROM secondary_flight_details) AS rows_before,
         (SELECT COUNT(*) FROM gone_d) AS rows_removed
  UNION ALL SELECT 2, 'flight_details', (SELECT COUNT(*) FROM flight_details), (SELECT COUNT(*) FROM gone_f)
  UNION ALL SELECT 3, 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM gone_c))
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM s ORDER BY o
"""

DELETE_RESTRICT_SQL = """
SELECT CAST(c.k AS VARCHAR) AS parent_key, c.child_table, 'terminal_number' AS child_column, COUNT(*) AS n_rows
FROM (SELECT terminal_number AS k, 'secondary_flight_details' AS child_table FROM secondary_flight_details
      UNION ALL SELECT terminal_number, 'lounges' FROM lounges
      UNION ALL SELECT terminal_number, 'staff_terminal' FROM staff_terminal) c
WHERE c.k IN (15, 16) AND c.k IN (SELECT terminal_number FROM terminal)
GROUP BY c.k, c.child_table
"""

_TIME_OK_SQL = """CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN COALESCE(try_strptime(new_value, '%Y-%m-%d %H:%M:%S'), try_strptime(new_value, '%Y-%m-%d')) END"""

TAKE_OFF_CHANGE_ERRORS_SQL = f"""
SELECT DISTINCT seq, row_key, new_value, 'Error Occurred. Could Not Update Take Off Time' AS message
FROM change_log
WHERE op = 'reschedule' AND (({_TIME_OK_SQL}) IS NULL OR length(row_key) > 10)
"""

APPLY_TAKE_OFF_CHANGES_SQL = f"""
WITH req AS (SELECT DISTINCT seq, row_key, {_TIME_OK_SQL} AS t FROM change_log WHERE op = 'reschedule'),
valid AS (SELECT r.seq, r.t, f.general_flight_num FROM req r
          JOIN flight_details f ON r.row_key = f.primary_flight_num
          WHERE r.t IS NOT NULL AND length(r.row_key) <= 10
            AND f.general_flight_num IN (SELECT general_flight_num FROM secondary_flight_details)),
win AS (SELECT general_flight_num, arg_max(t, seq) AS t FROM valid GROUP BY general_flight_num)
SELECT d.general_flight_num, d.next_destination, d.terminal_number, d.gate_number,
       d.boarding_time_start, d.boarding_time_end,
       CASE WHEN w.general_flight_num IS NOT NULL THEN w.t ELSE d.take_off_time END AS take_off_time
FROM secondary_flight_details d LEFT JOIN win w ON d.general_flight_num = w.general_flight_num
"""

RESCHEDULE_NOTICES_SQL = f"""
SELECT DISTINCT c.customer_id_number, c.customer_name, c.customer_phone, c.primary_flight_num,
       old.take_off_time AS old_take_off_time, new.take_off_time AS new_take_off_time
FROM ({APPLY_TAKE_OFF_CHANGES_SQL}) new
JOIN secondary_flight_details old ON old.general_flight_num = new.general_flight_num
JOIN flight_details f ON f.general_flight_num = new.general_flight_num
JOIN customers c ON c.primary_flight_num = f.primary_flight_num
WHERE old.take_off_time IS DISTINCT FROM new.take_off_time
"""

UPDATE_TAKE_OFF_TIME_SQL = """
WITH busiest AS (
  SELECT f.primary_flight_num, f.general_flight_num
  FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  GROUP BY ALL ORDER BY COUNT(*) DESC, f.primary_flight_num LIMIT 1)
SELECT f.primary_flight_num, f.general_flight_num, d.take_off_time AS old_take_off_time,
       TIMESTAMP '2022-05-26 14:35:53' AS take_off_time
FROM busiest b
JOIN flight_details f ON f.general_flight_num = b.general_flight_num
JOIN secondary_flight_details d ON d.general_flight_num = f.general_flight_num
WHERE length(b.primary_flight_num) <= 10
"""

UPDATE_ROWS_SQL = """
WITH u AS (SELECT DISTINCT seq, row_key, ref_key FROM change_log
           WHERE table_name = 'customers' AND op = 'update'
             AND (ref_key IS NULL OR ref_key IN (SELECT primary_flight_num FROM flight_details))),
win AS (SELECT row_key, arg_max_null(ref_key, seq) AS ref_key, TRUE AS moved FROM u GROUP BY row_key)
SELECT c.customer_id_number, CASE WHEN w.moved THEN w.ref_key ELSE c.primary_flight_num END AS primary_flight_num
FROM customers c LEFT JOIN win w ON c.customer_id_number = w.row_key
"""

_ADDED_SQL = """
(SELECT row_key AS customer_id_number, arg_min_null(ref_key, seq) AS primary_flight_num
 FROM (SELECT DISTINCT seq, row_key, ref_key FROM change_log
       WHERE table_name = 'customers' AND op = 'insert'
         AND (ref_key IS NULL OR ref_key IN (SELECT primary_flight_num FROM flight_details))
         AND row_key NOT IN (SELECT customer_id_number FROM customers))
 GROUP BY row_key)"""

ADD_PASSENGERS_SQL = _recount_sql(
    f"(SELECT primary_flight_num FROM customers UNION ALL SELECT primary_flight_num FROM {_ADDED_SQL})")

REMOVE_PASSENGERS_SQL = _recount_sql(
    "(SELECT * FROM customers WHERE customer_id_number NOT IN "
    "(SELECT row_key FROM change_log WHERE table_name = 'customers' AND op = 'delete'))")

_HANGAR_COUNT_SQL = """
SELECT a.name_abbr, CAST(COALESCE(h.n, 0) AS INTEGER) AS number_of_hangars_leased
FROM (SELECT DISTINCT name_abbr FROM airline WHERE name_abbr IS NOT NULL) a
LEFT JOIN (SELECT airline_name_abbr, COUNT(*) AS n FROM {hangars} GROUP BY 1) h
  ON a.name_abbr = h.airline_name_abbr"""

ADD_HANGARS_SQL = _HANGAR_COUNT_SQL.format(hangars="""(
  SELECT airline_name_abbr FROM hangars
  UNION ALL
  SELECT arg_min_null(ref_key, seq) FROM (
    SELECT DISTINCT seq, TRY_CAST(row_key AS BIGINT) AS hangar_id, ref_key FROM change_log
    WHERE table_name = 'hangars' AND op = 'insert' AND regexp_full_match(row_key, '-?[0-9]{1,19}')
      AND (ref_key IS NULL OR ref_key IN (SELECT name_abbr FROM airline WHERE name_abbr IS NOT NULL))
      AND TRY_CAST(row_key AS BIGINT) NOT IN (SELECT hangar_id FROM hangars))
  GROUP BY hangar_id)""")

REMOVE_HANGARS_SQL = _HANGAR_COUNT_SQL.format(hangars="""(
  SELECT * FROM hangars WHERE hangar_id NOT IN (
    SELECT TRY_CAST(row_key AS BIGINT) FROM change_log WHERE table_name = 'hangars' AND op = 'delete'
      AND regexp_full_match(row_key, '-?[0-9]{1,19}')))""")


def insert_rows(db: Mapping[str, DataFrame], table: str, rows: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Append raw rows to a table as one all-or-nothing batch.

    Rows are completed with declared defaults and converted to the stored types;
    then every rule is checked for the new rows against the table and its parents:
    NULL or repeated keys (within the batch or with stored rows), repeated unique
    names, missing required values, type limits and unknown references. Returns the
    table with the rows appended, or None when any row fails, and the violations as
    (row_index, rules) where row_index numbers the input rows. Deciding takes one
    action on the (small) violation set.
    """
    spec = AIRPORT_TABLES[table]
    stored = db[table]
    numbered = rows.withColumn("row_index", F.monotonically_increasing_id())
    good, rejected = coerce_rows(numbered, table)
    new = good.select(*stored.columns, "row_index")
    # Only stored rows sharing a key or unique value with the batch, and only parents
    # the batch refers to, can matter: semi-joins against the (small) batch filter the
    # stored tables map-side, so the shuffles below are proportional to the batch.
    related = [stored.join(new.select(*spec.key).distinct(), list(spec.key), "left_semi")]
    related += [stored.join(new.select(c).distinct(), c, "left_semi") for c in spec.unique]
    combined = reduce(DataFrame.unionByName, related).withColumn("row_index", F.lit(None).cast("long")) \
        .unionByName(new)
    parents = {fk.parent: db[fk.parent].join(new.select(F.col(fk.column).alias(fk.parent_column)).distinct(),
                                            fk.parent_column, "left_semi")
               for fk in spec.foreign_keys}
    tagged = tag_rows(combined, spec, parents)
    violations = (tagged.where(F.col("row_index").isNotNull() & (F.size("rules") > 0))
                  .select("row_index", "rules")
                  .unionByName(rejected.select("row_index", F.transform(
                      "rejected_columns", lambda c: F.concat(F.lit("bad_type:"), c)).alias("rules"))))
    if not violations.isEmpty():
        return None, violations
    return stored.unionByName(new.drop("row_index")), violations


def update_by_key(table: DataFrame, key: list[str], changes: DataFrame, columns: list[str]) -> DataFrame:
    """Set ``columns`` of the rows whose key matches a change; the highest seq per key wins.

    ``changes`` holds the key columns, ``seq`` and the new values (NULL is a value,
    not "keep"). Every row carrying a changed key takes the new values; other rows are
    unchanged. Changes are reduced per key with a map-side ``max(struct(seq, ...))``
    before they meet the table, so a key with many changes costs one row.
    """
    latest = (changes.groupBy(*key).agg(F.max(F.struct("seq", *columns)).alias("_w"))
              .select(*key, F.lit(True).alias("_matched"), *[F.col(f"_w.{c}").alias(f"_new_{c}") for c in columns]))
    joined = table.join(latest, key, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in table.columns])
