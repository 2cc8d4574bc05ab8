"""Typed ingestion of raw rows: declared defaults and strict text conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concourse.functions.parse import (digits_to_int, digits_to_int_fails, signed_int, strict_timestamp,
                                       strict_timestamp_fails)
from concourse.sources.schemas import AIRPORT_TABLES, COUNTER_TYPES


def fill_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Add each declared column the rows omit, with its declared default.

    A column that is present keeps its values, NULLs included: only an absent
    column takes the default (a column with no default is added as NULL).
    """
    spec = AIRPORT_TABLES[table]
    added = {}
    for name, value in spec.defaults.items():
        if name in rows.columns:
            continue
        dtype = COUNTER_TYPES.get(name) or dict(spec.columns).get(name, T.StringType())
        added[name] = F.lit(value).cast(dtype)
    for name, dtype in spec.columns:
        if name not in rows.columns and name not in added:
            added[name] = F.lit(None).cast(dtype)
    return rows.withColumns(added) if added else rows


def _strict(c, declared: str):
    return digits_to_int(c) if declared == "int" else strict_timestamp(c)


def coerce_rows(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Raw rows (any column may be text) in the table's stored types, and the rejects.

    Text bound for an integer column must be an optional minus sign and digits in
    range; text bound for a timestamp column must be 'YYYY-MM-DD[ HH:MM:SS]'. Columns
    stored as raw text keep their text, but must convert to their declared type.
    A row is rejected when any non-NULL value fails; rejects keep their input text
    plus ``rejected_columns``. Missing columns are filled with their defaults first.
    """
    spec = AIRPORT_TABLES[table]
    rows = fill_defaults(raw, table)
    converted, failures = {}, []
    for name, dtype in spec.columns:
        c = F.col(name)
        if isinstance(dtype, (T.LongType, T.IntegerType)) and isinstance(rows.schema[name].dataType, T.StringType):
            value = signed_int(c).cast(dtype)
        elif isinstance(dtype, T.TimestampNTZType) and isinstance(rows.schema[name].dataType, T.StringType):
            value = strict_timestamp(c)
        else:
            value = c.cast(dtype)
        converted[name] = value
        check = _strict(c, spec.raw_text[name]) if name in spec.raw_text else value
        failures.append(F.when(c.isNotNull() & check.isNull(), F.lit(name)))
    flagged = rows.withColumn("rejected_columns", F.array_compact(F.array(*failures)))
    good = flagged.where(F.size("rejected_columns") == 0).select(
        *[converted[n].alias(n) for n, _ in spec.columns],
        *[F.col(n) for n in rows.columns if n not in dict(spec.columns)])
    bad = flagged.where(F.size("rejected_columns") > 0)
    return good, bad


def coerce_passenger_rows(customers: DataFrame) -> DataFrame:
    """Passenger phone as int and entry time as timestamp, with a rejected flag.

    A phone converts if it is only ASCII digits and at most 2147483647; an entry
    time if it is exactly 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' naming a real
    date and time. NULL stays NULL and is not a failure.
    """
    return customers.select(
        "customer_id_number",
        digits_to_int("customer_phone").alias("customer_phone"),
        strict_timestamp("date_time_entry").alias("date_time_entry"),
        passenger_text_fails().alias("rejected"),
    )


def passenger_text_fails():
    """True for a passenger row whose phone or entry time text does not convert."""
    return digits_to_int_fails("customer_phone") | strict_timestamp_fails("date_time_entry")


def typed_customers(customers: DataFrame) -> DataFrame:
    """Customers with phone and entry time in their declared types, in declared order."""
    return customers.withColumns({
        "customer_phone": digits_to_int("customer_phone"),
        "date_time_entry": strict_timestamp("date_time_entry"),
    })


def customers_as_text(customers: DataFrame) -> DataFrame:
    """Typed customers with phone and entry time as text again, as the stored table holds them."""
    return customers.withColumns({
        "customer_phone": F.col("customer_phone").cast("string"),
        "date_time_entry": F.date_format("date_time_entry", "yyyy-MM-dd HH:mm:ss"),
    })


COERCE_PASSENGER_ROWS_SQL = """
SELECT customer_id_number,
  CASE WHEN regexp_full_match(customer_phone, '[0-9]+')
        AND TRY_CAST(customer_phone AS HUGEINT) <= 2147483647
       THEN CAST(customer_phone AS INTEGER) END AS customer_phone,
  CASE WHEN regexp_full_match(date_time_entry, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN COALESCE(try_strptime(date_time_entry, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(date_time_entry, '%Y-%m-%d')) END AS date_time_entry,
  (customer_phone IS NOT NULL AND NOT COALESCE(regexp_full_match(customer_phone, '[0-9]+')
        AND TRY_CAST(customer_phone AS HUGEINT) <= 2147483647, FALSE))
  OR (date_time_entry IS NOT NULL AND (CASE WHEN regexp_full_match(date_time_entry,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN COALESCE(try_strptime(date_time_entry, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(date_time_entry, '%Y-%m-%d')) END) IS NULL) AS rejected
FROM customers
"""

FILL_AIRLINE_DEFAULTS_SQL = """
SELECT airline_name, name_abbr, number_of_planes, CAST(0 AS INTEGER) AS number_of_hangars_leased
FROM airline
"""

FILL_DEPARTURE_DEFAULTS_SQL = """
SELECT *, CAST(0 AS INTEGER) AS customers_in_airport FROM secondary_flight_details
"""
