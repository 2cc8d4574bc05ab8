"""Strict conversions and zone-free time arithmetic on hand-built odd values."""

from __future__ import annotations

import datetime as dt

from concourse.functions.parse import digits_to_int, signed_int, strict_timestamp
from concourse.functions.time import wall_seconds


def test_digits_and_signed_ints(spark):
    values = ["0000123", "000", "2147483647", "2147483648", "-0012", "12a", "", " 12", "+12", "１２",
              "-2147483648", "-2147483649", "0002147483647", "99999999999999999999999", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r["s"]: (r["d"], r["i"]) for r in
           df.select("s", digits_to_int("s").alias("d"), signed_int("s").alias("i")).collect()}
    assert got["0000123"] == (123, 123)
    assert got["000"] == (0, 0)
    assert got["2147483647"] == (2147483647, 2147483647)
    assert got["2147483648"] == (None, None)
    assert got["-0012"] == (None, -12)
    assert got["-2147483648"] == (None, -2147483648)
    assert got["-2147483649"] == (None, None)
    assert got["0002147483647"] == (2147483647, 2147483647)
    for bad in ("12a", "", " 12", "+12", "１２", "99999999999999999999999", None):
        assert got[bad] == (None, None)


def test_strict_timestamps(spark):
    values = ["2024-02-29 23:59:59", "2024-02-30", "2026-04-31 10:00:00", "2024-02-28", "2024-02-28 24:00:00",
              "TBD", "", "2024-2-28", "2024-02-28T10:00:00", "2024-02-28 10:00", " 2024-02-28", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", strict_timestamp("s").alias("t")).collect()}
    assert got["2024-02-29 23:59:59"] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got["2024-02-28"] == dt.datetime(2024, 2, 28)
    for bad in values[1:]:
        if bad != "2024-02-28":
            assert got[bad] is None, bad


def test_wall_seconds_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",), ("1970-01-02 00:00:01",)], "s string") \
            .selectExpr("cast(s as timestamp_ntz) t")
        got = [r[0] for r in df.select(wall_seconds("t")).collect()]
        assert got == [int(dt.datetime(2026, 3, 8, 2, 30).replace(tzinfo=dt.timezone.utc).timestamp()), 86401]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clock_ranges_and_trailing_line_breaks(spark):
    values = ["2026-04-30 10:00:60", "2026-04-30 10:60:00", "2026-04-30 24:00:00", "2026-04-30 10:00:00\n", "2026-04-30\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(strict_timestamp("s")).collect()] == [None] * 5
    digits = spark.createDataFrame([("12345678\n",), ("-5\n",)], "s string")
    assert [tuple(r) for r in digits.select(digits_to_int("s"), signed_int("s")).collect()] == [(None, None)] * 2
