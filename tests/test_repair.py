"""Keys compared ignoring case and accents, and the repairs that rest on it."""

from __future__ import annotations

import tempfile

import pytest

from airport_tables import data_dir, rows_of_spark
from concourse.functions.keys import folded
from concourse.operators.repair import corrections
from concourse.plans import maintenance
from concourse.sources.schemas import AIRPORT_TABLES
from concourse.sources.publish import open_tables


@pytest.mark.parametrize("a, b, same", [
    ("ß", "SS", True), ("é", "E", True), ("é", "É", True), ("İ", "i", True), ("ﬁ", "FI", True), ("ᾳ", "αι", True),
    ("D¹", "D1", False), ("Ｄ1", "D1", False), ("D1 ", "D1", False), ("D1​", "D1", False), ("æ", "ae", False)])
def test_folding(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(folded("a") == folded("b")).first()
    assert row[0] is same


def _airlines(spark, keys, references):
    return {"airline": spark.createDataFrame([(k,) for k in keys], "name_abbr string"),
            "hangars": spark.createDataFrame(list(enumerate(references)), "hangar_id bigint, airline_name_abbr string")}


def test_only_a_single_match_mends_a_reference(spark):
    db = _airlines(spark, ["ABC", "ABC", "Éa", "DEF", "def", None], ["abc", "abc", "ABC", "ea", "Def", "def", "XYZ", None])
    found = {tuple(r) for r in corrections(db, "hangars", "airline_name_abbr").collect()}
    assert found == {("abc", "ABC", 2), ("ea", "Éa", 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairing_twice_changes_nothing(spark, scale):
    out = tempfile.mkdtemp(prefix="repair-")
    first = {r["table_name"]: r for r in maintenance.repair_airport_tables(spark, data_dir(scale), out_dir=out).collect()}
    assert set(first) == set(AIRPORT_TABLES)
    assert first["customers"]["references_mended"] > 0 and first["customers"]["copies_removed"] > 0
    before, repaired = open_tables(spark, data_dir(scale)), open_tables(spark, f"{out}/repair_airport_tables")
    for name, row in first.items():
        assert row["rows_written"] == row["rows_read"] - row["copies_removed"] == repaired[name].distinct().count()
        assert row["rows_read"] == before[name].count()
    assert rows_of_spark(repaired["staff"]) == rows_of_spark(before["staff"].distinct())
    again = maintenance.repair_airport_tables(spark, f"{out}/repair_airport_tables", out_dir=out).collect()
    assert {(r["references_mended"], r["copies_removed"]) for r in again} == {(0, 0)}
    held = open_tables(spark, f"{out}/repair_airport_tables")
    assert all(rows_of_spark(held[name]) == rows_of_spark(repaired[name]) for name in ("customers", "flight_details"))
