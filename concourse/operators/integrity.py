"""Integrity checks over the nine airport tables, driven by their declarations.

Parquet tables cannot enforce keys, NOT NULL, references or text lengths, so each
rule is a job that returns its violations as
``(table_name, rule, column_name, row_key, n_rows)``. Every check reads a table once
and aggregates before it shuffles: repeated keys are found with a grouped count,
and references are counted per distinct value before being anti-joined to the
parent keys, so a value carried by a third of a table is one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.keys import any_null, key_text
from concourse.functions.parse import digits_to_int_fails, outside_int, strict_timestamp_fails, too_long
from concourse.sources.schemas import AIRPORT_TABLES, TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key", "n_rows"]

# Raw text columns of passengers that must convert to their declared types.
TYPED_TEXT = {"customers": {"customer_phone": digits_to_int_fails,
                            "date_time_entry": strict_timestamp_fails}}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _violations(df: DataFrame, table: str, rule: str | None = None) -> DataFrame:
    cols = {"table_name": F.lit(table)}
    if rule is not None:
        cols["rule"] = F.lit(rule)
    return df.withColumns(cols).select(*VIOLATION_COLUMNS)


def primary_key_groups(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per key value, NULL-bearing keys included: (*key, n)."""
    return df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))


def check_primary_keys(db: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL keys ('duplicate_key') and rows with a NULL key part ('null_key').

    One grouped count per table; each group is then classified, and NULL-bearing
    groups are folded into one row per table by a second, tiny aggregate, so every
    table is read and shuffled once.
    """
    out = []
    for spec in AIRPORT_TABLES.values():
        nulls = any_null(spec.key)
        classified = (primary_key_groups(db[spec.name], spec)
                      .select(F.when(nulls, F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("rule"),
                              F.when(~nulls, key_text(spec.key)).alias("row_key"), "n")
                      .where((F.col("rule") == "null_key") | (F.col("n") > 1))
                      .groupBy("rule", "row_key").agg(F.sum("n").alias("n_rows"))
                      .withColumn("column_name", F.lit(",".join(spec.key))))
        out.append(_violations(classified, spec.name))
    return _union(out)


def check_unique(db: Mapping[str, DataFrame]) -> DataFrame:
    """Values of declared unique columns carried by two or more rows (NULLs excepted)."""
    out = []
    for spec in AIRPORT_TABLES.values():
        for column in spec.unique:
            dup = (db[spec.name].where(F.col(column).isNotNull()).groupBy(column)
                   .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
                   .select(F.lit("duplicate_unique").alias("rule"), F.lit(column).alias("column_name"),
                           F.col(column).alias("row_key"), "n_rows"))
            out.append(_violations(dup, spec.name))
    return _union(out)


def _flagged(df: DataFrame, spec: TableSpec, flags: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Explode (rule, column) flags per row, then count per (rule, column, row key).

    Rows breaking no rule (nearly all) are dropped by a plain filter first, so the
    flag array is built and exploded only for offending rows.
    """
    if not flags:
        return None
    marks = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in flags]))
    offending = reduce(lambda a, b: a | b, [cond for _, _, cond in flags])
    return (df.where(offending).select(key_text(spec.key).alias("row_key"), F.explode(marks).alias("v"))
            .groupBy("v.rule", "v.column_name", "row_key").agg(F.count(F.lit(1)).alias("n_rows"))
            .transform(lambda g: _violations(g, spec.name)))


def check_not_null(db: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in required non-key columns, per table, column and row key."""
    out = []
    for spec in AIRPORT_TABLES.values():
        flags = [("not_null", c, F.col(c).isNull()) for c in spec.required]
        if flags:
            out.append(_flagged(db[spec.name], spec, flags))
    return _union(out)


def domain_flags(spec: TableSpec) -> list[tuple[str, str, F.Column]]:
    """(rule, column, condition) for every declared type limit of a table."""
    flags = [("too_long", c, too_long(c, n)) for c, n in spec.varchar.items()]
    flags += [("out_of_range", c, outside_int(c)) for c in spec.int_columns]
    flags += [("bad_type", c, fails(F.col(c))) for c, fails in TYPED_TEXT.get(spec.name, {}).items()]
    return flags


def check_domains(db: Mapping[str, DataFrame]) -> DataFrame:
    """Over-long text, integers beyond int, and passenger text that does not convert."""
    return _union([_flagged(db[spec.name], spec, domain_flags(spec))
                   for spec in AIRPORT_TABLES.values()])


def check_foreign_keys(db: Mapping[str, DataFrame]) -> DataFrame:
    """References to missing parents, per link and orphan value; NULL references are valid."""
    out = []
    for spec in AIRPORT_TABLES.values():
        for fk in spec.foreign_keys:
            refs = (db[spec.name].where(F.col(fk.column).isNotNull()).groupBy(fk.column)
                    .agg(F.count(F.lit(1)).alias("n_rows")))
            parents = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column)) \
                .where(F.col(fk.column).isNotNull()).distinct()
            orphans = (refs.join(parents, fk.column, "left_anti")
                       .select(F.lit("orphan").alias("rule"), F.lit(fk.column).alias("column_name"),
                               F.col(fk.column).cast("string").alias("row_key"), "n_rows"))
            out.append(_violations(orphans, spec.name))
    return _union(out)


def integrity_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule, in one table; nothing de-duplicated.

    Required-value and type-limit rules are evaluated in one pass per table; they
    carry different rule names, so the rows equal those of the separate checks.
    """
    flagged = [_flagged(db[spec.name], spec,
                        [("not_null", c, F.col(c).isNull()) for c in spec.required] + domain_flags(spec))
               for spec in AIRPORT_TABLES.values()]
    return _union([check_primary_keys(db), check_unique(db), check_foreign_keys(db), *flagged])


def _key_sql(spec: TableSpec) -> str:
    if len(spec.key) == 1:
        return f"CAST({spec.key[0]} AS VARCHAR)"
    return ("CASE WHEN " + " AND ".join(f"{k} IS NOT NULL" for k in spec.key) + " THEN "
            + " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in spec.key) + " END")


def _pk_sql() -> str:
    parts = []
    for spec in AIRPORT_TABLES.values():
        key, column = _key_sql(spec), ",".join(spec.key)
        nulls = " OR ".join(f"{k} IS NULL" for k in spec.key)
        parts.append(
            f"SELECT '{spec.name}' AS table_name, 'duplicate_key' AS rule, '{column}' AS column_name, "
            f"{key} AS row_key, COUNT(*) AS n_rows FROM {spec.name} WHERE NOT ({nulls}) "
            f"GROUP BY {', '.join(spec.key)} HAVING COUNT(*) > 1")
        parts.append(
            f"SELECT '{spec.name}', 'null_key', '{column}', NULL, COUNT(*) FROM {spec.name} "
            f"WHERE {nulls} HAVING COUNT(*) > 0")
    return "\nUNION ALL\n".join(parts)


def _flag_sql(rule_columns: list[tuple[str, str, str]], spec: TableSpec) -> list[str]:
    return [f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
            f"{_key_sql(spec)} AS row_key, COUNT(*) AS n_rows FROM {spec.name} WHERE {cond} "
            f"GROUP BY {_key_sql(spec)}" for rule, col, cond in rule_columns]


def _not_null_sql() -> str:
    parts = []
    for spec in AIRPORT_TABLES.values():
        parts += _flag_sql([("not_null", c, f"{c} IS NULL") for c in spec.required], spec)
    return "\nUNION ALL\n".join(parts)


PHONE_OK_SQL = ("(regexp_full_match(customer_phone, '[0-9]+') "
                "AND TRY_CAST(customer_phone AS HUGEINT) <= 2147483647)")
ENTRY_OK_SQL = ("(regexp_full_match(date_time_entry, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
                "AND COALESCE(try_strptime(date_time_entry, '%Y-%m-%d %H:%M:%S'), "
                "try_strptime(date_time_entry, '%Y-%m-%d')) IS NOT NULL)")


def _domains_sql() -> str:
    parts = []
    for spec in AIRPORT_TABLES.values():
        flags = [("too_long", c, f"length({c}) > {n}") for c, n in spec.varchar.items()]
        flags += [("out_of_range", c, f"({c} < -2147483648 OR {c} > 2147483647)") for c in spec.int_columns]
        if spec.name == "customers":
            flags += [("bad_type", "customer_phone", f"customer_phone IS NOT NULL AND NOT {PHONE_OK_SQL}"),
                      ("bad_type", "date_time_entry", f"date_time_entry IS NOT NULL AND NOT {ENTRY_OK_SQL}")]
        parts += _flag_sql(flags, spec)
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for spec in AIRPORT_TABLES.values():
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, 'orphan' AS rule, '{fk.column}' AS column_name, "
                f"CAST(c.{fk.column} AS VARCHAR) AS row_key, COUNT(*) AS n_rows FROM {spec.name} c "
                f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
                f"WHERE p.{fk.parent_column} = c.{fk.column}) GROUP BY c.{fk.column}")
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _pk_sql()
CHECK_UNIQUE_SQL = """
SELECT 'airline' AS table_name, 'duplicate_unique' AS rule, 'airline_name' AS column_name,
       airline_name AS row_key, COUNT(*) AS n_rows
FROM airline WHERE airline_name IS NOT NULL GROUP BY airline_name HAVING COUNT(*) > 1
"""
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_DOMAINS_SQL = _domains_sql()
INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (CHECK_PRIMARY_KEYS_SQL, CHECK_UNIQUE_SQL, CHECK_NOT_NULL_SQL,
                                     CHECK_FOREIGN_KEYS_SQL, CHECK_DOMAINS_SQL))
