"""Validated loading of the nine raw airport tables with quarantine.

Every row is tagged with the rules it breaks: a NULL or repeated key (all copies go,
not only the later ones), a repeated unique name, a missing required value, an
over-long text, an integer beyond int, passenger text that does not convert, and a
non-NULL reference with no *loaded* parent. Parents are checked before children, so a
passenger whose flight was quarantined is quarantined too. Repeated keys and names and
references without a parent are found as key sets and joined back, never by windows over a
key, so one very common key does not end up in a single task. Rows that are in none of
these sets are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.keys import any_null
from concourse.operators import rare_matches
from concourse.operators.integrity import domain_flags
from concourse.session import checkpointed
from concourse.sources.ingest import typed_customers
from concourse.sources.schemas import AIRPORT_TABLES, TableSpec

# Tables in the order they are checked: parents before children.
LOAD_ORDER = [["terminal", "airline"],
              ["secondary_flight_details", "lounges", "hangars", "staff"],
              ["flight_details", "staff_terminal"],
              ["customers"]]


def _repeated(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``columns`` carried by more than one row, flagged."""
    return (df.where(~any_null(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*columns, F.lit(True).alias("_repeated")))


def tag_rows(df: DataFrame, spec: TableSpec, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` plus ``rules``: array of 'rule:column' strings for every rule the row breaks."""
    key = list(spec.key)
    faults = [(_repeated(df, key).withColumnRenamed("_repeated", "_dup_key"), key)]
    marks = [F.when(any_null(key), F.lit("null_key:" + ",".join(key))),
             F.when(F.col("_dup_key"), F.lit("duplicate_key:" + ",".join(key)))]
    for column in spec.unique:
        flag = f"_dup_{column}"
        faults.append((_repeated(df, [column]).withColumnRenamed("_repeated", flag), [column]))
        marks.append(F.when(F.col(flag), F.lit(f"duplicate_unique:{column}")))
    marks += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    marks += [F.when(cond, F.lit(f"{rule}:{col}")) for rule, col, cond in domain_flags(spec)]
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"_orphan_{i}"
        parents = loaded[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        faults.append((df.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
                       .join(parents, fk.column, "left_anti").withColumn(flag, F.lit(True)), [fk.column]))
        marks.append(F.when(F.col(flag), F.lit(f"orphan:{fk.column}")))
    return (rare_matches.left_join(df, *faults).withColumn("rules", F.array_compact(F.array(*marks)))
            .select(*df.columns, "rules"))


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Loaded rows in their declared types (int columns as int, passenger text converted)."""
    if spec.name == "customers":
        df = typed_customers(df)
    return df.withColumns({c: F.col(c).cast("int") for c in spec.int_columns})


def validate_tables(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tagged rows of every table, each checkpointed once in the shared folder."""
    loaded: dict[str, DataFrame] = {}
    tagged: dict[str, DataFrame] = {}
    for level in LOAD_ORDER:
        plans = {name: tag_rows(db[name], AIRPORT_TABLES[name], loaded) for name in level}
        # Tables of one level depend only on earlier levels: checkpoint them together.
        with ThreadPoolExecutor(max_workers=len(plans)) as pool:
            done = dict(zip(plans, pool.map(checkpointed, plans.values())))
        for name in level:
            tagged[name] = done[name]
            loaded[name] = done[name].where(F.size("rules") == 0).drop("rules")
    return tagged


def load_summary(tagged: Mapping[str, DataFrame]) -> DataFrame:
    parts = [t.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.count(F.when(F.size("rules") == 0, 1)).alias("rows_loaded"),
                   F.count(F.when(F.size("rules") > 0, 1)).alias("rows_quarantined"))
             .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined")
             for name, t in tagged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
