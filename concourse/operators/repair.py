"""Repairs before loading: references spelt unlike their parent key, and exact copies of rows.

A reference such as 'd0000001' that equals no key, but equals exactly one when case and
accents are ignored, takes that key's spelling. Only the distinct values that match no key
are ever compared that way, so the big tables meet a short list of corrections.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.keys import folded
from concourse.operators import rare_matches
from concourse.session import checkpointed
from concourse.sources.schemas import AIRPORT_TABLES

# Text references by table; numbers have one spelling only.
MENDED_REFERENCES = {
    "flight_details": ("general_flight_num", "airline_name_abbr"),
    "hangars": ("airline_name_abbr",),
    "customers": ("primary_flight_num",),
}


def corrections(db: Mapping[str, DataFrame], table: str, column: str) -> DataFrame:
    """``column``, the key ``spelling`` it should have, and ``n_rows`` that hold it."""
    (link,) = (fk for fk in AIRPORT_TABLES[table].foreign_keys if fk.column == column)
    keys = db[link.parent].select(F.col(link.parent_column).alias("spelling")).where("spelling is not null").distinct()
    unmatched = (db[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
                 .join(keys, F.col(column) == F.col("spelling"), "left_anti"))
    single = (keys.groupBy(folded("spelling").alias("folded"))
              .agg(F.count(F.lit(1)).alias("keys"), F.min("spelling").alias("spelling")).where("keys = 1"))
    return (unmatched.withColumn("folded", folded(column)).join(single, "folded")
            .select(column, "spelling", "n_rows"))


def repair_tables(db: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The nine tables with references mended and copies dropped, and the values mended.

    The second frame has (table_name, references_mended), one row per reference column.
    Keys, other text and references without a single match stay as stored. Two rows are
    copies when all their columns are equal after mending, NULL counting as equal to NULL.
    """
    tables, mended = {}, []
    for name in AIRPORT_TABLES:
        spellings = {}
        for column in MENDED_REFERENCES.get(name, ()):
            fixes = checkpointed(corrections(db, name, column))
            mended.append(fixes.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("references_mended"))
                          .select(F.lit(name).alias("table_name"), "references_mended"))
            spellings[column] = fixes.select(column, F.col("spelling").alias(f"{column}_spelling"))
        table = rare_matches.left_join(db[name], *((fixes, [column]) for column, fixes in spellings.items())) \
            .withColumns({column: F.coalesce(f"{column}_spelling", column) for column in spellings}) if spellings else db[name]
        tables[name] = rare_matches.distinct(table.select(*db[name].columns))
    return tables, reduce(DataFrame.unionByName, mended)


def repair_summary(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], mended: DataFrame) -> DataFrame:
    """Per table: rows read, references mended, copies removed and rows written."""
    def counted(tables: Mapping[str, DataFrame], column: str) -> list[DataFrame]:
        return [tables[name].agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
                for name in AIRPORT_TABLES]

    parts = [*counted(before, "rows_read"), *counted(after, "rows_written"), mended]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = rows.groupBy("table_name").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                              for c in ("rows_read", "references_mended", "rows_written")))
    return totals.select("table_name", "rows_read", "references_mended",
                         (F.col("rows_read") - F.col("rows_written")).alias("copies_removed"), "rows_written")
