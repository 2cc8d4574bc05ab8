"""Schema evolution on immutable tables: adding columns and retyping a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.parse import signed_int, signed_int_fails


def add_columns(df: DataFrame, fields: list[tuple[str, int | None]]) -> DataFrame:
    """Append nullable text columns (name, varchar length) that are NULL on every row.

    Existing columns, their values and types are unchanged; the length is kept in
    the column metadata for later checks.
    """
    return df.select("*", *[F.lit(None).cast("string").alias(name, metadata={"varchar": n} if n else {})
                            for name, n in fields])


def retype_column(df: DataFrame, column: str) -> DataFrame:
    """``column`` converted from text to int, plus ``rejected`` for values that fail.

    A value converts if it is an optional minus sign and ASCII digits within int
    range, without spaces; NULL stays NULL and is not rejected.
    """
    return df.select(*[signed_int(c).alias(c) if c == column else F.col(c) for c in df.columns],
                     signed_int_fails(column).alias("rejected"))


RETYPE_TERMINAL_TYPE_SQL = """
SELECT terminal_number,
  CASE WHEN regexp_full_match(terminal_type, '-?[0-9]+')
        AND TRY_CAST(terminal_type AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(terminal_type AS INTEGER) END AS terminal_type,
  number_of_gates,
  terminal_type IS NOT NULL AND NOT COALESCE(regexp_full_match(terminal_type, '-?[0-9]+')
        AND TRY_CAST(terminal_type AS HUGEINT) BETWEEN -2147483648 AND 2147483647, FALSE) AS rejected
FROM terminal
"""

ADD_STAFF_ID_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS national_id_number, CAST(NULL AS VARCHAR) AS national_id_type FROM staff
"""

ADD_HANGAR_NAME_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS hangar_name FROM hangars"
