"""Reading the change feed: de-duplicated, typed change sets per table.

The feed is delivered at least once; copies of a change are exact, so one row per
``seq`` is kept. Each helper returns a lazy frame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.functions.parse import strict_timestamp

FLIGHT_NUMBER_LIMIT = 10


def changes_for(change_log: DataFrame, table: str, ops: tuple[str, ...] | None = None) -> DataFrame:
    """Changes to one table (optionally some ops), one row per seq."""
    rows = change_log.where(F.col("table_name") == table)
    if ops:
        rows = rows.where(F.col("op").isin(list(ops)))
    return rows.dropDuplicates(["seq"])


def hangar_id_of(row_key: str = "row_key") -> F.Column:
    """A hangar id recorded as decimal text, as a long (NULL if it is not one)."""
    c = F.col(row_key)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def reschedule_requests(change_log: DataFrame) -> DataFrame:
    """Reschedule requests, one per seq, with the parsed time and a validity flag.

    A request is well-formed when its flight number has at most ten characters and
    its time is 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' naming a real date and time.
    """
    return (change_log.where(F.col("op") == "reschedule").dropDuplicates(["seq"])
            .withColumn("new_take_off_time", strict_timestamp("new_value"))
            .withColumn("well_formed",
                        F.col("new_take_off_time").isNotNull()
                        & F.coalesce(F.char_length("row_key") <= FLIGHT_NUMBER_LIMIT, F.lit(False))))
