"""Writing table sets, publishing them by name, and exporting itineraries.

Every job has one root folder and writes each run into a new folder below it, so nothing
is overwritten or deleted. A set of tables becomes visible only when its commit record is
appended to ``<root>/_commits`` after every table was written. The record names the folders
of each table: new ones for what the run wrote, the earlier ones for what it left alone, and
both for a table that it appended to. A failed run leaves nothing half-visible, and the next
job opens the root like any folder of tables (``open_tables``). One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.session import new_run_id
from concourse.sources.tables import Tables, read_folders

# Independent tables of one commit written at the same time.
PARALLEL_WRITES = 4
COMMIT_SCHEMA = "run string, committed_at timestamp_ntz, table_name string, folders array<string>"


def write_table_set(spark: SparkSession, tables: Mapping[str, DataFrame | Callable], root: str,
                    partition_by: Mapping[str, list[str]] | None = None, base: Tables | None = None,
                    added: Mapping[str, DataFrame] | None = None) -> str:
    """Write every table into a new run folder under ``root``, then commit the run.

    A table may be given as a function of the tables written before it, so a derived table
    such as a recounted counter is computed from persisted rows instead of recomputing their
    whole plan; such functions run in order after all frames are written.

    ``base`` is the database that the run started from. Its other tables belong to the
    commit too, at the folders where they lie. ``added`` holds rows to append to tables of
    ``base``: only they are written, and the table then consists of its old folders and the
    new one.
    """
    root = root.rstrip("/")
    run = new_run_id()
    added = dict(added or {})
    folders = base.all_folders() if base is not None else {}
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/{run}/{name}")

    def note(name: str) -> None:
        folders[name] = (folders.get(name, []) if name in added else []) + [f"{root}/{run}/{name}"]
        written[name] = read_folders(spark, name, folders[name]) if name in added else \
            spark.read.parquet(*folders[name])

    # Tables given as frames do not depend on each other: submit their jobs together
    # so small tables share the cluster instead of queueing one after another.
    frames = {n: df for n, df in tables.items() if not callable(df)} | added
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, max(1, len(frames)))) as pool:
        for future in [pool.submit(write, n, df) for n, df in frames.items()]:
            future.result()
    for name in frames:
        note(name)
    for name, make in tables.items():
        if callable(make):
            write(name, make(written))
            note(name)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(run, now, name, places) for name, places in folders.items()], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return f"{root}/{run}"


def committed_folders(spark: SparkSession, root: str) -> tuple[str, dict[str, list[str]]] | None:
    """The newest committed run under ``root`` and each table's folders, or None without a commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = commits.groupBy("run").agg(F.collect_list(F.struct("table_name", "folders")).alias("tables")) \
        .orderBy(F.desc("run")).first()
    if newest is None:
        return None
    return newest["run"], {table["table_name"]: list(table["folders"]) for table in newest["tables"]}


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed run under ``root``."""
    found = committed_folders(spark, root)
    if found is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return f"{root.rstrip('/')}/{found[0]}"


def open_tables(spark: SparkSession, path: str) -> Tables:
    """The tables under ``path``: of the newest run if it is a job's root, else one file or folder each."""
    found = committed_folders(spark, path)
    return Tables(spark, path) if found is None else Tables(spark, None, folders=found[1])


def read_table_set(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Tables of the newest committed run with all the columns that were written."""
    run = latest_run(spark, root)
    return {name: spark.read.parquet(f"{run}/{name}") for name in names}


def read_back(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{run_dir.rstrip('/')}/{name}")


# Both views widen the flights first, so the passengers, by far the largest table, are
# joined and shuffled once.
VIEW_SQL = {
    "your_flight_details": """
SELECT c.customer_name, c.primary_flight_num, c.customer_id_number, v.airline_name,
       v.terminal_number, v.gate_number, v.boarding_time_start, v.boarding_time_end, v.take_off_time
FROM {ns}.customers c
LEFT JOIN (SELECT f.primary_flight_num, a.airline_name, d.terminal_number, d.gate_number,
                  d.boarding_time_start, d.boarding_time_end, d.take_off_time
           FROM {ns}.flight_details f
           LEFT JOIN {ns}.secondary_flight_details d ON f.general_flight_num = d.general_flight_num
           LEFT JOIN {ns}.airline a ON a.name_abbr = f.airline_name_abbr) v
       ON c.primary_flight_num = v.primary_flight_num""",
    "your_lounge": """
SELECT c.customer_name, c.primary_flight_num, c.customer_id_number, v.terminal_number, v.lounge_name
FROM {ns}.customers c
LEFT JOIN (SELECT f.primary_flight_num, d.terminal_number, l.lounge_name
           FROM {ns}.flight_details f
           LEFT JOIN {ns}.secondary_flight_details d ON f.general_flight_num = d.general_flight_num
           LEFT JOIN {ns}.lounges l ON d.terminal_number = l.terminal_number) v
       ON c.primary_flight_num = v.primary_flight_num""",
}


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str,
                   root: str) -> DataFrame:
    """Persist tables and the two itinerary views under ``namespace``.

    Tables are written to a new run folder and registered as external tables at
    that location; republishing re-points each name at the newer files (dropping an
    external table removes only its catalog entry). Returns (object_name,
    object_kind, row_count) read back by name.
    """
    run_dir = write_table_set(spark, tables, root)
    register(spark, namespace, run_dir, list(tables))
    objects = [(name, "table") for name in tables] + [(view, "view") for view in VIEW_SQL]
    counts = [spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_kind"), "row_count")
              for name, kind in objects]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register(spark: SparkSession, namespace: str, run_dir: str, names: list[str]) -> None:
    """Register written tables by name (external, at their run folder) and both views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.catalog.createTable(f"{namespace}.{name}", path=f"{run_dir.rstrip('/')}/{name}",
                                  source="parquet")
    for view, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {sql.format(ns=namespace)}")


def export_by_date(spark: SparkSession, itineraries: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Write itineraries split into one sub-folder per take-off date (NULL dates apart).

    Returns the run folder and (take_off_date, rows_written) read back from it.
    Re-running writes a new run and commits it, replacing the export as a whole for
    readers of the newest committed run.
    """
    dated = itineraries.withColumn("take_off_date", F.to_date("take_off_time"))
    # Rebalancing on the date lets adaptive execution split a date that holds a large
    # share of all itineraries over several writer tasks and merge small dates, so
    # files stay near the advisory partition size whatever the skew.
    run_dir = write_table_set(spark, {"itineraries": dated.hint("rebalance", "take_off_date")}, root,
                              partition_by={"itineraries": ["take_off_date"]})
    written = spark.read.parquet(f"{run_dir}/itineraries")
    counts = written.groupBy("take_off_date").agg(F.count(F.lit(1)).alias("rows_written"))
    return run_dir, counts
