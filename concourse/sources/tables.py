"""Reading the airport tables and logs with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from concourse.sources.schemas import AIRPORT_TABLES, LOG_SCHEMAS, schema_of

# The seq values of the change feed that earlier operations runs have taken.
TAKEN_CHANGES = "taken_changes"
STORED_TABLES = (*AIRPORT_TABLES, *LOG_SCHEMAS)


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_folders(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    """One table from all its folders, with its declared schema; nothing is inferred.

    Derived counters are not part of the declared schema, so a table that a job wrote with
    counters reads like a raw one. Parquet column pruning and filter pushdown apply to
    whatever the caller selects.
    """
    schema = "seq bigint" if name == TAKEN_CHANGES else schema_of(name)
    return spark.read.schema(schema).parquet(*folders)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_folders(spark, name, [table_path(path, name)])


class Tables(Mapping):
    """A database: table name to DataFrame, read lazily from ``path`` or each table's ``folders``.

    Mutations never change a frame in place; ``replace`` returns a new ``Tables``
    in which some names point at new frames.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, folders: Mapping[str, list[str]] | None = None):
        self.spark = spark
        self.path = path
        self._folders = dict(folders or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def all_folders(self) -> dict[str, list[str]]:
        """Where each stored table lies; reports that a job wrote beside them are left out."""
        if self.path is not None:
            return {name: [table_path(self.path, name)] for name in STORED_TABLES}
        return {name: list(places) for name, places in self._folders.items()
                if name in STORED_TABLES or name == TAKEN_CHANGES}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None and name not in self._folders:
                raise KeyError(name)
            self._frames[name] = read_folders(self.spark, name,
                                              self._folders.get(name) or [table_path(self.path, name)])
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged, self._folders)

    def load(self, names: Iterable[str]) -> "Tables":
        for name in names:
            self[name]
        return self


def scan_table(db: Mapping[str, DataFrame], name: str) -> DataFrame:
    """All rows and declared columns of a table, as stored."""
    return db[name]
