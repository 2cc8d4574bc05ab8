"""Column expressions and storage helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.session import bounded_broadcast, job_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")


def whole_text(column: Column | str = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(column, UPPER, UPPER.lower())


def words(column: Column) -> Column:
    """The runs of characters between blanks (space, tab, line ends), as an array."""
    return F.filter(F.split(column, BLANKS), lambda word: word != "")


def ngram_hashes(tokens: str, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` neighbours in an array of words.

    Fewer words give one hash, of the whole sequence; none give none. Neighbours come from
    shifted slices rather than by index, so the array is not built anew for each word.
    """
    length = F.greatest(F.size(tokens) - (size - 1), F.lit(1))
    hashes = F.transform(F.slice(tokens, F.lit(1), length), lambda word: F.xxhash64(word))
    for shift in range(1, size):
        hashes = F.zip_with(hashes, F.slice(tokens, F.lit(shift + 1), length), lambda run, word: F.xxhash64(run, word))
    return hashes


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    The plan starts anew from the written files, so a lost executor costs only its own
    tasks, and the planner knows the table's real size.
    """
    spark = df.sparkSession
    folder = job_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before later steps use it.

    The optimiser merges neighbouring projections and would compute a costly column anew
    for each of its uses. It leaves a generator, here one that makes one row of each, alone.
    """
    return df.select(F.inline(F.array(F.struct(*(F.col(f"`{name}`") for name in df.columns)))))


def without_ids(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows whose id is not in ``dropped``; rows with a null id stay.

    A list of dropped ids that passes the row bound is broadcast, so texts stay where
    they are; a longer one is joined through a shuffle.
    """
    return docs.join(bounded_broadcast(dropped.select(id_column)), id_column, "left_anti").select(docs.columns)


def packed_row(docs: DataFrame, added: tuple[str, ...] = ()) -> Column:
    """All columns of a document in one struct, so that no name can clash with a job's own.

    A column that bears the name of one that the job adds gives way to it.
    """
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in added)).alias("row")
