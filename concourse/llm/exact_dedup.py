"""Exact duplicates: texts that are identical after lower-casing A-Z.

Two passes keep the unique texts out of the shuffle:

1. Every text's hash sets one place in a very wide, sparse filter, which travels as counted
   places. Places hit twice or more mark possibly repeated hashes.
2. Those places fill a dense Bloom filter of bounded size that every task holds. Rows that
   miss it are unique and pass straight through. Only rows that hit it are shuffled and
   grouped by their full hash, which settles false positives.

A crowded filter only sends more rows through the shuffle; results stay the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.llm.common import ascii_lower, documents, packed_row, saved, whole_text

SPARSE_BITS = 40
BLOCK_BITS = 15
MAX_FILTER_BITS = 30  # 2^30 places are 128 MB


def text_digest(text_column: str = "text") -> Column:
    """SHA-256, in lower-case hex, of the normalised text; null counts as empty."""
    return F.sha2(ascii_lower(whole_text(text_column)), 256)


def _place(digest: str) -> Column:
    return F.conv(F.substring(digest, 1, SPARSE_BITS // 4), 16, 10).cast("long")


def repeat_filter(digests: DataFrame, digest: str, max_bits: int = MAX_FILTER_BITS) -> tuple[DataFrame, int]:
    """The Bloom filter of possibly repeated digests, as blocks of bits, and its width."""
    repeated = saved(digests.select(_place(digest).alias("place")).groupBy("place").count()
                     .filter("count > 1").select("place"), "repeated_places")
    width = min(max_bits, max(BLOCK_BITS, math.ceil(math.log2(16 * repeated.count() + 1))))
    bit = F.col("place") % (1 << width)
    blocks = repeated.groupBy(F.shiftright(bit, BLOCK_BITS).alias("block")) \
        .agg(F.bitmap_construct_agg(bit % (1 << BLOCK_BITS)).alias("bits"))
    return saved(blocks, "repeat_filter"), width


def mark_possible_repeats(rows: DataFrame, digest: str, blocks: DataFrame, width: int, flag: str) -> DataFrame:
    """Adds a boolean column: false only for digests that occur once."""
    bit = _place(digest) % (1 << width)
    within = bit % (1 << BLOCK_BITS)
    held = F.conv(F.hex(F.substring("bits", (within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    hit = F.coalesce(F.getbit(held, (within % 8).cast("int")) == 1, F.lit(False))
    keyed = rows.withColumn("block", F.shiftright(bit, BLOCK_BITS))
    return keyed.join(F.broadcast(blocks), "block", "left").withColumn(flag, hit).drop("block", "bits")


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the largest id stays. Null texts equal empty ones. Rows that repeat the
    kept id are all marked kept; a null id stays only where its group has no other. Other
    columns are not read.
    """
    rows = saved(docs.select(F.col(id_column).alias("id"), text_digest(text_column).alias("digest")), "text_digests")
    marked = mark_possible_repeats(rows, "digest", *repeat_filter(rows, "digest"), "maybe")
    single = marked.filter(~F.col("maybe")).select("id", "digest", F.col("id").alias("keep_id"),
                                                   F.lit(1).cast("long").alias("group_size"))
    several = marked.filter("maybe").select("id", "digest")
    groups = several.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    settled = several.join(groups, "digest").select(single.columns)
    return single.unionAll(settled).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def one_of_each(rows: DataFrame, digest: str, order: Column) -> DataFrame:
    """The rows with one of each digest, the first in ``order``.

    Only rows that may be repeated are shuffled, and each task keeps at most one row of a
    digest before that, so a text with very many copies gathers nowhere.
    """
    marked = mark_possible_repeats(rows, digest, *repeat_filter(rows, digest), "maybe")
    ranked = marked.filter("maybe").withColumn("rank", F.row_number().over(Window.partitionBy(digest).orderBy(order)))
    return marked.filter(~F.col("maybe")).select(rows.columns).unionAll(ranked.filter("rank = 1").select(rows.columns))


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row of each distinct text: that with the largest id.

    All columns return unchanged, whatever their names.
    """
    packed = docs.select(packed_row(docs), text_digest(f"`{text_column}`").alias("digest"))
    return one_of_each(packed, "digest", F.col(f"row.`{id_column}`").desc_nulls_last()).select("row.*")


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Which document of each exactly repeated text stays."""
    return exact_duplicate_groups(documents(spark, path))
