"""Joins and duplicate searches on big tables of which only few rows are concerned.

A shuffled join or ``distinct`` moves every row whole, although most passengers have neither
a repeated id nor a change. Here the keys that matter set bits in a filter of bounded size
that every task holds. Rows that miss it pass straight through in the order they are stored;
only rows that hit it are shuffled and compared by their real keys, which settles false hits.
A crowded filter only sends more rows through the shuffle; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concourse.session import checkpointed

FILTER_BITS = 27  # 2^27 places are 16 MB
BLOCK_BITS = 15
# Hashes are counted by fewer bits than they have, so that they travel in less space.
COUNTED_BITS = 40


def _blocks(hashes: DataFrame) -> DataFrame:
    """The places of the column ``hash`` as blocks of bits."""
    place = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return hashes.groupBy(F.shiftright(place, BLOCK_BITS).alias("_block")) \
        .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).alias("_bits"))


def _marked(rows: DataFrame, columns: list[str], blocks: DataFrame, flag: str) -> DataFrame:
    """``rows`` and whether the filter may hold their ``columns``."""
    place = F.xxhash64(*columns).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    within = place.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(within, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    hit: Column = F.coalesce(F.getbit(byte, (within % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_block", F.shiftright(place, BLOCK_BITS)).join(F.broadcast(blocks), "_block", "left")
            .withColumn(flag, hit).drop("_block", "_bits"))


def left_join(rows: DataFrame, *others: tuple[DataFrame, list[str]]) -> DataFrame:
    """``rows`` left-joined to frames that match few of them, each given with its key columns."""
    flags = [f"_hit_{i}" for i in range(len(others))]
    marked = rows
    for flag, (other, columns) in zip(flags, others):
        marked = _marked(marked, columns, _blocks(other.select(F.xxhash64(*columns).alias("hash"))), flag)
    any_hit = F.greatest(F.lit(False), F.lit(False), *flags)
    matched = marked.where(any_hit).select(*rows.columns)
    for other, columns in others:
        matched = matched.join(other, columns, "left")
    return marked.where(~any_hit).select(*rows.columns).unionByName(matched, allowMissingColumns=True)


def split_repeated(rows: DataFrame, columns: list[str], keep_filter: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``columns``, and the rest: all repeated rows and a few single ones.

    The filter is checkpointed at once, for results that are written apart, or else stays lazy.
    """
    counted = F.xxhash64(*columns).bitwiseAND(F.lit((1 << COUNTED_BITS) - 1))
    repeated = rows.select(counted.alias("hash")).groupBy("hash").count().where("count > 1")
    blocks = checkpointed(_blocks(repeated)) if keep_filter else _blocks(repeated)
    marked = _marked(rows, columns, blocks, "_hit")
    return marked.where(~F.col("_hit")).select(*rows.columns), marked.where("_hit").select(*rows.columns)


def distinct(rows: DataFrame) -> DataFrame:
    """One of each of the rows, NULL counting as equal to NULL."""
    single, several = split_repeated(rows, rows.columns, keep_filter=False)
    return single.unionByName(several.distinct())
