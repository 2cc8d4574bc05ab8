"""Shards of nearly equal bytes, by a histogram sort.

Every document has a sort key: a hash of its text, then a hash of its id, so equal texts
lie together and a text with very many copies can still be divided. The borders between
shards are found by counting: the exact bytes between candidate keys are summed over all
partitions, and the candidates close in on each border until it is within tolerance. Then
the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.llm.common import documents, packed_row, saved, whole_text

KEY_END = (1 << 63) - 1
STEPS = 256
ID_BITS = 24
SLICE_ROWS = 20_000


def _key(id_column: str, text_column: str) -> Column:
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(whole_text(text_column)), ID_BITS + 1), ID_BITS)
    return text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_column), 64 - ID_BITS))


def text_size(text_column: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for its end; a null text has only its end."""
    return F.octet_length(whole_text(text_column)).cast("long") + 1


def byte_borders(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """``shards`` - 1 keys that divide the table (``key``, ``size``) into equal bytes.

    Every border has a range of keys that holds it, at first all keys. Each turn cuts the
    ranges into even steps and sums the exact bytes of each step over all partitions; the
    step that the border falls into is its next range. A border is done when it misses its
    target by at most ``tolerance`` of a shard, or when one document or key is left in its
    range. Each turn returns at most ``STEPS`` rows for each border.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = {total * k / shards: (0, KEY_END, 0) for k in range(1, shards)}
    borders: dict[float, int] = {}
    while ranges:
        spans = sorted({(low, -(-(high - low) // STEPS)) for low, high, _ in ranges.values()})
        place = F.lit(None)
        for i, (low, step) in enumerate(spans):
            at = F.expr(f"(key - {low}) div {step}")
            place = F.when((F.col("key") >= low) & (at < STEPS), i * STEPS + at).otherwise(place)
        held = {row["place"]: row for row in sizes.groupBy(place.alias("place"))
                .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        for target, (low, _, below) in list(ranges.items()):
            i, step = next((i, step) for i, (start, step) in enumerate(spans) if start == low)
            for at in range(STEPS):
                row = held.get(i * STEPS + at)
                if row is not None and below + row["bytes"] >= target:
                    break
                below += row["bytes"] if row is not None else 0
            start, above = low + at * step, below + (row["bytes"] if row is not None else 0)
            near, key = min((target - below, start), (above - target, start + step))
            if near <= tolerance * total / shards or row is None or row["rows"] == 1 or step == 1:
                borders[target] = key
                del ranges[target]
            else:
                ranges[target] = (start, start + step, below)
    return sorted(borders.values())


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The documents with ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    A shard's order is shuffled by a hash of the id. Slots are numbered in slices of some
    thousand rows, whose starts come from their counts, so no task sorts a whole shard.
    Null texts count one byte; repeated rows each take a slot; an empty table gives no
    rows. Columns named ``shard`` or ``slot`` are replaced; all others return as they are.
    """
    keyed = docs.select(packed_row(docs, ("shard", "slot")),
                        _key(id_column, text_column).alias("key"), text_size(text_column).alias("size"),
                        F.xxhash64(id_column).alias("order"))
    sizes = saved(keyed.select("key", "size", "order"), "document_sizes")
    borders = byte_borders(sizes, shards, tolerance)
    slices = max(1, sizes.count() // (SLICE_ROWS * shards))
    shard = sum(((F.col("key") >= border).cast("int") for border in borders), F.lit(0))
    place = {"shard": shard, "slice": F.pmod("order", F.lit(slices))}
    starts = sizes.withColumns(place).groupBy("shard", "slice").count() \
        .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")) \
        .drop("count")
    numbered = keyed.withColumns(place).withColumn(
        "at", F.row_number().over(Window.partitionBy("shard", "slice").orderBy("order", "key")) - 1)
    return numbered.join(F.broadcast(starts) if slices * shards <= 100_000 else starts, ["shard", "slice"]) \
        .select("row.*", "shard", (F.col("start") + F.col("at")).alias("slot"))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_by_bytes(documents(spark, path).select("doc_id", "text"))
    return placed.select("doc_id", text_size().alias("size"), F.crc32(whole_text()).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
