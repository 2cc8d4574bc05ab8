"""Gates: departures that board at the same gate at overlapping times, and new gates for them.

Overlaps are found through time cells of several sizes. A boarding window belongs to the
smallest size that is not shorter than itself, where it touches two cells at most, however
long it is. Windows of different sizes meet in the cells of the larger size. So a departure is
compared only with those of about its time, and a boarding end typed as the year 9999 costs a
few rows instead of millions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concourse.functions.time import wall_seconds
from concourse.session import checkpointed

# Seconds in a cell of each size: four hours, and sixteen times as much from size to size.
CELL_SECONDS = tuple(4 * 3600 * 16 ** size for size in range(7))
GATE = ("terminal_number", "gate_number")


def boarding_windows(departures: DataFrame) -> DataFrame:
    """(id, terminal_number, gate_number, s, e, size) of departures with a gate and a possible window."""
    windows = departures.where(
        F.col("terminal_number").isNotNull() & F.col("gate_number").isNotNull()
        & (F.col("boarding_time_start") <= F.col("boarding_time_end"))) \
        .select(F.col("general_flight_num").alias("id"), *GATE, F.col("boarding_time_start").alias("s"),
                F.col("boarding_time_end").alias("e"))
    seconds = wall_seconds("e") - wall_seconds("s")
    return windows.withColumn("size", sum((seconds > width).cast("int") for width in CELL_SECONDS[:-1]))


def _cell(time: Column | str, size: int) -> Column:
    return F.floor(wall_seconds(time) / CELL_SECONDS[size]).cast("long")


def _in_cells(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """One row for each cell that a window touches: of its own size and of every larger one in ``sizes``."""
    cells = F.array(*(F.when(F.col("size") <= size, F.struct(
        F.lit(size).alias("cell_size"), F.sequence(_cell("s", size), _cell("e", size)).alias("cells"))) for size in sizes))
    return windows.withColumn("c", F.explode(F.array_compact(cells))) \
        .select(*windows.columns, "c.cell_size", F.explode("c.cells").alias("cell"))


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str], sizes: Sequence[int]) -> DataFrame:
    """Pairs of windows, as structs ``a`` and ``b``, with equal keys and overlapping times, each once.

    Windows that only touch do not overlap, and none overlaps the window with its own id.
    ``sizes`` are the cell sizes that occur.
    """
    def rows(windows: DataFrame, name: str) -> DataFrame:
        return _in_cells(windows, sizes).select(F.struct(*windows.columns).alias(name), *keys, "cell_size", "cell")

    own_a, own_b = F.col("a.size") == F.col("cell_size"), F.col("b.size") == F.col("cell_size")
    a, b = rows(left, "a"), rows(right, "b")
    on = [*keys, "cell_size", "cell"]
    pairs = a.join(b.where(own_b), on)
    if len(sizes) > 1:
        pairs = pairs.unionByName(a.where(own_a).join(b.where(~own_b), on))
    begins = F.greatest("a.s", "b.s")
    cell = F.floor(wall_seconds(begins) / F.element_at(F.array(*map(F.lit, CELL_SECONDS)), F.col("cell_size") + 1))
    return pairs.where((F.col("a.id") != F.col("b.id")) & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e"))
                       & (cell == F.col("cell"))).select("a", "b")


def cell_sizes(windows: DataFrame) -> list[int]:
    """The cell sizes that occur, seven at most."""
    return sorted(row["size"] for row in windows.select("size").distinct().collect())


def gate_conflicts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of departures boarding at the same terminal and gate at overlapping times."""
    windows = boarding_windows(db["secondary_flight_details"])
    pairs = overlaps(windows, windows, GATE, cell_sizes(windows)).where("a.id < b.id")
    return pairs.select("a.terminal_number", "a.gate_number", F.col("a.id").alias("departure_a"), F.col("b.id").alias("departure_b"),
                        F.greatest("a.s", "b.s").alias("overlap_start"), F.least("a.e", "b.e").alias("overlap_end"))


def _without_overlap(wishes: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Some of the windows, of which no two overlap at one gate; none only if there are no windows.

    Every window has a random rank. Those that lead in a cell are compared with each other,
    and the ones without a better-ranked rival stay, so a gate wished for by very many
    departures at once never lists all their pairs.
    """
    ranked = wishes.withColumn("rank", F.struct(F.xxhash64("id"), "id"))
    cells = _in_cells(ranked, sizes).where("cell_size = size")
    led = cells.groupBy(*GATE, "cell_size", "cell").agg(F.min("rank").alias("leader")).select("leader.id").distinct()
    leaders = checkpointed(ranked.join(led, "id", "left_semi").select(*ranked.columns))
    beaten = overlaps(leaders, leaders, GATE, sizes).where("b.rank < a.rank").select("a.id").distinct()
    return checkpointed(leaders.join(beaten, "id", "left_anti").select(*wishes.columns))


def _taken_gates(moving: DataFrame, placed: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """(id, taken): the gates of the terminal that placed departures hold during each window."""
    return overlaps(moving, placed, ["terminal_number"], sizes).groupBy(F.col("a.id").alias("id")) \
        .agg(F.collect_set("b.gate_number").alias("taken"))


def resolve_gate_conflicts(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per departure with a gate and a window, and the gate it gets: ``new_gate_number``.

    Departures without a conflict keep their gate. Of those in conflict, as many keep theirs
    as fit beside one another; each of the rest moves to a gate of the terminal that is free
    during its whole window, or gets none (NULL) if all are taken. Both steps go in rounds:
    each places the departures that do not get in one another's way, and the others try again.
    """
    windows = checkpointed(boarding_windows(db["secondary_flight_details"]))
    sizes = cell_sizes(windows)
    rivals = overlaps(windows, windows, GATE, sizes).select("a.id").distinct()
    waiting = checkpointed(windows.join(rivals, "id", "left_semi").select(*windows.columns))
    placed = windows.join(waiting.select("id"), "id", "left_anti").select(*windows.columns)
    moving = waiting.limit(0)
    while not waiting.isEmpty():
        kept = _without_overlap(waiting, sizes)
        placed = placed.unionByName(kept)
        rest = waiting.join(kept.select("id"), "id", "left_anti").select(*windows.columns)
        lost = checkpointed(overlaps(rest, kept, GATE, sizes).select("a.id").distinct())
        moving = checkpointed(moving.unionByName(rest.join(lost, "id", "left_semi").select(*windows.columns)))
        waiting = checkpointed(rest.join(lost, "id", "left_anti").select(*windows.columns))

    gates = windows.groupBy("terminal_number").agg(F.sort_array(F.collect_set("gate_number")).alias("gates"))
    moving = moving.join(_taken_gates(moving, placed, sizes), "id", "left").join(gates, "terminal_number") \
        .select(*windows.columns, F.array_except("gates", F.coalesce("taken", F.array().cast("array<string>"))).alias("free"))
    homeless = moving.limit(0).select("id")
    turn = 0
    while True:
        moving = checkpointed(moving)
        homeless = homeless.unionByName(moving.where(F.size("free") == 0).select("id"))
        moving = moving.where(F.size("free") > 0)
        if moving.isEmpty():
            break
        wish = F.element_at("free", (F.pmod(F.xxhash64("id", F.lit(turn)), F.size("free")) + 1).cast("int"))
        found = _without_overlap(moving.withColumn("gate_number", wish).select(*windows.columns), sizes)
        placed = placed.unionByName(found)
        rest = moving.join(found.select("id"), "id", "left_anti")
        moving = rest.join(_taken_gates(rest.select(*windows.columns), found, sizes), "id", "left") \
            .select(*windows.columns, F.array_except("free", F.coalesce("taken", F.array().cast("array<string>"))).alias("free"))
        turn += 1
    gate_of = placed.select("id", F.col("gate_number").alias("new_gate_number")) \
        .unionByName(homeless.withColumn("new_gate_number", F.lit(None).cast("string")))
    return windows.join(gate_of, "id").select(F.col("id").alias("general_flight_num"), *GATE, "new_gate_number")


def with_new_gates(departures: DataFrame, resolved: DataFrame) -> DataFrame:
    """The departures with the gates that they got; all others stay as they are."""
    new = resolved.select("general_flight_num", F.lit(True).alias("_resolved"), "new_gate_number")
    return departures.join(new, "general_flight_num", "left") \
        .withColumn("gate_number", F.when(F.col("_resolved"), F.col("new_gate_number")).otherwise(F.col("gate_number"))) \
        .select(*departures.columns)


GATE_CONFLICTS_SQL = """
WITH d AS (
  SELECT * FROM secondary_flight_details
  WHERE terminal_number IS NOT NULL AND gate_number IS NOT NULL
    AND boarding_time_start IS NOT NULL AND boarding_time_end IS NOT NULL
    AND boarding_time_start <= boarding_time_end)
SELECT a.terminal_number, a.gate_number, a.general_flight_num AS departure_a,
       b.general_flight_num AS departure_b,
       greatest(a.boarding_time_start, b.boarding_time_start) AS overlap_start,
       least(a.boarding_time_end, b.boarding_time_end) AS overlap_end
FROM d a JOIN d b
  ON a.terminal_number = b.terminal_number AND a.gate_number = b.gate_number
 AND a.general_flight_num < b.general_flight_num
 AND a.boarding_time_start < b.boarding_time_end AND b.boarding_time_start < a.boarding_time_end
"""
