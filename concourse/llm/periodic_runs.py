"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run of period q holds at least three periods, so it holds a whole block of words together
with the block's next copy, q words on. For each dyadic range of periods the text is cut into
blocks of about that length, and each block is compared with all places in the words that
follow it at once: the sum of squared differences of word numbers is zero where the block
occurs again. These sums are convolutions, computed in exact integers modulo 65537 by number
theoretic transforms. A sum that is zero only by the modulus costs one comparison, because
every distance found this way is just a seed, which is then extended word by word to the
whole run.

Many texts are searched at once. They lie behind one another, parted by numbers that occur
once, so no run reaches from one into the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.llm.common import whole_text

PRIME, GENERATOR = 65537, 3
LEAST_LENGTH, LEAST_PERIODS = 24, 3
FIRST_BLOCK, LARGEST_BLOCK = 8, 4096
RADIX = 64
CHUNK = 1 << 18
BYTES_AT_ONCE = 4_000_000
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _reduced(values: np.ndarray) -> np.ndarray:
    """Whole numbers in floats, below 2^53, modulo the prime."""
    values -= np.floor(values * (1 / PRIME)) * PRIME
    return values


@cache
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """root ** (i * j) for a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    table = np.array([pow(root, -k % size if inverse else k, PRIME) for k in range(size)], np.float64)
    return table[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number theoretic transform of each row; an inverse one lacks the division by its length."""
    size = rows.shape[1]
    if size <= RADIX:
        return _reduced(rows @ _powers(size, size, size, inverse))
    inner = size // RADIX
    parts = _reduced(_powers(RADIX, RADIX, RADIX, inverse) @ rows.reshape(-1, RADIX, inner))
    parts = _reduced(parts * _powers(size, RADIX, inner, inverse))
    done = transform(parts.reshape(-1, inner), inverse).reshape(-1, RADIX, inner)
    return done.transpose(0, 2, 1).reshape(-1, size)


def _windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return values[starts[:, None] + np.arange(length)]


def repeats_of_blocks(words: np.ndarray, starts: np.ndarray, block: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Block starts and the distances, from ``least`` to ``most``, at which the block occurs again.

    Distances are covered by windows of equal size, so long ones need no longer transforms.
    """
    reach = 3 * block
    size = 4 * block
    padded = np.concatenate([words % PRIME, np.zeros(most + reach + block, words.dtype)]).astype(np.float64)
    found = []
    for at in range(0, len(starts), max(1, CHUNK // size)):
        some = starts[at:at + max(1, CHUNK // size)]
        blocks = np.zeros((len(some), size))
        blocks[:, :block] = _windows(padded, some, block)[:, ::-1]
        turned = transform(blocks)
        own = _reduced(blocks ** 2).sum(axis=1)
        for first in range(least, most + 1, reach - block + 1):
            following = np.zeros((len(some), size))
            following[:, :reach] = _windows(padded, some + first, reach)
            products = transform(_reduced(turned * transform(following)), inverse=True)[:, block - 1:reach]
            squares = np.cumsum(np.pad(_reduced(following[:, :reach] ** 2), ((0, 0), (1, 0))), axis=1)
            theirs = squares[:, block:] - squares[:, :-block]
            scale = pow(size, -1, PRIME)
            differences = _reduced(own[:, None] + theirs - 2 * _reduced(products * scale))
            row, shift = np.nonzero(differences[:, :most - first + 1] == 0)
            found.append((some[row], shift + first))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else \
        (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _reaches(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at``, going by ``step``, equal the word ``distance`` further on."""
    total, size = 0, 32
    while True:
        if step > 0:
            length = min(size, len(words) - distance - at)
            differs = words[at:at + length] != words[at + distance:at + distance + length]
        else:
            length = min(size, at + 1)
            differs = (words[at + 1 - length:at + 1] != words[at + 1 - length + distance:at + 1 + distance])[::-1]
        if length <= 0:
            return total
        first = int(differs.argmax())
        if differs[first]:
            return total + first
        total, at, size = total + length, at + step * length, size * 2


def _uncovered(starts: np.ndarray, distances: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Seeds that do not lie in a run found before whose period divides their distance.

    ``starts`` rise. A run's own multiples would only find it again.
    """
    open_seeds = np.ones(len(starts), bool)
    for start, length, period in runs:
        low, high = np.searchsorted(starts, (start, start + length))
        inside = starts[low:high] + distances[low:high] < start + length
        open_seeds[low:high] &= ~(inside & (distances[low:high] % period == 0))
    return open_seeds


def find_runs(words: np.ndarray, borders: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run; a text ends at each of the ``borders``.

    A run has at least 24 words and three periods, and its period is the smallest it has.
    Only texts long enough for a period are searched for it.
    """
    runs: list[tuple[int, int, int]] = []
    lengths = np.diff(borders, prepend=0)
    longest = int(lengths.max(initial=0))
    least, most = 1, 2 * FIRST_BLOCK - 1
    while LEAST_PERIODS * least <= longest:
        spacing = (most + 1) // 2
        block = min(spacing, LARGEST_BLOCK)
        starts = np.arange(0, len(words), spacing)
        text = np.searchsorted(borders, starts, "right")
        fits = (starts + block + least < borders[text]) & (lengths[text] > LEAST_PERIODS * least)
        at, distance = repeats_of_blocks(words, starts[fits], block, least, most)
        # Within a range of periods that ends before its double, no period is a multiple of another.
        for low in (1, 2, 4, 8) if least == 1 else (least,):
            ranged = (distance >= low) & (distance < 2 * low)
            _extend(words, at[ranged], distance[ranged], runs)
        least, most = most + 1, 2 * most + 1
    return runs


def _extend(words: np.ndarray, at: np.ndarray, distance: np.ndarray, runs: list[tuple[int, int, int]]) -> None:
    """Adds the runs that grow from these seeds to ``runs``."""
    order = np.lexsort((distance, at))
    at, distance = at[order], distance[order]
    seeds = _uncovered(at, distance, runs)
    order = np.lexsort((at[seeds], distance[seeds]))
    end, last = -1, 0
    for start, period in zip(at[seeds][order].tolist(), distance[seeds][order].tolist()):
        if start + period >= len(words) or period == last and start + period < end:
            continue
        after = _reaches(words, start, period, 1)
        if after:
            before = _reaches(words, start - 1, period, -1) if start else 0
            end, last = start + after + period, period
            if before + end - start >= max(LEAST_LENGTH, LEAST_PERIODS * period):
                runs.append((start - before, before + end - start, period))


def runs_of_texts(texts: list[bytes]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs by start and period, and its words without the repeated periods."""
    numbers = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    parts = []
    for i, words in enumerate(split):
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([-1 - i])]
    offsets = np.cumsum([0] + [len(words) + 1 for words in split])
    found = sorted(find_runs(np.concatenate(parts), offsets[1:])) if parts else []
    own = defaultdict(list)
    for text, run in zip(np.searchsorted(offsets, [run[0] for run in found], "right") - 1, found):
        own[int(text)].append((run[0] - int(offsets[text]), *run[1:]))
    for i, words in enumerate(split):
        if own[i]:
            kept = np.ones(len(words), bool)
            for start, length, period in own[i]:
                kept[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        yield [{"start": s, "length": n, "period": p} for s, n, p in own[i]], b" ".join(words).decode()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // BYTES_AT_ONCE
        borders = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for low, high in zip(borders, borders[1:]):
            part = batch.slice(low, high - low)
            found = list(runs_of_texts(part.column("text").to_pylist()))
            yield pa.record_batch({"id": part.column("id"), "runs": pa.array([runs for runs, _ in found], places),
                                   "collapsed": pa.array([text for _, text in found], pa.string())})


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, its ``runs`` and the ``collapsed`` text.

    A run is a stretch of consecutive words, numbered from 0, with smallest period ``period``
    that cannot be longer on either side; it has at least 24 words and three periods. The
    collapsed text keeps each run's first period only and joins all words by one blank. Null
    and blank texts have no runs and collapse to an empty text. A repeated row returns as
    often as it came; a null id stays null. Other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), whole_text(f"`{text_column}`").cast("binary").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string"
    return texts.mapInArrow(_search, schema).select(F.col("id").alias(id_column), "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of runs and collapsed text."""
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda top, run: F.when(
        top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
