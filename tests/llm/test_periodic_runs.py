"""Periodic runs against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from concourse.llm.periodic_runs import PRIME, periodic_runs, run_digests, runs_of_texts, transform


def plainly(words):
    """Every maximal run of at least 24 words and three periods, by trying each period."""
    runs = set()
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start:
                run = (start, end - start + q)
                if run[1] >= max(24, 3 * q) and not any(r[:2] == run for r in runs):
                    runs.add((*run, q))
            start = end + 1
    return sorted(runs)


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(seed):
    pick = random.Random(seed)
    for _ in range(60):
        words = []
        for _ in range(pick.randrange(1, 6)):
            base = pick.choices("a b c é dd".split(), k=pick.choice([1, 2, 3, 5, 8, 9, 16, 17, 40, 70]))
            times = pick.choice([1, 2, 3, 4, 9])
            words += base * times + base[:pick.randrange(len(base))]
            words += [f"w{pick.randrange(10 ** 6)}" for _ in range(pick.randrange(0, 9))]
        yield pick.choice([" ", "\n", " \t "]).join(words)


def test_transform_is_a_convolution():
    values = np.random.default_rng(1).integers(0, PRIME, (3, 2, 256)).astype(float)
    product = transform(transform(values[:, 0]) * transform(values[:, 1]) % PRIME, inverse=True) * pow(256, -1, PRIME) % PRIME
    for (a, b), row in zip(values.astype(int).tolist(), product):
        assert row[5] == sum(a[i] * b[(5 - i) % 256] for i in range(256)) % PRIME


@pytest.mark.parametrize("seed", range(6))
def test_runs_match_a_search_of_every_period(seed):
    given = [*texts(seed), "", " ", "x " * 500, "a b " * 11, "a b " * 12, "one two"]
    for text, (runs, rest) in zip(given, runs_of_texts([t.encode() for t in given])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        want = plainly(words)
        assert [tuple(run.values()) for run in runs] == want
        assert rest == collapsed(words, want)


def test_a_long_period_beyond_the_largest_block():
    base = [str(i) for i in range(9_001)]
    ((runs, rest),) = runs_of_texts([" ".join(["z"] + base * 3 + base[:5] + ["end"]).encode()])
    assert [tuple(run.values()) for run in runs] == [(1, 27_008, 9_001)]
    assert rest == " ".join(["z", *base, "end"])


def test_rows_of_a_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a " * 30, "x"), (4, "b c d " * 9 + "e", "x"), (4, "b c d " * 9 + "e", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, [], ""), (2, [], ""), (None, [(0, 30, 1)], "a")] + [(4, [(0, 27, 3)], "b c d e")] * 2, key=str)
    best = {r["doc_id"]: r[1:6] for r in run_digests(docs).collect()}
    assert best == {1: (0, None, None, None, None), 2: (0, None, None, None, None), None: (1, 0, 30, 1, 30_000), 4: (1, 0, 27, 3, 9_000)}
    assert periodic_runs(docs.limit(0)).collect() == []
