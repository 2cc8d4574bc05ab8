"""Comparisons of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from concourse.llm.source_divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, count int"


def plainly(rows, least, top):
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        held = Counter(t for d in mine for t in set(d[2]))
        kept = [t for t, n in held.items() if n >= least]
        counts = {s: Counter(t for d in mine if d[1] == s for t in d[2] if t in kept) for s in {d[1] for d in mine}}

        def shares(count):
            size = sum(count.values())
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (size + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole, by_source = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s, p in by_source.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o.encode()) for o, q in by_source.items() if o != s]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_matches_plain_counting(spark):
    random.seed(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "été", "straße", "x1y", "z_z", "日本", "É", "no-end"]
    texts = [" ".join(random.choices(vocabulary[i % 4:], k=random.randrange(0, 12))) for i in range(60)]
    rows = [(i, random.choice([None, "", *texts]), random.choice(["en", "fr", None, "solo"]), None, "x", 1) for i in range(300)]
    rows = [(*row[:3], "one" if row[2] == "solo" else random.choice(["a", "b", "ß", None, "z"]), *row[4:]) for row in rows]
    rows += [rows[5]] * 40 + [(900, "", "xx", "s1", "x", 1), (901, None, "xx", "s2", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(row) for row in source_divergence(docs, 10, 3).collect())
    assert got == plainly(rows, 10, 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None)]])
def test_nothing_to_compare(spark, rows):
    assert source_divergence(spark.createDataFrame(rows, SCHEMA)).collect() == []
