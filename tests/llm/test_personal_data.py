"""Personal data: the patterns as written, the field against every choice of spans, and respelt data.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import pytest

from concourse.llm.personal_data import (KINDS, OTHER, SpanField, base_spans, document_personal_data, passes_luhn,
                                          personal_data, spans_of, train)

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
FILLER = "the cat sat near an old red barn and it was 473696257 or so".split()


def sound(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return (kind == 0 or kind == 1 and all(int(part) <= 255 for part in found.split("."))
            or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)


def test_patterns_match_their_plain_form():
    pick = random.Random(3)
    bits = ["a", "Bc", "é", "@", "@b.c", ".", "..", " ", "-", "+", "+1", "12", "255", "256", "0", "1.2.3.4", "(", ")", "%", "\n",
            "4111 1111 1111 1111", "+49 30 1234567", "x.y@z.de", "007"]
    for _ in range(4_000):
        text = "".join(pick.choices(bits, k=pick.randrange(1, 14)))
        want = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text)
                      if sound(kind, m[0]))
        assert base_spans(text) == want, text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_the_best_spans_are_chosen():
    pick, field = random.Random(5), SpanField()
    field.weights = {(0, "after=1"): -3.0, (1, "after=0"): 2.0, (2, "after=2"): -1.5}
    for _ in range(200):
        spans = sorted({(i, i + pick.randrange(1, 4), pick.randrange(3)) for i in (pick.randrange(6) for _ in range(6))})
        spans = [(*span, pick.randrange(1, 9) / 2) for span in spans]

        def total(chosen):
            return sum(s[3] for s in chosen) + sum(field._next_to(a[2], b[2]) for a, b in zip(chosen, chosen[1:]) if a[1] == b[0])

        free = [c for n in range(len(spans) + 1) for c in combinations(spans, n) if all(a[1] <= b[0] for a, b in zip(c, c[1:]))]
        chosen = [next(s for s in spans if s[:3] == found) for found in field._best_of(spans)]
        assert total(chosen) == max(map(total, free))


def test_the_gradient_is_that_of_the_likelihood():
    spans = [(0, 2, 0, ("a", "b")), (1, 3, 1, ("a",)), (2, 4, 0, ("b",)), (2, 3, 2, ("c",)), (3, 4, 1, ("a", "c"))]
    field, truth = SpanField(), {0, 3}
    field.weights = {(0, "a"): 0.3, (1, "a"): -0.2, (0, "b"): 0.5, (2, "c"): 0.1, (2, "after=0"): 0.4, (1, "after=2"): -0.6}

    def likelihood():
        from math import exp, log
        sums = {}
        for n in range(len(spans) + 1):
            for chosen in combinations(range(len(spans)), n):
                row = [spans[k] for k in chosen]
                if all(a[1] <= b[0] for a, b in zip(row, row[1:])):
                    sums[chosen] = sum(field._score(s[2], s[3]) for s in row) + sum(
                        field._next_to(a[2], b[2]) for a, b in zip(row, row[1:]) if a[1] == b[0])
        return sums[tuple(sorted(truth))] - log(sum(exp(v) for v in sums.values()))

    slope = field.gradient(4, spans, truth)
    for key in field.weights:
        before, held = likelihood(), field.weights[key]
        field.weights[key] = held + 1e-6
        assert slope[key] == pytest.approx((likelihood() - before) / 1e-6, abs=1e-4)
        field.weights[key] = held
    assert OTHER not in {kind for kind, _ in slope}


def corpus(seed, size=150):
    pick = random.Random(seed)
    for _ in range(size):
        digits = "".join(pick.choices("0123456789", k=15))
        card = next(digits + last for last in "0123456789" if passes_luhn(digits + last))
        data = pick.choice([f"+1 ({digits[:3]}) 555-{digits[3:7]}", f"{pick.choice(FILLER[:9])}.{digits[:2]}@mail{digits[3]}.example.com",
                            ".".join(str(pick.randrange(256)) for _ in range(4)), card, digits[:9], digits + str((int(card[-1]) + 1) % 10)])
        words = pick.choices(FILLER, k=20)
        yield " ".join([*words[:pick.randrange(20)], data, *words])


def test_respelt_data_is_found_and_other_numbers_are_not():
    field = train(list(corpus(1)))

    def added(text):
        return [(KINDS[kind], text[start:end]) for start, kind, end, base in spans_of(text, field) if not base]

    assert added("call (212) 555-0147 today") == [("phone", "(212) 555-0147")]
    assert added("write to anna.b at mail3 dot example dot com soon") == [("email", "anna.b at mail3 dot example dot com")]
    for text in ["we met on 2026-03-01 at 10:45", "it cost 1,234,567 in all", "order 473696257 is here", "1.2.3.4567", "", "no numbers"]:
        assert added(text) == []
    for text in corpus(2):
        assert added(text) == []
    assert train([]).choose("call (212) 555-0147") == []


def test_rows_of_a_table(spark):
    texts = [*corpus(3, 40), None, "", "🙂 a@b.co " * 3, "7 " * 30_000, "x" * 200_000 + "@b.co"]
    rows = [(None if i == 3 else i // 2, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = sorted(((r["doc_id"], [(s["start"], s["order"], s["end"]) for s in r["spans"] if s["base"]])
                  for r in personal_data(docs).collect()), key=str)
    assert got == sorted(((i, base_spans(text or "")) for i, text, _ in rows), key=str)
    assert personal_data(docs.limit(0)).collect() == []


def test_digests_of_all_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = document_personal_data(spark, path).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        base = base_spans(texts[row["doc_id"]])
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base]
        assert row[1:5] == tuple(sum(kind == k for _, kind, _ in base) for k in range(4))
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= {s for s in row["spans"].split(",") if s}
