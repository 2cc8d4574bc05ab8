"""Personal data in texts: fixed patterns, and what a semi-Markov random field adds to them.

Email and IP addresses, card numbers and phone numbers in their usual spelling are found by
patterns. The same data also comes in other spellings: a phone number without its plus sign,
an address with "at" and "dot". A semi-Markov conditional random field finds those. It scores
whole candidate spans by features of the span, such as its groups of digits or a valid check
digit, and dynamic programming picks the boundaries and types that fit best together. Spans
have at most ``LONGEST`` pieces, so the work grows with the text's length alone.

The field learns from the corpus itself. What the patterns find in a bounded sample of texts is
its truth, once as found and once respelt; numbers that the patterns refuse are its
counterexamples, together with some everyday ones such as dates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import exp, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import documents, whole_text

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LONGEST = 14
NEAR = 40
SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string,base:boolean>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PIECE = re.compile(r"[0-9]+|[^\W\d_]+|\S")
SPELT = re.compile(r"[0-9@]|[\[(](?:at|dot)[\])]|\bdot\b", re.IGNORECASE)
PLAIN = re.compile(r"[0-9@]")
# Numbers of everyday texts that are nobody's data.
COUNTEREXAMPLES = ("2026-03-01", "12.03.2026 10:45", "10:45:30", "1,234,567", "1 234 567", "978-3-16-148410-0", "3.14159265",
                   "20260301", "2019-2026", "room 12 at 10 dot", "1.2.3", "1.2.3.4567", "300.12.999.1", "555", "at 5 p.m.", "1000000")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, leftmost first and without overlap in each kind.

    A match that fails its kind's check is dropped and not tried again. An address is found by
    its domain and then grown to the left, which stays quick on endless runs of letters.
    """
    found, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        low = at
        while low > last and text[low - 1] in MAILBOX:
            low -= 1
        if low < at:
            found.append((low, 0, match.end()))
            last = match.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.groups())]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def regions(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of text that could hold personal data: digits and at signs with what is near them."""
    lower = text.lower()
    signs = SPELT if any(spelt in lower for spelt in ("dot", "[at]", "(at)")) else PLAIN
    start = end = 0
    for match in signs.finditer(text):
        at = match.start()
        if at >= end:
            if end:
                yield start, end
            low = max(0, at - NEAR)
            word = text.rfind(" ", max(0, low - NEAR), low) + 1
            start = max(end, word or low)
        end = min(at + NEAR, len(text))
    if end:
        yield start, end


Pieces = list[tuple[int, int, str]]
Candidate = tuple[int, int, int, tuple[str, ...]]


def _number_features(text: str, pieces: Pieces, i: int, j: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The kinds that pieces i to j may have as a number, with features of the whole span."""
    start, end = pieces[i][0], pieces[j][1]
    groups = [p[2] for p in pieces[i:j + 1] if p[2].isdigit()]
    digits = "".join(groups)
    if not 7 <= len(digits) <= 19 and not (len(groups) == 4 and len(digits) >= 4):
        return
    shape = re.sub("[0-9]+", lambda m: str(len(m[0])), text[start:end])
    inside = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    more = (i > 0 and pieces[i - 1][2].isdigit()) or (j + 1 < len(pieces) and pieces[j + 1][2].isdigit())
    bracket = text[start] == "(" or text[start:start + 2] == "+("
    plus = start > 0 and text[start - 1] in "+("
    common = ("any", f"inside={inside}", f"more={more}", f"cut={plus}", f"groups={min(len(groups), 6)}",
              f"signs={''.join(sorted(set(re.sub('[0-9]', '', text[start:end]))))}")
    if len(groups) == 4 and shape.count(".") == 3 and len(shape) == 7:
        yield 1, (*common, f"octets={all(len(g) < 4 and int(g) < 256 for g in groups)}")
    if 12 <= len(digits) <= 19 and "." not in shape and "(" not in shape and "+" not in shape:
        yield 2, (*common, f"luhn={passes_luhn(digits)}")
    if 7 <= len(digits) <= 15 and len(groups) < 8:
        yield 3, (*common, f"shape={shape}", f"digits={len(digits)}", f"bracket={bracket}",
                  f"tail={'-'.join(str(len(g)) for g in groups[-2:])}")


def _address_features(text: str, pieces: Pieces, i: int, at: int, j: int) -> tuple[str, ...]:
    start, end = pieces[i][0], pieces[j][1]
    left = start > 0 and text[start - 1] in MAILBOX
    right = end < len(text) and (text[end].isalnum() or text[end] == "-")
    dots = sum(p[2].lower() in (".", "dot") for p in pieces[at:j + 1])
    follows = j + 2 < len(pieces) and pieces[j + 1][2].lower() in (".", "dot", "[", "(") and pieces[j + 2][2].isalnum() \
        and (text[end] != " " or pieces[j + 1][2].lower() == "dot")
    return ("any", f"left={left}", f"right={right}", f"dots={min(dots, 3)}", f"follows={follows}",
            f"sign={pieces[at][2].lower()}", f"letters={pieces[j][2].isalpha()}", f"tail={min(len(pieces[j][2]), 5)}")


def candidates(text: str, pieces: Pieces) -> list[Candidate]:
    """(first piece, piece after the last, kind, features) of every span that may be personal data."""
    found: list[Candidate] = []
    for i, (_, _, piece) in enumerate(pieces):
        if piece.isdigit() or piece in "+(":
            last_end, size = None, 0
            for j in range(i, min(i + LONGEST, len(pieces))):
                start, end, part = pieces[j]
                size += len(part) * part.isdigit()
                if not (part.isdigit() or part in "+()-./") or last_end is not None and start - last_end > 1 or size > 19:
                    break
                last_end = end
                if part.isdigit():
                    found += [(i, j + 1, kind, features) for kind, features in _number_features(text, pieces, i, j)]
        elif piece == "@" or piece.lower() == "at":
            spelt, low, high = piece != "@", i - 1, i + 1
            if spelt and low >= 0 and high < len(pieces) and pieces[low][2] in "[(" and pieces[high][2] in "])":
                low, high = low - 1, high + 1
            ends, dotted, previous = [], False, None
            for j in range(high, min(high + LONGEST - 2, len(pieces))):
                start, end, part = pieces[j]
                gap = previous is not None and start > previous
                spelt_dot = part.lower() == "dot" or part in "[]()" or pieces[j - 1][2].lower() == "dot" or pieces[j - 1][2] in "])"
                if gap and not (spelt and spelt_dot) or not (part.isalnum() or part in "-." or spelt and spelt_dot):
                    break
                previous = end
                if part == "." or part.lower() == "dot":
                    dotted = True
                elif dotted and part.isalnum():
                    ends.append(j)
            for k in range(low, max(-1, i - LONGEST // 2), -1) if ends else ():
                if k < low and pieces[k][1] < pieces[k + 1][0] or not all(c in MAILBOX for c in pieces[k][2]):
                    break
                found += [(k, j + 1, 0, _address_features(text, pieces, k, i, j)) for j in ends if j - k < LONGEST]
    return found


class SpanField:
    """A semi-Markov conditional random field over pieces of text.

    A piece outside all spans scores nothing, so a span is chosen only for a positive score.
    """

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = {}

    def _score(self, kind: int, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, feature), 0.0) for feature in features)

    def _next_to(self, before: int, kind: int) -> float:
        return self.weights.get((kind, f"after={before}"), 0.0) if OTHER not in (before, kind) else 0.0

    def choose(self, text: str) -> list[tuple[int, int, int]]:
        """The best set of spans that do not overlap, as (start, kind, end)."""
        pieces = [(m.start(), m.end(), m[0]) for m in PIECE.finditer(text)]
        scored = [(i, j, kind, self._score(kind, features)) for i, j, kind, features in candidates(text, pieces)]
        chosen, group, reach = [], [], 0
        for span in sorted(span for span in scored if span[3] > 0):
            if span[0] > reach:
                chosen += self._best_of(group)
                group = []
            group.append(span)
            reach = max(reach, span[1])
        return [(pieces[i][0], kind, pieces[j - 1][1]) for i, j, kind in chosen + self._best_of(group)]

    def _best_of(self, spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
        """The best choice among spans that touch or overlap one another."""
        ending = defaultdict(list)
        for i, j, kind, score in spans:
            ending[j].append((i, kind, score))
        first, last = min((span[0] for span in spans), default=0), max(ending, default=0)
        # Per place and kind of what ends there: the best total, where it began and what came before.
        best = {first: {OTHER: (0.0, first, OTHER)}}
        for j in range(first + 1, last + 1):
            before = max(best[j - 1], key=lambda kind: best[j - 1][kind][0])
            best[j] = {OTHER: (best[j - 1][before][0], j - 1, before)}
            for i, kind, score in ending[j]:
                total, before = max((state[0] + self._next_to(b, kind) + score, b) for b, state in best[i].items())
                if kind not in best[j] or total > best[j][kind][0]:
                    best[j][kind] = (total, i, before)
        chosen, at = [], last
        kind = max(best[at], key=lambda k: best[at][k][0]) if spans else OTHER
        while at > first:
            _, start, before = best[at][kind]
            if kind != OTHER:
                chosen.append((start, at, kind))
            at, kind = start, before
        return chosen[::-1]

    def _steps(self, size: int, spans: list[Candidate]) -> list[list[tuple[int, int, float, int]]]:
        ending = [[(j - 1, OTHER, 0.0, -1)] for j in range(size + 1)]
        for n, (i, j, kind, features) in enumerate(spans):
            ending[j].append((i, kind, self._score(kind, features), n))
        return ending

    def gradient(self, size: int, spans: list[Candidate], truth: set[int]) -> dict[tuple[int, str], float]:
        """How the log-likelihood of the true spans, given by number, grows with each weight."""
        labels = range(OTHER + 1)
        ending = self._steps(size, spans)
        forward = [[0.0 if y == OTHER else -inf for y in labels]]
        for j in range(1, size + 1):
            row = [[] for _ in labels]
            for i, kind, score, _ in ending[j]:
                row[kind] += [forward[i][b] + self._next_to(b, kind) + score for b in labels]
            forward.append([_log_sum(parts) for parts in row])
        backward = [[-inf] * (OTHER + 1) for _ in range(size)] + [[0.0] * (OTHER + 1)]
        later = [[[] for _ in labels] for _ in range(size + 1)]
        whole = _log_sum(forward[size])
        slope: dict[tuple[int, str], float] = defaultdict(float)
        for j in range(size, 0, -1):
            if j < size:
                backward[j] = [_log_sum(parts) for parts in later[j]]
            for i, kind, score, n in ending[j]:
                for b in labels:
                    joint = self._next_to(b, kind) + score + backward[j][kind]
                    later[i][b].append(joint)
                    chance = exp(min(0.0, forward[i][b] + joint - whole)) if forward[i][b] > -inf else 0.0
                    if n >= 0 and chance > 1e-9:
                        for feature in spans[n][3]:
                            slope[kind, feature] -= chance
                        if b != OTHER:
                            slope[kind, f"after={b}"] -= chance
        chosen = sorted((spans[n] for n in truth), key=lambda span: span[0])
        for _, _, kind, features in chosen:
            for feature in features:
                slope[kind, feature] += 1
        for left, right in pairwise(chosen):
            if left[1] == right[0]:
                slope[right[2], f"after={left[2]}"] += 1
        return slope


def _log_sum(values: list[float]) -> float:
    top = max(values, default=-inf)
    return top if top == -inf else top + log(sum(exp(v - top) for v in values))


def _respelt(kind: int, found: str) -> list[str]:
    """Other ways in which people write the same data."""
    if kind == 0:
        name, _, domain = found.partition("@")
        return [f"{name} at {domain.replace('.', ' dot ')}", f"{name}[at]{domain.replace('.', '[dot]')}", f"{name} (at) {domain}"]
    if kind == 3:
        local = found[1:].partition(" ")[2]
        return [found[1:], "00" + found[1:], local, re.sub(r"[()]", "", local), re.sub(r"\D+", "-", local).strip("-")]
    return []


def training_examples(texts: list[str]) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Stretches of the texts with their true spans, as written and respelt."""
    for text in texts:
        truth = base_spans(text)
        for low, high in regions(text):
            part = text[low:high]
            inside = [(s - low, k, e - low) for s, k, e in truth if low <= s and e <= high]
            yield part, inside
            if len(inside) == 1:
                ((start, kind, end),) = inside
                for other in _respelt(kind, part[start:end]):
                    yield part[:start] + other + part[end:], [(start, kind, start + len(other))]
    for example in COUNTEREXAMPLES * (1 + len(texts) // 50):
        yield f"the {example} of", []


def train(texts: list[str], most_examples: int = 6_000, epochs: int = 3, rate: float = 0.5, seed: int = 0) -> SpanField:
    """Learn a field by stochastic gradient ascent; without a true span it stays empty and finds nothing."""
    field, lattices = SpanField(), []
    for text, truth in training_examples(texts):
        pieces = [(m.start(), m.end(), m[0]) for m in PIECE.finditer(text)]
        spans = candidates(text, pieces)
        known = {(pieces[i][0], kind, pieces[j - 1][1]): n for n, (i, j, kind, _) in enumerate(spans)}
        if spans and all(span in known for span in truth) and all(a[2] <= b[0] for a, b in pairwise(truth)):
            lattices.append((len(pieces), spans, {known[span] for span in truth}))
    if not any(truth for _, _, truth in lattices):
        return field
    random = np.random.default_rng(seed)
    lattices = [lattices[n] for n in random.permutation(len(lattices))[:most_examples]]
    seen: dict[tuple[int, str], float] = defaultdict(lambda: 1e-3)
    for n in np.concatenate([random.permutation(len(lattices)) for _ in range(epochs)]):
        for key, slope in field.gradient(*lattices[n]).items():
            seen[key] += slope * slope
            field.weights[key] = field.weights.get(key, 0.0) + rate * slope / seen[key] ** 0.5
    return field


def spans_of(text: str, field: SpanField) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, found by a pattern) of all personal data; patterns come before the field."""
    base = base_spans(text)
    added = []
    for low, high in regions(text):
        added += [(low + s, k, low + e) for s, k, e in field.choose(text[low:high])]
    spans = [(*span, True) for span in base]
    taken = sorted((s, e) for s, _, e in base)
    at = reach = 0
    for start, kind, end in added:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            spans.append((start, kind, end, False))
            reach = end
    return sorted(spans)


def _find(batches: Iterator[pa.RecordBatch], field: SpanField) -> Iterator[pa.RecordBatch]:
    names = ("start", "order", "end", "kind", "base")
    kind = pa.struct(zip(names, (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_())))
    for batch in batches:
        found = [[dict(zip(names, (s, k, e, KINDS[k], base))) for s, k, e, base in spans_of(text.as_py(), field)]
                 for text in batch.column("text")]
        yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(found, pa.list_(kind))})


def _sample(texts: DataFrame, size: int) -> list[str]:
    """About ``size`` different texts with an at sign or several digits, the same ones each time.

    They are chosen by hash where they lie, so little more than the sample is ever moved.
    """
    marked = texts.filter(F.col("text").rlike("@|[0-9][0-9 ().-]{5}")).select("text")
    share = (size << 40) // max(size, marked.count())
    chosen = marked.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share).distinct()
    return [row["text"] for row in chosen.orderBy(F.xxhash64("text"), "text").limit(size).collect()]


def personal_data(docs: DataFrame, sample_documents: int = 1_000, sample_characters: int = 20_000,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and its ``spans``, by start and then kind.

    A span has ``start`` and ``end`` in code points, ``kind``, its number ``order`` and
    ``base``, which tells whether a fixed pattern found it; those of one kind never overlap,
    and those that the field adds overlap nothing. The field learns from at most
    ``sample_documents`` texts of up to ``sample_characters`` that hold an at sign or several
    digits. Null and empty texts have no spans. A repeated row returns as often as it came; a
    null id stays null. Other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), whole_text(f"`{text_column}`").alias("text"))
    field = train(_sample(texts.filter(F.length("text") <= sample_characters), sample_documents))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return texts.mapInArrow(partial(_find, field=field), schema).withColumnRenamed("id", id_column)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(documents(spark, path))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
