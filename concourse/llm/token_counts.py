"""Token counts of a document's fields and sections.

Tokens depend on what stands before them, so each document is encoded once, as a whole. The
tokens' character spans are then matched with the spans of its sections. The rule for a
token that crosses a border is that it belongs to the section which holds its first
character. Counts of all sections therefore add up to the document's own.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import documents, whole_text

#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of blanks this long is encoded apart: the split pattern would try each of its ends.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{5000,}")
OUTPUT = "field string, section int, start int, end int, n_tokens long"


def load_encoding(ranks: bytes, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding from the lines of a rank file: a token in base64 and its rank."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=split_pattern, special_tokens={},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in lines})


def encode_text(text: str, encoding: tiktoken.Encoding, unsplit: tiktoken.Encoding) -> list[int]:
    """The ids of a whole text, however many blanks follow one another.

    Of a run of blanks the split pattern makes one piece, but leaves the last blank to the
    word behind it. A very long piece goes to ``unsplit``, the same encoding without a pattern.
    """
    ids, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()]) + unsplit.encode_ordinary(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def section_counts(parts: Sequence[str], encoding: tiktoken.Encoding, widths: np.ndarray,
                   unsplit: tiktoken.Encoding) -> list[tuple]:
    """(field, section, start, end, tokens) for the lines of each part of one document.

    The parts are encoded together, each ended by a line break if another follows. Starts
    and ends are characters of the joined text; a section owns the line break at its end.
    """
    text = "\n".join(parts)
    if not text:
        return [(0, 0, 0, 0, 0)]
    raw = np.frombuffer(text.encode(), np.uint8)
    characters = np.cumsum((raw & 0xC0) != 0x80) - 1
    ids = np.asarray(encode_text(text, encoding, unsplit))
    first = characters[np.cumsum(widths[ids]) - widths[ids]]
    breaks = characters[np.flatnonzero(raw == 10)] + 1
    opens = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
    starts = np.union1d(opens, breaks[breaks < len(text)])  # an empty last part begins at the text's end
    ends = np.append(starts[1:], len(text))
    counts = np.bincount(np.searchsorted(starts, first, "right") - 1, minlength=len(starts))
    fields = np.searchsorted(opens, starts, "right") - 1
    within = np.arange(len(starts)) - np.searchsorted(fields, fields, "left")
    return list(zip(fields.tolist(), within.tolist(), starts.tolist(), ends.tolist(), counts.tolist()))


def token_counts(docs: DataFrame, ranks: bytes, fields: Sequence[str] = ("text",), id_column: str = "doc_id") -> DataFrame:
    """One row per line of each field: id, ``field``, ``section``, ``start``, ``end``, ``n_tokens``.

    Null fields count as empty; a document without any text has one section without tokens.
    Repeated rows return as often as they came. Columns other than the fields are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)
    names = list(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, unsplit = load_encoding(held.value), load_encoding(held.value, r"(?s:.+)")
        widths = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        for batch in batches:
            found = [section_counts([part.as_py() for part in parts], encoding, widths, unsplit)
                     for parts in zip(*batch.columns[1:])]
            rows = np.repeat(np.arange(len(found)), [len(sections) for sections in found])
            columns = list(zip(*(section for sections in found for section in sections))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([names[i] for i in columns[0]], pa.string()),
                 *(pa.array(column, pa.int32()) for column in columns[1:4]), pa.array(columns[4], pa.int64())],
                ["id", "field", "section", "start", "end", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("id"), *(whole_text(f"`{name}`").alias(f"f{i}") for i, name in enumerate(names)))
    return texts.mapInArrow(count, f"id {docs.schema[id_column].dataType.simpleString()}, {OUTPUT}") \
        .withColumnRenamed("id", id_column)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one named by $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def section_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts(documents(spark, path), read_vocabulary("byte_bpe_50k.tiktoken"))
