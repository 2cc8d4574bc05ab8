"""SentencePiece BPE ids of whole texts, from a table of each prefix's last token.

Merging pairs by their score gives every prefix of a text one encoding. Its last token can
be found without merging: of the vocabulary's pieces that end there, exactly one is
compatible with the last token of the shorter prefix before it. Two tokens are compatible
when merging their joined text would never cross the border between them. An automaton
lists the pieces that end at each character; the ids are read from the table backwards.

No piece has a word mark after another character, so words are encoded one by one and
frequent ones are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import documents, whole_text
from concourse.llm.token_counts import read_vocabulary

MARK = "▁"
NEVER = float("inf")
CACHED_WORDS = 200_000


class PrefixEncoder:
    """Encodes texts to the ids that the SentencePiece library gives for the same model."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:-1], 16): i for i in pieces if library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        plain = [i for i in pieces if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.order = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.spines: dict[str, tuple] = {}
        self.others: dict[str, tuple] = {}
        self.words: dict[str, list[int]] = {}
        by_word = not any(MARK in piece.lstrip(MARK) for piece in self.ids)
        self.split = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+" if by_word else "(?s).+").findall
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self._spine(piece) is not None:
                self.automaton.add_word(piece, (piece, len(piece), [self.ids[piece]], {}))
        self.automaton.make_automaton()
        self.start = ("", 0, [], dict.fromkeys(self.automaton, True))

    def _spine(self, piece: str) -> tuple | None:
        """The parts of a piece that touch its ends while it is merged, until when each lasts.

        None if merging its characters does not give the piece.
        """
        if piece not in self.spines:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                turn, at = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if turn == NEVER:
                    break
                if at == 0:
                    first.append((parts[0], turn))
                if at == len(parts) - 2:
                    last.append((parts[-1], turn))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = [(piece, NEVER)]
            self.spines[piece] = (first + whole, last + whole) if len(parts) == 1 else None
        return self.spines[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """No merge crosses the border: each would come after one of its parts is gone.

        Of equal scores the merge further left comes first.
        """
        order = self.order
        for a, a_ends in self._spine(left)[1]:
            for b, b_ends in self._spine(right)[0]:
                turn = order.get(a + b)
                if turn is not None and turn < a_ends and turn <= b_ends:
                    return False
        return True

    def _word(self, word: str) -> list[int]:
        """Fills the prefix table from left to right and reads it from right to left.

        A prefix's entry is its last token: text, length, ids, and what may follow it.
        """
        table = [self.start]
        done = 0
        for end, token in self.automaton.iter(word):
            if end < done:
                continue
            while end > done:  # characters without a piece
                table.append(self._character(word[done]))
                done += 1
            before = table[end + 1 - token[1]]
            fits = before[3].get(token[0])
            if fits is None:
                fits = before[3][token[0]] = self._compatible(before[0], token[0])
            if fits:
                table.append(token)
                done += 1
        table += map(self._character, word[done:])
        at, tokens = len(word), []
        while at:
            token = table[at]
            tokens.append(token[2])
            at -= token[1]
        return [i for ids in reversed(tokens) for i in ids]

    def _character(self, character: str) -> tuple:
        if character not in self.others:
            self.others[character] = (character, 1, [self.bytes[b] for b in character.encode()], {})
        return self.others[character]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        words = self.words
        for word in self.split(self.library.normalize(text)):
            found = words.get(word)
            if found is None:
                found = self._word(word)
                if len(words) < CACHED_WORDS:
                    words[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PrefixEncoder:
    """The encoder of this process; later tasks of a worker find its words remembered."""
    return PrefixEncoder(model)


def encode_and_decode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, its token ``ids`` and the text ``decoded`` from them.

    Null texts are empty and have no ids. Repeated rows return as often as they came. Other
    columns are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(held.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    texts = docs.select(F.col(id_column).alias("id"), whole_text(f"`{text_column}`").alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, ids array<int>, decoded string"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def piece_ids(docs: DataFrame) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document."""
    coded = encode_and_decode(docs, read_vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, path: str) -> DataFrame:
    """``piece_ids`` of all documents."""
    return piece_ids(documents(spark, path))
