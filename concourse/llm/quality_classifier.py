"""A quality classifier of averaged subword vectors.

Each word stands for itself and for its character n-grams, which are hashed to rows of one
table of learned vectors. A word that follows itself, as in "very very", stands for one more
row instead. A document is the mean of its vectors, and a softmax layer turns that mean into the chance of each label.
Numpy trains table and layer together by stochastic gradient descent, on a bounded sample
of labelled documents.

The layer is linear, so for scoring each table row shrinks to one number: its share in the
difference between the two labels. That list, a fixed megabyte, is all that tasks need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import documents, saved, whole_text
from concourse.session import bounded_broadcast

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4)
AGAIN = BUCKETS - 1
CACHED_WORDS = 300_000


def word_features(word: bytes) -> list[int]:
    """The hashes of a word and of its character n-grams, with < and > as its ends."""
    marked = f"<{word.decode()}>"
    parts = {marked} | {marked[i:i + n] for n in GRAM_SIZES for i in range(len(marked) - n + 1)}
    return [crc32(part.encode()) % BUCKETS for part in parts]


def text_bag(text: str, features: Callable[[bytes], list[int]] = word_features) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words of a text and how often each occurs.

    Words end at ASCII blanks. A word that follows itself has only the one shared feature.
    """
    tokens = text.encode().split()
    found = [f for last, word in zip([None, *tokens], tokens) for f in ([AGAIN] if word == last else features(word))]
    return np.unique(np.array(found, np.int32), return_counts=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], dimensions: int = 16, epochs: int = 6, rate: float = 0.2,
          seed: int = 0) -> np.ndarray:
    """Learn from the features of texts; returns each bucket's share in the score's logit.

    The last entry is the layer's bias. Both labels weigh the same, however rare one is.
    With one label only, or no text, every score is the share of label 1.
    """
    random = np.random.default_rng(seed)
    target = np.asarray(labels, dtype=np.int64)
    share = np.bincount(target, minlength=2) / max(1, len(target))
    if share.min() == 0:
        return np.append(np.zeros(BUCKETS, np.float32), np.float32(20 * (share[1] - share[0])))
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    seen, seen_layer = np.full(BUCKETS, 1e-8, np.float32), 1e-8
    for at in np.concatenate([random.permutation(len(bags)) for _ in range(epochs)]):
        rows, counts = bags[at]
        if not len(rows):
            continue
        part = (counts / counts.sum()).astype(np.float32)
        mean = part @ vectors[rows]
        logits = layer @ mean + bias
        chance = np.exp(logits - logits.max())
        error = chance / chance.sum()
        error[target[at]] -= 1
        error *= 0.5 / share[target[at]]
        pull, push = error @ layer, np.outer(error, mean)
        seen_layer += float((push ** 2).sum())
        layer -= rate * push / seen_layer ** 0.5
        bias -= rate * 0.1 * error
        seen[rows] += part ** 2 * float(pull @ pull)
        vectors[rows] -= rate * np.outer(part / np.sqrt(seen[rows]), pull)
    return np.append(vectors @ (layer[1] - layer[0]), bias[1] - bias[0]).astype(np.float32)


def score_batches(batches: Iterator[pd.DataFrame], shares: np.ndarray) -> Iterator[pd.DataFrame]:
    """Adds ``score`` to batches of (``doc_id``, ``text``), over whole texts.

    The sum of a word's shares is kept for later texts, for a bounded number of words.
    """
    known: dict[bytes, tuple[float, int]] = {}
    again, bias = float(shares[AGAIN]), float(shares[-1])

    def logit(text: str | None) -> float:
        total, count, last = 0.0, 0, None
        for word in (text or "").encode().split():
            if word == last:
                total += again
                count += 1
                continue
            last = word
            found = known.get(word)
            if found is None:
                rows = word_features(word)
                found = float(shares[rows].sum()), len(rows)
                if len(known) < CACHED_WORDS:
                    known[word] = found
            total += found[0]
            count += found[1]
        return total / max(1, count) + bias

    for batch in batches:
        logits = np.clip(np.array([logit(text) for text in batch["text"]], dtype=float), -30, 30)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-logits))})


def labelled_bags(docs: DataFrame, labels: DataFrame, sample_documents: int) -> DataFrame:
    """``features``, ``counts`` and ``quality`` of a fixed random choice of labelled documents.

    Whole texts are read. Each becomes its features where it lies, so a very long one brings
    no more than the table of features has rows.
    """
    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = lru_cache(CACHED_WORDS)(word_features)
        for batch in batches:
            found = [text_bag(text, features) for text in batch.pop("text")]
            yield batch.assign(features=[bag[0] for bag in found], counts=[bag[1] for bag in found])

    chosen = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    texts = docs.select("doc_id", whole_text().alias("text")).join(bounded_broadcast(chosen), "doc_id")
    schema = texts.select("doc_id", "quality").withColumns({name: F.array().cast("array<bigint>") for name in ("features", "counts")})
    return saved(texts.select("doc_id", "quality", "text").mapInPandas(bags, schema.schema), "labelled_features").orderBy("doc_id")


def score_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = 2_000) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a document has ``quality`` 1.

    ``labels`` has ``doc_id`` and ``quality``; at most ``sample_documents`` of its rows are
    learned from, each with its whole text. Null and empty texts score by the layer's bias
    alone. A repeated row returns as often as it came. Only the text is scored; other columns
    are not read.
    """
    sample = labelled_bags(docs, labels, sample_documents).collect()
    shares = train([(np.array(row["features"], np.int64), np.array(row["counts"])) for row in sample],
                   [row["quality"] for row in sample])
    held = docs.sparkSession.sparkContext.broadcast(shares)
    schema = docs.select("doc_id").withColumn("score", F.lit(0.0)).schema
    return docs.select("doc_id", "text").mapInPandas(lambda batches: score_batches(batches, held.value), schema)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones not held out."""
    labels = spark.read.parquet(f"{path.rstrip('/')}/labels.parquet").filter(~is_held_out())
    scored = score_quality(documents(spark, path), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
