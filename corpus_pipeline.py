"""A training corpus from raw documents: five stages, each on what the one before kept.

``run`` applies the stages to the documents table. Every stage but the last returns the
columns of documents; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concourse.llm.common import documents, packed_row, saved, without_ids
from concourse.llm.exact_dedup import without_exact_duplicates
from concourse.llm.jaccard_join import near_duplicate_groups
from concourse.llm.mixing import WEIGHTS, length_domain, mix_to_weights, word_count
from concourse.llm.quality_classifier import is_held_out, score_quality
from concourse.llm.sentencepiece_codec import piece_ids

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; held-out labels stay unseen, to judge it by."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").filter(~is_held_out())
    scores = score_quality(docs, labels)
    return without_ids(docs, saved(scores.filter(scores.score < LEAST_QUALITY).select("doc_id"), "rejected"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exactly repeated text."""
    return without_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicate_groups(docs)
    return without_ids(docs, saved(groups.filter("doc_id != component_id").select("doc_id"), "near_duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights of domains, languages and sources, each at most once."""
    packed = docs.select(packed_row(docs), "doc_id", length_domain().alias("domain"), "lang", "source")
    mixed = mix_to_weights(packed, ("domain", "lang", "source"), WEIGHTS, max_epochs=1, tokens=word_count("row.text"))
    return mixed.select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the SentencePiece ids."""
    return piece_ids(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix_sources),
    ("SentencePiece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet before the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
