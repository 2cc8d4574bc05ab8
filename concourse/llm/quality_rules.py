"""Quality rules: plain text statistics and a likelihood ratio against trusted documents.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets are counted, one from the trusted documents and one from the whole corpus, in which
each language weighs as much as among the trusted ones. A document's score is the mean log
ratio of the two over its own words and pairs: text that the trusted documents rarely
contain scores low, whatever its length or language. Every document above one fixed score
stays; nothing is drawn at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import computed_once, documents, ngram_hashes, packed_row, saved, whole_text, words
from concourse.session import bounded_broadcast

BUCKETS = 1 << 14
LEAST_SCORE = -0.05
PRIOR = 10  # n-grams of a bucket that count as seen and expected alike, so that rare ones say little
SYMBOLS = "#*$%&|<>"


def hashed_ngrams(tokens: str) -> Column:
    """The buckets of all words and of all pairs of neighbours."""
    word = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)))
    pair = F.transform(F.when(F.size(tokens) > 1, ngram_hashes(tokens, 2)).otherwise(F.array().cast("array<long>")),
                       lambda h: F.pmod(h, F.lit(BUCKETS)))
    return F.concat(word, pair)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      language_column: str = "lang") -> list[float]:
    """log(trusted / expected) for each bucket; both counts start at ``PRIOR``.

    A bucket's expected count is what the trusted documents would hold if each language's
    were drawn at random from that language. So a language with few trusted documents, or
    none, scores near 0 instead of low. Nulls are a language of their own.

    All documents are counted. Partial aggregation leaves one row a language, bucket and
    task, and the driver gets at most ``BUCKETS`` rows at any input size.
    """
    marks = bounded_broadcast(trusted.select(F.col(id_column).alias("id")).distinct().withColumn("good", F.lit(1)))
    tokens = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                         words(whole_text(text_column)).alias("w")).join(marks, "id", "left")
    counts = saved(tokens.select("lang", "good", F.explode(hashed_ngrams("w")).alias("bucket"))
                   .groupBy("lang", "bucket").agg(F.count("*").alias("corpus"), F.count("good").alias("trusted")), "ngram_counts")
    shares = counts.groupBy(F.col("lang").alias("of")).agg((F.sum("trusted") / F.sum("corpus")).alias("share"))
    expected = counts.join(bounded_broadcast(shares), F.col("lang").eqNullSafe(F.col("of"))) \
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.collect_list(F.col("corpus") * F.col("share")).alias("parts"))
    # Sorted, so that the sum is the same to the last digit in every run.
    total = F.aggregate(F.sort_array("parts"), F.lit(0.0), lambda sum_, part: sum_ + part)
    ratios = [0.0] * BUCKETS
    for bucket, ratio in expected.select("bucket", F.log((F.col("trusted") + PRIOR) / (total + PRIOR))).collect():
        ratios[bucket] = ratio
    return ratios


def _repeated_words(ranked: str) -> Column:
    """Words covered by three-word windows that occur at least twice.

    ``ranked`` has the windows' hashes and places in order, so equal ones are neighbours.
    Each place then covers three words, or fewer where the next one begins sooner.
    """
    def neighbours(values: Column, combine) -> Column:
        return F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), combine)

    equal = neighbours(F.col(ranked), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    covered = neighbours(places, lambda at, following: F.least(F.lit(3), F.coalesce(following - at, F.lit(3))))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long")


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` with all columns of a document, its words ``w`` and the counts of the rules."""
    text = whole_text(f"`{text_column}`")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = computed_once(docs.select(packed_row(docs), text.alias("t"), words(text).alias("w"), lines.alias("lines")))
    counted = split.select(
        "row", "w", F.size("w").cast("long").alias("n_words"), F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.char_length("t") - F.char_length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        ngram_hashes("w", 3).alias("windows"))
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    several = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_ = computed_once(computed_once(counted).withColumn("ranked", F.when(several, ranked)).drop("windows"))
    return sorted_.withColumn("n_repeat_words", F.coalesce(_repeated_words("ranked"), F.lit(0).cast("long"))).drop("ranked")


def judge(docs: DataFrame, ratios: list[float], least: float = LEAST_SCORE, text_column: str = "text") -> DataFrame:
    """``row``, the counts, ``base_failed``, ``score`` and ``kept`` for every document.

    A text without words scores 0 and fails the base rules, as does a null text. Repeated
    rows get equal verdicts. Only the text is read; all columns stay inside ``row``.
    """
    packed = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    counted = computed_once(text_statistics(docs, text_column).withColumn("ngrams", hashed_ngrams("w")))
    total = F.aggregate("ngrams", F.lit(0.0), lambda sum_, bucket: sum_ + F.get(packed, bucket.cast("int")))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.withColumn("score", total / F.greatest(F.size("ngrams"), F.lit(1))).drop("w", "ngrams") \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The counts and the verdict for every document, with good labelled ones as trusted."""
    docs = documents(spark, path)
    trusted = spark.read.parquet(f"{path.rstrip('/')}/labels.parquet").filter("quality = 1")
    return judge(docs.select("doc_id", "text"), likelihood_ratios(docs, trusted)) \
        .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "kept", "score")
