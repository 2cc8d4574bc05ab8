"""How far the sources of each language differ in their choice of words.

Texts that are equal within a language are collapsed to one, with the number of copies that
each source holds, so a text is split into terms once however often it was copied. Its terms
then count once for every copy, in the counts and in the number of documents alike.

Two sources are compared over all kept terms, but most of those occur in neither. A pair's sum
therefore starts from what it would be if no term were shared, which needs only how often each
count occurs in a source, and is corrected for the terms that both sources hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.llm.common import documents, saved, whole_text
from concourse.llm.exact_dedup import mark_possible_repeats, repeat_filter
from concourse.session import bounded_broadcast

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
HELD_TERMS = 400_000
TERM_ROWS = "lang string, source string, term string, count bigint, docs bigint"
# Bytes of a term stay, A-Z in lower case; all other ASCII becomes a blank.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies``: its number in each source; one row per text and language.

    Texts that occur once stay where they are. Of the others one copy is kept, and the copies
    are counted before they meet it.
    """
    rows = docs.select(*(whole_text(f"`{name}`").alias(name) for name in ("lang", "source", "text"))) \
        .withColumn("digest", F.sha2(F.concat("lang", F.lit("\0"), "text"), 256))
    marked = mark_possible_repeats(rows, "digest", *repeat_filter(rows.select("digest"), "digest"), "maybe")
    single = marked.filter(~F.col("maybe")).select(
        "lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("copies"))
    several = marked.filter("maybe").drop("maybe")
    copies = several.groupBy("digest", "source").agg(F.count("*").alias("n")) \
        .groupBy("digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    first = several.withColumn("rank", F.row_number().over(Window.partitionBy("digest").orderBy("digest"))) \
        .filter("rank = 1")
    return single.unionAll(first.join(copies, "digest").select("lang", "text", "copies"))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts and document counts by language and source, summed over many texts at a time."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(list(terms), pa.binary()).cast(pa.string()), "count": pa.array(terms.values(), pa.int64()),
                "docs": pa.array([docs[lang, source][term] for term in terms], pa.int64())})
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(name).to_pylist() for name in ("lang", "text", "copies"))):
            terms = text.translate(TERM_BYTES).split()
            once = set(terms)
            for part in copies:
                key, n = (lang, part["source"]), part["n"]
                if n == 1:
                    counts[key].update(terms)
                    docs[key].update(once)
                else:
                    for term, found in Counter(terms).items():
                        counts[key][term] += n * found
                        docs[key][term] += n
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in parts of a billion; decimals keep very large counts exact."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 as decimal(28, 0))) div ({total} + 2 * {terms})")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language, both ways round."""
    a = groups.select("lang", F.col("source").alias("a"), F.col("absent").alias("a0"), F.col("held").alias("ma"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("b0"), F.col("held").alias("mb"))
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n")).withColumnRenamed("source", "a")
    alone = levels.join(bounded_broadcast(b), "lang").filter("a != b").groupBy("lang", "a", "b") \
        .agg(F.sum(F.col("n") * _gap("p", "b0")).alias("value"))
    either_way = alone.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value")
    neither = a.join(bounded_broadcast(b), "lang").filter("a < b") \
        .select("lang", "a", "b", F.when(F.col("terms") > 0, (F.col("terms") - F.col("ma") - F.col("mb")) * _gap("a0", "b0"))
                .otherwise(0).alias("value"))
    left = shares.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("pa"), F.col("absent").alias("a0"))
    right = shares.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("pb"), F.col("absent").alias("b0"))
    shared = left.join(right, ["lang", "term"]).filter("a < b").groupBy("lang", "a", "b") \
        .agg(F.sum(_gap("pa", "pb") - _gap("pa", "b0") - _gap("a0", "pb") + _gap("a0", "b0")).alias("value"))
    sums = either_way.unionByName(neither).unionByName(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return sums.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value") \
        .select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked comparisons of each source with the other sources and with its language.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    every other source of the language, the most different first; part ``term`` the
    ``top_terms`` terms that the source uses more than its language does. A term is a run of
    ASCII letters and other characters beyond ASCII; those in at least ``least_documents``
    documents of the language are kept. Null languages, sources and texts count as empty ones.
    A repeated row counts as often as it came. A source without terms is compared too; a
    language with one source has no pairs, and an empty table gives no rows. Other columns are
    not read.
    """
    texts = collapsed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    terms = saved(texts.mapInArrow(count_terms, TERM_ROWS).groupBy("lang", "source", "term")
                  .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "source_terms")
    common = saved(terms.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"))
                   .filter(F.col("docs") >= least_documents).drop("docs"), "common_terms")
    kept = saved(terms.drop("docs").join(common, ["lang", "term"]), "kept_terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.count("*").alias("held"), F.sum("count").alias("size"))
    present = docs.select(*(whole_text(f"`{name}`").alias(name) for name in ("lang", "source"))).distinct()
    groups = saved(present.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
                   .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "size", "terms"))), "source_sizes")
    shares = kept.join(bounded_broadcast(groups), ["lang", "source"]) \
        .select("lang", "source", "term", "absent", _share("count", "size", "terms").alias("p"),
                _share("total", "lang_size", "terms").alias("q"))
    telling = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                            _gap("p", "q").alias("value"))
    pairs = _pair_sums(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms) \
        .unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def divergence_report(spark: SparkSession, path: str) -> DataFrame:
    """The sources of all documents, compared by their words."""
    return source_divergence(documents(spark, path))
