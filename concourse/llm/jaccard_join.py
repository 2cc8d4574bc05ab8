"""Near duplicates: documents whose word-shingle sets have a high Jaccard similarity.

The join is exact and size-aware. Write n for the size of a set and ``need(n)`` for the
smallest overlap a partner can have with it, so at most ``n - need(n)`` members are missing
from a partner.

1. Sets are compared by signature first; equal sets act as one from here on.
2. A cheap sieve orders all shingles by hash. Two similar sets share several of the lowest
   shingles of both, so a set whose lowest shingles occur nowhere else has no partner. Most
   documents leave here, after a shuffle of a sixth of their shingles.
3. For the rest, shingles held by one set only are set aside, and the others are ordered
   from rare to common.
4. Small sets enumerate the subsets that remain after deleting the few members that a
   partner may lack; similar sets meet in an equal subset. Larger sets are found by
   scanning the inverted lists of their rarest shingles. The boundary between small and
   large is the one with the least total of subsets and list entries.
5. A subset or list held by many sets is never expanded into all pairs. Its member with
   the fewest missing shingles is compared with every other member, then leaves the list;
   members that can reach no other group any more leave too. What remains after some such
   passes is compared pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.llm.common import ascii_lower, documents, ngram_hashes, saved, whole_text, words
from concourse.llm.components import connected_components
from concourse.session import bounded_broadcast

MAX_DELETIONS = 2
PIVOT_PASSES = 2


def shingle_sets(docs: DataFrame, size: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``shingles``: the sorted 64-bit hashes of the distinct word shingles.

    A text with fewer words than ``size`` has one shingle, its whole sequence; a text
    without words has none.
    """
    split = docs.select(F.col(id_column).alias("id"), words(ascii_lower(whole_text(text_column))).alias("w"))
    return split.select("id", F.sort_array(F.array_distinct(ngram_hashes("w", size))).alias("shingles"))


def _need(n: Column, percent: int) -> Column:
    """The smallest overlap that a set of n members has with any similar set."""
    return F.floor((n * percent + 99) / 100)


def _shared_minimum(n: Column, percent: int) -> Column:
    """How many of the lowest shingles two similar sets of about this size must share."""
    return F.floor(n * (100 - percent) / 200) + 1


def _sieve(lowest: DataFrame, percent: int) -> DataFrame:
    """The sets of which enough of the lowest shingles occur in another set."""
    postings = lowest.select("id", "n", F.explode("lowest").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    enough = postings.join(shared, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("found"),
                                                                             F.first("n").alias("n"))
    return enough.filter(F.col("found") >= _shared_minimum(_need(F.col("n"), percent), percent)).select("id")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """``id``, ``n`` and ``shared``: the shingles found in other sets too, rare ones first."""
    postings = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().filter("count > 1")
    ordered = postings.join(counts, "shingle").groupBy("id", "n") \
        .agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("ranked"))
    return ordered.filter(F.size("ranked") >= _need(F.col("n"), percent)) \
        .select("id", "n", F.col("ranked.shingle").alias("shared"),
                F.aggregate("ranked", F.lit(0).cast("long"), lambda total, r: total + r["count"]).alias("cost"))


def _subsets(sets: DataFrame, percent: int) -> DataFrame:
    """Every subset that is left after deleting as many members as a partner may lack."""
    whole = sets.withColumn("whole", F.aggregate("shared", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))) \
        .withColumn("lone", F.col("n") - F.size("shared"))

    def entry(key: Column, deleted: int) -> Column:
        return F.struct(key.alias("key"), (F.col("lone") + deleted).alias("skipped"))

    one = F.transform("shared", lambda x: entry(F.col("whole").bitwiseXOR(x), 1))
    two = F.flatten(F.transform("shared", lambda x, i: F.transform(
        F.slice("shared", i + 2, F.size("shared")), lambda y: entry(F.col("whole").bitwiseXOR(x).bitwiseXOR(y), 2))))
    slack = F.col("n") - _need(F.col("n"), percent)
    entries = F.concat(F.array(entry(F.col("whole"), 0)), one, two)
    return whole.select("id", "n", F.explode(F.filter(entries, lambda e: e["skipped"] <= slack)).alias("e")) \
        .select(F.struct(F.lit("subset").alias("kind"), F.col("e.key").alias("key")).alias("list"), "id", "n",
                F.col("e.skipped").cast("int").alias("skipped"))


def _inverted_lists(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Inverted lists of the rarest shingles; only lists that hold a large set are kept."""
    reach = F.col("n") - _need(F.col("n"), percent) + 1 - (F.col("n") - F.size("shared"))
    rows = sets.select("id", "n", F.size("shared").alias("m"),
                       F.posexplode(F.slice("shared", F.lit(1), reach.cast("int"))).alias("at", "shingle")) \
        .select(F.struct(F.lit("shingle").alias("kind"), F.col("shingle").alias("key")).alias("list"), "id", "n",
                (F.col("n") - F.col("m") + F.col("at")).cast("int").alias("skipped"))
    scanned = rows.groupBy("list").agg(F.max("n").alias("largest"), F.count("*").alias("held")) \
        .filter((F.col("largest") > boundary) & (F.col("held") > 1)).select("list")
    return rows.join(scanned, "list", "left_semi")


def size_boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating subsets costs least, from the measured costs.

    Reads one row of sums for each size whose sets may lack at most two members.
    """
    most = 100 * (MAX_DELETIONS + 1) // (100 - percent)
    by_size = sets.filter(F.col("n") < most).groupBy("n").agg(F.count("*").alias("held"), F.sum("cost").alias("scan")) \
        .orderBy("n").collect()
    best, boundary, total = 0, 0, 0
    for row in by_size:
        slack = row["n"] - -(-row["n"] * percent // 100)
        subsets = 1 + (slack > 0) * row["n"] + (slack > 1) * row["n"] * (row["n"] - 1) // 2
        total += row["held"] * subsets - row["scan"]
        if total <= best:
            best, boundary = total, row["n"]
    return boundary


def _may_link(percent: int, left: str, right: str) -> Column:
    """An upper bound of the overlap, from the members already skipped, still suffices."""
    overlap = F.least(F.col(f"{left}.n") - F.col(f"{left}.skipped"), F.col(f"{right}.n") - F.col(f"{right}.skipped"))
    return overlap * (100 + percent) >= (F.col(f"{left}.n") + F.col(f"{right}.n")) * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""
    a = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"))
    b = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.distinct().join(a, "a").join(b, "b") \
        .filter(common * 100 >= (F.col("na") + F.col("nb") - common) * percent).select("a", "b")


def _grouped(lists: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Adds ``root``, the group that a set belongs to so far."""
    if roots is None:
        return lists.withColumn("root", F.col("id"))
    return lists.drop("root").join(roots.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("root", F.coalesce("root", "id")).select("list", "id", "n", "skipped", "root")


def _open(lists: DataFrame, percent: int) -> DataFrame:
    """The list entries that may still link to a member of another group."""
    first = lists.groupBy("list").agg(F.min(F.struct("skipped", "root")).alias("first"))
    joined = lists.join(first, "list")
    second = joined.filter("root != first.root").groupBy("list").agg(F.min("skipped").alias("second"))
    nearest = F.when(F.col("root") == F.col("first.root"), F.col("second")).otherwise(F.col("first.skipped"))
    return joined.join(second, "list") \
        .filter((F.col("n") - F.col("skipped")) * 100 >= (F.col("n") + nearest) * percent) \
        .select(lists.columns)


def _links(sets: DataFrame, lists: DataFrame, percent: int) -> DataFrame | None:
    """``node``, ``root`` of all sets linked to a smaller one."""
    links: list[DataFrame] = []
    roots = None
    for turn in range(PIVOT_PASSES + 1):
        lists = saved(_open(_grouped(lists, roots), percent), "open_lists")
        if lists.isEmpty():
            break
        if turn < PIVOT_PASSES:
            pivots = lists.groupBy("list").agg(F.min(F.struct("skipped", "id", "n", "root")).alias("p")) \
                .select("list", "p.*")
            pairs = lists.alias("x").join(pivots.alias("p"), "list") \
                .filter((F.col("x.root") != F.col("p.root")) & _may_link(percent, "x", "p"))
            pairs = pairs.select(F.least("x.id", "p.id").alias("a"), F.greatest("x.id", "p.id").alias("b"))
            lists = lists.join(pivots.select("list", "id"), ["list", "id"], "left_anti")
        else:
            pairs = lists.alias("x").join(lists.alias("y"), "list") \
                .filter((F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
                        & _may_link(percent, "x", "y")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        links.append(saved(_similar(pairs, sets, percent), "similar_pairs"))
        roots = connected_components(reduce(DataFrame.union, links))
    return roots


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their ``size``-word shingle sets is
    at least ``percent`` / 100; ``component_id`` is the smallest id reachable by links.
    Null and blank texts have no shingles and link with nothing. A repeated row returns as
    often as it came. A row without an id takes the ``component_id`` of the rows with an
    equal set, or null if none has an id. Other columns are not read.
    """
    slack = F.col("n") - _need(F.col("n"), percent)
    signed = shingle_sets(docs, size, id_column, text_column).withColumn("n", F.size("shingles"))
    signed = saved(signed.select(
        "id", "n", F.struct(F.xxhash64("shingles").alias("x"), F.hash("shingles").alias("h"), "n").alias("signature"),
        F.slice("shingles", F.lit(1), (slack + _shared_minimum(F.col("n"), percent)).cast("int")).alias("lowest")),
        "shingle_signatures")
    firsts = saved(signed.filter("n > 0").groupBy("signature").agg(F.min("id").alias("id")).filter("id is not null"),
                   "distinct_sets")
    lowest = signed.join(firsts.hint("shuffle_hash"), ["id", "signature"], "left_semi")
    for _ in range(2):
        left = saved(_sieve(lowest, percent), "sieved_sets")
        lowest = lowest.join(bounded_broadcast(left), "id", "left_semi")
    texts = docs.join(bounded_broadcast(left.withColumnRenamed("id", id_column)), id_column, "left_semi")
    shingled = saved(shingle_sets(texts, size, id_column, text_column), "candidate_shingles")
    sets = saved(_rare_first(shingled, percent), "candidate_sets")
    boundary = size_boundary(sets, percent)
    lists = _subsets(sets.filter(F.col("n") <= boundary), percent).union(_inverted_lists(sets, percent, boundary))
    roots = _links(sets, lists, percent)
    groups = firsts if roots is None else firsts.join(roots.withColumnRenamed("node", "id"), "id", "left")
    root = F.col("id") if roots is None else F.coalesce("root", "id")
    return signed.select("id", "n", "signature") \
        .join(groups.select("signature", root.alias("component_id")), "signature", "left") \
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near_duplicate_groups(documents(spark, path), size=3, percent=90)
