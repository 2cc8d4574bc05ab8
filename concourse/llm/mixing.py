"""Mixing sources to target weights, by hierarchical budgets.

Sources form a tree, such as domain, language, source. A token budget flows from the root:
each node divides its budget among its children by their weights. A child that cannot use
its share, even when its texts repeat for the allowed number of epochs, leaves the rest to
its siblings, and only what a whole branch cannot use goes to the branches next to it.
A source then gives whole epochs of its documents and a prefix of one more epoch, whose
order is a seeded shuffle. The prefix is stored as one cut in that order, so each document
decides for itself and no text moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.llm.common import documents, packed_row, saved, whole_text
from concourse.session import bounded_broadcast

SLICES = 1024


def word_count(text_column: str = "text") -> Column:
    """Words of the text, the token estimate that budgets use by default."""
    return F.regexp_count(whole_text(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _weight(weights: Mapping[tuple, float], levels: Sequence[str]) -> Column:
    """The weight given for a branch, named by its values from the root down; 1 where none is."""
    weight = F.lit(1.0)
    for branch, value in weights.items():
        if len(branch) == len(levels):
            same = F.lit(True)
            for level, name in zip(levels, branch):
                same = same & F.col(level).eqNullSafe(F.lit(name))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float,
                 weights: Mapping[tuple, float]) -> DataFrame:
    """Adds ``budget`` to the leaves (the level columns and ``capacity``), from the root down.

    Siblings fill in order of capacity by weight. Those that come before the water line are
    full; the others share what is left by weight. The table has one row for each source.
    """
    parents = leaves.groupBy().agg(F.least(F.lit(float(budget)), F.sum("capacity")).alias("budget"))
    granted = leaves.withColumn("budget", F.lit(parents.first()["budget"]).cast("double"))
    for depth, _ in enumerate(levels, 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = granted.groupBy(*path).agg(F.sum("capacity").alias("room"), F.first("budget").alias("given")) \
            .withColumn("weight", _weight(weights, path))
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *path)
        filled = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room")
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = (F.col("given") - F.col("filled")) / F.col("open_weight")
        line = F.max(F.when(level * F.col("weight") < F.col("room"), level)).over(Window.partitionBy(*above))
        nodes = nodes.withColumn("filled", filled).withColumn("open_weight", open_weight).withColumn("line", line) \
            .select(*(F.col(p).alias(f"_{p}") for p in path),
                    F.least("room", F.coalesce(F.col("line") * F.col("weight"), "room")).alias("granted"))
        match = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path]
        granted = granted.join(nodes, match).withColumn("budget", F.col("granted")) \
            .select(*levels, "capacity", "tokens", "budget")
    return granted


def mix_to_weights(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float] | None = None,
                   budget_share: float = 0.8, max_epochs: int = 2, seed: int = 0, tokens: Column | None = None,
                   id_column: str = "doc_id") -> DataFrame:
    """The chosen documents, once for each epoch they appear in, with a column ``epoch``.

    ``weights`` maps a branch, such as ``("web",)`` or ``("web", "en")``, to its weight among
    its siblings; others weigh 1, and a weight must be above 0. The budget is ``budget_share``
    of all tokens. A document whose tokens begin before the cut belongs to the prefix.
    Null level values form a branch of their own. Documents without tokens go with the
    documents next to them. Repeated rows are chosen alike. An empty table gives no rows.
    A column named ``epoch`` is replaced.
    """
    levels = list(levels)
    names = [f"level_{i}" for i in range(len(levels))]
    count = word_count() if tokens is None else tokens
    packed = docs.select(packed_row(docs, ("epoch",)),
                         *(F.col(f"`{c}`").alias(n) for c, n in zip(levels, names)),
                         F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`")), 1).alias("place"))
    sizes = saved(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(levels, names)), count.alias("size"),
                              F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`")), 1).alias("place"))
                  .withColumn("slice", F.shiftright("place", 53).cast("int")), "source_sizes")
    leaves = saved(sizes.groupBy(*names).agg(F.sum("size").alias("tokens"))
                   .withColumn("capacity", (F.col("tokens") * max_epochs).cast("double")), "sources")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    renamed = {tuple(branch): weight for branch, weight in (weights or {}).items()}
    budgets = saved(leaf_budgets(leaves, names, total * budget_share, renamed)
                    .withColumn("epochs", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))).cast("int"))
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "source_budgets")

    def same(right: str) -> Column:
        matched = F.lit(True)
        for n in names:
            matched = matched & F.col(f"s.{n}").eqNullSafe(F.col(f"{right}.{n}"))
        return matched

    slices = sizes.groupBy(*names, "slice").agg(F.sum("size").alias("held"))
    order = Window.partitionBy(*names).orderBy("slice")
    starts = slices.withColumn("start", F.sum("held").over(order) - F.col("held"))
    border = saved(starts.alias("s").join(budgets.alias("b"), same("b"))
                   .filter("s.start < b.rest and s.start + s.held >= b.rest").select("s.*", "b.rest"), "border_slices")
    inside = sizes.alias("s").join(bounded_broadcast(border).alias("b"), same("b") & F.expr("s.slice = b.slice")) \
        .select("s.*", "b.start", "b.rest")
    earlier = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("start")
    cuts = inside.withColumn("before", before).filter("before < rest").groupBy(*names).agg(F.max("place").alias("cut"))
    choice = saved(budgets.alias("s").join(cuts.alias("c"), same("c"), "left").select("s.*", "c.cut"), "source_cuts")
    chosen = packed.alias("s").join(bounded_broadcast(choice).alias("c"), same("c")) \
        .withColumn("times", F.col("epochs") + F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0)))
    return chosen.filter("times > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), "times")).alias("epoch")).select("row.*", "epoch")


def length_domain(text_column: str = "text") -> Column:
    """A document's domain by its length: note, article or long_form."""
    length = F.char_length(whole_text(text_column))
    return F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("long_form")


#: Longer texts weigh more than notes, and English twice as much as each other language.
WEIGHTS = {("note",): 1.0, ("article",): 2.0, ("long_form",): 2.0,
           ("note", "en"): 2.0, ("article", "en"): 2.0, ("long_form", "en"): 2.0}


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a training mixture, by length domain, language and source."""
    docs = documents(spark, path).withColumn("domain", length_domain())
    mixed = mix_to_weights(docs, ("domain", "lang", "source"), WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", word_count().alias("n_tokens"))
