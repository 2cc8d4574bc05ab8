"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concourse.llm.common import saved


def _is_star(edges: DataFrame) -> bool:
    """Every node points at one root, and no root points anywhere."""
    forked = edges.groupBy("node").count().filter("count > 1").limit(1)
    chained = edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").limit(1)
    return forked.isEmpty() and chained.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node``, ``root`` for every linked node that is not its group's smallest.

    ``links`` has two columns of ids; direction, repeats and self-links do not matter.
    Each step points neighbours at the smallest node next to them, first those above a
    node, then those below it. Nodes with very many links are reduced by partial
    aggregation and never gathered. The number of steps grows with the logarithm of the
    longest chain.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .filter("node != root").distinct(), "links")
    while not _is_star(edges):
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        upper = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"),
                                                                      F.col("low").alias("root"))
        lowest = upper.groupBy("node").agg(F.min("root").alias("low"))
        edges = saved(upper.join(lowest, "node").select("root", "low")
                      .union(lowest.select("node", "low")).toDF("node", "root")
                      .filter("node != root").distinct(), "links")
    return edges
