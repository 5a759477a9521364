"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``) but each
    component's smallest, which names it.

    Nodes alternately hand their larger and their smaller neighbours to the
    smallest one they know, until every component is a star.  The rounds grow with
    the logarithm of the longest path; no round holds a node's neighbours together.
    Links that are stars already, as of an earlier result, take no round.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "components")
    while not _all_stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("root"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = stored(small.union(lowest).distinct(), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_stars(pairs: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, or only larger ones."""
    ends = pairs.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.agg(F.count_if(F.expr("smaller > 1 OR smaller = 1 AND larger = 1"))).first()[0] == 0
