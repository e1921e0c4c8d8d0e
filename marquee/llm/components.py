"""Connected components of a graph given as links, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the smallest node names its component.

    Every round ties each node's neighbours to the smallest node around it, first the
    larger neighbours, then the smaller ones, which shrinks paths by halves. A hub
    never gathers its neighbours: only the minimum of a group is computed.
    """
    links = materialize(links.select("a", "b").filter("a <> b").distinct())
    while not _is_star(links):
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(small.union(least.select("a", "least")).filter("a <> b").distinct())
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(links.select("b", "b")).distinct()


def _is_star(links: DataFrame) -> bool:
    """Whether every node is tied to one smaller node that is tied to none itself."""
    ends = links.select("a", F.lit(1).alias("tied"), (F.col("b") > F.col("a")).alias("upwards")).union(links.select("b", F.lit(0), F.lit(False)))
    nodes = ends.groupBy("a").agg(F.sum("tied").alias("ties"), F.count(F.lit(1)).alias("links"), F.max("upwards").alias("upwards"))
    return nodes.filter("upwards OR ties > 1 OR (ties = 1 AND links > 1)").isEmpty()
