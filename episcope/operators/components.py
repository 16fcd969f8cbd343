"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import staged


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node on an edge (a, b), but the smallest.

    Alternately hangs each node's larger and smaller neighbours onto the
    smallest node near it until only stars are left; the number of rounds grows
    with the logarithm of the graph's diameter.  No node's neighbours meet in one
    task, and nothing but one flag a round reaches the driver.
    """
    stars = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                  "components")
    while not _all_stars(stars):
        stars = staged(_to_smallest(_to_smallest(stars, larger=True), larger=False), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one smaller node that hangs on none: then the groups are complete."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0] == 0
