"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.session import stored


def _only_stars(tied: DataFrame) -> bool:
    """Whether every node that ``tied`` names in ``a`` has one tie, to a node that has none itself."""
    ends = tied.select(F.col("a").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("tied_to")).union(
        tied.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("tied_to").alias("tied_to"))
    return nodes.filter("ties > 1 or ties = 1 and tied_to = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that ``edges`` (columns ``a`` and ``b``) names.

    Returns ``node`` and ``component``, the smallest node it is connected to.
    Edges with a null end are left out; a node with only an edge to itself is
    its own component.

    Alternates two steps until every node is tied to its component's smallest alone: every larger neighbour of a node
    is tied to the smallest neighbour, then every smaller one. Each round
    shortens paths by a constant factor, so a chain of n nodes takes about
    log n rounds. No step gathers a node's neighbours in one place.
    """
    edges = edges.select("a", "b").filter("a is not null and b is not null")
    nodes = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct())
    tied = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _only_stars(tied):
        both = tied.union(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = stored(small.union(least.select("a", "m")).distinct())
    return nodes.join(tied, nodes["node"] == tied["a"], "left").select("node", F.coalesce("b", "node").alias("component"))
