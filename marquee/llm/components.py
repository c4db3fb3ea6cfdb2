"""Connected components of a graph given by its edges, on Spark.

Alternates two steps that hang every node's neighbours on the smallest one:
first the larger neighbours, then the smaller ones and the node itself. Edges
end as stars around the smallest node of each component. A node's minimum is
aggregated before it is joined back, so a node with very many neighbours is no
single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import materialize


def _hang(edges: DataFrame) -> DataFrame:
    """Per node (column a) the edges to its neighbours b, with the least of them and itself as m."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    return edges.join(least, F.col("a") == F.col("node"))


def _done(edges: DataFrame) -> bool:
    """True if every node has one parent at most and no parent has one: then the stars are whole."""
    open_ends = edges.groupBy("a").agg(F.count("*").alias("n"), F.max("b").alias("b"), F.max(F.col("a") < F.col("b")).alias("up"))
    nested = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return open_ends.filter("n > 1 or up").select("a").union(nested).isEmpty()


def stars(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to one edge (a, b) per node that isn't its component's smallest: b is the smallest."""
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    while not _done(edges):
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        large = _hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
        hung = _hang(down)
        small = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hung.select("a", F.col("m").alias("b")))
        edges = materialize(small.filter("a <> b").distinct())
    return edges
