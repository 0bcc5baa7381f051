"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.session import materialize


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join each node's neighbours to the least one of them and the node itself.

    With `larger_only` the neighbours above a node are rehung, else those below.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = (edges.where("b > a") if larger_only else edges).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node with a smaller one in reach, as `node`, and the smallest in reach, as `component`.

    `edges` has two columns of whole numbers; loops, repeated and reversed
    edges do no harm. Nodes that are the least of their component do not
    appear. Stars are formed around the least neighbours, in turn over larger
    and smaller ones, until nothing changes; edges never grow in number by more
    than one per node.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = materialize(_toward_least(_toward_least(edges, larger_only=True), larger_only=False), "edges")
