"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node with an edge to another node, the smallest node of its component: (node, component).

    `edges` has the columns a and b, of one type that can be ordered; nulls and loops
    are ignored. In turns, every node links its larger neighbours, then its smaller
    ones, to its smallest neighbour, until each component is a star around its smallest
    node. No step gathers a node's neighbours, so a node may have any number of them;
    each round is checkpointed in the session's shared folder.
    """
    edges = (edges.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        edges = _link_smaller(_link_larger(edges)).checkpoint()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
    linked = both.join(lowest, "a").filter(F.col("b") > F.col("a"))
    return linked.select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    linked = edges.join(lowest, "a")
    pairs = linked.select(F.explode(F.array(
        F.struct(F.col("a"), F.col("lowest").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("lowest").alias("b")))).alias("p")).select("p.a", "p.b")
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def smallest_reachable_id(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component_id): the smallest id among all rows whose node can be reached by edges.

    `rows` has the columns id and node, any number of rows per node; rows without node
    are passed over. Groups whose rows all lack an id get a null component_id.
    """
    nodes = (rows.filter(F.col("node").isNotNull()).groupBy("node").agg(F.min("id").alias("lowest"))
             .join(connected_components(edges), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return nodes.join(lowest, "component").select("node", "component_id")
