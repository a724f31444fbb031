"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.sources.storage import checkpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest node.

    Implements the connect, shortcut and alter scheme of Liu and Tarjan (2019). In each iteration, a node takes
    its smallest neighbour as its parent and shortcuts to its grandparent, and all other edges are rewired to the
    parents of their endpoints. The edge count never grows, and a path of n nodes takes about log n iterations.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("lower")).distinct())
    while True:
        contracted = _contract_edges(edges)
        if contracted.filter("changed").count() == 0:
            return edges.withColumnRenamed("lower", "root")
        edges = checkpoint(
            contracted.filter(F.col("node") != F.col("lower"))
            .select("node", "lower")
            .distinct()
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = checkpoint(edges.groupBy("node").agg(F.min("lower")))
    row_count = parents.count()
    with_parents = join_lookup(
        edges, LookupTable(parents.toDF("node", "hook"), "node", row_count)
    )
    with_parents = join_lookup(
        with_parents,
        LookupTable(parents.toDF("lower", "lower_hook"), "lower", row_count),
    )
    new_src = F.when(F.col("lower") == F.col("hook"), F.col("node")).otherwise(
        F.col("hook")
    )
    new_dst = F.coalesce("lower_hook", "lower")
    return with_parents.select(
        F.greatest(new_src, new_dst).alias("node"),
        F.least(new_src, new_dst).alias("lower"),
        ((F.col("lower") != F.col("hook")) | F.isnotnull("lower_hook")).alias(
            "changed"
        ),
    )
