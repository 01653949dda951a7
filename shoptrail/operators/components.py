"""Connected components of nodes linked by direct edges or by shared group membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables, materialize, get_shuffle_partitions


def connected_components(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Label each node with its ``component`` (the smallest node in it) and ``component_size``.

    Nodes in a group are connected only to the group's smallest node, never pairwise.
    """
    members = materialize(members.select(*group_cols, node_col).distinct())
    hubs = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("hub"), count("*").alias("size")
    )
    edges = salted_join(
        members, hubs.filter(col("size") > 1), group_cols, node_col
    ).select(node_col, "hub")
    labels = smallest_reachable(edges).withColumnRenamed("node", node_col)
    sizes = labels.groupBy("component").agg((count("*") + 1).alias("component_size"))
    nodes = members.select(node_col).distinct().join(labels, node_col, "left")
    nodes = nodes.withColumn("component", coalesce("component", node_col))
    joined = salted_join(nodes, sizes, ["component"], node_col, "left").fillna(
        1, ["component_size"]
    )
    return joined.select(node_col, "component", "component_size")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in two-column ``edges`` to its smallest reachable node, ``component``.

    The smallest node of each component has no output row. Edges are rewired until each component
    is a star, using the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014. The number of iterations is logarithmic in the longest path length,
    and no node's adjacency list is ever collected in one place.
    """
    pairs = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "high", "low"
    )
    temp_tables = TempTables()
    edges = temp_tables.replace(oriented.distinct())
    while not _is_star_forest(edges):
        edges = temp_tables.replace(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    A salted window runs first, reducing a high-degree node to one smaller neighbour per salt.
    """
    salt = pmod(xxhash64("low"), lit(get_shuffle_partitions(edges.sparkSession)))
    for window in (Window.partitionBy("high", salt), Window.partitionBy("high")):
        min_node = F.min("low").over(window)
        edges = edges.select(
            when(col("low") == min_node, col("high"))
            .otherwise(col("low"))
            .alias("high"),
            min_node.alias("low"),
        )
    return edges
