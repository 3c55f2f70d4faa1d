"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from beatbook.core.frames import checkpointed
from beatbook.core.joins import with_group_aggregates


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpointed(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], {"least": (F.min, "neighbour")}
    )
    larger = neighbours.filter(col("neighbour") > col("node"))
    return larger.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["high"], {"least": (F.min, "low")})
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return neighbours.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
