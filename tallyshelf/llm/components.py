"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tallyshelf.sinks.staging import IterativeStaging


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return `(node, root)` for every node except each component's root (smallest node).

    Each step aggregates a minimum and joins it back, so no task collects all neighbors of a high-degree node.
    The number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).where("node != root")
    staging = IterativeStaging()
    while True:
        edges = staging.stage(_small_star(_large_star(edges)))
        if edges.where("moved").isEmpty():
            return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbor, if it has a smaller one."""
    parents = edges.groupBy(col("node").alias("lower")).agg(
        F.min("root").alias("parent")
    )
    return edges.join(parents, col("root") == col("lower"), "left").select(
        "node",
        coalesce("parent", "root").alias("root"),
        col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to the minimum of those neighbors."""
    min_edges = edges.groupBy("node").agg(
        F.min("root").alias("root"), F.max("moved").alias("moved")
    )
    rewired_edges = (
        edges.join(min_edges.select("node", col("root").alias("parent")), "node")
        .where("root != parent")
        .select(
            col("root").alias("node"),
            col("parent").alias("root"),
            lit(True).alias("moved"),
        )
    )
    return min_edges.unionByName(rewired_edges.distinct())
