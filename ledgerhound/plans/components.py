"""Distributed connected components. The graph does not need to fit in a single task or machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (``low`` < ``high``) until each connected component is a star centred on its smallest node.

    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Path lengths halve with every iteration, and the edge count never increases.
    """
    while True:
        edges = stage(edges.distinct())
        # Convergence check: in a star, any node with a smaller neighbour has degree 1.
        unconverged_nodes = stage(
            edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
            .filter("lowest < node AND degree > 1")
            .selectExpr("node AS low", "lowest")
        )
        if unconverged_nodes.isEmpty():
            return edges

        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        large_star_edges = lookup_join(edges, unconverged_nodes, ["low"], spread="high")
        large_star_edges = stage(
            large_star_edges.selectExpr("coalesce(lowest, low) AS low", "high")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = large_star_edges.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        joined_df = lookup_join(
            large_star_edges, min_neighbours, ["high"], "inner", spread="low"
        )
        edges = joined_df.selectExpr(
            "lowest AS low", "if(low = lowest, high, low) AS high"
        )
