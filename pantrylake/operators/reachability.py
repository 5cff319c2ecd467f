"""Transitive closure of a directed graph, with distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pantrylake.operators.lineage import materialize_counted


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (origin, target, distance) for every target reachable from an origin in one or more hops.

    `edges` has two columns: source and destination. A node reaches itself only through a cycle.
    The search depth doubles on each iteration. Any shortest path longer than `depth` starts with a
    shortest path of exactly `depth` hops, so only those paths (the frontier) are extended, and the
    search ends when the frontier is empty.
    """
    distinct_edges = edges.toDF("origin", "target").dropna().distinct()
    paths, frontier_size = materialize_counted(
        distinct_edges.withColumn("distance", lit(1))
    )
    depth = 1
    while frontier_size:
        frontier = paths.filter(col("distance") == depth).select(
            "origin", col("target").alias("via")
        )
        extended = frontier.join(
            paths.withColumnRenamed("origin", "via"), "via"
        ).select("origin", "target", (col("distance") + depth).alias("distance"))
        shortest = (
            paths.unionByName(extended)
            .groupBy("origin", "target")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
        paths, frontier_size = materialize_counted(shortest, f"distance = {depth}")
    return paths
