"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (`a`, `b`) with `root`, its component's representative.

    Each iteration maps every node to the minimum of itself and its neighbours under a new random
    ordering. This shrinks any graph by a constant fraction, so the iteration count is logarithmic.
    Only partial aggregations and joins are used; adjacency lists are never collected.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            lookup = mapping.select(F.col("node").alias(endpoint), "root")
            edges = (
                edges.join(lookup, endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        edges = _deduplicate_edges(edges)

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_hash, b_hash = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_hash < b_hash, F.col("a")).otherwise(F.col("b")).alias("least"),
        F.least(a_hash, b_hash).alias("order"),
    )
    return candidates.groupBy("node").agg(F.min_by("least", "order").alias("root"))
