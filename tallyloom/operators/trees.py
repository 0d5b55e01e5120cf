"""Operators on parent-child hierarchies of arbitrary depth, which may contain cycles.

Both operators use pointer jumping, doubling the distance covered in each iteration, so a depth of
1,000 takes about ten iterations. They keep one row per node and never build the transitive closure.
Each iteration is checkpointed to shared scratch storage, and only active nodes enter the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.operators.reshape import union_by_name
from tallyloom.sources.scratch import materialize


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's `root` and `depth`; both are null if its ancestors include a cycle.

    A node whose parent is null or unknown is a root.
    """
    # `top` is the highest node reached so far, `depth` levels up, and `ancestor` is its parent.
    active = nodes.select(
        F.col(node_col).alias("node"),
        F.col(node_col).alias("top"),
        F.lit(0).cast("bigint").alias("depth"),
        F.col(parent_col).alias("ancestor"),
    )
    has_ancestor = F.isnotnull("ancestor")
    resolved_dfs, prev_active_count = [], None
    while True:
        ancestors = union_by_name([*resolved_dfs, active]).toDF(
            "ancestor", "its_top", "its_depth", "next"
        )
        next_state = lookup(active, ancestors, "ancestor").select(
            "node",
            F.coalesce("its_top", "top").alias("top"),
            (F.col("depth") + F.zeroifnull(F.col("its_depth") + 1)).alias("depth"),
            F.col("next").alias("ancestor"),
        )
        state, (active_count,) = _checkpoint_iteration(next_state, has_ancestor)
        resolved_dfs.append(state.filter(~has_ancestor))
        active = state.filter(has_ancestor)
        # Each iteration resolves at least one node, unless no active node can reach a root.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count

    resolved = union_by_name(resolved_dfs).select(
        "node", F.col("top").alias("root"), F.col("depth").cast("int").alias("depth")
    )
    return union_by_name([resolved, active.select("node")]).withColumnRenamed(
        "node", node_col
    )


def compute_subtree_totals(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the non-null `measures` over each node and all of its descendants.

    Nodes in a cycle are all descendants of each other, so they share one total.
    """
    edges = materialize(
        nodes.select(
            F.col(node_col).alias("node"),
            F.col(parent_col).alias("ancestor"),
            *measures,
        )
    )
    # After k iterations a row aggregates the nodes fewer than 2^k levels below it, `least` is
    # their minimum ID, and `ancestor` is 2^k levels above it.
    active = edges.withColumns({"least": F.col("node"), "growing": F.lit(True)})
    resolved_dfs, prev_growing_count = [], None
    while True:
        state, (growing_count, relabelled_count) = _checkpoint_iteration(
            _propagate_to_ancestors(active, measures),
            F.col("growing"),
            F.col("relabelled"),
        )
        resolved_dfs.append(state.filter("finishes").select("node", *measures))
        active = state.filter(F.col("growing") | F.isnotnull("ancestor"))
        # Only nodes in a cycle have descendants at every distance, so they never stop growing.
        if growing_count == 0 or (
            growing_count == prev_growing_count and relabelled_count == 0
        ):
            break
        prev_growing_count = growing_count

    totals = union_by_name(resolved_dfs)
    if growing_count:
        cycle_nodes = active.filter("growing").select(
            "node", F.col("least").alias("loop")
        )
        totals = union_by_name(
            [totals, _compute_cycle_totals(cycle_nodes, edges, totals, measures)]
        )
    return totals.withColumnRenamed("node", node_col)


def _checkpoint_iteration(
    state: DataFrame, *conditions: Column
) -> tuple[DataFrame, Row]:
    """Materialize an iteration's state and count the rows that match each condition."""
    checkpoint = materialize(state)
    return checkpoint, checkpoint.agg(*map(F.count_if, conditions)).first()


def _propagate_to_ancestors(active: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's sums to its ancestor's, then point the node at that ancestor's ancestor."""
    ancestors = active.select("node", "node", "ancestor").toDF(
        "ancestor", "found", "next"
    )
    is_self = F.col("step") == 0
    has_incoming = F.bool_or(~is_self)
    return (
        lookup(active, ancestors, "ancestor")
        .select("*", F.posexplode(F.array("node", "found")).alias("step", "receiver"))
        .filter(F.isnotnull("receiver"))
        .groupBy(F.col("receiver").alias("node"))
        .agg(
            F.max(F.when(is_self, F.col("next"))).alias("ancestor"),
            *(F.sum(name).alias(name) for name in measures),
            F.min("least").alias("least"),
            (F.min("least") < F.min(F.when(is_self, F.col("least")))).alias(
                "relabelled"
            ),
            (F.bool_or(is_self & F.col("growing")) & ~has_incoming).alias("finishes"),
            has_incoming.alias("growing"),
        )
    )


def _compute_cycle_totals(
    cycle_nodes: DataFrame,
    edges: DataFrame,
    subtree_totals: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Return each cycle node with the total of its cycle's nodes and their attached subtrees."""
    node_measures = edges.select("node", *measures)
    child_totals = subtree_totals.join(edges.select("node", "ancestor"), "node").select(
        F.col("ancestor").alias("node"), *measures
    )
    cycle_totals = (
        lookup(
            union_by_name([node_measures, child_totals]), cycle_nodes, "node", "inner"
        )
        .groupBy("loop")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return lookup(cycle_nodes, cycle_totals, "loop", "inner").drop("loop")
