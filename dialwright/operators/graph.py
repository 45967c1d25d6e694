"""Find forest roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to the current iteration. Iteration continues until convergence, with no depth limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.sources.workspace import materialize, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, one per node, to ``(node, root, depth)``.

    A root is a parent with no parent of its own. The result excludes roots, and nodes that are in
    or lead into a cycle. Uses pointer jumping: each iteration points every unresolved node at its
    ancestor's ancestor, doubling the distance covered.
    """
    initial_paths = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("rooted"),
    )
    pending, (n_pending,) = materialize_with_metrics(initial_paths, "paths", count("*"))
    resolved = pending.limit(0)
    rooted = col("rooted")
    while n_pending:
        hot_keys = HotKeys.of(pending, ["ancestor"], at_most=n_pending)
        jumped = _jump_pointers(pending, resolved.unionByName(pending), hot_keys)
        paths, (n_resolved,) = materialize_with_metrics(
            jumped, "paths", count(when(rooted, 1))
        )
        # Each iteration resolves the pending node nearest a root, so no progress means no remaining
        # node can reach one.
        if not n_resolved:
            break
        resolved = resolved.unionByName(paths.filter(rooted))
        pending = paths.filter(~rooted)
        n_pending -= n_resolved
    return resolved.select("node", col("ancestor").alias("root"), "depth")


def _jump_pointers(
    pending: DataFrame, all_paths: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    ancestor_paths = all_paths.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "rooted").alias("onward"),
    )
    return join_lookup(pending, ancestor_paths, hot_keys).select(
        "node",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.rooted", lit(True)).alias("rooted"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(node, neighbour)`` edges as ``(node, component)``.

    A component's ID is its lowest node, which is excluded from the result. Each node is linked to
    its lowest neighbour, the resulting trees are contracted to their roots, and the algorithm
    recurses on the edges between trees. Two contractions at least halve a component's size.
    """
    higher = greatest("node", "neighbour")
    lower = least("node", "neighbour")
    oriented = edges.filter(higher > lower).select(
        higher.alias("node"), lower.alias("neighbour")
    )
    edges, (n_edges,) = materialize_with_metrics(
        oriented.distinct(), "edges", count("*")
    )
    if not n_edges:
        return edges.withColumnRenamed("neighbour", "component").limit(0)

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        joined = join_lookup(df, lookup, HotKeys.of(df, [column], at_most=n_edges))
        return joined.withColumn(column, coalesce("_label", column)).drop("_label")

    parent_edges = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
    trees = find_roots(parent_edges).select("node", col("root").alias("component"))
    merged = connected_components(
        relabel(relabel(edges, "node", trees), "neighbour", trees)
    )
    return materialize(
        relabel(trees, "component", merged).unionByName(merged), "components"
    )
