"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize_as_table


def label_connected_components(
    memberships: DataFrame, node_col: str, via: str
) -> DataFrame:
    """Label each node with its ``component``. Nodes that share a ``via`` value are connected.

    Nodes are linked to one hub per shared value rather than pairwise, so there are no more edges
    than memberships. Each iteration then merges every node into a pseudo-random neighbor. This
    removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    hubs = memberships.groupBy(via).agg(F.min(node_col).alias("b"))
    edges = _deduplicate_edges(
        join_lookup(memberships, hubs, [via], "inner").withColumnRenamed(node_col, "a")
    )

    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = _find_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    # Compose the mappings in reverse, so that each join is only as large as its iteration's graph.
    while len(mappings) > 1:
        next_mapping = mappings.pop()
        mappings[-1] = _relabel_nodes(mappings[-1], "target", next_mapping)
    labels = (
        memberships.select(node_col).distinct().withColumn("component", F.col(node_col))
    )
    return _relabel_nodes(labels, "component", mappings[0]) if mappings else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, ignoring direction."""
    canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize_as_table(canonical_edges.filter("a != b").distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``source`` node to the lowest-hash ``target`` among itself and its neighbors."""
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("source"),
            min_hash_endpoint.alias("favourite"),
        )
        .groupBy("source")
        .agg(F.min("favourite")["node"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        F.col("source").alias(column), F.col("target").alias("_merged")
    )
    joined_df = join_lookup(df, targets, [column])
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
