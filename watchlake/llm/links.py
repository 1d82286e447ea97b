"""Shared utilities for similarity joins: bounded-size tiling and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm.tasks import checkpoint_to_parquet
from watchlake.operators.components import label_connected_components
from watchlake.operators.keyed import join_lookup, estimate_lookup_bytes
from watchlake.operators.ordered import DEFAULT_GROUP_ROWS, GROUP_ROWS_SETTING

# Parallel arrays of row indices within a tile: the i-th elements form a matching pair.
Pairs = tuple[np.ndarray, np.ndarray]


def compare_in_tiles(
    members: DataFrame,
    cell_loads: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], Iterable[Pairs]],
    among_residents: Column,
) -> DataFrame:
    """Compare the indexed and probe rows of each ``cell``, assigning each pair to one tile.

    ``members`` has a ``cell``, a ``visiting`` flag that marks probe rows, a unique ``member``
    number, an ``id`` and a ``copies`` count. ``cell_loads`` gives the number of task-sized buckets
    each cell needs for its indexed rows (``residents``) and probe rows (``visitors``). A tile is a
    pair of buckets. Indexed rows are also self-joined in cells where ``among_residents`` is true.

    ``compare`` receives a tile's rows and the row indices of its two buckets, which may be the
    same, and yields the matching pairs. Pairs are aggregated within the task and never shuffled.
    The result has one row per matched ``member`` and tile, with its ``neighbours`` count in that
    tile (including their duplicates) and a spanning forest edge (``a``, ``b``).
    """
    bucket_counts = checkpoint_to_parquet(
        cell_loads.select(
            "cell", *(F.ceil(c).alias(c) for c in ("residents", "visitors"))
        )
    )
    index_buckets = F.col("residents")
    probe_buckets = F.col("visitors")
    row_hash = F.xxhash64("member", "cell")
    is_probe = F.col("visiting")
    bucket = F.when(
        is_probe, index_buckets + F.pmod(row_hash, probe_buckets)
    ).otherwise(F.pmod(row_hash, index_buckets))
    first = F.when(is_probe | among_residents, 0).otherwise(index_buckets)
    last = F.when(is_probe, index_buckets).otherwise(index_buckets + probe_buckets) - 1

    def compare_tile(tile_key: tuple, rows: pa.Table) -> pa.Table:
        buckets, (_, low, high) = rows["part"].to_numpy(), (
            key.as_py() for key in tile_key
        )
        pairs = compare(
            rows, np.flatnonzero(buckets == low), np.flatnonzero(buckets == high)
        )
        return _summarize_tile(
            rows, ((a[a < b], b[a < b]) for a, b in pairs) if low == high else pairs
        )

    return (
        join_lookup(
            members,
            bucket_counts,
            ["cell"],
            "inner",
            bucket_counts.select(estimate_lookup_bytes()).first()[0],
        )
        .withColumn("part", bucket)
        .withColumn("other", F.explode(F.when(first <= last, F.sequence(first, last))))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("residents", "visitors", "visiting", "other")
        .groupBy("cell", "low", "high")
        .applyInArrow(
            compare_tile, "member bigint, neighbours bigint, a bigint, b bigint"
        )
    )


def with_link_counts(members: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add ``n_links``: each member's neighbour count across all tiles plus its own duplicates."""
    neighbour_counts = tile_results.groupBy("member").agg(
        F.sum("neighbours").alias("neighbours")
    )
    n_links = F.expr("copies - 1 + coalesce(neighbours, 0)")
    return members.join(neighbour_counts, "member", "left").withColumn(
        "n_links", n_links
    )


def _summarize_tile(tile: pa.Table, pairs: Iterable[Pairs]) -> pa.Table:
    copies = tile["copies"].to_numpy()
    num_rows = len(tile)
    neighbour_counts = np.zeros(num_rows)
    roots = np.arange(num_rows)
    for a, b in pairs:
        neighbour_counts += np.bincount(a, copies[b], num_rows) + np.bincount(
            b, copies[a], num_rows
        )
        roots = _union_roots(roots, a, b)
    columns = {
        "member": tile["member"],
        "neighbours": neighbour_counts.astype(np.int64),
        "a": tile["id"],
        "b": tile["id"].take(roots),
    }
    return pa.table(columns).filter(neighbour_counts > 0)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest that maps each index to the smallest in its component."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component_id`` to each ``node`` in the edge list (``a``, ``b``).

    The id is the smallest node in the component. Duplicate groups form star graphs, so each node
    is first contracted into the highest-degree node among itself and its neighbours. This leaves
    only the few edges between stars.
    """
    links = _deduplicate_edges(links)
    adjacency = links.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    centres = checkpoint_to_parquet(
        join_lookup(adjacency, adjacency.groupBy("node").count(), ["node"], "inner")
        .selectExpr(
            "explode(array(node, neighbour)) AS member", "struct(count, node) AS offer"
        )
        .groupBy(F.col("member").alias("node"))
        .agg(F.max("offer")["node"].alias("centre"))
    )
    for endpoint in "ab":
        links = join_lookup(
            links, centres.toDF(endpoint, "centre"), [endpoint], "inner"
        )
        links = links.withColumn(endpoint, F.col("centre")).drop("centre")
    joined = join_lookup(
        centres,
        _label_components(_deduplicate_edges(links)).toDF("centre", "label"),
        ["centre"],
    )
    labelled = checkpoint_to_parquet(
        joined.select("node", F.coalesce("label", "centre").alias("label"))
    )
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("component_id"))
    return join_lookup(labelled, component_ids, ["label"], "inner").drop("label")


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(links.filter("a != b").distinct())


def _label_components(links: DataFrame) -> DataFrame:
    """Label components in a single task if the edges fit, otherwise by graph contraction."""
    max_rows = int(
        links.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    if links.count() <= max_rows:
        return links.groupBy().applyInArrow(
            _find_local_components, "node bigint, component bigint"
        )
    endpoints = links.select(
        F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("via")
    )
    return label_connected_components(endpoints, "node", "via")


def _find_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = _union_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
