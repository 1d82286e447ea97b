"""PageRank over lists: each owner of a list links to every other member of it.

A list with many owners implies too many edges to enumerate, so contributions are aggregated in
pools. Each owner contributes to the pool of its largest (main) list, and every member receives
the pool's total. Owners of the same set of lists form a group (the ``circle`` column), with an
extra pool for members found only in the group's other lists. A per-node pool subtracts each
owner's own contribution to exclude self-loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import first_per_key, join_lookup
from watchlake.operators.lineage import materialize

_STEPS_PER_CHECKPOINT = 2
_SOURCE_COLUMNS = ("node", "main_list", "circle", "out_degree")


def compute_list_pagerank(
    memberships: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute each node's ``in_degree`` and its PageRank ``score`` after ``iterations`` steps.

    ``memberships`` has one row per ``list`` and ``node``, both strings, with an ``owns`` flag.
    Initial scores are uniform, and edges are deduplicated across lists. Dangling nodes (those with
    no outgoing edges) distribute their score over all nodes, so scores sum to 1.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    nodes = memberships.select("node").distinct()
    uniform_score = 1 / max(nodes.count(), 1)
    sources, weights = build_score_pools(memberships)

    # Score not held by source nodes is distributed uniformly. Each node gets a uniform share of
    # the total, minus its share of a global pool that sums the sources' full scores.
    weights = weights.unionByName(
        nodes.select(
            F.lit("all").alias("pool"), "node", F.lit(-uniform_score).alias("weight")
        )
    )
    weights = materialize(join_lookup(weights, sources, ["node"]))
    score = (uniform_score + damping * F.sum(F.col("weight") * F.col("total"))).alias(
        "score"
    )

    # Only source scores feed the next iteration, so dangling nodes are scored in the last one.
    source_weights = weights.filter(F.col("out_degree").isNotNull())
    state = source_weights.filter("pool = 'all'").withColumn(
        "score", F.lit(uniform_score)
    )
    for step in range(1, iterations):
        state = (
            _with_pool_totals(source_weights, state)
            .groupBy(*_SOURCE_COLUMNS)
            .agg(score)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)

    in_degree = F.sum(F.when(F.col("pool") != "all", F.col("weight") * F.col("payers")))
    totals = (
        _with_pool_totals(weights, state)
        .groupBy("node")
        .agg(in_degree.alias("in_degree"), score)
    )
    return nodes.join(totals, "node", "left").select(
        "node",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("score", F.lit(uniform_score)).alias("score"),
    )


def build_score_pools(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with outgoing edges and the weight of each pool in each node's score."""
    members = memberships.select("list", "node")
    list_sizes = members.groupBy("list").agg(F.count("*").alias("size"))
    # A list that contains only its owner produces no edges.
    owned_lists = materialize(
        join_lookup(
            memberships.filter("owns"), list_sizes.filter("size > 1"), ["list"], "inner"
        )
    )
    # Two independently seeded XORs of hashes fingerprint a set of lists of any size.
    group_id = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "list")) for seed in (0, 1))
    )
    largest_list = F.max(F.struct("size", F.col("list").alias("main_list"))).alias(
        "largest"
    )
    owners = materialize(
        owned_lists.groupBy("node")
        .agg(group_id.alias("circle"), largest_list)
        .select("node", "circle", "largest.*")
    )
    representatives = first_per_key(owners, ["circle"], ["node"]).drop("size")
    other_lists = join_lookup(owned_lists, representatives, ["node"], "inner").filter(
        "list != main_list"
    )
    extra_members = materialize(
        join_lookup(
            other_lists.select("circle", "main_list", "list"),
            members,
            ["list"],
            "inner",
        )
        .join(members.toDF("main_list", "node"), ["main_list", "node"], "left_anti")
        .select("circle", "node")
        .distinct()
    )
    extra_counts = extra_members.groupBy("circle").agg(F.count("*").alias("more"))
    out_degree = F.expr("size - 1 + coalesce(more, 0)")
    with_degree = join_lookup(owners, extra_counts, ["circle"]).withColumn(
        "out_degree", out_degree
    )
    sources = with_degree.select(*_SOURCE_COLUMNS)
    weights = (
        members.select(
            _build_pool_key("list", "list").alias("pool"),
            "node",
            F.lit(1.0).alias("weight"),
        )
        .union(
            extra_members.select(
                _build_pool_key("circle", "circle"), "node", F.lit(1.0)
            )
        )
        .union(owners.select(_build_pool_key("node", "node"), "node", F.lit(-1.0)))
    )
    return sources, weights


def _with_pool_totals(weights: DataFrame, state: DataFrame) -> DataFrame:
    """Join ``weights`` to each pool's contribution sum (``total``) and count (``payers``)."""
    edge_contribution = (F.col("score") / F.col("out_degree")).alias("amount")
    contributions = F.array(
        F.struct(_build_pool_key("list", "main_list").alias("pool"), edge_contribution),
        F.struct(_build_pool_key("circle", "circle").alias("pool"), edge_contribution),
        F.struct(_build_pool_key("node", "node").alias("pool"), edge_contribution),
        F.struct(F.lit("all").alias("pool"), F.col("score").alias("amount")),
    )
    by_pool = state.select(F.inline(contributions)).groupBy("pool")
    totals = by_pool.agg(F.sum("amount").alias("total"), F.count("*").alias("payers"))
    return join_lookup(weights, totals, ["pool"], "inner")


def _build_pool_key(prefix: str, column: str) -> Column:
    return F.concat(F.lit(f"{prefix}:"), column)
