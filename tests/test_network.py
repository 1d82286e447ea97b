"""Test connected components and PageRank on the client-channel graph against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tests.support import (
    make_channel_record,
    append_input_file,
    rows,
    sql,
    df_from_tuples,
)
from watchlake.operators.components import label_connected_components
from watchlake.operators.pagerank import compute_list_pagerank
from watchlake.plans.network.queries import client_alias_groups, reference_channel_score


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    chain = [(f"c{i + offset}", f"link{i}") for i in range(400) for offset in (0, 1)]
    hub = [(f"h{i}", "hub") for i in range(200)]
    isolated = [("x", "own"), ("x", "own"), ("y", "y")]
    memberships_df = df_from_tuples(
        spark, "node string, via string", chain + hub + isolated
    )
    labelled = rows(label_connected_components(memberships_df, "node", "via"))
    component_sizes = Counter((node[0], component) for node, component in labelled)
    assert sorted(component_sizes.values()) == [1, 1, 200, 401]
    assert len({component for _, component in component_sizes}) == 4


def brute_force_pagerank(memberships, iterations: int) -> list[tuple]:
    nodes = sorted({node for _, node, _ in memberships})
    edges = {
        (owner, node)
        for (owner_list_id, owner, is_owner), (
            node_list_id,
            node,
            _,
        ) in itertools.product(memberships, repeat=2)
        if is_owner and owner_list_id == node_list_id and owner != node
    }
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    return [
        (node, in_degree[node], pytest.approx(scores[node], rel=1e-10))
        for node in nodes
    ]


def test_pagerank_with_shared_and_skewed_lists(spark):
    rng = random.Random(3)
    pairs = {(f"l{rng.choice('0001234')}", f"n{rng.randrange(40)}") for _ in range(90)}
    memberships = [(*pair, rng.random() < 0.4) for pair in sorted(pairs)]
    memberships += [("alone", "hermit", True), ("unowned", "all", False)]
    df = df_from_tuples(spark, "list string, node string, owns boolean", memberships)
    assert rows(compute_list_pagerank(df, 0.85, 4)) == brute_force_pagerank(
        memberships, 4
    )


def test_pagerank_without_edges(spark):
    df = df_from_tuples(
        spark, "list string, node string, owns boolean", [("l", "a", False)]
    )
    assert rows(compute_list_pagerank(df, 0.85, 2)) == [("a", 0, 1.0)]


def test_reference_channel_score_matches_brute_force_pagerank(spark, rough_dir):
    memberships_sql = "SELECT client_name, channel_id, bool_or(is_owner) FROM bronze_channels GROUP BY ALL"
    expected = brute_force_pagerank(
        rows(sql(rough_dir, memberships_sql)), iterations=20
    )
    assert rows(reference_channel_score(spark, rough_dir)) == expected


def test_client_aliases_are_linked_only_by_owned_channels(spark, tmp_path):
    ownerships = [
        ("b", "x", True),
        ("a", "x", True),
        ("a", "y", True),
        ("B", "y", True),
    ]
    records = [
        make_channel_record(
            i, client, channel_id, 1, 1, is_owner=is_owner, ingested_at="unknown"
        )
        for i, (client, channel_id, is_owner) in enumerate(
            [*ownerships, ("fan", "x", False)]
        )
    ]
    groups_df = client_alias_groups(
        spark, append_input_file(tmp_path, "bronze_channels", records)
    )
    assert rows(groups_df) == [
        ("B", "B", 3),
        ("a", "B", 3),
        ("b", "B", 3),
        ("fan", "fan", 1),
    ]
