"""Test the embedding range join against a brute-force pairwise comparison."""

from __future__ import annotations

from math import inf, nan

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_results_equal, rows, df_from_tuples
from watchlake.llm import queries
from watchlake.llm.embedding_dedup import assign_cells, find_near_duplicate_vectors
from watchlake.llm.specifications import NEAR_DUPLICATE_EMBEDDINGS_SQL

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.995), (8, 0.9)])
def test_matches_brute_force_with_skewed_cells(spark, width, threshold):
    rng = np.random.default_rng(width)
    scattered = rng.normal(size=(700, width))
    clustered = scattered[0] + rng.normal(size=(200, width)) * 0.01
    vectors = rng.permutation(
        np.concatenate([scattered, clustered, np.tile(scattered[1], (200, 1))])
    )
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert 50 < len(set(component_ids.values())) < 690

    df = df_from_tuples(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert rows(
        find_near_duplicate_vectors(df, threshold=threshold, tile_rows=100)
    ) == [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in component_ids.items()
    ]


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    rng = np.random.default_rng(0)
    _, replicas = assign_cells(
        l2_normalize(rng.normal(size=(500, 3))),
        l2_normalize(rng.normal(size=(40, 3))),
        0.05,
    )
    assert 0 < replicas.sum() < 500


def test_handles_edge_case_ids_and_vectors(spark):
    unmatched_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, nan],
        [1, inf],
        [1, inf],
        [3, 4, 0],
    ]
    records = [
        (None, [3, 4]),
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [3e300, 4e300]),
        (3, [5e-320, 0]),
    ]
    records += [(4, [1, 0]), *enumerate(unmatched_vectors, 5)]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(df_from_tuples(spark, EMBEDDINGS_SCHEMA, records))
    )
    assert rows(result) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((i, 0, i, True) for i in range(5, 5 + len(unmatched_vectors))),
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = df_from_tuples(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate([[1, 0, 0, 0], [9, 3, 3, 1], [9, -3, -3, -1.001]]),
    )
    assert rows(find_near_duplicate_vectors(df), "vec_id", "n_links") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_cosine_threshold_uses_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(200, 200)))[0]
    cosines = 0.9 + np.tile([1e-11, -1e-11], 50)[:, None]
    neighbors = cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]
    df = df_from_tuples(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate([*basis[:100].tolist(), *neighbors.tolist()]),
    )
    result = find_near_duplicate_vectors(df, tile_rows=16)
    assert rows(result, "vec_id", "n_links") == [(i, 1 - i % 2) for i in range(200)]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(NEAR_DUPLICATE_EMBEDDINGS_SQL).to_arrow_table()
    assert_results_equal(queries.near_duplicate_embeddings(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_near_duplicate_vectors(df_from_tuples(spark, EMBEDDINGS_SCHEMA, [])))
        == []
    )
