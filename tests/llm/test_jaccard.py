"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_results_equal, rows
from watchlake.llm import jaccard, queries
from watchlake.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from watchlake.llm.prefixes import choose_match_counts
from watchlake.llm.specifications import NEAR_DUPLICATE_DOCUMENTS_SQL


def brute_force_duplicate_groups(texts, threshold_pct=80, size=5, columns=3):
    tokenized = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))}
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, len(shingles), component_ids[i], degrees[i])[:columns]
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by slightly mutating earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [
        split_words(generate_text(seed + i, rng.randint(5, 120))) for i in range(6)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts[: rng.choice([1, 6, len(texts)])]))
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(words) + 1)
            inserted = [f"w{rng.randrange(50)}"] * rng.randint(0, 2)
            words[position : position + rng.randint(0, 2)] = inserted
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def make_numbered_text(start, stop):
    return " ".join(f"n{i}" for i in range(start, stop))


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (55, 3), (93, 1)])
def test_matches_brute_force_with_small_blocks_and_tiles(spark, percent, size):
    texts = generate_near_duplicates(percent, 400)
    expected = brute_force_duplicate_groups(texts, percent, size)
    assert 6 < len({component for _, _, component in expected}) < 350
    df = make_documents_df(spark, texts).repartition(3)
    groups_df = find_near_duplicate_groups(
        df, threshold=percent / 100, shingle_words=size, block_words=4000, tile_sets=16
    )
    assert rows(groups_df) == expected


def test_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicates(1, 300), None, None]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), count_links=True, tile_sets=16
    )
    assert rows(groups_df) == brute_force_duplicate_groups(texts, columns=4)


@pytest.mark.usefixtures("cluster_paths")
def test_handles_transitive_matches_exact_threshold_and_edge_case_texts(spark):
    chained_texts = [
        make_numbered_text(start, start + 49) for start in range(100, 0, -5)
    ]
    boundary_texts = [
        make_numbered_text(500, 604),
        make_numbered_text(500, 584),
        make_numbered_text(700, 804),
        make_numbered_text(700, 783),
    ]
    short_texts = [
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    long_text = generate_text(1, 100_000)
    texts = [
        *chained_texts,
        *boundary_texts,
        *short_texts,
        long_text,
        long_text[5000:],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_duplicate_groups(texts)
    assert [component for _, _, component in expected[:24]] == [0] * 20 + [
        20,
        20,
        22,
        23,
    ]
    assert (
        rows(
            find_near_duplicate_groups(
                with_conflicting_columns(make_documents_df(spark, texts))
            )
        )
        == expected
    )


def test_superset_document_is_not_replicated_to_its_excerpts(spark, monkeypatch):
    excerpts = [generate_text(seed, 100) for seed in range(40)]
    boilerplate = generate_text(40, 300)
    texts = [" ".join([*excerpts, boilerplate]), *excerpts, *[boilerplate] * 5]
    captured_dfs = []
    original_beside_hubs = jaccard._beside_hubs

    def spy_beside_hubs(*args):
        captured_dfs.append(original_beside_hubs(*args))
        return captured_dfs[0]

    monkeypatch.setattr(jaccard, "_beside_hubs", spy_beside_hubs)
    assert rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force_duplicate_groups(texts)
    hub_by_doc_id = dict(
        captured_dfs[0].select("own.doc_id", "theirs.doc_id").collect()
    )
    assert [doc_id for doc_id, hub in hub_by_doc_id.items() if hub == 0] == [0]
    assert sum(hub is None for hub in hub_by_doc_id.values()) > len(excerpts) / 2


def test_prefix_grows_until_next_shingle_is_too_frequent():
    frequencies = np.array([1, 1, 1, 1, 1, 900, 900, 900] + [1] * 12)
    match_counts = choose_match_counts(
        frequencies, np.array([0, 8, 20]), np.array([2, 2]), np.array([999, 999])
    )
    assert match_counts[0] == 3 < match_counts[1]


def test_keeps_one_row_per_duplicate_group(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    records = [
        (None, first),
        (1, first),
        (1, first),
        (2, first + " more"),
        (3, second),
        (4, None),
    ]
    records += [(5, None), (6, second), (6, third), (7, third)]
    df = with_conflicting_columns(
        make_documents_df(spark, *reversed(list(zip(*records, strict=True))))
    )
    deduped_df = drop_near_duplicates(df)
    assert rows(deduped_df, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]
    assert deduped_df.columns == df.columns and has_intact_conflicting_columns(
        deduped_df
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_DOCUMENTS_SQL).to_arrow_table()
    assert_results_equal(queries.near_duplicate_documents(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []
