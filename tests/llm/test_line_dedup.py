"""Test patience diff, and compare line block deduplication with a brute-force search."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from watchlake.llm import line_dedup, queries
from watchlake.llm.line_dedup import dedup_lines, dedup_lines_and_drop_emptied
from watchlake.llm.patience import align, find_common_blocks

A, B, C, D, E = (generate_text(seed, 8) for seed in range(5))


def brute_force_dedup_lines(texts):
    """Yield each text's non-blank lines, minus blocks of 8+ words seen in an earlier text."""
    seen = set()
    for text in texts:
        lines = [line for line in text.split("\n") if split_words(line)]
        spans = [
            range(start, end)
            for start in range(len(lines))
            for end in range(start + 1, min(start + 8, len(lines)) + 1)
            if len(split_words(" ".join(lines[start:end]))) >= 8
        ]
        duplicate_indices = {
            i for s in spans if tuple(lines[s.start : s.stop]) in seen for i in s
        }
        seen.update(tuple(lines[s.start : s.stop]) for s in spans)
        yield [line for i, line in enumerate(lines) if i not in duplicate_indices]


def collect_remaining_lines(df):
    docs = rows(df, "doc_id", "text")
    return [
        [line for line in text.split("\n") if split_words(line)] for _, text in docs
    ]


def test_alignment_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert align("xAxxBx", "yyAxxBy") == {1: 2, 2: 3, 3: 4, 4: 5}
    assert align("ABCD", "DABC") == {0: 1, 1: 2, 2: 3}
    assert align("xxxA", "Axxx") == {3: 0}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_preserves_order_and_blocks_occur_in_both_inputs(left, right):
    matches = sorted(align(left, right).items())
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[1] < b[1] for a, b in pairwise(matches))
    blocks = list(find_common_blocks(left, right))
    assert all(left[block.start : block.stop] in right for block in blocks)
    assert {i for block in blocks for i in block} == {
        i for i, c in enumerate(left) if c in right
    }


def test_removes_only_cross_document_duplicate_blocks_meeting_min_words(spark):
    menu = "Home page\nAbout us\nOur shop\nWrite in"
    cases = [
        (f"{A}\n{B}\nYes.\n{C}\n{menu}", None, 0),
        (f"{A}\n{B}\nYes.\n{C}\n{menu}", "", 8),
        (f"own\n\n{A}\n \n{B}\n\nend\n", "own\n\n\nend\n", 2),
        (f"{C}\nmoved\n{A}\nand again\n{A}", "moved\nand again", 3),
        (f"Yes.\n{D}\nHome page\nAbout us\nOur shop", None, 0),
        (f"before\n{menu}\nafter", "before\nafter", 4),
        (f"{E}\n{E}\n{A} \n{A.upper()}", None, 0),
        ("one two three four\napart\nfive six seven eight", None, 0),
        ("one two three four\nfive six seven eight", None, 0),
        ("again\none two three four\nfive six seven eight", "again", 2),
    ]
    result = dedup_lines(make_documents_df(spark, [text for text, _, _ in cases]))
    assert rows(result, "doc_id", "text", "n_removed_lines") == [
        (i, text if remaining is None else remaining, n_removed)
        for i, (text, remaining, n_removed) in enumerate(cases)
    ]


@pytest.mark.usefixtures("cluster_paths")
def test_deduplicates_high_frequency_passages(spark):
    rng = random.Random(0)
    passages = [
        generate_text(seed, rng.randint(3, 60), rng.randint(3, 12))
        for seed in range(12)
    ]
    texts = [
        "\n".join(
            f"{generate_text(1000 * i + k + 20, 9)}\n{p}"
            for k, p in enumerate(rng.sample(passages, 3))
        )
        for i in range(300)
    ]
    texts += [texts[7]] * 300
    df = make_documents_df(spark, texts).repartition(4)
    assert collect_remaining_lines(dedup_lines(df)) == list(
        brute_force_dedup_lines(texts)
    )


def test_only_shared_lines_of_long_document_are_sent_to_alignment(spark, monkeypatch):
    source_lines = generate_text(1, 60_000).split("\n")
    excerpts = [
        "\n".join([f"note {i}", *source_lines[10 * i : 10 * i + 2]]) for i in range(200)
    ]
    captured_pairs = []
    original_aligned_lines = line_dedup._aligned_lines

    def spy_aligned_lines(overlaps, min_words):
        captured_pairs.extend(overlaps.collect())
        return original_aligned_lines(overlaps, min_words)

    monkeypatch.setattr(line_dedup, "_aligned_lines", spy_aligned_lines)
    result = dedup_lines(make_documents_df(spark, ["\n".join(source_lines), *excerpts]))
    assert collect_remaining_lines(result) == [
        source_lines,
        *([f"note {i}"] for i in range(200)),
    ]
    assert [[len(line.there) for line in pair.lines] for pair in captured_pairs] == [
        [1, 1]
    ] * 200


def test_query_matches_brute_force(spark, small_dir):
    docs = rows(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = list(brute_force_dedup_lines(text for _, text in docs))
    assert (
        collect_remaining_lines(queries.deduplicated_lines(spark, small_dir))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(9, 200_000)
    texts = [A, A, A, B, f"{B}\nnew", long_text, f"new\n{long_text}", *EDGE_CASE_TEXTS]
    ids = [None, 1, 1, 1, *range(2, len(texts) - 2)]
    df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    expected = list(
        zip(
            ids,
            ["", *sorted([A, A, B]), "new", long_text, "new", *EDGE_CASE_TEXTS],
            strict=True,
        )
    )
    deduped_df = dedup_lines(df)
    filtered_df = dedup_lines_and_drop_emptied(df)
    assert rows(
        deduped_df, "doc_id", "text"
    ) == expected and has_intact_conflicting_columns(deduped_df)
    assert (
        rows(filtered_df, "doc_id", "text") == expected[1:]
        and filtered_df.columns == df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(make_documents_df(spark, []))) == []
