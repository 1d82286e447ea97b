"""Test text statistics against a pure Python reference, and robust estimates on contaminated data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, df_from_tuples
from watchlake.llm import queries
from watchlake.llm.outliers import RobustEstimates, consistency_factor
from watchlake.llm.quality import (
    STATISTICS,
    evaluate_quality,
    filter_by_quality,
    compute_text_statistics,
)


def brute_force_statistics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        len(lines),
        sum("0" <= c <= "9" for c in text),
        sum("A" <= c <= "Z" for c in text),
    )


def generate_tabular_text(seed):
    return generate_text(seed, 100).replace(" ", " | ")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text("aA1é#\x00 \n\r ", max_size=80), max_size=5
    )
)
def test_text_statistics_match_brute_force(texts):
    actual = compute_text_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        brute_force_statistics(text) for text in texts
    ]


def test_base_rules_handle_boundary_values_and_edge_case_texts(spark):
    half_repeated = " ".join(f"w{i}" for i in [*range(15), *range(45)])
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated[:-4],
        generate_text(2, 400_000),
    ]
    result = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, texts + EDGE_CASE_TEXTS))
    ).toArrow()
    assert rows(result, "doc_id", *STATISTICS) == [
        (i, *brute_force_statistics(text))
        for i, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    assert rows(result, "doc_id", "base_failed", "kept", "distance") == [
        (i, i not in (1, 2, 4), i in (1, 2, 4), None) for i in range(len(result))
    ]


@pytest.mark.usefixtures("cluster_paths")
def test_detects_outliers_per_source(spark):
    # Tabular text is an outlier in "web" but typical in its own source; tiny sources use language-level estimates.
    cases = [
        *[("web", False, True)] * 300,
        *[("web", True, False)] * 20,
        *[(None, True, True)] * 70,
        (None, False, False),
        ("tiny", False, True),
        ("tiny", True, False),
    ]
    records = [
        (
            i,
            generate_tabular_text(i) if is_tabular else generate_text(i, 100),
            None,
            source,
        )
        for i, (source, is_tabular, _) in enumerate(cases)
    ]
    records += [records[0], (None, *records[1][1:])]
    df = with_conflicting_columns(df_from_tuples(spark, DOCUMENTS_SCHEMA, records))
    filtered_df = filter_by_quality(df)
    assert rows(filtered_df, "doc_id") == [
        (None,),
        (0,),
        *((i,) for i, case in enumerate(cases) if case[2]),
    ]
    assert filtered_df.columns == df.columns and has_intact_conflicting_columns(
        filtered_df
    )


def test_estimates_are_robust_to_20_percent_contamination(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    # The outliers are multivariate: neither coordinate is extreme on its own.
    sample = [
        *rng.multivariate_normal([5, 5], true_covariance, 4000),
        *rng.normal([7, 3], 0.1, (1000, 2)),
    ]
    records = [(i, "g", point.tolist()) for i, point in enumerate(sample)]
    points_df = df_from_tuples(
        spark, "id bigint, group string, point array<double>", records
    )
    estimates = RobustEstimates(points_df, [0.001, 0.001], min_rows=10)
    _, centre, whitening_matrix = estimates.table.first()
    whitening_matrix = np.reshape(whitening_matrix, (2, 2))
    covariance = np.linalg.inv(whitening_matrix.T @ whitening_matrix)
    assert centre == pytest.approx([5, 5], abs=0.1)
    assert covariance / covariance[0, 0] == pytest.approx(true_covariance, abs=0.05)
    distances = np.array(rows(estimates.with_distance(points_df, "d"), "id", "d"))[:, 1]
    assert distances[:4000].max() < 5 < distances[4000:].min()


def test_consistency_factor_matches_closed_form_in_2d():
    assert consistency_factor(2, 0.5) == pytest.approx(1 / (1 - np.log(2)))


def test_quality_verdicts_agree_with_held_out_labels(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "labels")
    joined_df = queries.quality_verdicts(spark, small_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        rows(joined_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= confusion_matrix[0, True]


def test_empty_input_returns_no_rows(spark):
    assert rows(evaluate_quality(make_documents_df(spark, []))) == []
