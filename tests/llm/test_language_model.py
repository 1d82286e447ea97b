"""Test the interpolated n-gram model against brute-force counts and on held-out text."""

from __future__ import annotations

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_results_equal, rows
from watchlake.llm import language_model, queries
from watchlake.llm.language_model import learn_weights, score_documents


def tokenize(text):
    return [*split_words(text, lower=True), " end"]


def brute_force_scores(training_texts, texts, weights):
    """Yield total, in-vocabulary and training token counts, then unigram and mixture scores per text."""
    ngram_counts = Counter()
    context_counts = Counter()
    for text in training_texts:
        padded = [" start"] * 2 + tokenize(text)
        for end in range(2, len(padded)):
            for length in range(3):
                ngram_counts[*padded[end - length : end + 1]] += 1
                context_counts[*padded[end - length : end]] += 1
    n_training_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for text in texts:
        padded, unigram_score, score = [" start"] * 2 + tokenize(text), 0.0, 0.0
        for end in range(2, len(padded)):
            probs = [
                (ngram_counts[(padded[end],)] + 1)
                / (n_training_tokens + vocab_size + 1),
                0,
                0,
            ]
            bucket = 0
            for length in (1, 2):
                if context_count := context_counts[*padded[end - length : end]]:
                    probs[length] = (
                        ngram_counts[*padded[end - length : end + 1]] / context_count
                    )
                    bucket = 64 * length + context_count.bit_length()
            unigram_score += log10(probs[0])
            score += log10(weights[:, bucket] @ probs)
        n_known_tokens = sum((token,) in ngram_counts for token in padded[2:])
        yield len(padded) - 2, n_known_tokens, n_training_tokens, pytest.approx(
            unigram_score
        ), pytest.approx(score)


@pytest.fixture
def learned(monkeypatch):
    """Capture the interpolation weights learned during scoring."""
    captured_weights = []

    def spy_learn_weights(*args):
        captured_weights.append(learn_weights(*args))
        return captured_weights[-1]

    monkeypatch.setattr(language_model, "learn_weights", spy_learn_weights)
    return captured_weights


def generate_markov_text(seed, length=40):
    """Generate text in which the previous two words almost always determine the next."""
    rng = random.Random(seed)
    states = [rng.randrange(7), rng.randrange(7)]
    while len(states) < length:
        states.append(
            rng.randrange(7) if rng.random() < 0.1 else (states[-1] + states[-2]) % 7
        )
    return " ".join(f"w{state}" for state in states)


def test_query_matches_brute_force(spark, tiny_dir, learned):
    docs = rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    is_held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    result = rows(queries.language_model_scores(spark, tiny_dir).drop("perplexity"))
    expected = brute_force_scores(
        [t for i, t in docs if not is_held_out[i]], [t for _, t in docs], learned[0]
    )
    assert result == [
        (*key, *metrics)
        for key, metrics in zip(is_held_out.items(), expected, strict=True)
    ]


def test_handles_edge_case_rows_with_small_blocks(spark, learned):
    texts = [
        *EDGE_CASE_TEXTS,
        "A a É é",
        "A a É é",
        generate_text(1, 30_000),
        generate_text(2, 50),
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, None, 3, 3, *range(4, len(texts))]
    df = with_conflicting_columns(make_documents_df(spark, texts, ids)).repartition(3)
    result = score_documents(df, F.col("doc_id") > 14, block_words=2_000).drop(
        "perplexity"
    )
    expected = zip(ids, brute_force_scores(texts[:15], texts, learned[0]), strict=True)
    assert rows(result) == [(i, (i or 0) > 14, *metrics) for i, metrics in expected]


def test_mixture_beats_unigram_on_held_out_text_regardless_of_partitioning(spark):
    df = make_documents_df(spark, [generate_markov_text(seed) for seed in range(300)])
    result = score_documents(df, F.col("doc_id") < 30).toArrow()
    for held_out, unigram_score, score in rows(
        result, "held_out", "base_score", "score"
    )[-30:]:
        assert held_out and 0.6 * unigram_score < score < 0
    assert_results_equal(
        score_documents(df.repartition(4), F.col("doc_id") < 30, block_words=500),
        result,
    )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.5, 0.3, 0.2], [0.1, 0.9, 0.0], [0.0, 0.1, 0.9]])
    true_weights = np.array([0.2, 0.3, 0.5])
    weights = learn_weights(
        np.full(3, 2 * 64 + 5), components, 1e6 * true_weights @ components
    )
    assert weights[:, 2 * 64 + 5] == pytest.approx(true_weights, abs=0.01)
    assert weights.sum(axis=0) == pytest.approx(1) and (weights[0] > 0).all()
    assert not weights[2, : 2 * 64].any() and not weights[1, :64].any()


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        make_documents_df(spark, ["a b"]), F.lit(True), order=2
    )
    assert rows(untrained_scores_df) == [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert rows(score_documents(make_documents_df(spark, []), F.lit(False))) == []
