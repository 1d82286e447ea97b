"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of its add-one unigram estimate and its higher-order maximum-
likelihood estimates. The interpolation weights are bucketed by the length of the longest context
seen in training and the log2 of that context's count. They are fitted by expectation-maximization
(EM) on a deleted fold of the training set, using counts from the remaining training documents.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm.arrays import row_sums, unpack_binary
from watchlake.llm.gram_counts import BLOCK_WORDS, Block, BlockedCorpus
from watchlake.llm.words import hash_ngrams

_RETAINED, _DELETED, _HELD_OUT = range(3)

# Sentinel word hash for the end-of-document token.
_END_TOKEN_HASH = np.uint64(0x6A09E667F3BCC908)
_FREQUENCY_BUCKETS = 64

# Fitting the weights only needs the ratios between a token's estimates. These are quantized to
# half a bit between 2^-31 and 2^32, so the deleted fold fits in a histogram of bounded size.
# Step 0 represents a zero probability.
_RATIO_STEPS = 128
_STEPS_PER_BIT = 2

# Prior strength, in tokens, that shrinks each bucket toward its context length's pooled weights.
_PRIOR_TOKENS = 4
_MAX_ITERATIONS = 200


class _TokenEstimates(NamedTuple):
    """Unigram counts, weight buckets and n-gram probabilities for each token in a block."""

    counts: np.ndarray
    buckets: np.ndarray
    probabilities: list[np.ndarray]


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    order: int = 3,
    folds: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Train on all documents except the ``held_out`` ones, then score every document.

    Tokens are the ASCII-lowercased words of ``text`` plus one end token. ``order`` must be 2 or 3.
    One in ``folds`` training documents, selected by hash, is left out to fit the weights and
    included again for scoring. No n-grams are pruned. ``block_words`` controls task size and does
    not affect the result.

    Output columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (add-one unigrams) and ``score``, and
    ``perplexity``. Training documents are scored in-sample, so compare them only with each other.

    A null or empty text consists of just the end token. Text length is unlimited. Each row is a
    separate document, even with a null or duplicate ``doc_id``. Rows where ``held_out`` is null are
    used for training. With no training documents, every score is 0. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if order not in (2, 3) or folds < 2:
        raise ValueError("order must be 2 or 3, and folds at least 2")
    doc_id = F.col("doc_id").cast("bigint")
    in_deleted_fold = F.pmod(F.xxhash64(doc_id), F.lit(folds)) == 0
    fold = (
        F.when(held_out, _HELD_OUT).when(in_deleted_fold, _DELETED).otherwise(_RETAINED)
    )
    corpus = BlockedCorpus(
        documents.select(doc_id, F.col("text").cast("string"), fold.alias("fold")),
        block_words,
    )
    ngram_counts = [
        corpus.count(partial(_count_training_ngrams, size=size), _DELETED).withColumn(
            "size", F.lit(size)
        )
        for size in range(1, order + 1)
    ]
    replies = reduce(DataFrame.unionByName, ngram_counts)

    vocab_size = (ngram_counts[0].agg(F.sum("n_keys")).first()[0] or 0) + 1
    retained_tokens = corpus.tokens_by_fold.get(_RETAINED, 0)
    train_tokens = retained_tokens + corpus.tokens_by_fold.get(_DELETED, 0)
    estimate = partial(
        _compute_token_estimates, order=order, count_type=corpus.count_type
    )

    retained_counts = replies.select(
        "block", "owner", "size", F.col("others").alias("totals")
    )
    block_histograms = corpus.apply(
        retained_counts.filter(F.length("totals") > 0),
        lambda block, block_replies: _build_histogram(
            estimate(block, block_replies, retained_tokens + vocab_size)
        ),
        "cell bigint, tokens bigint",
        _DELETED,
    )
    histogram = (
        block_histograms.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    weights = learn_weights(*_decode_histogram(histogram, order))

    def score_block(block: Block, block_replies: pa.Table) -> pa.Table:
        return _scores(
            block,
            estimate(block, block_replies, train_tokens + vocab_size),
            weights,
            train_tokens,
        )

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    scores = corpus.apply(replies.drop("others", "n_keys"), score_block, schema)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def learn_weights(
    buckets: np.ndarray, likelihoods: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for each n-gram size and bucket using expectation-maximization.

    Each event has a bucket, a column of ``likelihoods`` with one entry per n-gram size, and a count
    in ``token_counts``. N-gram sizes whose context is unseen in a bucket get zero weight there.
    """
    order = len(likelihoods)
    context_mask = np.triu(np.ones((order, order)))[:, :, None]
    weights = np.repeat(
        context_mask / context_mask.sum(axis=0), _FREQUENCY_BUCKETS, axis=2
    )
    for _ in range(_MAX_ITERATIONS):
        responsibilities = weights.reshape(order, -1)[:, buckets] * likelihoods
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = np.array(
            [np.bincount(buckets, row, weights[0].size) for row in responsibilities]
        )
        expected_counts = expected_counts.reshape(weights.shape)
        pooled_counts = expected_counts.sum(axis=2, keepdims=True) + context_mask
        expected_counts = (
            expected_counts + _PRIOR_TOKENS * pooled_counts / pooled_counts.sum(axis=0)
        )
        prev_weights, weights = weights, expected_counts / expected_counts.sum(axis=0)
        if np.allclose(prev_weights, weights, rtol=0, atol=1e-4):
            break
    return weights.reshape(order, -1)


def _append_end_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(block.words, block.offsets[1:], _END_TOKEN_HASH)
    return tokens, block.offsets + np.arange(len(block.offsets))


def _count_training_ngrams(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        hash_ngrams(*_append_end_tokens(block), size), return_counts=True
    )
    return keys, counts * (block.fold != _HELD_OUT)


def _compute_token_estimates(
    block: Block, replies: pa.Table, unigram_mass: int, order: int, count_type: np.dtype
) -> _TokenEstimates:
    tokens, offsets = _append_end_tokens(block)

    def get_ngram_counts(size: int) -> np.ndarray:
        totals = unpack_binary(
            replies["totals"].filter(pc.equal(replies["size"], size)), count_type
        )[0]
        return totals[
            np.unique(hash_ngrams(tokens, offsets, size), return_inverse=True)[1]
        ]

    counts = [get_ngram_counts(size) for size in range(1, order + 1)]
    probabilities = [(counts[0] + 1.0) / unigram_mass]
    buckets = np.zeros(len(tokens), np.int32)
    for context_len in range(1, order):
        # A token's context is the (n-1)-gram ending just before it. Document starts are as frequent
        # as document ends, so they use the count of the block's last token, always an end token.
        context_counts = np.roll(counts[context_len - 1], 1).astype(np.float64)
        context_counts[offsets[:-1]] = counts[0][-1]
        probabilities.append(counts[context_len] / np.maximum(context_counts, 1))
        np.copyto(
            buckets,
            context_len * _FREQUENCY_BUCKETS + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
    return _TokenEstimates(counts[0], buckets, probabilities)


def _build_histogram(estimates: _TokenEstimates) -> pa.Table:
    unigram, *higher_orders = estimates.probabilities
    bin_ids = estimates.buckets.astype(np.int64)
    for probability in higher_orders:
        seen = probability > 0
        steps = np.rint(_STEPS_PER_BIT * np.log2(probability[seen] / unigram[seen]))
        bin_ids *= _RATIO_STEPS
        bin_ids[seen] += np.clip(steps + _RATIO_STEPS // 2, 1, _RATIO_STEPS - 1).astype(
            np.int64
        )
    return pa.table(list(np.unique(bin_ids, return_counts=True)), ["cell", "tokens"])


def _decode_histogram(
    histogram: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bin_ids = histogram["cell"].to_numpy()
    likelihoods = np.ones((order, len(bin_ids)))
    for context_len in reversed(range(1, order)):
        bin_ids, steps = np.divmod(bin_ids, _RATIO_STEPS)
        likelihoods[context_len] = (steps > 0) * np.exp2(
            (steps - _RATIO_STEPS // 2) / _STEPS_PER_BIT
        )
    return bin_ids, likelihoods, histogram["tokens"].to_numpy()


def _scores(
    block: Block, estimates: _TokenEstimates, weights: np.ndarray, train_tokens: int
) -> pa.Table:
    offsets = block.offsets + np.arange(len(block.offsets))
    terms = zip(weights, estimates.probabilities, strict=True)
    interpolated = sum(
        weight[estimates.buckets] * probability for weight, probability in terms
    )
    columns = {
        "doc_id": block.doc_ids,
        "held_out": np.full(len(block.doc_ids), block.fold == _HELD_OUT),
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(estimates.counts > 0, offsets),
        "train_tokens": np.full(len(block.doc_ids), train_tokens),
        "base_score": np.add.reduceat(
            np.log10(estimates.probabilities[0]), offsets[:-1]
        ),
        "score": np.add.reduceat(np.log10(interpolated), offsets[:-1]),
    }
    return pa.table(columns)
