"""Quality filtering: two base rules, then robust outlier detection per language and source.

A document fails the base rules if it has too few words or too many words in repeated n-grams. The
remaining documents are described by six length-normalized features. A minimum covariance
determinant (MCD) estimate is fitted per language and source, and outliers are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm import words
from watchlake.llm.arrays import row_counts, offsets_to_row_indices, unpack_binary
from watchlake.llm.outliers import RobustEstimates, quantize
from watchlake.llm.tasks import (
    split_by_bytes,
    add_library_to_worker_path,
    checkpoint_to_parquet,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3

# Feature expression -> minimum standard deviation. Square roots stabilize the variance of ratios.
# Most ratios are 0 in typical prose, where the minimum alone sets the scale. The repetition ratios
# have smoothed denominators, because a single repeat in a short text is weak evidence.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.1,
    "sqrt(n_repeat_words / (n_words + 200))": 0.08,
    "sqrt(n_digits / word_chars)": 0.07,
    "sqrt(n_capitals / word_chars)": 0.05,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A source with fewer than ``min_group`` documents in a language falls back to the estimate for
    the whole language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 6.0
    min_group: int = 60


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in trigrams that occur more than once. ``distance`` is the Mahalanobis distance. It is
    null if the base rules failed or the language has too few documents for an estimate, in which
    case only the base rules apply.

    Texts may have any length; null or empty texts have no words and fail. A null ``lang`` or
    ``source`` is treated as a regular value. Duplicate rows are each counted and get the same
    result, which does not depend on ``doc_id``. Other columns are ignored. Empty input produces
    empty output.
    """
    stats_df = checkpoint_to_parquet(
        _with_text_statistics(documents, F.col("doc_id"), rules)
    )
    evaluated_df = _apply_quality_rules(
        stats_df, _fit_robust_estimates(stats_df, rules), rules
    )
    return evaluated_df.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns regardless of name.

    Text statistics are computed twice, which is cheaper than shuffling the texts for a join.
    """
    stats_df = _with_text_statistics(documents, F.struct("*").alias("row"), rules)
    estimates = _fit_robust_estimates(
        checkpoint_to_parquet(stats_df.drop("row")), rules
    )
    return (
        _apply_quality_rules(stats_df, estimates, rules).filter("kept").select("row.*")
    )


def compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text."""
    data, offsets = unpack_binary(texts)
    is_whitespace = words.is_space(data)
    starts, ends = words.runs(~is_whitespace, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    line_starts, line_hashes, _ = words.hash_nonblank_lines(data, offsets, starts)
    line_offsets = np.searchsorted(line_starts, offsets)

    word_hashes = words.hash_spans(data, starts, ends)
    ngram_hashes = words.hash_ngrams(word_hashes, word_offsets, _REPEAT_NGRAM_SIZE)
    in_repeated_ngram = np.zeros(len(word_hashes), bool)
    ngram_ends = np.concatenate(_find_duplicate_hash_pairs(ngram_hashes, word_offsets))
    for shift in range(_REPEAT_NGRAM_SIZE):
        in_repeated_ngram[ngram_ends - shift] = True
    duplicate_lines = np.sort(_find_duplicate_hash_pairs(line_hashes, line_offsets)[1])

    is_utf8_continuation = data & 0xC0 == 0x80
    columns = [
        np.diff(word_offsets),
        np.diff(offsets) - row_counts(is_whitespace | is_utf8_continuation, offsets),
        row_counts(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        np.diff(np.searchsorted(duplicate_lines, line_offsets)),
        row_counts(in_repeated_ngram, word_offsets),
        np.diff(line_offsets),
        row_counts(words.between(data, "0", "9"), offsets),
        row_counts(words.between(data, "A", "Z"), offsets),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within each text: k - 1 pairs for k occurrences."""
    keys = hashes + offsets_to_row_indices(offsets).view(np.uint64)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _with_text_statistics(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [compute_text_statistics(chunk) for chunk in split_by_bytes(texts)]
            )

    add_library_to_worker_path(documents.sparkSession)
    # Mark the UDF nondeterministic so that filter pushdown doesn't evaluate it twice.
    statistics = compute_statistics.asNondeterministic()(F.col("text").cast("string"))
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        documents.select(passthrough, "lang", "source", statistics.alias("statistics"))
        .select("*", "statistics.*")
        .drop("statistics")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _build_feature_vector() -> Column:
    return F.when(
        ~F.col("base_failed"), F.array(*(quantize(F.expr(expr)) for expr in _FEATURES))
    )


def _build_group_keys() -> tuple[Column, Column]:
    """Build a document's two group keys: (language, source) and language only."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.to_json(F.array(lang, source)), F.to_json(F.array(lang))


def _fit_robust_estimates(stats_df: DataFrame, rules: QualityRules) -> RobustEstimates:
    points = stats_df.filter("NOT base_failed").select(
        F.explode(F.array(*_build_group_keys())).alias("group"),
        _build_feature_vector().alias("point"),
    )
    return RobustEstimates(
        checkpoint_to_parquet(points),
        list(_FEATURES.values()),
        min_rows=rules.min_group,
    )


def _apply_quality_rules(
    stats_df: DataFrame, estimates: RobustEstimates, rules: QualityRules
) -> DataFrame:
    df = stats_df.withColumn("point", _build_feature_vector())
    for name, group_key in zip(
        ("in_source", "in_language"), _build_group_keys(), strict=True
    ):
        df = estimates.with_distance(df.withColumn("group", group_key), name)
    distance = F.coalesce("in_source", "in_language")
    is_inlier = F.coalesce(distance <= rules.max_distance, F.lit(True))
    return df.withColumns(
        {"distance": distance, "kept": ~F.col("base_failed") & is_inlier}
    )
