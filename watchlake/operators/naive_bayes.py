"""Multinomial naive Bayes with leave-one-out prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize

MAX_LABELS = 1_000

# Scores are summed as fixed-point integers so that summation order cannot affect ties.
_SCORE_SCALE = 1e6


def predict_leave_one_out(
    items: DataFrame, words: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Add a ``predicted`` label to each item, or null if no other item is labelled.

    ``items`` has ``item`` and a nullable ``label``; ``words`` has ``item``, ``word`` and the term
    frequency ``n``. Training counts each word once per item so that a very long item cannot
    dominate its class. The model consists only of counts, so it is trained once: subtracting an
    item's own counts gives exactly the model trained without it. Each item is scored against
    every label, so more than ``MAX_LABELS`` labels raises ``ValueError``.
    """
    item_words = join_lookup(words, items, ["item"], "inner")
    lengths = words.groupBy("item").agg(
        F.sum("n").alias("length"), F.count("*").alias("variety")
    )
    item_stats = items.join(lengths, "item", "left").fillna({"length": 0, "variety": 0})
    is_own_label = F.col("label").eqNullSafe(F.col("candidate")).cast("int")

    word_counts = (
        item_words.filter(F.col("label").isNotNull())
        .groupBy("word", F.col("label").alias("candidate"))
        .agg(F.count("*").alias("word_items"))
    )
    doc_frequency = F.col("word_items") - is_own_label
    # Words that never occur with a label contribute zero here, which keeps the join sparse.
    word_scores = join_lookup(item_words, word_counts, ["word"], "inner").select(
        "item",
        "candidate",
        (F.col("n") * F.log1p(doc_frequency / smoothing)).alias("score"),
    )

    class_stats = (
        item_stats.filter(F.col("label").isNotNull())
        .groupBy(F.col("label").alias("candidate"))
        .agg(F.count("*").alias("class_items"), F.sum("variety").alias("class_words"))
    )
    class_stats = materialize(class_stats)
    if (num_labels := class_stats.count()) > MAX_LABELS:
        raise ValueError(
            f"{num_labels} labels are too many to score every item against each"
        )
    all_classes = class_stats.agg(
        F.collect_list(F.struct(*class_stats.columns))
    ).scalar()
    vocab_size = words.agg(F.count_distinct("word") + 1).scalar()
    num_examples = F.col("class_items") - is_own_label
    class_words = F.col("class_words") - is_own_label * F.col("variety")
    baseline = F.log(num_examples) - F.col("length") * F.log(
        class_words / smoothing + vocab_size
    )
    baseline_scores = (
        item_stats.withColumn("classes", all_classes)
        .select(*item_stats.columns, F.inline("classes"))
        .select(
            "item", "candidate", baseline.alias("score"), num_examples.alias("examples")
        )
    )

    cost = -F.sum((F.col("score") * _SCORE_SCALE).cast("bigint"))
    predictions = (
        baseline_scores.unionByName(word_scores, allowMissingColumns=True)
        .groupBy("item", "candidate")
        .agg(cost.alias("cost"), F.max("examples").alias("examples"))
        .filter("examples > 0")
        .groupBy("item")
        .agg(F.min(F.struct("cost", "candidate"))["candidate"].alias("predicted"))
    )
    return items.join(predictions, "item", "left")
