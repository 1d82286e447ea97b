"""Predict themes from video titles so that theme rankings can include unlabelled channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.parsing import handle_slug
from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.operators.naive_bayes import predict_leave_one_out
from watchlake.plans.trends.rivalry import get_themes_by_slug
from watchlake.session import run_concurrently

MIN_LABELLED = 2

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def classify_channel_themes(videos: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each channel's ``given_theme``, if it has exactly one, and its ``predicted_theme``.

    Predictions from video titles are leave-one-out: a channel's own label is never used, so
    accuracy on the labelled channels is free of label leakage.
    """
    labels, word_counts = run_concurrently(
        videos.sparkSession,
        lambda: materialize(_get_theme_labels(videos, themes)),
        lambda: materialize(_count_title_words(videos)),
    )
    has_enough_labels = labels.agg(F.count("label") >= MIN_LABELLED).scalar()
    return predict_leave_one_out(labels, word_counts).select(
        F.col("item").alias("channel_id"),
        F.col("label").alias("given_theme"),
        F.when(has_enough_labels, F.col("predicted")).alias("predicted_theme"),
    )


def _get_theme_labels(videos: DataFrame, themes: DataFrame) -> DataFrame:
    handles = videos.select("channel_id", "channel_handle").distinct()
    slugs = handles.withColumn("slug", handle_slug(F.col("channel_handle")))
    unique_theme = F.when(F.min("theme") == F.max("theme"), F.min("theme"))
    return (
        join_lookup(slugs, get_themes_by_slug(themes), ["slug"])
        .groupBy(F.col("channel_id").alias("item"))
        .agg(unique_theme.alias("label"))
    )


def _count_title_words(videos: DataFrame) -> DataFrame:
    """Count the distinct titles containing each word per channel, ignoring repeated loads."""
    words = F.regexp_extract_all(F.lower("video_title"), F.lit(_WORD_PATTERN), 0)
    return (
        videos.select(F.col("channel_id").alias("item"), "video_title")
        .distinct()
        .select("item", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("item", "word")
        .agg(F.count("*").alias("n"))
    )
