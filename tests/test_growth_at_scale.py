"""Test that shuffles and sorts stay small relative to history, even above the broadcast limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests import support
from tests.test_shuffle_volume import DAYS, VIDEOS, write_video_history
from watchlake.catalog import QUERIES
from watchlake.operators import keyed
from watchlake.operators.sieve import BloomFilter, without_repeats


def spy_on_shuffled_key_counts(monkeypatch) -> list[int]:
    """Return a list that records how many rows' keys each duplicate detection pass shuffles."""
    counts, original = [], BloomFilter.of_repeated

    def spy(df, keys):
        counts.append(df.count())
        return original(df, keys)

    monkeypatch.setattr(BloomFilter, "of_repeated", spy)
    return counts


def spy_on_video_inputs(
    monkeypatch, operator_name: str
) -> list[tuple[DataFrame, tuple]]:
    """Return a list that records ``(df, args)`` for each keyed operator call on video data."""
    calls = []
    original = getattr(keyed, operator_name)

    def spy(df, *args):
        if "video_id" in df.columns:
            calls.append((df, args))
        return original(df, *args)

    monkeypatch.setattr(keyed, operator_name, spy)
    return calls


def spy_on_write_shuffles(spark, monkeypatch, column: str) -> list[int]:
    """Return a list that records the shuffle count per write of a time series with ``column``."""
    counts, df_class = [], type(spark.range(0))
    original = df_class.sortWithinPartitions

    def spy(df, *sort_columns):
        if {column, "ingested_date"} <= set(df.columns):
            counts.append(support.get_explain_plan(df).count(" Exchange "))
        return original(df, *sort_columns)

    monkeypatch.setattr(df_class, "sortWithinPartitions", spy)
    return counts


def count_shuffle_join_video_rows(
    spark, tmp_path, monkeypatch, query_name: str, broadcast_limit: int
) -> int:
    """Verify a query's result under a broadcast limit and count the video rows its joins shuffle."""
    unmatched_videos = [
        support.make_video_record(6_000, "former", "ch", "w", 1),
        support.make_video_record(6_001, "c", "unknown", "x", 1),
        support.make_video_record(6_002, "rival", "unknown", "y", 1),
    ]
    input_dir = support.append_input_file(
        write_video_history(tmp_path), "bronze_videos", unmatched_videos
    )
    join_calls = spy_on_video_inputs(monkeypatch, "join_null_safe")
    with support.settings(spark, {keyed.BROADCAST_SETTING: str(broadcast_limit)}):
        support.assert_results_equal(
            QUERIES[query_name](spark, input_dir),
            support.run_specification(input_dir, query_name),
        )

    def is_broadcast(df: DataFrame) -> bool:
        return "broadcast" in support.get_explain_plan(df, "extended").splitlines()[1]

    return sum(
        left_df.count()
        for left_df, (right_df, _, _) in join_calls
        if not is_broadcast(right_df)
    )


def test_report_joins_only_latest_video_snapshot_of_inactive_channel(
    spark, lake, tmp_path, monkeypatch
):
    newer_record = support.make_channel_record(2, "c", "ch", DAYS + 1, 6, is_owner=True)
    input_dir = support.append_input_file(
        write_video_history(tmp_path), "bronze_channels", [newer_record]
    )
    QUERIES["gold_build"](spark, input_dir, lake.root)
    join_calls = spy_on_video_inputs(monkeypatch, "join_null_safe")
    report_df = QUERIES["client_lake_report"](spark, input_dir, lake.root)
    assert support.rows(report_df, "video_rows", "top_video_id") == [
        (VIDEOS, f"v{VIDEOS - 1}")
    ]
    assert [
        df.count() for df, (_, join_keys, _) in join_calls if "ingested_at" in join_keys
    ] == [VIDEOS]


def test_deduplication_shuffles_few_false_positives_with_many_duplicate_keys(
    spark, monkeypatch
):
    df = spark.range(70_000).selectExpr("id % 60000 AS video_id", "id AS version")
    window_calls = spy_on_video_inputs(monkeypatch, "top_per_key")
    with support.settings(spark, {keyed.BROADCAST_SETTING: "64000"}):
        assert without_repeats(df, ["video_id"], ["version"]).count() == 60_000
    ((shuffled_df, _),) = window_calls
    assert 20_000 <= shuffled_df.count() < 20_100


def test_channel_fact_ranking_and_date_partitioning_share_one_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = spy_on_write_shuffles(spark, monkeypatch, "video_count")
    QUERIES["gold_build"](spark, write_video_history(tmp_path))
    # The other shuffle deduplicates the channel records.
    assert shuffle_counts == [2]


def test_growth_mart_write_adds_no_extra_shuffle(spark, tmp_path, monkeypatch):
    shuffle_counts = spy_on_write_shuffles(spark, monkeypatch, "movement")
    QUERIES["gold_build"](spark, write_video_history(tmp_path))
    assert shuffle_counts == [1]
