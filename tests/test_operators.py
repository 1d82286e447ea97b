"""Compare operators with brute-force results on small inputs with skewed keys, ties and nulls."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_results_equal,
    get_explain_plan,
    rows,
    settings,
    df_from_tuples,
)
from watchlake.operators import keyed, ordered
from watchlake.operators.documents import with_parsed_json
from watchlake.operators.intervals import join_overlapping_intervals
from watchlake.operators.naive_bayes import predict_leave_one_out
from watchlake.operators.neighbours import find_nearest_larger_neighbours


@pytest.fixture(
    params=[{}, LARGE_SCALE_CONF], ids=["one task per group", "split groups"]
)
def skewed(spark, request):
    """Yield a DataFrame with half its rows in one group, a null group, and tied and null values."""
    rng = random.Random(1)
    records = [
        (
            i,
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            rng.choice([None, 3, 3, i % 17]),
        )
        for i in range(300)
    ]
    with settings(spark, request.param):
        yield df_from_tuples(
            spark, "no long, g string, v long", [*records, (300, "void", None)]
        )


def test_running_sum_and_position_match_window_functions(skewed):
    order_by = [F.desc_nulls_last("v"), "no"]
    window = Window.partitionBy("g").orderBy(*order_by)
    summed_df = ordered.with_running_sum(
        skewed, ["g"], order_by, F.col("no"), "sum", total="total"
    )
    total = F.sum("no").over(Window.partitionBy("g"))
    assert_results_equal(
        summed_df, skewed.withColumns({"sum": F.sum("no").over(window), "total": total})
    )
    numbered_df = ordered.with_position(skewed, ["g"], order_by, "place")
    assert_results_equal(
        numbered_df, skewed.withColumn("place", F.row_number().over(window))
    )


def test_lag_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "p", F.lag("v").over(Window.partitionBy("g").orderBy("no"))
    )
    assert_results_equal(ordered.with_lag(skewed, ["g"], ["no"], "v", "p"), expected_df)


def test_exact_median(skewed):
    values_by_group = {group: [] for _, group, _ in rows(skewed)}
    for _, group, value in rows(skewed.dropna(subset="v")):
        values_by_group[group].append(value)
    medians_df = (
        ordered.with_middle_value(skewed, ["g"], "v", "m").groupBy("g").agg(F.avg("m"))
    )
    expected = {
        g: statistics.median(values) if values else None
        for g, values in values_by_group.items()
    }
    assert dict(rows(medians_df)) == expected


@pytest.mark.parametrize("count", [0, 3, 500])
def test_global_row_numbering_avoids_single_partition(spark, count):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.with_sequence(
            spark.range(count), [F.desc("id")], "n", total="all"
        )
    assert rows(numbered_df) == [(i, count - i, count) for i in range(count)]
    assert "SinglePartition" not in get_explain_plan(numbered_df)


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("g", F.col("id") % 2)
    top_df = keyed.top_per_key(df, ["g"], [F.desc("id")], 2)
    assert rows(top_df, "g", "position", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in get_explain_plan(top_df)


def test_lookup_join_broadcasts_only_within_size_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_plan, large_plan, unknown_size_plan = (
            get_explain_plan(
                keyed.join_lookup(
                    spark.range(9), spark.range(3), ["id"], table_bytes=size
                )
            )
            for size in (1_000, 10**12, None)
        )
    assert (
        "Broadcast" in small_plan and "Broadcast" not in large_plan + unknown_size_plan
    )


@pytest.mark.usefixtures("cluster_paths")
def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 50, 0) k", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = keyed.join_lookup(facts_df, facts_df.groupBy("k").count(), ["k"])
        totals_df = joined_df.groupBy("k").agg(F.sum(F.col("id") * F.col("count")))
        assert len(totals_df.collect()) == 50
        assert "skew=true" in get_explain_plan(totals_df)


def test_json_syntax_and_schema_are_validated_strictly(spark):
    valid = ['{"a": []}', ' {\n"a": ["x"], "b": {"c": 1}} ', "{}", '{"a": null}']
    wrong_schema = ['{"a": 5}', '{"a": {"b": [1]}}']
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"a": []}]',
        "5",
        '{"a": [',
        '{"a": []} x',
        "{}{}",
    ]
    malformed += ["{},{}", "{}]}", "{'a': []}", '{"b": NaN}', '{"a": [],}']
    json_df = df_from_tuples(
        spark, "text string", [(t,) for t in valid + wrong_schema + malformed]
    )
    parsed_df = with_parsed_json(json_df, "text", "a array<string>")
    assert set(rows(parsed_df, "text", "well_formed", "fits_shape")) == {
        *((text, True, True) for text in valid),
        *((text, True, False) for text in wrong_schema),
        *((text, False, False) for text in malformed),
    }


def test_interval_join_returns_overlapping_pairs(spark):
    rng = random.Random(2)
    endpoints = [-(2**63), -40, 0, 0, 1, 7, 100, 101, 113, 5_000, 2**63 - 1]
    intervals = [(i, i % 2, *sorted(rng.choices(endpoints, k=2))) for i in range(60)]
    left_df, right_df = (
        df_from_tuples(spark, "no long, k long, low long, high long", records)
        for records in (intervals[:30], intervals[30:])
    )
    pairs_df = join_overlapping_intervals(left_df, right_df, ["k"]).selectExpr(
        "left.no AS a", "right.no AS b"
    )
    assert rows(pairs_df) == [
        (a[0], b[0])
        for a, b in itertools.product(intervals[:30], intervals[30:])
        if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]
    ]


def test_nearest_larger_neighbours_are_exact_with_clusters_duplicates_and_outliers(
    spark,
):
    rng = random.Random(4)
    samples = [
        (int(rng.lognormvariate(6, 2)) + 1, rng.gauss(), rng.gauss())
        for _ in range(200)
    ]
    samples += [
        (500 + i % 3, rng.gauss(0, 1e-4), rng.gauss(0, 1e-4)) for i in range(60)
    ]
    samples += [(1_000, 0.0, 0.0)] * 60 + [
        (500, 0.0, 0.0),
        (1, 30.0, -30.0),
        (2**62, 0.0, 9.0),
    ]
    points = [
        (f"p{i:03}", s, math.log(s) / 2 - 3, y, z)
        for i, (s, y, z) in enumerate(samples)
    ]
    expected = []
    for point_id, size, *coords in points:
        candidates = sorted(
            (math.dist(coords, p[2:]), p[0]) for p in points if p[1] >= 2 * size
        )
        for position, (distance, neighbour_id) in enumerate(candidates[:3], 1):
            expected.append((point_id, position, neighbour_id, pytest.approx(distance)))
    points_df = df_from_tuples(
        spark, "id string, size long, x double, y double, z double", points
    )
    assert (
        rows(
            find_nearest_larger_neighbours(points_df, points_df, 3, 2, math.log(2) / 2)
        )
        == expected
    )


def test_naive_bayes_matches_brute_force_leave_one_out(spark):
    rng = random.Random(5)
    labels = {f"i{i}": rng.choice(["a", "a", "b", "c", None]) for i in range(40)}
    labels |= {"only": "rare", "silent": None}
    word_counts = {
        item: Counter(rng.choices("pqrstuvw", k=9))
        for item in labels
        if item != "silent"
    }

    def predict(item: str) -> str:
        def neg_log_posterior(label: str) -> float:
            class_items = [
                other for other in labels if other != item and labels[other] == label
            ]
            doc_freq = Counter(
                word for class_item in class_items for word in word_counts[class_item]
            )
            item_counts = word_counts.get(item, {}).items()
            log_likelihood = sum(
                n * math.log((doc_freq[word] + 1) / (doc_freq.total() + 9))
                for word, n in item_counts
            )
            return -math.log(len(class_items)) - log_likelihood

        return min(
            sorted({labels[other] for other in labels if other != item} - {None}),
            key=neg_log_posterior,
        )

    word_records = [
        (item, word, n)
        for item, counts in word_counts.items()
        for word, n in counts.items()
    ]
    predictions_df = predict_leave_one_out(
        df_from_tuples(spark, "item string, label string", labels.items()),
        df_from_tuples(spark, "item string, word string, n long", word_records),
    )
    assert dict(rows(predictions_df, "item", "predicted")) == {
        item: predict(item) for item in labels
    }


def test_naive_bayes_rejects_too_many_labels(spark):
    items_df = spark.range(1_001).selectExpr("id AS item", "string(id) AS label")
    with pytest.raises(ValueError, match="1001 labels"):
        predict_leave_one_out(
            items_df, items_df.selectExpr("item", "'word' AS word", "1L AS n")
        )
