"""Detection of rank crossovers between series, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.intervals import join_overlapping_intervals
from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.operators.ordered import with_position

_POSITIONS_PER_BUCKET = 8


def find_crossing_pairs(points: DataFrame) -> DataFrame:
    """Return the distinct (``left``, ``right``) id pairs of series that swap rank order.

    Each point has a ``group``, a series ``id`` with its ``is_left`` flag, a time (``moment``) and a
    sortable value (``standing``). If a series has no point at one of its group's times, its last
    value is forward-filled. The result includes every pair whose order differs between two shared
    times, with few false positives.

    Between consecutive time steps, each series spans an interval of ranks, and two series can
    cross only if their intervals overlap. The total interval length is at most twice the number of
    inversions (Diaconis and Graham, 1977), so the cost scales with the number of points and
    inversions rather than the number of pairs.
    """
    step = F.row_number().over(Window.partitionBy("group").orderBy("moment"))
    time_steps = points.select("group", "moment").distinct().withColumn("step", step)
    next_point = F.lead(F.struct("step", "standing")).over(
        Window.partitionBy("id").orderBy("step")
    )
    is_next_observed = F.col("step") == F.col("next.step") - 1
    transitions = (
        join_lookup(points, time_steps, ["group", "moment"], "inner")
        .withColumn("next", next_point)
        .filter("next IS NOT NULL")
        .withColumn("step", F.explode(F.sequence("step", F.col("next.step") - 1)))
        .withColumn(
            "next",
            F.when(is_next_observed, F.col("next.standing")).otherwise(
                F.col("standing")
            ),
        )
    )
    partition_cols = ["group", "step"]
    ranked_df = with_position(transitions, partition_cols, ["standing", "id"], "before")
    rank_intervals = materialize(
        with_position(ranked_df, partition_cols, ["next", "id"], "after").selectExpr(
            *partition_cols,
            "id",
            "is_left",
            "before",
            "after",
            "least(before, after) AS low",
            "greatest(before, after) AS high",
        )
    )
    join_sides = rank_intervals.filter("is_left"), rank_intervals.filter("NOT is_left")
    return (
        join_overlapping_intervals(
            *join_sides,
            partition_cols,
            lambda rank: F.floor(rank / _POSITIONS_PER_BUCKET),
        )
        .filter("(left.before < right.before) != (left.after < right.after)")
        .selectExpr("left.id AS left", "right.id AS right")
        .distinct()
    )
