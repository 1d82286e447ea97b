"""Bucketed range join on overlapping intervals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of buckets per factor of e, which makes each bucket about 13% wide.
_BUCKETS_PER_LOG_UNIT = 8


def _log_scale_bucket(value: Column) -> Column:
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def join_overlapping_intervals(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    bucket_func: Callable[[Column], Column] = _log_scale_bucket,
) -> DataFrame:
    """Join rows with equal ``join_keys`` whose closed intervals [``low``, ``high``] overlap.

    Returns each pair once, as the join keys and the structs ``left`` and ``right``. ``bucket_func``
    maps values to buckets, on a log scale by default. Rows are compared only within shared buckets,
    which spreads a large group over many join keys and avoids comparing distant rows.
    """

    def explode_buckets(df: DataFrame, side: str) -> DataFrame:
        buckets = F.explode(
            F.sequence(bucket_func(F.col("low")), bucket_func(F.col("high")))
        )
        return df.select(
            *join_keys, F.struct(*df.columns).alias(side), buckets.alias("_band")
        )

    overlap_start = F.greatest("left.low", "right.low")
    return (
        explode_buckets(left, "left")
        .join(explode_buckets(right, "right"), [*join_keys, "_band"])
        .filter(overlap_start <= F.least("left.high", "right.high"))
        .filter(F.col("_band") == bucket_func(overlap_start))
        .drop("_band")
    )
