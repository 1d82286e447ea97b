"""Exact window functions over groups of any size.

A window sorts each group in a single task, so these operators use one only after checking that the
largest group fits in a task. Otherwise they range-partition the rows, process each partition
independently, and offset the results by the subtotals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.keyed import Order, join_null_safe
from watchlake.operators.lineage import materialize

GROUP_ROWS_SETTING = "spark.watchlake.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    amount: Column,
    output_col: str,
    *,
    total: str | None = None,
    group_bound: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the inclusive running sum of a non-null ``amount`` per group.

    ``total`` names an optional column for the group total. ``group_bound`` is a known upper bound
    on rows per group; if it is within the configured limit, group sizes are not measured.
    """
    df, fits_in_task = _check_group_sizes(df, keys, group_bound)
    if not fits_in_task:
        return _running_sum_by_ranges(df, keys, order, amount, output_col, total)
    window = Window.partitionBy(*keys).orderBy(*order)
    sums = {
        output_col: F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
    }
    if total is not None:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums[total] = F.sum(amount).over(full_window)
    return df.withColumns(sums)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    *,
    group_bound: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_sum(
        df, keys, order, F.lit(1), output_col, group_bound=group_bound
    )


def with_sequence(
    df: DataFrame, order: Order, output_col: str, total: str | None = None
) -> DataFrame:
    """Eagerly add consecutive global row numbers, starting at 1. ``order`` must have no ties.

    Each sorted partition is numbered independently, then offset by the row count of the preceding
    partitions. ``total`` names an optional column for the total row count.
    """
    id_cols = {
        "_part": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(id_cols))
    partition_stats = (
        indexed.groupBy("_part").agg(F.min(output_col), F.count("*")).collect()
    )

    offsets, rows_before = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    sequence_cols = {
        output_col: F.col(output_col) + F.expr(f"array({offsets_sql})[_part]")
    }
    if total is not None:
        sequence_cols[total] = F.lit(rows_before).cast("bigint")
    return indexed.withColumns(sequence_cols).drop("_part")


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Order, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``input_col``, or null for a group's first row."""
    df, fits_in_task = _check_group_sizes(df, keys, None)
    if fits_in_task:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(output_col, F.lag(input_col).over(window))
    numbered = _running_sum_by_ranges(df, keys, order, F.lit(1), "_place", None)
    lagged = numbered.select(
        *keys, (F.col("_place") + 1).alias("_place"), F.col(input_col).alias(output_col)
    )
    return join_null_safe(numbered, lagged, [*keys, "_place"], "left").drop("_place")


def with_middle_value(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with ``input_col`` on each group's one or two middle rows, else null.

    Averaging it per group gives the exact median, ignoring nulls. Spark's built-in ``median``
    would hold all of a group's values in the memory of a single task.
    """
    value = F.col(input_col)
    position = F.col("_place")
    count = F.col("_size")
    is_not_null = value.isNotNull().cast("int")
    # The hash breaks ties so that a long run of equal values can span range partitions.
    order = [value, F.xxhash64(*df.columns)]
    numbered = with_running_sum(df, keys, order, is_not_null, "_place", total="_size")
    is_middle = (position * 2).between(count, count + 2)
    return numbered.withColumn(output_col, F.when(is_middle, value)).drop(
        "_place", "_size"
    )


def _check_group_sizes(
    df: DataFrame, keys: Sequence[str], group_bound: int | None
) -> tuple[DataFrame, bool]:
    """Return ``df``, materialized if it was measured, and whether each group fits in one task."""
    limit = int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    if group_bound is not None and group_bound <= limit:
        return df, True
    df = materialize(df)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    return df, group_sizes.filter(F.col("_size") > limit).isEmpty()


def _running_sum_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    amount: Column,
    output_col: str,
    total: str | None,
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so materialize to give both branches the same partitions.
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]

    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        "_carried": F.coalesce(F.sum("_subtotal").over(preceding_window), F.lit(0))
    }
    if total is not None:
        offset_cols[total] = F.sum("_subtotal").over(Window.partitionBy(*keys))
    subtotals = partitioned.groupBy(*range_keys).agg(F.sum(amount).alias("_subtotal"))
    offsets = subtotals.withColumns(offset_cols).drop("_subtotal")

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned.withColumn(
        output_col, F.sum(amount).over(running_window)
    )
    return (
        join_null_safe(partial_sums, offsets, range_keys, "inner")
        .withColumn(output_col, F.col(output_col) + F.col("_carried"))
        .drop("_range", "_carried")
    )
