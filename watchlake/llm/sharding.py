"""Sharding by proportional stratified interleaving, so that each shard preserves the source mix.

Both the per-source sort and the global sort are range-partitioned with bounded range sizes, so no
task sorts a whole source. The final position of a source's r-th row depends only on row counts.
Ranks are therefore interleaved without the row data, and each text is shuffled only once, to join
it to its rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup, estimate_lookup_bytes
from watchlake.operators.lineage import materialize_as_table
from watchlake.operators.ordered import (
    DEFAULT_GROUP_ROWS,
    GROUP_ROWS_SETTING,
    with_position,
    with_running_sum,
)

_SHUFFLE_SORT_COLUMNS = ["draw", "doc_id", "text_hash"]


def assign_shards(
    documents: DataFrame, num_shards: int, *, seed: int = 0, range_rows: int = 4096
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index within it.

    The rows of each ``source`` are ordered by a hash of ``seed`` and ``doc_id``. Row r of n gets
    the fractional rank (r + 1/2) / n. All rows are sorted by this rank, with ties broken by source,
    and split into shards whose row counts differ by at most one. Any contiguous slice of a shard
    then represents each source proportionally. ``range_rows`` sets the target size of each sort
    range and does not affect the result.

    A null source is treated as a separate source. Any number of rows may have a duplicate or null
    ``doc_id``; each gets its own slot, ordered by text hash. Texts pass through unchanged and may
    be null or of any length. All columns are preserved, except that an existing ``shard`` or
    ``slot`` is replaced. Empty input produces empty output.
    """
    if num_shards < 1 or range_rows < 1:
        raise ValueError("shards and range_rows must be positive")
    df = documents.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    source_counts = materialize_as_table(
        df.groupBy("source").agg(F.count("*").alias("source_rows"))
    )
    total_rows, lookup_bytes = source_counts.select(
        F.sum("source_rows"), estimate_lookup_bytes("source")
    ).first()
    total_rows = total_rows or 0

    def get_range_id(quantile: Column, row_count: Column) -> Column:
        return F.floor(quantile * F.ceil(row_count / range_rows))

    max_ranges = total_rows // range_rows + 2
    counted_df = join_lookup(df, source_counts, ["source"], "inner", lookup_bytes)
    bucketed_df = counted_df.withColumn(
        "range", get_range_id(F.col("draw") / 2.0**64 + 0.5, F.col("source_rows"))
    )
    blocks = _starts(bucketed_df, ["source", "source_rows"], max_ranges)
    block_key = F.struct("source", "range").alias("block")

    fraction = (F.col("start") + F.col("rank") - 0.5) / F.col("source_rows")
    ranks = _explode_ranks(blocks, range_rows).select(
        block_key, "rank", fraction.alias("fraction")
    )
    ranks = ranks.withColumn(
        "range", get_range_id(F.col("fraction"), F.lit(total_rows))
    )
    positions = _interleave_ranks(ranks, max_ranges)
    max_block_rows = blocks.select(F.max("size")).first()[0] or 0
    positioned_df = _with_global_positions(
        bucketed_df.select("row", block_key, *_SHUFFLE_SORT_COLUMNS),
        positions,
        max_block_rows,
    )

    shard = F.expr(f"place * {num_shards} div {max(total_rows, 1)}")
    shard_start = F.expr(f"(shard * {total_rows}L + {num_shards - 1}) div {num_shards}")
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in ("shard", "slot")
    ]
    return positioned_df.withColumn("shard", shard).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("shard").cast("int"),
        (F.col("place") - shard_start).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write to a new ``output_dir`` partitioned by shard, with file names in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _starts(df: DataFrame, group_cols: list[str], max_ranges: int) -> DataFrame:
    """Compute the row count (``size``) and row offset (``start``) of each ``range`` in a group."""
    range_sizes = df.groupBy(*group_cols, "range").agg(F.count("*").alias("size"))
    running_totals = with_running_sum(
        range_sizes, group_cols, ["range"], F.col("size"), "end", group_bound=max_ranges
    )
    return materialize_as_table(
        running_totals.withColumn("start", F.col("end") - F.col("size")).drop("end")
    )


def _explode_ranks(blocks: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each block into one row per ``rank`` from 1 to ``size``, spread across partitions."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = blocks.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "size", F.lit(chunk_size)))
    )
    chunk_ranks = F.sequence("first", F.least(F.col("first") + chunk_size - 1, "size"))
    return chunks.repartition(num_partitions, "source", "range", "first").withColumn(
        "rank", F.explode(chunk_ranks)
    )


def _interleave_ranks(ranks: DataFrame, max_ranges: int) -> DataFrame:
    """Assign each (``block``, ``rank``) a zero-based global ``place``, ordered by ``fraction``."""
    offsets = _starts(ranks, [], max_ranges).drop("size")
    joined_df = join_lookup(
        ranks,
        offsets,
        ["range"],
        "inner",
        offsets.select(estimate_lookup_bytes()).first()[0],
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("fraction", "block.source")
    )
    return joined_df.select(
        "block", "rank", (F.col("start") + row_number - 1).alias("place")
    )


def _with_global_positions(
    df: DataFrame, positions: DataFrame, max_block_rows: int
) -> DataFrame:
    """Rank the rows within each ``block`` and add each rank's global position as ``place``."""
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    if max_block_rows > max_group_rows:
        # Skewed doc_id: a unique tiebreaker lets even identical rows go to different tasks.
        indexed_df = df.withColumn("copy", F.monotonically_increasing_id())
        ranked_df = with_position(
            indexed_df, ["block"], [*_SHUFFLE_SORT_COLUMNS, "copy"], "rank"
        )
        return ranked_df.join(positions, ["block", "rank"])

    # A sort-merge join on the block alone reuses the ranking window's shuffle and sort.
    rank = F.row_number().over(
        Window.partitionBy("block").orderBy(*_SHUFFLE_SORT_COLUMNS)
    )
    block_positions = positions.groupBy("block").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    joined_df = df.withColumn("rank", rank).join(block_positions.hint("merge"), "block")
    return joined_df.withColumn("place", F.element_at("places", F.col("rank")))
