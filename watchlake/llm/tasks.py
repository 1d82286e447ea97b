"""Helpers for running Arrow functions in Spark tasks and checkpointing intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.arrays import balanced_ranges, unpack_binary
from watchlake.session import new_scratch_path

# Bytes of text per batch. Intermediate arrays are roughly a dozen times larger.
BATCH_BYTES = 2 << 20

_LIBRARY_FOLDER = str(Path(__file__).resolve().parents[2])
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can hold megabytes, so the writer must check its buffer sizes after every row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's path for this library to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_FOLDER])


def split_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array into slices balanced by byte size rather than row count."""
    return (
        texts[start:stop]
        for start, stop in balanced_ranges(unpack_binary(texts)[1], BATCH_BYTES)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each record batch into batches balanced by the byte size of ``column``."""
    for batch in batches:
        for start, stop in balanced_ranges(
            unpack_binary(batch[column])[1], BATCH_BYTES
        ):
            yield batch[start:stop]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    balance: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each batch, first rebatching by the ``balance`` column's bytes if given."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_bytes(batches, balance) if balance else batches)

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are no longer needed after the write, so Spark may clean them up.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
