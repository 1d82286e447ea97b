"""Readers for input written by the collectors: one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.session import apply_scan_defaults
from watchlake.sources import schemas
from watchlake.sources.files import read_folder
from watchlake.sources.lake import Lake

INPUT_TABLES = {
    "bronze_channels": schemas.BRONZE_CHANNELS,
    "bronze_videos": schemas.BRONZE_VIDEOS,
    "pending_runs": schemas.PENDING_RUNS,
    "api_responses": schemas.API_RESPONSES,
    "api_calls": schemas.API_CALLS,
    "run_log": schemas.RUN_LOG,
    "layer_captures": schemas.LAYER_CAPTURES,
    "dashboard_selections": schemas.DASHBOARD_SELECTIONS,
    "channel_themes": schemas.CHANNEL_THEMES,
    "channel_earnings": schemas.CHANNEL_EARNINGS,
}


def read_input_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Fails if the table does not exist."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def read_channels(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read channel history from raw bronze input, or from silver if ``lake_dir`` is given."""
    if lake_dir is None:
        return read_input_table(spark, input_dir, "bronze_channels")
    return Lake(spark, lake_dir).silver_channels.scan()


def read_videos(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read video history from raw bronze input, or from silver if ``lake_dir`` is given."""
    if lake_dir is None:
        apply_scan_defaults(spark)
        return read_input_table(spark, input_dir, "bronze_videos")
    return Lake(spark, lake_dir).silver_videos.scan()


def read_pending(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pending runs and their API responses."""
    runs = read_input_table(spark, input_dir, "pending_runs")
    return runs, read_input_table(spark, input_dir, "api_responses")


def read_optional_input(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, returning an empty DataFrame if it is missing (e.g. a new install)."""
    return read_folder(
        spark, f"{input_dir}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def stream_input(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    # By default Spark ignores files over a week older than the newest, which can skip copied files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, so use a glob, which also matches a single file.
    return reader.parquet(f"{input_dir}/{{{table_name}.parquet}}")
