"""File I/O helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.sources.schemas import STRING, columns


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names non-recursively. A missing directory gives an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from query plans."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, returning an empty DataFrame if it is empty or missing.

    Columns are resolved by name. Those missing from a file are read as null.
    """
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def scan_landing_zone(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all Parquet files under ``path``, adding a ``source_file`` column.

    Tolerates schema drift in column order and count between collector versions. Non-Parquet files
    are ignored.
    """
    if not path_exists(spark, path):
        return empty_table(spark, columns(schema, source_file=STRING))
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.parquet(path).withColumn("source_file", F.col("_metadata.file_path"))


def read_watchlist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON file, with its path in ``source_file`` and text in ``watchlist``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("watchlist"),
    )
