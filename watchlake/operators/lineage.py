"""Materialize intermediate results for reuse and truncate their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.session import new_scratch_path, get_shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving Spark accurate size statistics.

    Use this instead of ``materialize`` in loops. A checkpoint retains its plan's size estimate,
    and joins multiply estimates. Over several iterations they rule out every broadcast join and
    eventually grow so large that query planning stalls.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
