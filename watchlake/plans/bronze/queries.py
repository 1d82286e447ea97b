"""Queries over the pending runs of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from watchlake.session import run_concurrently
from watchlake.sources.inputs import read_input_table, read_pending
from watchlake.sources.lake import Lake

__all__ = []
