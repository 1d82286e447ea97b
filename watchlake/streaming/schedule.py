"""Trigger configuration and startup for streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchlake.sources.lake import Lake


@dataclass(frozen=True)
class Schedule:
    """Trigger every ``interval_minutes`` until stopped, or use ``availableNow`` if it is unset."""

    interval_minutes: float | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if (
            self.interval_minutes is not None
            and not 0 < self.interval_minutes < math.inf
        ):
            raise ValueError(
                f"the interval must be above zero minutes: {self.interval_minutes}"
            )

    def start(self, writer: DataStreamWriter, lake: Lake, name: str) -> StreamingQuery:
        """Start a stream, resuming from the lake's checkpoint for ``name`` if one exists."""
        if self.interval_minutes is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = math.ceil(self.interval_minutes * 60_000)
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        return writer.option(
            "checkpointLocation", f"{lake.root}/progress/{name}"
        ).start()

    def start_batches(
        self,
        df: DataFrame,
        lake: Lake,
        name: str,
        process_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Start a stream that calls ``process_batch`` on each micro-batch of new or updated rows."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        return self.start(writer, lake, name)


ONCE = Schedule()
