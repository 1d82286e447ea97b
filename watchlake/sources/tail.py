"""The range of a stored time series to recompute when a new batch arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from watchlake.functions.clock import utc_day
from watchlake.operators.keyed import first_per_key, join_lookup, estimate_lookup_bytes
from watchlake.operators.lineage import materialize
from watchlake.session import run_concurrently
from watchlake.sources.schemas import STRING, columns
from watchlake.sources.table import PartitionedTable, hash_partitioning


class RecomputeRange:
    """The rows for each ``scope`` value in a batch, from its earliest date in that batch onward.

    ``series`` holds one time series per combination of ``keys``, which include ``scope``. A sidecar
    index lists the dates for each key, so a new key scans no older partitions and a late row
    triggers recomputation only for its own scope.
    """

    def __init__(
        self,
        series: PartitionedTable,
        keys: Sequence[str],
        scope: str,
        batch_df: DataFrame,
    ) -> None:
        self._series = series
        self._keys = list(keys)
        self._scope = scope
        schema = columns(**dict.fromkeys(keys, STRING), days=ArrayType(DateType()))
        self._index = PartitionedTable(
            series.spark, f"{series.path}_days", schema, hash_partitioning(scope), keys
        )
        self._starts = None
        if series.exists():
            start_dates_df = batch_df.groupBy(scope).agg(
                F.min(utc_day("ingested_at")).alias("_start")
            )
            self._starts = materialize(start_dates_df)
            aggregates = F.min("_start").cast("string"), estimate_lookup_bytes(scope)
            self._first_day, self._bytes = self._starts.select(*aggregates).first()
        self._days = self._indexed(batch_df)

    def of(self, table: PartitionedTable) -> DataFrame:
        """Read this range from a table partitioned by snapshot date, pruning earlier partitions."""
        if self._starts is None:
            return table.scan()
        is_recent = F.col(table.partitioning.name) >= F.lit(self._first_day).cast(
            "date"
        )
        return self.trimmed(table.scan().filter(is_recent))

    def continued(self, df: DataFrame) -> DataFrame:
        """Return the new rows in ``df`` plus each key's latest stored row before the range."""
        if self._starts is None:
            return df
        prev_date = F.array_max(
            F.filter("days", lambda day: day < F.col("_start"))
        ).alias("_day")
        index_df = self._days.join(
            df.select(*self._keys).distinct(), self._keys, "left_semi"
        )
        prev_dates_df = materialize(
            self._with_start(index_df).select(*self._keys, prev_date).dropna()
        )
        bytes_by_date = dict(
            prev_dates_df.groupBy(F.expr("string(_day)"))
            .agg(estimate_lookup_bytes(*self._keys))
            .collect()
        )
        existing_df = self._series.read_dates(bytes_by_date).withColumn(
            "_day", utc_day("ingested_at")
        )
        matched_df = join_lookup(
            existing_df,
            prev_dates_df,
            prev_dates_df.columns,
            "left_semi",
            sum(bytes_by_date.values()),
        )
        previous_df = first_per_key(matched_df, self._keys, [F.desc("ingested_at")])
        return df.union(previous_df.select(*df.columns))

    def trimmed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows within the range."""
        if self._starts is None:
            return df
        with_start_df = self._with_start(df)
        return with_start_df.filter(utc_day("ingested_at") >= F.col("_start")).drop(
            "_start"
        )

    def store(self, write_series: Callable[[], None]) -> None:
        """Write the index concurrently with ``write_series``. Retry the batch if either fails."""
        run_concurrently(
            self._series.spark,
            write_series,
            lambda: self._index.replace_partitions(self._days),
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._starts, [self._scope], "inner", self._bytes)

    def _indexed(self, batch_df: DataFrame) -> DataFrame:
        """Return the index entries in the batch's partitions, merged with the batch's dates."""
        df = batch_df.select(*self._keys, "ingested_at")
        is_indexed = bool(self._index.partition_folders())
        if not is_indexed:
            df = df.union(self._series.read().select(*df.columns))
        index_df = df.groupBy(*self._keys).agg(
            F.collect_set(utc_day("ingested_at")).alias("days")
        )
        if is_indexed:
            combined_df = index_df.union(
                self._index.read_dates(self._index.dates_of(batch_df))
            )
            days = F.array_distinct(F.flatten(F.collect_list("days")))
            index_df = combined_df.groupBy(*self._keys).agg(days.alias("days"))
        return index_df if self._starts is None else materialize(index_df)
