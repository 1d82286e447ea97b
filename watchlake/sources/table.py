"""Parquet tables with declared schemas and idempotent partition updates."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from watchlake.functions.clock import instant_of, utc_day
from watchlake.operators.keyed import (
    get_broadcast_limit,
    first_per_key,
    join_null_safe,
    join_lookup,
    estimate_lookup_bytes,
)
from watchlake.operators.lineage import materialize
from watchlake.operators.sieve import BloomFilter, without_repeats
from watchlake.sources.files import empty_table, list_folder, path_exists, read_folder
from watchlake.sources.schemas import columns

# A partition value as in its directory name. Raw timestamps can fall outside Python's date range.
Day = str | None

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

HASH_BUCKETS = 16

# Snapshots of the same channel or video are similar, so sorting them together improves compression.
_FILE_SORT_COLUMNS = ("channel_id", "video_id", "ingested_at")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def is_empty(self) -> bool:
        return not self.exists() or self.scan().isEmpty()

    def scan(self) -> DataFrame:
        """Read the table with its partition column, if any, to allow partition pruning."""
        return read_folder(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        """Read the table with only the declared columns."""
        return self.scan().select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        self._writer(df).mode("append").save()

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._to_files(self._declared(df))

    def _to_files(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").options(path=self.path, compression="zstd")


@dataclass(frozen=True)
class Partitioning:
    """A partition column, usually a date, and the expression that derives it."""

    name: str
    value: Callable[[], Column]
    kind: DataType = DateType()

    def added_to(self, schema: StructType) -> StructType:
        return columns(schema, **{self.name: self.kind})

    def is_in(self, values: Collection[Day]) -> Column:
        """Return a partition-pruning predicate that matches ``values``."""
        partition = F.col(self.name)
        predicate = partition.isin(
            [F.lit(v).cast(self.kind) for v in values if v is not None]
        )
        return predicate | partition.isNull() if None in values else predicate

    def folder_of(self, value: Day) -> str:
        return f"{self.name}={value or _NULL_PARTITION}"

    def value_of(self, folder: str) -> Day:
        return (
            None
            if folder == self.folder_of(None)
            else folder.removeprefix(f"{self.name}=")
        )


SNAPSHOT_DAY_PARTITIONING = Partitioning(
    "ingested_date", lambda: utc_day("ingested_at")
)


def hash_partitioning(column: str) -> Partitioning:
    """Partition into a fixed number of hash buckets, for lookups by ``column`` instead of time."""
    return Partitioning(
        "bucket", lambda: F.pmod(F.hash(column), HASH_BUCKETS), IntegerType()
    )


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A partitioned table whose updates rewrite only the affected partitions.

    Updates use Spark's dynamic partition overwrite: new files are staged and replace the old ones
    only once every task has succeeded. Concurrent writers are not supported. If ``is_bulky`` is
    set, rows are written without first being shuffled by the partition column.

    ``keys`` identify a row using null-safe equality. Among rows with the same key, the one with
    the highest ``version`` values is kept. ``journal`` is called with the rows that ``upsert`` is
    about to insert or update. If ``is_bulky`` is set, ``upsert`` shuffles only rows that may have a
    duplicate key; it then scans its input several times, so the input must be deterministic.
    """

    partitioning: Partitioning
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    journal: Callable[[DataFrame], None] = lambda df: None
    is_bulky: bool = False

    def scan(self) -> DataFrame:
        return read_folder(
            self.spark, self.path, self.partitioning.added_to(self.schema)
        )

    def partition_folders(self) -> list[str]:
        """List the table's partition directory names."""
        prefix = f"{self.partitioning.name}="
        return [
            name
            for name in list_folder(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def dates_of(self, df: DataFrame) -> set[Day]:
        """Collect the distinct partition values of ``df``: at most one per day or hash bucket."""
        partitions_df = df.select(self.partitioning.value().alias("day")).distinct()
        return {value for (value,) in partitions_df.selectExpr("string(day)").collect()}

    def read_dates(self, partitions: Collection[Day]) -> DataFrame:
        """Read the given partitions without opening any other files."""
        return (
            self.scan()
            .filter(self.partitioning.is_in(partitions))
            .select(*self.schema.names)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping all existing partitions."""
        writer = self._writer(df, not self.is_bulky)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save()
        if not self.partition_folders():
            # An empty write creates no files, so other readers could not infer the schema.
            self._write_empty_partition(None)

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append rows, leaving existing ones intact. See ``replace_partitions`` for ``regroup``."""
        self._writer(df, regroup).mode("append").save()

    def upsert(self, df: DataFrame) -> None:
        """Idempotently merge ``df`` by key, preferring the incoming row on equal versions.

        The partition value must derive from the keys, so that duplicates share a partition. New
        keys are appended; a partition is rewritten only if one of its existing rows changes.
        """
        newest_first = [F.desc(name) for name in self.version or self.keys]
        df = self._declared(df)
        if not self.exists():
            self.journal(df)
            deduplicate = without_repeats if self.is_bulky else first_per_key
            self.replace_partitions(
                deduplicate(df, self.keys, newest_first), not self.is_bulky
            )
            return
        if self.is_bulky:
            partitions, existing_df = self._stored_beside(df)
            if not partitions:
                return
            duplicate_filter = BloomFilter.of_repeated(df.union(existing_df), self.keys)
            (df, unique_df), (existing_df, _) = duplicate_filter.split(
                df
            ), duplicate_filter.split(existing_df)
            batch_df = materialize(first_per_key(df, self.keys, newest_first))
            self._apply(self._changes(batch_df, existing_df), unique_df, partitions)
        else:
            batch_df = materialize(first_per_key(df, self.keys, newest_first))
            partitions, existing_df = self._stored_beside(batch_df)
            if partitions:
                self._apply(self._changes(batch_df, existing_df))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace existing rows ``old_df`` with ``new_df``, rewriting only changed partitions."""
        if not self.exists():
            self.replace_partitions(new_df)
            return
        signed_df = self._declared(new_df).withColumn("_sign", F.lit(1))
        signed_df = signed_df.unionByName(
            self._declared(old_df).withColumn("_sign", F.lit(-1))
        )
        diff_df = signed_df.groupBy(*self.schema.names).agg(
            F.sum("_sign").alias("_sign")
        )
        change_flags = {"_adds": F.col("_sign") > 0, "_removes": F.col("_sign") < 0}
        self._apply(diff_df.filter("_sign != 0").withColumns(change_flags))

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the partitions present in ``df``, which may read from this table.

        Set ``regroup`` to False to skip rebalancing by the partition column and save a shuffle.
        """
        writer = self._writer(df, regroup)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save()

    def _stored_beside(self, batch_df: DataFrame) -> tuple[set[Day], DataFrame]:
        """Return the batch's partition values and the existing rows that could match its keys."""
        has_snapshot_key = "ingested_at" in self.keys
        snapshot_micros = (
            F.unix_micros("ingested_at") if has_snapshot_key else F.lit(None)
        )
        by_partition = batch_df.groupBy(
            self.partitioning.value().cast("string").alias("day")
        )
        stats = by_partition.agg(
            F.min(snapshot_micros), F.max(snapshot_micros)
        ).collect()
        partitions = {value for value, *_ in stats}
        existing_df = self.read_dates(partitions)
        if has_snapshot_key:
            # Predicate pushdown uses Parquet statistics to skip each day's other snapshots.
            range_filters = [
                F.col("ingested_at").between(*map(instant_of, bounds))
                for _, *bounds in stats
            ]
            existing_df = existing_df.filter(
                _any_of([*range_filters, F.isnull("ingested_at")])
            )
        return partitions, existing_df

    def _changes(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the batch's inserts and updates for ``_apply``, skipping stale or unchanged rows."""
        key_bytes = batch_df.select(estimate_lookup_bytes(*self.keys)).first()[0]
        matched_df = join_lookup(
            existing_df, batch_df.select(*self.keys), self.keys, "left_semi", key_bytes
        )
        row = F.struct(*self.schema.names)
        old_row = F.col("_old")
        is_update = row != old_row
        if self.version:
            is_update &= F.struct(*self.version) >= F.struct(
                *(old_row[v].alias(v) for v in self.version)
            )
        joined_df = join_null_safe(
            batch_df,
            matched_df.select(*self.keys, row.alias("_old")),
            self.keys,
            "left",
        )
        change_flags = {"_adds": F.lit(True), "_removes": old_row.isNotNull()}
        return (
            joined_df.filter(old_row.isNull() | is_update)
            .withColumns(change_flags)
            .drop("_old")
        )

    def _apply(
        self,
        changes_df: DataFrame,
        unique_df: DataFrame | None = None,
        partitions: Collection[Day] = (),
    ) -> None:
        """Delete existing rows whose keys are flagged ``_removes``; insert rows flagged ``_adds``.

        Also insert ``unique_df`` without a shuffle. Its rows must fall within ``partitions``.
        """
        partition, partition_col = self.partitioning.value(), self.partitioning.name
        changes_df = materialize(changes_df.withColumn(partition_col, partition))
        removed_bytes = estimate_lookup_bytes(*self.keys, where=F.col("_removes"))
        stats = (
            changes_df.groupBy(partition.cast("string"))
            .agg(F.bool_or("_adds"), removed_bytes)
            .collect()
        )
        if not stats and (unique_df is None or unique_df.isEmpty()):
            return

        def get_inserts(predicate: Column) -> DataFrame:
            df = self._declared(
                changes_df.filter(F.col("_adds") & predicate).hint(
                    "rebalance", partition_col
                )
            )
            if unique_df is None:
                return df
            return df.union(
                self._declared(
                    unique_df.withColumn(partition_col, partition).filter(predicate)
                )
            )

        self.journal(get_inserts(F.lit(True)))
        to_rewrite = {
            value: has_inserts for value, has_inserts, key_bytes in stats if key_bytes
        }
        needs_rewrite = self.partitioning.is_in(to_rewrite).eqNullSafe(True)
        if to_rewrite:
            removed_keys_df = changes_df.filter("_removes").select(*self.keys)
            key_bytes = sum(row[2] for row in stats)
            retained_df = self._without(
                self.read_dates(to_rewrite), removed_keys_df, key_bytes
            )
            delete_only = {
                value for value, has_inserts in to_rewrite.items() if not has_inserts
            }
            empty_partitions = (
                delete_only - self.dates_of(retained_df) if delete_only else ()
            )
            self.replace_partitions(
                retained_df.union(get_inserts(needs_rewrite)), regroup=False
            )
            # Dynamic overwrite skips partitions with no output, which would leave stale rows.
            for partition in empty_partitions:
                self._write_empty_partition(partition)
        if {*partitions, *(value for value, *_ in stats)} - to_rewrite.keys():
            self.append(get_inserts(~needs_rewrite), regroup=False)

    def _without(
        self, existing_df: DataFrame, keys_df: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Anti-join on ``keys_df``. Most rows remain, so avoid a full shuffle even for many keys."""
        if key_bytes <= get_broadcast_limit(self.spark):
            return join_lookup(existing_df, keys_df, self.keys, "left_anti", key_bytes)
        candidates_df, unmatched_df = BloomFilter.of(keys_df, self.keys).split(
            existing_df
        )
        return unmatched_df.union(
            join_lookup(candidates_df, keys_df, self.keys, "left_anti")
        )

    def _write_empty_partition(self, partition: Day) -> None:
        partition_path = f"{self.path}/{self.partitioning.folder_of(partition)}"
        Table(self.spark, partition_path, self.schema).overwrite(
            empty_table(self.spark, self.schema)
        )

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        partition_col = self.partitioning.name
        output_df = self._declared(df).withColumn(
            partition_col, self.partitioning.value()
        )
        if regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", partition_col)
        sort_cols = [
            column for column in _FILE_SORT_COLUMNS if column in self.schema.names
        ]
        return self._to_files(
            output_df.sortWithinPartitions(partition_col, *sort_cols)
        ).partitionBy(partition_col)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
