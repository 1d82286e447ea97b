"""Top-N selection, deduplication and joins on keys that may be skewed or null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlake.operators.lineage import materialize

Order = Sequence[Column | str]

BROADCAST_SETTING = "spark.watchlake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Size in bytes of a narrow row in a hash table, excluding its string data.
_ROW_OVERHEAD = 96


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key in ``order``, numbered from 1.

    Null keys compare equal. Spark applies limits of up to 1000 both before and after the shuffle,
    so even a heavily skewed key shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn(position_col, row_number).filter(
        F.col(position_col) <= limit
    )
    return top_rows.withColumn(position_col, F.col(position_col).cast("bigint"))


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``.

    ``dropDuplicates`` would keep an arbitrary row instead.
    """
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared column names."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_lookup_bytes(*texts: str, where: Column | None = None) -> Column:
    """Return an aggregate expression that estimates ``table_bytes`` for a lookup table.

    Assumes the table holds the string columns ``texts`` and a few numeric columns.
    """
    row_bytes = F.octet_length(F.concat_ws("", *texts)) + _ROW_OVERHEAD
    return F.coalesce(
        F.sum(row_bytes if where is None else F.when(where, row_bytes)), F.lit(0)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    ``lookup`` is broadcast if ``table_bytes``, a measured upper bound on its size, is within the
    configured limit. Otherwise the join relies on adaptive query execution, which splits a skewed
    partition only if both sides come directly from a shuffle and no later step reuses the
    partitioning. A null-safe join meets both conditions because it partitions on derived keys
    that no other step shares.
    """
    if table_bytes is not None and table_bytes <= get_broadcast_limit(
        rows.sparkSession
    ):
        lookup = F.broadcast(lookup)
    return join_null_safe(rows, lookup, keys, how)


class KeySet:
    """A set of distinct string keys used to filter large tables.

    The set is materialized and measured on first use. Small sets are broadcast to avoid a shuffle.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._source = rows
        self._keys = keys

    @cached_property
    def _values(self) -> DataFrame:
        return materialize(self._source.select(*self._keys).distinct())

    @cached_property
    def _bytes(self) -> int:
        return self._values.select(estimate_lookup_bytes(*self._keys)).first()[0]

    def is_empty(self) -> bool:
        return self._bytes == 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return join_lookup(rows, self._values, self._keys, "left_semi", self._bytes)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return join_lookup(rows, self._values, self._keys, "left_anti", self._bytes)

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add flag column ``name``: true if the row's key is in the set, otherwise null."""
        flagged = self._values.withColumn(name, F.lit(True))
        return join_lookup(rows, flagged, self._keys, "left", self._bytes)

    def without(self, rows: DataFrame) -> KeySet:
        """Return a new set that excludes the keys present in ``rows``."""
        excluded = rows.select(*self._keys).distinct()
        return KeySet(
            join_null_safe(self._values, excluded, self._keys, "left_anti"), *self._keys
        )
