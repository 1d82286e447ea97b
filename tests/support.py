"""Helpers for comparing results against reference SQL and building small test inputs."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake import specs
from watchlake.operators.keyed import BROADCAST_SETTING
from watchlake.operators.ordered import GROUP_ROWS_SETTING
from watchlake.sources.inputs import INPUT_TABLES

LARGE_SCALE_CONF = {
    GROUP_ROWS_SETTING: "2",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = [table[name] for name in columns or table.column_names]
    normalized = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in selected
    ]
    # Sort by floating-point columns last so that rounding errors do not change the row order.
    sort_order = sorted(
        range(len(normalized)), key=lambda i: pa.types.is_floating(normalized[i].type)
    )
    tuples = zip(*(column.to_pylist() for column in normalized), strict=True)
    return sorted(
        tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_order]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"


def sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``input_dir``, treating missing tables as empty."""
    with duckdb.connect() as connection:
        for name, schema in INPUT_TABLES.items():
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
            else:
                connection.register(name, to_arrow_schema(schema).empty_table())
        return connection.sql(query).to_arrow_table()


def run_specification(input_dir: str, name: str) -> pa.Table:
    """Run the SQL specification ``name`` and return its result."""
    return sql(input_dir, specs.build_query(name))


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def at(day: int, hour: int = 0) -> datetime:
    """Return a naive datetime for the given day and hour in March 2026."""
    return datetime(2026, 3, day, hour)


def make_arrow_table(schema: StructType, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from records. Missing fields are null and naive datetimes are UTC."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def df_from_records(
    spark: SparkSession, schema: StructType, *records: Mapping
) -> DataFrame:
    """Create a DataFrame from records."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def df_from_tuples(
    spark: SparkSession, schema: StructType | str, tuples: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df_from_records(
        spark, schema, *(dict(zip(schema.names, row, strict=True)) for row in tuples)
    )


def list_data_files(table_dir: str, partition_glob: str = "*") -> set[Path]:
    """Return the Parquet files in the matching partitions. Rewritten files get new names."""
    return set(Path(table_dir).glob(f"{partition_glob}/*.parquet"))


def append_input_file(
    input_dir: str | Path, name: str, records: Sequence[Mapping] | pa.Table
) -> str:
    """Append a file to an input table, as a collector would, and return the input directory."""
    table_dir = Path(input_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(INPUT_TABLES[name], records)
    )
    temp_file = table_dir / ".draft"
    pq.write_table(table, temp_file)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet")
    return str(input_dir)


def make_channel_record(
    landing_id: int, client: str, channel_id: str, day: int, subscribers, **overrides
) -> dict:
    """Build a bronze channel record for the midnight snapshot on the given day in March 2026."""
    return {
        "landing_id": landing_id,
        "landed_at": at(day),
        "client_name": client,
        "is_owner": False,
        "channel_id": channel_id,
        "channel_handle": f"@{channel_id}",
        "ingested_at": f"{at(day).isoformat()}Z",
        "subscriber_count": None if subscribers is None else str(subscribers),
    } | overrides


def make_video_record(
    landing_id: int, client: str, channel_id: str, video_id: str, day: int, **overrides
) -> dict:
    """Build a bronze video record for the midnight snapshot on the given day in March 2026."""
    return (
        make_channel_record(
            landing_id, client, channel_id, day, None, video_id=video_id
        )
        | overrides
    )
