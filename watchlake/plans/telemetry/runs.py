"""Run log, with one record per run and last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import SECOND, elapsed
from watchlake.functions.parsing import instant
from watchlake.functions.run_ids import is_valid_run_id
from watchlake.operators.keyed import first_per_key
from watchlake.plans.bronze import watchlists
from watchlake.plans.bronze.collection import Collection
from watchlake.plans.telemetry.digest import call_errors, digests
from watchlake.sources import schemas
from watchlake.sources.lake import Lake

_TIMESTAMP_COLUMNS = ("started_at", "finished_at", "ingested_at", "data_latest_at")

# Generated record IDs start here so that imported records never overwrite the lake's own.
_FIRST_GENERATED_RECORD_ID = 2**62


def parse_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse the timestamps of raw run records. Invalid values become null; no rows are dropped."""
    return raw_runs.withColumns(
        {name: instant(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    )


def get_latest_run_records(raw_runs: DataFrame) -> DataFrame:
    """Return the latest record for each run in a raw run log, with timestamps parsed."""
    return parse_runs(first_per_key(raw_runs, ["run_id"], [F.desc("record_id")]))


def build_run_records(
    collection: Collection, crash_reason: str | None = None
) -> DataFrame:
    """Aggregate outcomes and calls into one record per run.

    The status is ``error`` if the run collected no channels or if ``crash_reason`` reports a
    failure to store its data. Otherwise it is ``partial`` if any errors occurred, or ``success``.
    A call that fails its stage counts twice in ``total_errors``: as an API error and a stage error.
    """
    run_counts = _aggregate_run_counts(collection)
    is_fatal = (F.col("successful_channels") == 0) | F.lit(crash_reason is not None)
    stage_errors = F.col("failed_channels") + F.col("failed_video_channels")
    total_errors = stage_errors + F.col("api_errors") + is_fatal.cast("bigint")
    status = (
        F.when(is_fatal, "error").when(total_errors > 0, "partial").otherwise("success")
    )
    error_entries = _build_error_entries(
        collection, run_counts.filter(is_fatal), crash_reason
    )
    return (
        run_counts.withColumns(
            {
                "ingested_at": instant(F.col("ingested_at")),
                "status": status,
                "duration_seconds": elapsed("started_at", "finished_at", SECOND, 3),
                "stage_errors": stage_errors,
                "total_errors": total_errors,
            }
        )
        .join(digests(error_entries), "run_id", "left")
        .drop("watchlist", "is_cut")
    )


def _aggregate_run_counts(collection: Collection) -> DataFrame:
    channel_result = F.col("channel_result")
    video_result = F.col("video_result")
    stage_counts = collection.outcomes.groupBy("run_id").agg(
        F.count("*").alias("requested_channels"),
        F.count_if(channel_result == "ok").alias("successful_channels"),
        F.count_if(channel_result != "ok").alias("failed_channels"),
        F.count_if(video_result != "failed").alias("successful_video_channels"),
        F.count_if(video_result == "failed").alias("failed_video_channels"),
    )
    call_counts = (
        collection.responses.select("run_id", "response_id", "error_type")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("api_calls"), F.count("error_type").alias("api_errors"))
    )
    return (
        collection.runs.join(stage_counts, "run_id", "left")
        .join(call_counts, "run_id", "left")
        .fillna(0)
    )


def _build_error_entries(
    collection: Collection, fatal_runs: DataFrame, crash_reason: str | None
) -> DataFrame:
    """Build entries for the digest, which lists fatal errors, stage errors, then call errors."""
    verdict = F.col("verdict")
    rejection_reason = F.when(
        verdict != "ok", F.concat(F.lit("watchlist refused as "), verdict)
    )
    fatal_errors = watchlists.verdicts(fatal_runs).select(
        "run_id",
        F.lit("run").alias("subject"),
        F.coalesce(
            rejection_reason, F.lit(crash_reason or "no channel was collected")
        ).alias("detail"),
    )
    stage_errors = collection.failures().selectExpr(
        "run_id",
        "task_no AS sequence_no",
        "channel_handle AS subject",
        "reason AS detail",
    )
    entries = call_errors(collection.responses).unionByName(
        stage_errors, allowMissingColumns=True
    )
    return entries.unionByName(fatal_errors, allowMissingColumns=True)


def save_records(lake: Lake, records: DataFrame) -> None:
    """Upsert records with a ``record_id`` above all existing IDs. Missing columns become null."""
    next_id = lake.runs.read().agg(F.max("record_id") + 1).scalar()
    records = records.withColumn(
        "record_id", F.greatest(next_id, F.lit(_FIRST_GENERATED_RECORD_ID))
    )
    lake.runs.upsert(schemas.add_missing_columns(records, schemas.RUNS))


def audit_runs(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Reconcile runs with the call log and validate run IDs. Return one row per run and finding."""
    logged_calls = F.col("logged_calls")
    recorded_calls = F.col("recorded_calls")
    has_record = F.col("record_id").isNotNull()
    findings = F.array(
        F.when(~has_record, "no_record"),
        F.when(logged_calls < recorded_calls, "calls_missing"),
        F.when(logged_calls > recorded_calls, "calls_extra"),
        F.when(
            has_record & ~is_valid_run_id(F.col("run_id"), F.col("started_at")),
            "bad_run_id",
        ),
    )
    return (
        runs.withColumnRenamed("api_calls", "recorded_calls")
        .join(
            calls.groupBy("run_id").agg(F.count("*").alias("logged_calls")),
            "run_id",
            "full",
        )
        .fillna({"logged_calls": 0})
        .select(
            "run_id", F.explode(findings).alias("finding"), logged_calls, recorded_calls
        )
        .filter(F.col("finding").isNotNull())
    )
