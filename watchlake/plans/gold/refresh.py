"""Incrementally refresh gold from the changes in silver.

Silver logs the channels and snapshots it changes. That change log and the stored roster determine
which watchlists must be re-ranked, and at which snapshots. Only the affected day partitions are
rewritten; the rest are shared with the previous build. If clients were renumbered or channels
reassigned, the other partitions are copied with their new ids, but not deduplicated or re-ranked.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.operators.keyed import KeySet, join_lookup, estimate_lookup_bytes
from watchlake.operators.lineage import materialize
from watchlake.operators.sieve import BloomFilter
from watchlake.plans.gold.roster import Roster
from watchlake.plans.gold.series import growth
from watchlake.plans.gold.star import StarSchema, build_ranked_facts
from watchlake.plans.gold.store import write_first_seen_videos, write_gold
from watchlake.plans.gold.video_history import VideoHistory
from watchlake.plans.silver.history import get_channel_readings, filter_snapshot_rows
from watchlake.session import run_concurrently
from watchlake.sources.builds import Build
from watchlake.sources.lake import Lake
from watchlake.sources.table import SNAPSHOT_DAY_PARTITIONING, Day

_FACT_KEY = ["channel_id", "ingested_at"]
_FACT_VALUES = [
    "client_name",
    "subscriber_count",
    "view_count",
    "video_count",
    "rank",
    "is_owner",
]


def refresh_gold(lake: Lake) -> None:
    """Publish a build equivalent to a full rebuild from silver, unless gold is up to date."""
    _run_refresh(lake, lake.build())


def refresh_and_compare(lake: Lake) -> DataFrame:
    """Refresh gold and return the inserted or updated channel facts, comparing clients by name."""
    previous_build = lake.build()
    refresh = _run_refresh(lake, previous_build)
    current_build = lake.build()

    def read_facts_with_client_name(build: Build) -> DataFrame:
        facts = (
            refresh.stale_facts(build)
            if refresh
            else build["fact_channel_stats"].read()
        )
        return join_lookup(facts, build["dim_client"].read(), ["client_id"])

    changes = _find_changed_facts(
        read_facts_with_client_name(previous_build),
        read_facts_with_client_name(current_build),
    )
    return changes if current_build.number > previous_build.number else changes.limit(0)


def _run_refresh(lake: Lake, previous_build: Build) -> _IncrementalRefresh | None:
    if not previous_build.follows_silver:
        write_gold(lake, StarSchema.of_lake(lake))
        return None
    if not any(
        lake.changes(previous_build, table).exists() for table in ("channels", "videos")
    ):
        return None
    refresh = _IncrementalRefresh(lake, previous_build)
    refresh.publish()
    return refresh


class _IncrementalRefresh:
    """A single incremental refresh from one published build to the next."""

    def __init__(self, lake: Lake, previous_build: Build) -> None:
        self._lake = lake
        self._before = previous_build
        self._draft = previous_build.draft(inherit=True)
        changed_keys = lake.changes(previous_build, "channels").read()
        self._touched_days = lake.silver_channels.dates_of(changed_keys)
        self._roster = roster = self._updated_roster(KeySet(changed_keys, *_FACT_KEY))

        self._plan = materialize(
            _plan_channel_refresh(roster, previous_build["roster"].read(), changed_keys)
        )
        client_columns = ["client_id", "client_name"]
        combined_clients = roster.clients.select(*client_columns).union(
            previous_build["dim_client"].read().select(*client_columns)
        )
        (
            self._plan_bytes,
            any_reassigned,
            self._any_new,
            self._context_day,
            self._growth_day,
        ) = self._plan.select(
            estimate_lookup_bytes("channel_id")
            + F.coalesce(F.sum(8 * F.size("instants")), F.lit(0)),
            F.bool_or("whole"),
            F.bool_or("is_new"),
            F.min(utc_day("context_from")).cast("string"),
            F.min(utc_day("since")).cast("string"),
        ).first()
        client_ids_unchanged = (
            combined_clients.groupBy(*client_columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        )
        self._past_changes = any_reassigned or not client_ids_unchanged
        self._days = set(self._touched_days)
        if self._past_changes:
            self._days |= previous_build["fact_channel_stats"].days() - {None}

    def publish(self) -> None:
        """Write the changes to the draft build, then publish it atomically."""
        star = StarSchema.of_lake(self._lake, self._roster)
        write = self._draft.write
        run_concurrently(
            self._lake.spark,
            self._write_channel_series,
            self._write_videos,
            partial(write, "roster", self._roster.channels),
            partial(write, "dim_client", star.dim_client),
            partial(write, "dim_channel", star.dim_channel),
            lambda: write("mart_channel_snapshot", star.mart_channel_snapshot),
        )
        self._draft.publish()

    def stale_facts(self, build: Build) -> DataFrame:
        """Read the channel facts that this refresh recomputes, from the previous or new build."""
        facts = build["fact_channel_stats"].read_dates(self._days)
        return (
            self._planned(facts, "whole", "instants")
            .filter(_is_stale())
            .select(*facts.columns)
        )

    def _updated_roster(self, changed_keys: KeySet) -> Roster:
        """Rebuild the roster from the stored first and latest readings plus the changed ones.

        No other reading can become a channel's first or latest, so a full scan is not needed.
        """
        latest_readings = self._before["roster"].read()
        first_readings = latest_readings.withColumns(
            {c: F.col("first_arrival")[c] for c in ("ingested_at", "load_order")}
        )
        boundary_readings = changed_keys.drop(
            latest_readings.union(first_readings)
        ).drop("first_arrival")
        changed_readings = changed_keys.keep(
            filter_snapshot_rows(
                self._lake.silver_channels.read_dates(self._touched_days)
            )
        )
        return Roster(
            boundary_readings.unionByName(
                changed_readings.select(*boundary_readings.columns)
            ).select("*", "load_order.*")
        )

    def _planned(self, df: DataFrame, *columns: str) -> DataFrame:
        plan = self._plan.select("channel_id", *columns)
        return join_lookup(
            df.drop(*columns), plan, ["channel_id"], "inner", self._plan_bytes
        )

    def _write_channel_series(self) -> None:
        fact_table = self._before["fact_channel_stats"]
        growth_table = self._before["mart_channel_growth"]
        plan_columns = ("client_id", "is_owner", "whole", "instants")
        silver_rows = self._planned(
            self._lake.silver_channels.read_dates(self._days), *plan_columns
        )
        ranked_facts = build_ranked_facts(
            get_channel_readings(silver_rows.filter(_is_stale())), self._roster
        )
        retained_rows = self._planned(
            fact_table.read_dates(self._days), *plan_columns
        ).filter(~_is_stale())
        self._write_days(
            "fact_channel_stats",
            self._days,
            retained_rows,
            _rebalance_by_day(ranked_facts),
        )

        day = F.col(SNAPSHOT_DAY_PARTITIONING.name)
        ingested_at = F.col("ingested_at")
        recent_facts = (
            self._draft["fact_channel_stats"]
            .scan()
            .filter(day >= _date_literal(self._context_day))
        )
        lookback_facts = self._planned(recent_facts, "context_from").filter(
            ingested_at >= F.col("context_from")
        )
        recomputed_growth = self._planned(growth(lookback_facts), "since").filter(
            ingested_at >= F.col("since")
        )
        days = self._days | self._days_from(self._growth_day, growth_table.days())
        stored_growth = self._planned(
            growth_table.read_dates(days), "client_id", "since"
        )
        retained_rows = stored_growth.filter("since IS NULL OR ingested_at < since")
        self._write_days(
            "mart_channel_growth",
            days,
            retained_rows,
            _rebalance_by_day(recomputed_growth),
        )

    def _write_videos(self) -> None:
        silver = self._lake.silver_videos
        fact_table = self._before["fact_video_stats"]
        if not silver.exists():
            return
        changed_days = silver.dates_of(
            self._lake.changes(self._before, "videos").read()
        )
        rows_to_recompute = first_seen_candidates = silver.read_dates(changed_days)
        backfill_days = set()
        if self._any_new:
            # Backfill new channels: until now, their videos counted for each client listing them.
            new_channels = KeySet(self._plan.filter("is_new"), "channel_id")
            new_channel_facts = new_channels.keep(fact_table.read())
            backfill_days = silver.dates_of(new_channel_facts) - changed_days
            if backfill_days:
                backfill_rows = silver.read_dates(backfill_days)
                rows_to_recompute = rows_to_recompute.union(
                    new_channels.keep(backfill_rows)
                )
                video_id_filter = BloomFilter.of(
                    new_channel_facts.select("video_id").distinct(), ["video_id"]
                )
                possible_matches, _ = video_id_filter.split(backfill_rows)
                first_seen_candidates = first_seen_candidates.union(possible_matches)
        changed_history = VideoHistory(first_seen_candidates, self._roster, merged=True)

        other_days = (
            fact_table.days() - changed_days - {None}
            if self._past_changes
            else backfill_days
        )
        retained_rows = self._planned(
            fact_table.read_dates(other_days), "client_id", "is_new"
        ).filter("NOT is_new")
        unmatched_rows = self._roster.unknown(silver.read_dates(other_days))
        recomputed_history = VideoHistory(
            rows_to_recompute.union(unmatched_rows), self._roster, merged=True
        )
        write_tasks = [
            lambda: self._write_days(
                "fact_video_stats",
                changed_days | other_days,
                retained_rows,
                recomputed_history.canonical(),
            )
        ]
        if changed_days or backfill_days:
            write_tasks.append(
                lambda: write_first_seen_videos(
                    self._draft, self._first_videos(changed_history)
                )
            )
        run_concurrently(self._lake.spark, *write_tasks)

    def _first_videos(self, changed_history: VideoHistory) -> DataFrame:
        stored_videos = self._before["first_videos"].read()
        stored_timestamps = stored_videos.select(
            "video_id", F.col("ingested_at").alias("known_at")
        )
        upserts = materialize(
            changed_history.first_seen()
            .join(stored_timestamps, "video_id", "left")
            .filter("known_at IS NULL OR ingested_at <= known_at")
            .select(*stored_videos.columns)
        )
        return KeySet(upserts, "video_id").drop(stored_videos).union(upserts)

    def _write_days(
        self,
        table_name: str,
        days: set[Day],
        retained_rows: DataFrame,
        recomputed_rows: DataFrame,
    ) -> None:
        """Write the retained and recomputed rows for the given day partitions.

        Retained rows are copied file by file, and recomputed rows keep their current partitioning.
        """
        columns = self._before[table_name].schema.names
        self._draft.write(
            table_name,
            retained_rows.select(*columns).union(recomputed_rows.select(*columns)),
            days,
        )

    def _days_from(self, start_day: Day, days: set[Day]) -> set[Day]:
        day_column = F.explode(F.array(*map(_date_literal, days))).alias("day")
        days_in_range = (
            self._lake.spark.range(1)
            .select(day_column)
            .filter(F.col("day") >= _date_literal(start_day))
        )
        return {day for (day,) in days_in_range.selectExpr("string(day)").collect()}


def _plan_channel_refresh(
    roster: Roster, stored_roster: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Return each channel's ``client_id``, ``is_owner`` and the snapshots to recompute.

    A channel's facts are stale at the timestamps in ``instants``, where its watchlist has a changed
    reading. All of them are stale (``whole``) if the watchlist gained or lost an existing channel,
    or an owner flag changed. Growth rows are stale from ``since``, the earliest stale timestamp,
    and recomputing them requires the facts from ``context_from`` onward.
    """
    previous_channels = stored_roster.selectExpr(
        "channel_id",
        "client_name AS old_name",
        "is_owner AS was_owner",
        "ingested_at AS old_newest",
    )
    channels = roster.with_client_id(roster.channels).join(
        previous_channels, "channel_id", "left"
    )
    full_refresh_clients = channels.filter(
        "client_name != old_name OR is_owner != was_owner"
    ).selectExpr(
        "explode(array(client_name, old_name)) AS client_name", "true AS whole"
    )
    client_changes = changed_keys.join(
        roster.channels.select("channel_id", "client_name"), "channel_id"
    )
    stale_watchlists = (
        full_refresh_clients.unionByName(
            client_changes.drop("channel_id"), allowMissingColumns=True
        )
        .groupBy("client_name")
        .agg(
            F.bool_or("whole").alias("whole"),
            F.collect_set("ingested_at").alias("instants"),
        )
    )
    first_seen_at = F.col("first_arrival.ingested_at")
    stale_since = F.col("since")
    first_stale_at = F.when(F.col("whole"), first_seen_at).otherwise(
        F.array_min("instants")
    )
    lookback_start = F.when(
        F.col("old_newest") < stale_since, F.col("old_newest")
    ).otherwise(first_seen_at)
    return (
        join_lookup(channels, stale_watchlists, ["client_name"])
        .withColumn(
            "since", F.when(first_stale_at <= F.col("ingested_at"), first_stale_at)
        )
        .select(
            "channel_id",
            "client_id",
            "is_owner",
            F.isnull("old_newest").alias("is_new"),
            F.coalesce("whole", F.lit(False)).alias("whole"),
            F.coalesce("instants", F.array()).alias("instants"),
            stale_since,
            F.when(stale_since.isNotNull(), lookback_start).alias("context_from"),
        )
    )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    partitioning = SNAPSHOT_DAY_PARTITIONING
    return df.withColumn(partitioning.name, partitioning.value()).hint(
        "rebalance", partitioning.name
    )


def _is_stale() -> Column:
    return F.col("whole") | F.array_contains("instants", F.col("ingested_at"))


def _date_literal(day: Day) -> Column:
    return F.lit(day).cast("date")


def _find_changed_facts(
    previous_facts: DataFrame, current_facts: DataFrame
) -> DataFrame:
    values = F.struct(*_FACT_VALUES)
    return (
        current_facts.join(
            previous_facts.select(*_FACT_KEY, values.alias("old")), _FACT_KEY, "left"
        )
        .filter(~values.eqNullSafe(F.col("old")))
        .select(
            *_FACT_KEY,
            F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
            *_FACT_VALUES,
            F.col("old.client_name").alias("old_client_name"),
            F.col("old.rank").alias("old_rank"),
        )
    )
