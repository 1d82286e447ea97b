"""Write all gold tables as a single build and compute their statistics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.plans.gold.series import growth
from watchlake.plans.gold.star import StarSchema
from watchlake.session import run_concurrently
from watchlake.sources.builds import StagedBuild
from watchlake.sources.lake import Lake


def write_gold(lake: Lake, star: StarSchema) -> None:
    """Atomically replace the seven gold tables. On failure, readers keep the previous build."""
    staged_build = lake.build().draft(inherit=False)

    def write_table(name: str) -> None:
        staged_build.write(name, getattr(star, name))

    def write_channel_series() -> None:
        # Compute growth from the written facts to avoid ranking them twice.
        staged_build.write("fact_channel_stats", star.channel_facts_by_time)
        staged_build.write(
            "mart_channel_growth", growth(staged_build["fact_channel_stats"].read())
        )

    table_names = (
        "dim_client",
        "dim_channel",
        "fact_video_stats",
        "mart_channel_snapshot",
    )
    tasks = [
        write_channel_series,
        *(partial(write_table, name) for name in table_names),
    ]
    if star.lake is lake:
        tasks.append(partial(staged_build.write, "roster", star.roster.channels))
        tasks.append(
            lambda: write_first_seen_videos(staged_build, star.videos.first_seen())
        )
    else:
        tasks.append(partial(write_table, "dim_video"))
    run_concurrently(lake.spark, *tasks)
    staged_build.publish()


def write_first_seen_videos(staged_build: StagedBuild, first_seen: DataFrame) -> None:
    """Write first-seen rows to ``first_videos`` and, without snapshot times, to ``dim_video``."""
    staged_build.write("first_videos", first_seen)
    staged_build.write("dim_video", staged_build["first_videos"].read())


def compute_gold_table_stats(lake: Lake) -> DataFrame:
    """Return row count, snapshot count and latest snapshot per gold table, plus total gold rows."""
    gold = lake.gold

    def compute_table_stats(name: str) -> DataFrame:
        df = gold[name].read()
        agg_exprs = ["count(*) AS row_count"]
        if "ingested_at" in df.columns:
            agg_exprs += [
                "count(DISTINCT ingested_at) AS snapshot_count",
                "max(ingested_at) AS data_latest_at",
            ]
        return df.selectExpr(f"'{name}' AS table_name", *agg_exprs)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    stats = reduce(union_by_name, map(compute_table_stats, gold))
    stats_array = F.collect_list(F.struct(*stats.columns))
    summary = stats.agg(
        stats_array.alias("tables"), F.sum("row_count").alias("gold_rows")
    )
    return summary.select(F.inline("tables"), "gold_rows")
