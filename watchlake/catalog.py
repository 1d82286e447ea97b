"""Registry of all queries and jobs that can be run by name on an input directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from watchlake.jobs.analytics import analytics_refresh
from watchlake.jobs.backfill import history_backfill
from watchlake.jobs.dashboard import (
    client_lake_report,
    dashboard_refresh,
    presentation_tables,
)
from watchlake.jobs.monitor import monitor_cycle_telemetry, monitor_run
from watchlake.jobs.scheduled import scheduled_monitor
from watchlake.plans.bronze import queries as bronze
from watchlake.plans.dashboard import queries as dashboard
from watchlake.plans.estimates import queries as estimates
from watchlake.plans.gold import queries as gold
from watchlake.plans.models import queries as models
from watchlake.plans.network import queries as network
from watchlake.plans.silver import queries as silver
from watchlake.plans.telemetry import queries as telemetry
from watchlake.plans.trends import queries as trends
from watchlake.streaming import queries as streaming

_JOBS = (
    monitor_run,
    scheduled_monitor,
    monitor_cycle_telemetry,
    history_backfill,
    dashboard_refresh,
    client_lake_report,
    presentation_tables,
    analytics_refresh,
)
_PLANS = (
    bronze,
    silver,
    gold,
    dashboard,
    telemetry,
    trends,
    network,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    **{job.__name__: job for job in _JOBS},
    **{
        name: getattr(module, name)
        for module in (*_PLANS, streaming)
        for name in module.__all__
    },
}
