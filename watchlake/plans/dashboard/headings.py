"""Column headings and sort order for the dashboard's four tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from watchlake.operators.ordered import with_position

# Value columns of ``unpivot_to_cells``, as (column name, source type, target type).
_VALUE_COLUMNS = (
    ("text_value", StringType, "string"),
    ("number_value", NumericType, "double"),
    ("time_value", TimestampType, "timestamp"),
)


@dataclass(frozen=True)
class ViewLayout:
    """Display layout for a view, with one table per value of the ``page`` column.

    Prefix a column in ``order`` with ``-`` to sort descending.
    """

    view: str
    page: str | None
    order: tuple[str, ...]
    headings: Mapping[str, str]

    def present(self, view: DataFrame) -> DataFrame:
        """Select the ID columns, a 1-based ``row_no`` per page, and the renamed display columns."""
        order = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.order
        ]
        paged = view.withColumn("_page", F.col(self.page) if self.page else F.lit(0))
        return with_position(paged, ["_page"], order, "row_no").select(
            *(name for name in view.columns if name.endswith("_id")),
            "row_no",
            *(F.col(name).alias(heading) for name, heading in self.headings.items()),
        )


# Layout and user-facing column headings for each dashboard table.
LAYOUTS = {
    "ranking": ViewLayout(
        view="leaderboard_report",
        page="client_id",
        order=("rank", "channel_id"),
        headings={
            "rank": "Posição",
            "channel_label": "Canal",
            "subscriber_count": "Inscritos",
            "delta_subscribers": "Δ inscritos",
            "delta_views": "Δ views",
            "movement_label": "Movimento",
            "top5_label": "Top 5",
            "engagement_rate": "Engajamento",
            "videos_per_week": "Vídeos/sem",
        },
    ),
    "videos": ViewLayout(
        view="latest_videos_view",
        page="selection_id",
        order=("-view_count", "video_id", "channel_id"),
        headings={
            "video_title": "Vídeo",
            "channel_title": "Canal",
            "video_published_at": "Publicado em",
            "view_count": "Views",
            "like_count": "Likes",
            "comment_count": "Comentários",
            "engagement_rate": "Engajamento",
        },
    ),
    "runs": ViewLayout(
        view="run_history",
        page=None,
        order=("position",),
        headings={
            "finished_at": "Finalizada em",
            "status": "Status",
            "duration_seconds": "Duração (s)",
            "requested_channels": "Canais solicitados",
            "successful_channels": "Canais OK",
            "failed_channels": "Canais com erro",
            "api_calls": "Chamadas API",
            "api_errors": "Erros API",
            "gold_rows": "Linhas gold",
            "error_message": "Resumo dos erros",
        },
    ),
    "errors": ViewLayout(
        view="last_run_errors",
        page=None,
        order=(
            "-called_at",
            "endpoint",
            "resource",
            "duration_ms",
            "http_status",
            "error_type",
            "error_message",
        ),
        headings={
            "called_at": "Iniciada em",
            "endpoint": "Endpoint",
            "resource": "Recurso",
            "duration_ms": "Duração (ms)",
            "http_status": "HTTP",
            "error_type": "Tipo",
            "error_message": "Erro",
        },
    ),
}
_HEADINGS_BY_VIEW = {layout.view: layout.headings for layout in LAYOUTS.values()} | {
    "top_videos": LAYOUTS["videos"].headings
}


def with_headings(view: DataFrame, view_name: str) -> DataFrame:
    """Rename the columns that have a display heading for ``view_name``, keeping the rest as is."""
    return view.withColumnsRenamed(dict(_HEADINGS_BY_VIEW.get(view_name, {})))


def unpivot_to_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot display tables to one row per cell, including nulls, with a value column per type."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        layout = LAYOUTS[name]
        cells = F.array(
            *(
                _build_cell_struct(table, heading)
                for heading in layout.headings.values()
            )
        )
        page_id = (
            (F.col(layout.page) if layout.page else F.lit(0))
            .cast("bigint")
            .alias("page_id")
        )
        return table.select(
            F.lit(name).alias("table_name"), page_id, "row_no", F.inline(cells)
        )

    return reduce(DataFrame.union, (unpivot_table(*entry) for entry in tables.items()))


def _build_cell_struct(table: DataFrame, heading: str) -> Column:
    data_type = table.schema[heading].dataType
    values = []
    for column, source_type, target_type in _VALUE_COLUMNS:
        value = table[heading] if isinstance(data_type, source_type) else F.lit(None)
        values.append(value.cast(target_type).alias(column))
    return F.struct(F.lit(heading).alias("heading"), *values)
