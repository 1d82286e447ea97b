"""Exact 3D k-nearest-neighbour search among points with a much larger size than the query.

Points are indexed on grids of multiple resolutions. The first join checks the few largest points
in the query's initial cells to get an upper bound on the distance to its k-th neighbour. The second
join reads only the cells within that radius, at a matching resolution. Dense regions are therefore
searched on fine grids and sparse regions on coarse grids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup, top_per_key

_CELL_KEY = ["level", "cell_x", "cell_y", "cell_z"]

# Margin applied to every bound, well above any floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _GridHierarchy:
    """Multi-resolution grids over the cube from ``-extent`` to ``extent``; level 0 is one cell.

    Neighbours lie at least ``gap`` beyond the query along x, so the search region is a shallow
    spherical cap. Cells have the same proportions: their x depth is that of a cap of their width.
    """

    extent: float
    gap: float
    finest: int

    @property
    def widest(self) -> float:
        return 2 * self.extent + self.gap + 1

    def levels(self) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self.finest))).alias("level")

    def level_for(self, cap_radius: Column) -> Column:
        """Return the finest level whose cell width is at least half of ``cap_radius``."""
        level = F.floor(F.log2(2 * self.widest / cap_radius))
        return F.greatest(F.lit(0), F.least(level, F.lit(self.finest))).cast("int")

    def cell(self, axis: str, coordinate: Column) -> Column:
        cell_size = self.widest / F.pow(F.lit(2), "level")
        if axis == "x":
            cell_size = (
                cell_size * cell_size / (F.hypot(cell_size, F.lit(self.gap)) + self.gap)
            )
        return F.floor((coordinate + self.extent) / cell_size)


def find_nearest_larger_neighbours(
    queries: DataFrame, points: DataFrame, k: int, size_ratio: int, gap: float
) -> DataFrame:
    """Find each query's ``k`` nearest points that have at least ``size_ratio`` times its size.

    Both inputs have ``id``, a positive integer ``size`` and the coordinates ``x``, ``y`` and ``z``.
    Every query must also be a point. Multiplying ``size`` by ``size_ratio`` must increase ``x`` by
    ``gap``. Returns ``query_id``, ``position`` (ranked by distance, then id), and the neighbour's
    ``id`` and ``distance``.
    """
    count, extent = points.selectExpr(
        "count(*)", "max(greatest(abs(x), abs(y), abs(z)))"
    ).first()
    finest_level = math.ceil(math.log2(count + 1) / 2) + 4
    grids = _GridHierarchy(extent or 0.0, max(gap - _TOLERANCE, 0.0), finest_level)

    # Among points with identical coordinates, only the first k by id can be neighbours.
    pruned = top_per_key(points, ["size", "y", "z"], ["id"], k).select(
        "id", "size", *"xyz"
    )
    indexed = pruned.select("*", grids.levels()).withColumns(
        {f"cell_{axis}": grids.cell(axis, F.col(axis)) for axis in "xyz"}
    )
    query_points = queries.select(F.struct("id", "size", *"xyz").alias("query"))

    def join_on_cell(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        offsets = [F.col(axis) - F.col("query")[axis] for axis in "xyz"]
        return (
            join_lookup(probes, candidates, _CELL_KEY, "inner")
            .filter(f"size div {size_ratio} >= query.size")
            .withColumn("distance", F.sqrt(sum(offset * offset for offset in offsets)))
        )

    # If a cell's largest points fail the size filter, the rest do too. Level 0 therefore yields
    # ``k`` eligible points per query, or all of them if there are fewer than ``k``.
    largest = top_per_key(indexed, _CELL_KEY, [F.desc("size"), "id"], k).drop(
        "position"
    )
    initial_top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "id"))), 1, k
    )
    bounds = (
        join_on_cell(_get_initial_cells(query_points, grids), largest)
        .groupBy("query")
        .agg((F.array_max(initial_top_k)["distance"] + _TOLERANCE).alias("radius"))
    )
    in_radius = join_on_cell(_get_cells_within_radius(bounds, grids), indexed).filter(
        "distance <= radius"
    )
    distances = in_radius.select(F.col("query.id").alias("query_id"), "id", "distance")
    nearest = top_per_key(distances, ["query_id"], ["distance", "id"], k)
    return nearest.select("query_id", "position", "id", "distance")


def _get_initial_cells(query_points: DataFrame, grids: _GridHierarchy) -> DataFrame:
    """Return, per level, the cell where each query's search region starts and the next along x."""
    first_cell_x = grids.cell("x", F.col("query.x") + grids.gap)
    return query_points.select("query", grids.levels()).select(
        "query",
        "level",
        F.explode(F.array(first_cell_x, first_cell_x + 1)).alias("cell_x"),
        *(
            grids.cell(axis, F.col("query")[axis]).alias(f"cell_{axis}")
            for axis in "yz"
        ),
    )


def _get_cells_within_radius(bounds: DataFrame, grids: _GridHierarchy) -> DataFrame:
    """Return the cells that may contain a neighbour within ``radius``, at one level per query."""
    query, radius = F.col("query"), F.col("radius")
    cap_radius = F.sqrt(radius * radius - grids.gap**2)
    spans = {
        "x": (F.lit(grids.gap), radius),
        "y": (-cap_radius, cap_radius),
        "z": (-cap_radius, cap_radius),
    }
    probes = bounds.withColumn("level", grids.level_for(cap_radius))
    for axis, span in spans.items():
        first_cell, last_cell = (
            grids.cell(axis, query[axis] + offset) for offset in span
        )
        probes = probes.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
    return probes
