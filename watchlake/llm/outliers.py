"""Per-group minimum covariance determinant (MCD) estimates, computed without sampling.

Estimation starts at the coordinate-wise median and applies concentration steps (Rousseeuw and Van
Driessen, 1999), each of which refits on the rows nearest to the current estimate. A step is one
aggregation that sums moments in narrow distance bins (shells). This reduces a group of any size to
a few hundred rows before the shuffle, with the nearest rows in the innermost shells.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm.tasks import map_batches, checkpoint_to_parquet
from watchlake.operators.keyed import join_lookup, estimate_lookup_bytes

_SHELLS_PER_DOUBLING = 16
_NORMAL_IQR = 1.349


class RobustEstimates:
    """Robust location and covariance estimates of ``point`` arrays, keyed by a string ``group``.

    Only groups with at least ``min_rows`` rows are fitted. ``support`` is the fraction of rows used
    for each estimate; the rest may be arbitrary outliers. ``std_floors`` gives one standard
    deviation per coordinate. Their squares are added to the covariance diagonal, so that a mostly
    constant coordinate doesn't make the matrix singular.
    """

    def __init__(
        self,
        points: DataFrame,
        std_floors: Sequence[float],
        *,
        min_rows: int,
        support: float = 0.75,
        steps: int = 4,
    ) -> None:
        if not 0.5 <= support < 1 or min(std_floors) <= 0:
            raise ValueError(
                "support must lie in [0.5, 1), and floors must be positive"
            )
        self._width = len(std_floors)
        self.table = checkpoint_to_parquet(
            _compute_initial_estimates(points, std_floors, min_rows)
        )
        """One row per ``group``, with its ``centre`` and whitening matrix (``whitens``)."""
        matrix_bytes = F.count("*") * 8 * self._width * (self._width + 1)
        self._bytes = self.table.select(
            estimate_lookup_bytes("group") + matrix_bytes
        ).first()[0]
        for _ in range(steps):
            self.table = checkpoint_to_parquet(
                self._concentrated(points, std_floors, support)
            )

    def with_distance(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add each point's Mahalanobis distance, or null if its group has no estimate."""
        num_dims = self._width
        deviations = [f"(point[{i}] - centre[{i}])" for i in range(num_dims)]
        whitened = [
            " + ".join(
                f"whitens[{i * num_dims + j}] * {deviations[j]}" for j in range(i + 1)
            )
            for i in range(num_dims)
        ]
        distance = F.sqrt(F.expr(" + ".join(f"pow({term}, 2)" for term in whitened)))
        joined = join_lookup(points, self.table, ["group"], "left", self._bytes)
        return joined.withColumn(output_col, distance).drop("centre", "whitens")

    def _concentrated(
        self, points: DataFrame, std_floors: Sequence[float], support: float
    ) -> DataFrame:
        terms = ["1D", *(f"point[{i}]" for i in range(self._width))]
        sums = ", ".join(
            f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
        )
        shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(F.col("distance") + 0.01))
        shell_moments = (
            self.with_distance(points, "distance")
            .groupBy("group", shell.alias("shell"))
            .agg(F.expr(f"array({sums})").alias("moments"))
            .groupBy("group")
            .agg(
                F.array_sort(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
            .filter("shells[0].shell IS NOT NULL")
            .select("group", "shells.moments")
        )
        correction = consistency_factor(self._width, support)

        def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            estimates = [
                _estimate_from_shells(
                    np.array(moments), np.array(std_floors), support, correction
                )
                for moments in batch["moments"].to_pylist()
            ]
            centres, matrices = (
                pa.array(column) for column in zip(*estimates, strict=True)
            )
            return pa.record_batch(
                {"group": batch["group"], "centre": centres, "whitens": matrices}
            )

        schema = "group string, centre array<double>, whitens array<double>"
        return map_batches(shell_moments, fit_batch, schema)


def quantize(value: Column) -> Column:
    """Round to a multiple of 1/1024 so that sums are exact in any order and medians are cheap."""
    return F.rint(value * 1024) / 1024


def consistency_factor(num_dims: int, support: float) -> float:
    """Return the covariance correction for the central ``support`` fraction of Gaussian data."""
    low, high = 0.0, 10.0 * num_dims + 50
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, num_dims) < support else (low, mid)
        )
    return support / _chi_squared_cdf(high, num_dims + 2)


def _chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    powers = (degrees_of_freedom / 2 + k for k in range(int(value) + 100))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def _compute_initial_estimates(
    points: DataFrame, std_floors: Sequence[float], min_rows: int
) -> DataFrame:
    axes = range(len(std_floors))
    quartiles = [
        F.expr(f"percentile(point[{i}], array(0.25, 0.5, 0.75)) AS q{i}") for i in axes
    ]
    scales = [
        f"1 / hypot((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, {std_floors[i]})" for i in axes
    ]
    diagonal = ", ".join(scales[i] if i == j else "0D" for i in axes for j in axes)
    medians = ", ".join(f"q{i}[1]" for i in axes)
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("rows"), *quartiles)
        .filter(F.col("rows") >= min_rows)
        .selectExpr(
            "group", f"array({medians}) AS centre", f"array({diagonal}) AS whitens"
        )
    )


def _estimate_from_shells(
    shell_moments: np.ndarray, std_floors: np.ndarray, support: float, correction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the centre and whitening matrix on the innermost shells.

    The shell at the ``support`` cutoff gets a fractional weight.
    """
    counts = shell_moments[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    upper = np.zeros((len(std_floors) + 1,) * 2)
    upper[np.triu_indices(len(upper))] = weights @ shell_moments / (weights @ counts)
    moments = upper + np.triu(upper, 1).T
    centre = moments[0, 1:]
    covariance = correction * (moments[1:, 1:] - np.outer(centre, centre)) + np.diag(
        std_floors**2
    )
    return centre, np.linalg.inv(np.linalg.cholesky(covariance)).ravel()
