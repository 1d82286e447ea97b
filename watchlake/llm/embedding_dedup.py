"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance r. Pivots
partition the sphere into Voronoi cells. If a vector is within r of a vector in another cell, the
triangle inequality puts it at most 2r farther from that cell's pivot than from its own; only then
is it replicated to that cell. Replication between two cells goes in one direction only, so each
pair is compared once. Cells are joined independently, in tiles.

The pivots affect the number of comparisons but never the result. Unclustered high-dimensional
vectors lie near every cell boundary, which makes the join quadratic, as with any exact method.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from watchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    row_counts,
    unpack_binary,
)
from watchlake.llm.links import (
    Pairs,
    compare_in_tiles,
    with_link_counts,
    find_connected_components,
)
from watchlake.llm.tasks import map_batches, checkpoint_to_parquet
from watchlake.operators.keyed import first_per_key, join_lookup

_SAMPLE_PER_PIVOT = 8
_KMEANS_ITERATIONS = 4
_ROWS_PER_BATCH = 256

# Well above the rounding error of a distance, so rounding never causes a missed replication.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    tile_rows: int = 8192,
    max_pivots: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the cosine similarity of their ``embedding`` values is at least
    ``threshold`` in double precision. ``n_links`` counts a row's direct links, ``component_id`` is
    the smallest id in its connected component, and ``kept`` marks the row with that id. Up to
    ``max_pivots`` pivots are fitted, using eight sampled vectors per pivot. ``max_pivots`` and
    ``tile_rows`` control task size and do not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Rows with the same ``vec_id`` count as separate
    links but share a component. A row with a null id has no links, has a null component and is
    kept. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1 or min(tile_rows, max_pivots) < 1:
        raise ValueError(
            "threshold must be a cosine, and tile_rows and max_pivots positive"
        )
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    dtype = np.dtype(np.float32 if is_float32 else np.float64)
    rows = _pack_embeddings(embeddings, dtype)

    valid_rows = rows.filter("digest IS NOT NULL")
    copy_counts = valid_rows.groupBy("digest").agg(F.count("*").alias("copies"))
    deduplicated = first_per_key(valid_rows, ["digest"], ["vec_id"]).join(
        copy_counts, "digest"
    )
    points = checkpoint_to_parquet(
        deduplicated.withColumn("member", F.monotonically_increasing_id())
    )

    pivots = _fit_pivots(
        points, dtype, min(2 * points.count() // tile_rows + 1, max_pivots)
    )
    join_input = points.select(
        "member", F.col("vec_id").alias("id"), "copies", "vector"
    )
    members = _route_to_cells(
        join_input, dtype, pivots, radius=np.sqrt(2 - 2 * threshold) + _TOLERANCE
    )
    cell_loads = members.groupBy("cell").agg(
        (F.count_if(~F.col("visiting")) / tile_rows).alias("residents"),
        (F.count_if("visiting") / tile_rows).alias("visitors"),
    )
    matches = compare_in_tiles(
        members,
        cell_loads,
        lambda tile, left, right: _find_similar_pairs(
            tile, left, right, dtype, threshold
        ),
        among_residents=F.lit(True),
    )
    return _build_dedup_result(rows, points, checkpoint_to_parquet(matches))


def _pack_embeddings(embeddings: DataFrame, dtype: np.dtype) -> DataFrame:
    """Serialize embeddings to a binary ``vector`` and add a ``digest`` (null for invalid rows)."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = lengths_to_offsets(
            batch["embedding"].value_lengths().fill_null(0).to_numpy()
        )
        values = np.asarray(batch["embedding"].flatten()).astype(dtype)
        is_finite = row_counts(~np.isfinite(values), offsets) == 0
        is_valid = is_finite & (row_counts(values != 0, offsets) > 0)
        vectors = pc.if_else(is_valid, pack_binary(values, offsets), None)
        return pa.record_batch({"vec_id": batch["vec_id"], "vector": vectors})

    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    packed = map_batches(input_df, pack_batch, "vec_id bigint, vector binary")
    digest = F.when(F.col("vec_id").isNotNull(), F.unhex(F.sha2("vector", 224)))
    return checkpoint_to_parquet(packed.withColumn("digest", digest))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Unpack equal-length vectors to float64, scaled by powers of two so squares can't overflow."""
    matrix = (
        unpack_binary(vectors, dtype)[0].reshape(len(vectors), -1).astype(np.float64)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_vector_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.binary_length(rows["vector"])
    return (
        (n, rows.filter(pc.equal(lengths, n))) for n in lengths.unique().to_pylist()
    )


def _fit_pivots(
    points: DataFrame, dtype: np.dtype, n_pivots: int
) -> dict[int, np.ndarray]:
    """Run k-means on a sample and return the centroids, keyed by vector length in bytes."""
    sample = (
        points.orderBy("digest")
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .select("vector")
        .toArrow()
    )
    pivots = {}
    for length, rows in _group_by_vector_length(sample):
        vectors = _l2_normalize(_to_scaled_matrix(rows["vector"], dtype))
        centroids = vectors[::_SAMPLE_PER_PIVOT]
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, np.argmax(vectors @ centroids.T, axis=1), vectors)
            is_nonzero = np.linalg.norm(sums, axis=1, keepdims=True) > _TOLERANCE
            centroids = _l2_normalize(np.where(is_nonzero, sums, centroids))
        pivots[length] = centroids
    return pivots


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the cells it must be replicated to."""
    cosines = vectors @ pivots.T
    home_cells = np.argmax(cosines, axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    in_range = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cosines) <= 2 * radius
    )
    # Euclidean space allows a tighter bound: the cell boundary itself must be within the radius.
    in_range &= (
        max_cosines - cosines
        <= radius * _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    # Choose the replication direction between two cells by parity to balance the load.
    index_diffs = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, in_range & (index_diffs != 0) & (
        (index_diffs > 0) == (index_diffs % 2 == 0)
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _route_to_cells(
    points: DataFrame, dtype: np.dtype, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Return a row per point and ``cell``; ``visiting`` marks replicas outside the home cell."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def route_batch(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
        vectors = _l2_normalize(_to_scaled_matrix(rows["vector"], dtype))
        # Vector lengths too rare to appear in the sample fall back to a single cell.
        centroids = broadcast_pivots.value.get(length, np.eye(1, vectors.shape[1]))
        home_cells, cell_mask = assign_cells(vectors, centroids, radius)
        cell_mask[np.arange(len(rows)), home_cells] = True
        cells = to_list_array(
            length << 32 | np.nonzero(cell_mask)[1],
            lengths_to_offsets(cell_mask.sum(axis=1)),
        )
        with_home_cell = rows.append_column("home", pa.array(length << 32 | home_cells))
        return with_home_cell.append_column("cells", cells)

    def route_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows in (
            group for batch in batches for group in _group_by_vector_length(batch)
        ):
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                yield route_batch(rows.slice(start, _ROWS_PER_BATCH), length)

    # Checkpoint so a task retry on another machine can't round differently and reassign a vector.
    schema = f"{points.schema.toDDL()}, home bigint, cells array<bigint>"
    assignments = checkpoint_to_parquet(
        points.mapInArrow(route_partition, schema)
    ).withColumn("cell", F.explode("cells"))
    return assignments.selectExpr(*points.columns, "cell", "cell != home AS visiting")


def _find_similar_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    dtype: np.dtype,
    threshold: float,
) -> Iterator[Pairs]:
    """Yield pairs that meet the threshold, prefiltering in float32 and verifying in float64."""
    vectors = _to_scaled_matrix(tile["vector"], dtype)
    norms = np.linalg.norm(vectors, axis=1)
    unit_f32 = _l2_normalize(vectors).astype(np.float32)
    # Twice the worst-case rounding error of a dot product of two unit vectors.
    error_bound = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    right_matrix = unit_f32[right].T
    for start in range(0, len(left), _ROWS_PER_BATCH):
        left_batch = left[start : start + _ROWS_PER_BATCH]
        is_candidate = unit_f32[left_batch] @ right_matrix >= threshold - error_bound
        rows = left_batch[is_candidate.any(axis=1)]
        columns = right[is_candidate.any(axis=0)]
        cosines = vectors[rows] @ vectors[columns].T
        cosines /= np.outer(norms[rows], norms[columns])
        row_idx, col_idx = np.divmod(np.flatnonzero(cosines >= threshold), len(columns))
        yield rows[row_idx], columns[col_idx]


def _build_dedup_result(
    rows: DataFrame, points: DataFrame, matches: DataFrame
) -> DataFrame:
    link_counts = with_link_counts(points, matches).selectExpr(
        "digest", "vec_id AS original", "n_links"
    )
    rows = checkpoint_to_parquet(
        join_lookup(rows.select("vec_id", "digest"), link_counts, ["digest"]).drop(
            "digest"
        )
    )
    links = matches.select("a", "b").unionByName(
        rows.selectExpr("vec_id AS a", "original AS b")
    )
    components = find_connected_components(links).withColumnRenamed("node", "vec_id")
    return join_lookup(rows, components, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
