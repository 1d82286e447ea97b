"""Near-duplicate text detection using an exact Jaccard join with adaptive prefix filtering.

1. Compute each word shingle's document frequency, which determines the shingle order and the
   prefix lengths (see ``prefixes``).
2. Deduplicate identical shingle sets.
3. Compare each set with one hub: the most representative set among those that share its prefix.
   Sets linked to a hub form a cell that needs no internal comparisons, regardless of its size.
   The hub's remaining sets form a residual cell.
4. Compare cells with enough prefix overlap in tiles, and self-join each residual cell.

Every pair is therefore pruned by the prefix filter, verified, or already connected, and the
candidate pairs are never materialized.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm import prefixes
from watchlake.llm.arrays import unpack_binary
from watchlake.llm.gram_counts import BLOCK_WORDS, Block, BlockedCorpus
from watchlake.llm.links import (
    compare_in_tiles,
    with_link_counts,
    find_connected_components,
)
from watchlake.llm.tasks import map_batches, checkpoint_to_parquet, select_id_and_text
from watchlake.operators.keyed import first_per_key, join_lookup, estimate_lookup_bytes

_VERIFICATION_COLUMNS = ("doc_id", "n_shingles", "shingles", "length", "matches")

# Each set counts toward a tile's capacity by its size in bytes, with this value as the minimum.
_SET_BYTES = 4096


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = False,
    block_words: int = BLOCK_WORDS,
    tile_sets: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each text is ASCII-lowercased and converted to a set of shingles of ``shingle_words`` words; a
    shorter text is a single shingle. Two sets are linked if their Jaccard similarity is at least
    ``threshold``, using integer arithmetic. ``component_id`` is the smallest id in the connected
    component. ``block_words`` and ``tile_sets`` control task size and do not affect the result.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This
    requires comparing all distinct texts in a group pairwise, which is quadratic in the group
    size.

    A text that is null or has no words has an empty set and no links. Text length is unlimited.
    Rows with the same ``doc_id`` form one node with the links of all their texts. A row with a null
    id has no links and a null component. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    all_sets = _build_shingle_sets(
        select_id_and_text(documents), shingle_words, exact_threshold, block_words
    )
    linkable = all_sets.filter("doc_id IS NOT NULL AND length > 0")
    copy_counts = linkable.groupBy("digest").agg(F.count("*").alias("copies"))
    deduplicated = first_per_key(linkable, ["digest"], ["doc_id"]).join(
        copy_counts, "digest"
    )
    sets = checkpoint_to_parquet(
        deduplicated.withColumn("member", F.monotonically_increasing_id())
    )
    canonical_ids = sets.select("digest", F.col("doc_id").alias("b"))
    duplicate_links = join_lookup(
        linkable.select("digest", F.col("doc_id").alias("a")), canonical_ids, ["digest"]
    )

    cells = checkpoint_to_parquet(_assign_cells(sets, exact_threshold))
    matches = checkpoint_to_parquet(
        _compare_cells(sets, cells, exact_threshold, tile_sets, count_links)
    )
    # Checkpoint duplicate links separately: Spark only splits a skewed digest in its own stage.
    links = (
        checkpoint_to_parquet(duplicate_links.select("a", "b"))
        .union(cells.filter("cell >= 0").select("a", "b"))
        .union(matches.select("a", "b"))
    )
    rows = join_lookup(
        all_sets, find_connected_components(links).toDF("doc_id", "least"), ["doc_id"]
    )
    columns = ["doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id"]
    if count_links:
        rows = join_lookup(
            rows,
            with_link_counts(sets, matches).select("digest", "n_links"),
            ["digest"],
        )
        columns.append("coalesce(nvl2(doc_id, n_links, 0), 0) AS n_links")
    return rows.selectExpr(*columns)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``find_near_duplicate_groups`` group.

    Ties on ``doc_id`` are broken by the smallest text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, **options).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.expr("bool_and(doc_id = component_id)").alias("leads"),
    )
    duplicate_ids = checkpoint_to_parquet(
        id_stats.filter("rows > 1 OR NOT leads").drop("rows")
    )
    lookup_bytes, has_ties = duplicate_ids.select(
        estimate_lookup_bytes(), F.bool_or("leads")
    ).first()

    rows = documents.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    deduplicated = join_lookup(
        rows, duplicate_ids, ["doc_id"], "left_anti", lookup_bytes
    )
    if has_ties:
        tied_rows = join_lookup(
            rows, duplicate_ids.filter("leads"), ["doc_id"], "left_semi", lookup_bytes
        )
        order_by = ["row.text", F.col("row").cast("string")]
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["doc_id"], order_by)
        )
    return deduplicated.select("row.*")


def _build_shingle_sets(
    texts: DataFrame, size: int, threshold: Fraction, block_words: int
) -> DataFrame:
    corpus = BlockedCorpus(texts.withColumn("fold", F.lit(0)), block_words)
    count_type = corpus.count_type

    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, codes, _ = prefixes.build_shingle_sets(block, size)
        return shingles, np.bincount(codes)

    def add_prefixes(block: Block, replies: pa.Table) -> pa.Table:
        doc_frequencies = unpack_binary(replies["totals"], count_type)[0]
        return prefixes.build_prefixed_sets(block, doc_frequencies, size, threshold)

    sets = corpus.apply(
        corpus.count(count_doc_frequencies), add_prefixes, prefixes.SETS_SCHEMA
    )
    return checkpoint_to_parquet(sets.withColumn("length", F.size("prefix")))


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``member``'s ``cell``, ``load``, document id ``a`` and linked hub's id ``b``.

    The cell is the hub's member id if the two are linked, and its bitwise complement (a negative
    number) otherwise.
    """
    postings = sets.select("member", "typicality", F.explode("prefix").alias("shingle"))
    hub_candidates = postings.groupBy("shingle").agg(
        F.max(F.struct("typicality", "member"))["member"].alias("leader")
    )
    hubs = (
        join_lookup(postings.drop("typicality"), hub_candidates, ["shingle"], "inner")
        .groupBy("member")
        .agg(F.mode("leader", deterministic=True).alias("hub"))
    )

    def verify_hub_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_linked = [
            hub_set.is_valid
            and (
                member_set == hub_set
                or prefixes.is_linked(member_set.as_py(), hub_set.as_py(), threshold)
            )
            for member_set, hub_set in zip(batch["own"], batch["theirs"], strict=True)
        ]
        hub_ids = batch["hub"].to_numpy()
        columns = {
            "member": batch["member"],
            "cell": np.where(is_linked, hub_ids, ~hub_ids),
            "load": np.maximum(
                np.diff(unpack_binary(batch["own"].field("shingles"))[1]), _SET_BYTES
            ),
            "a": batch["own"].field("doc_id"),
            "b": batch["theirs"].field("doc_id"),
        }
        return pa.record_batch(columns)

    hub_pairs = _beside_hubs(sets, hubs, threshold)
    return map_batches(
        hub_pairs,
        verify_hub_links,
        "member bigint, cell bigint, load bigint, a bigint, b bigint",
    )


def _beside_hubs(sets: DataFrame, hubs: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each member's set (``own``) to its hub's set (``theirs``).

    ``theirs`` is null if the set sizes rule out a link. This avoids copying a very long document
    to every short text that it contains.
    """
    member_sets = sets.select("member", F.struct(*_VERIFICATION_COLUMNS).alias("own"))
    hub_pairs = join_lookup(
        member_sets.join(hubs, "member"),
        member_sets.toDF("hub", "theirs"),
        ["hub"],
        "inner",
    )
    size_columns = "own.n_shingles", "theirs.n_shingles"
    passes_size_filter = (
        F.least(*size_columns) * threshold.denominator
        >= F.greatest(*size_columns) * threshold.numerator
    )
    return hub_pairs.withColumn("theirs", F.when(passes_size_filter, F.col("theirs")))


def _find_candidate_cell_pairs(assigned_sets: DataFrame) -> DataFrame:
    """Return the (``cell``, ``partner``) pairs with enough prefix overlap to contain a link."""
    postings = (
        assigned_sets.select(
            "cell",
            "indexed",
            "matches",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "cell")
        .agg(
            F.min("matches").alias("matches"),
            F.expr("bool_or(place < indexed) AS indexed"),
        )
    )
    postings = checkpoint_to_parquet(postings)
    probes = postings.selectExpr(
        "shingle", "cell AS partner", "matches AS partner_matches"
    )
    return (
        join_lookup(postings.filter("indexed"), probes, ["shingle"], "inner")
        .filter("cell != partner")
        .groupBy("cell", "partner")
        .agg(F.expr("count(*) >= min(least(matches, partner_matches)) AS enough"))
        .filter("enough")
    )


def _compare_cells(
    sets: DataFrame,
    cells: DataFrame,
    threshold: Fraction,
    tile_sets: int,
    self_join_all: bool,
) -> DataFrame:
    assigned_sets = sets.join(cells.select("member", "cell"), "member")
    cell_loads = cells.groupBy("cell").agg(
        (F.sum("load") / (tile_sets * _SET_BYTES)).alias("load")
    )

    # Replicate the smaller cell of each pair to the larger one.
    pairs = join_lookup(_find_candidate_cell_pairs(assigned_sets), cell_loads, ["cell"])
    pairs = join_lookup(pairs, cell_loads.toDF("partner", "partner_load"), ["partner"])
    sides = F.struct("load", "cell"), F.expr(
        "struct(partner_load AS load, partner AS cell)"
    )
    routes = pairs.select(
        F.greatest(*sides)["cell"].alias("host"), F.least(*sides).alias("guest")
    )
    routes = checkpoint_to_parquet(routes.select("host", "guest.*").distinct())

    replica_loads = routes.groupBy(F.col("host").alias("cell")).agg(
        F.sum("load").alias("visitors")
    )
    target_loads = cell_loads.withColumnRenamed("load", "residents").join(
        replica_loads, "cell", "left"
    )
    needs_self_join = (F.col("cell") < 0) | self_join_all
    target_loads = target_loads.filter(
        needs_self_join | F.col("visitors").isNotNull()
    ).fillna({"visitors": 0})

    home_members = assigned_sets.selectExpr(
        "cell", "member", "copies", *_VERIFICATION_COLUMNS, "false AS visiting"
    )
    replicas = join_lookup(
        home_members, routes.select("cell", "host"), ["cell"], "inner"
    )
    replicas = replicas.withColumns(
        {"cell": F.col("host"), "visiting": F.lit(True)}
    ).drop("host")
    members = home_members.unionByName(replicas).withColumnRenamed("doc_id", "id")
    compare = partial(prefixes.linked_pairs, threshold=threshold)
    return compare_in_tiles(
        members, target_loads, compare, among_residents=needs_self_join
    )
