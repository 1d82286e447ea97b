"""Line deduplication by pairwise alignment.

Document frequencies are computed for every line hash. When a document has a long enough span of
lines that also appear in earlier documents, the span's rarest line selects a candidate source
(``partner``): the first document containing that line. The two documents are aligned with patience
diff, and their common blocks are deleted from the later one.

Rarity is relative, so there is no frequency cutoff above which duplicates are missed. Spans of
short, frequent lines are looked up by their combined hash. Documents are only paired with first
occurrences, so n copies produce n - 1 pairs. Only hashes are shuffled to find the blocks, and each
pair carries only the shared lines, so its cost is independent of the source document's length.
"""

from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm import words
from watchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_spans,
    unpack_binary,
)
from watchlake.llm.patience import find_common_blocks
from watchlake.llm.tasks import map_batches, checkpoint_to_parquet
from watchlake.operators.keyed import first_per_key, join_lookup, estimate_lookup_bytes

MIN_BLOCK_WORDS = 8

# Documents are keyed by ``age``, which defines their order, and the ``digest`` of their text.
_DOCUMENT_KEY = ["age", "digest"]
_MAX_DOC_ID = 2**63 - 1


def dedup_lines(documents: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller ``doc_id``.

    A block is one or more consecutive lines that match byte for byte and total at least
    ``min_words`` words. Blank lines don't interrupt a block and are only removed between two
    deleted lines. ``text`` is replaced, and ``n_removed_lines``, the number of non-blank lines
    removed, is added or replaced.

    All rows and other columns are preserved. Null or empty text is unchanged, and a full duplicate
    becomes empty. Text length is unlimited. Rows with the same ``doc_id`` are not deduplicated
    against each other, and null ids sort last. Empty input returns an empty DataFrame.
    """
    cleaned = _remove_duplicate_blocks(documents, min_words)
    output_columns = [
        name for name in documents.columns if name.lower() != "n_removed_lines"
    ]
    return cleaned.select(
        *(F.col("row")[name].alias(name) for name in output_columns), "n_removed_lines"
    )


def dedup_lines_and_drop_emptied(
    documents: DataFrame, min_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Like ``dedup_lines``, but adds no column, and drops documents that lose all their words."""
    has_words = F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    cleaned = _remove_duplicate_blocks(documents, min_words)
    return cleaned.filter((F.col("n_removed_lines") == 0) | has_words).select("row.*")


def _remove_duplicate_blocks(documents: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    key_columns = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("age"),
        F.xxhash64("text").alias("digest"),
    ]
    texts = documents.select(*key_columns, F.col("text").cast("string"))
    schema = "age bigint, digest bigint, hashes array<bigint>, sizes array<bigint>"
    lines = checkpoint_to_parquet(
        first_per_key(
            map_batches(texts, _hash_lines, schema, "text"), _DOCUMENT_KEY, ["age"]
        )
    )
    pairs = _find_line_overlaps(
        _find_candidate_documents(_find_shared_lines(lines), min_words), lines
    )
    deletions = checkpoint_to_parquet(_aligned_lines(pairs, min_words))

    lookup_bytes = estimate_lookup_bytes() + F.coalesce(
        F.sum(4 * F.size("deleted")), F.lit(0)
    )
    rows = documents.select(*key_columns, F.struct("*").alias("row"))
    with_deletions = join_lookup(
        rows,
        deletions,
        _DOCUMENT_KEY,
        "left",
        deletions.select(lookup_bytes).first()[0],
    )
    return with_deletions.select(
        F.col("row")
        .withField("text", _without(F.col("row.text"), F.col("deleted")))
        .alias("row"),
        F.coalesce(F.array_size("deleted"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def _hash_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = unpack_binary(batch["text"])
    word_starts, _ = words.runs(~words.is_space(data), offsets)
    line_starts, hashes, word_counts = words.hash_nonblank_lines(
        data, offsets, word_starts
    )
    line_offsets = np.searchsorted(line_starts, offsets)
    hashed = batch.select(_DOCUMENT_KEY).append_column(
        "hashes", to_list_array(hashes.view(np.int64), line_offsets)
    )
    return hashed.append_column("sizes", to_list_array(word_counts, line_offsets))


def _find_shared_lines(lines: DataFrame) -> DataFrame:
    """Return each document's ``lines`` that also appear in an earlier document, in line order."""
    doc_frequencies = (
        lines.select("age", F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("holders"), F.min("age").alias("first_holder"))
        .filter("holders > 1")
    )
    exploded = lines.select(
        *_DOCUMENT_KEY, F.posexplode(F.arrays_zip("hashes", "sizes"))
    ).selectExpr(
        *_DOCUMENT_KEY, "pos AS place", "col.hashes AS hash", "col.sizes AS size"
    )
    line_struct = F.struct("place", "hash", "size", "holders", "first_holder")
    return (
        join_lookup(exploded, doc_frequencies, ["hash"], "inner")
        .filter("first_holder < age")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(line_struct)).alias("lines"))
    )


def _find_candidate_documents(shared_lines: DataFrame, min_words: int) -> DataFrame:
    """Return one row per span of ``lines`` and earlier document (``partner``) that may contain it."""
    spans = checkpoint_to_parquet(
        map_batches(
            shared_lines,
            lambda batch: _extract_line_spans(batch, min_words),
            shared_lines.schema.toDDL(),
        )
    )
    rarest_line = F.array_min(
        F.transform("lines", lambda line: F.array(line.holders, line.first_holder))
    )
    is_unambiguous = (F.size("lines") == 1) | (rarest_line[0] == 2)
    line_candidates = spans.filter(is_unambiguous).withColumn("partner", rarest_line[1])

    # The first document containing a span of frequent lines either introduced the newest of those
    # lines, or has the same span among its own shared lines.
    frequent_spans = spans.filter(~is_unambiguous).withColumn(
        "hash", F.xxhash64("lines.hash")
    )
    first_occurrences = frequent_spans.groupBy("hash").agg(
        F.min("age").alias("first_together")
    )
    source_ids = F.explode(F.array(F.array_max("lines.first_holder"), "first_together"))
    span_candidates = join_lookup(
        frequent_spans, first_occurrences, ["hash"], "inner"
    ).select(*spans.columns, source_ids)
    return line_candidates.union(span_candidates).filter("partner < age")


def _extract_line_spans(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return one row per minimal span of consecutive ``lines`` with at least ``min_words`` words.

    Spans are extended both forward and backward from each line.
    """
    lines = batch["lines"].flatten()
    doc_indices = offsets_to_row_indices(
        lengths_to_offsets(batch["lines"].value_lengths().to_numpy())
    )
    positions = lines.field("place").to_numpy()
    word_offsets = lengths_to_offsets(lines.field("size").to_numpy())
    line_indices = np.arange(len(lines))
    forward = (
        line_indices,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1,
    )
    backward = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1,
        line_indices,
    )
    bounds = np.unique(np.hstack([forward, backward]), axis=1)
    first, last = bounds[:, (bounds[0] >= 0) & (bounds[1] < len(lines))]
    is_contiguous = (doc_indices[first] == doc_indices[last]) & (
        positions[last] - positions[first] == last - first
    )
    first, lengths = first[is_contiguous], (last - first + 1)[is_contiguous]
    spans = to_list_array(
        lines.take(expand_spans(first, lengths)), lengths_to_offsets(lengths)
    )
    return (
        batch.select(_DOCUMENT_KEY)
        .take(doc_indices[first])
        .append_column("lines", spans)
    )


def _find_line_overlaps(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each document pair's shared ``lines``, with their source positions in ``there``."""
    source_ids = spans.select(F.col("partner").alias("age")).distinct()
    source_lines = lines.join(source_ids, "age", "left_semi")
    exploded = source_lines.select(
        *_DOCUMENT_KEY, F.posexplode("hashes").alias("place", "hash")
    )
    index = exploded.groupBy(*_DOCUMENT_KEY, "hash").agg(F.collect_list("place"))
    index = index.toDF("partner", "partner_digest", "hash", "there")
    probes = spans.select(*_DOCUMENT_KEY, "partner", F.inline("lines"))
    return (
        join_lookup(probes, index, ["partner", "hash"], "inner")
        .groupBy(*_DOCUMENT_KEY, "partner", "partner_digest")
        .agg(F.collect_set(F.struct("place", "hash", "size", "there")).alias("lines"))
    )


def _aligned_lines(pairs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``deleted`` line positions, counting non-blank lines only."""

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        positions = [
            _find_duplicate_line_positions(lines.as_py(), min_words)
            for lines in batch["lines"]
        ]
        return batch.select(_DOCUMENT_KEY).append_column(
            "places", pa.array(positions, pa.list_(pa.int32()))
        )

    aligned = map_batches(
        pairs, align_batch, "age bigint, digest bigint, places array<int>"
    )
    deleted_positions = F.array_distinct(F.flatten(F.collect_list("places")))
    return (
        aligned.filter(F.size("places") > 0)
        .groupBy(*_DOCUMENT_KEY)
        .agg(deleted_positions.alias("deleted"))
    )


def _find_duplicate_line_positions(lines: list[dict], min_words: int) -> list[int]:
    word_counts = {line["place"]: line["size"] for line in lines}
    positions, doc_hashes = _collapse_gaps(
        {line["place"]: line["hash"] for line in lines}
    )
    _, source_hashes = _collapse_gaps(
        {pos: line["hash"] for line in lines for pos in line["there"]}
    )
    blocks = (
        positions[block.start : block.stop]
        for block in find_common_blocks(doc_hashes, source_hashes)
    )
    long_blocks = (
        block for block in blocks if sum(map(word_counts.get, block)) >= min_words
    )
    return list({pos for block in long_blocks for pos in block})


def _collapse_gaps(hashes: dict[int, int]) -> tuple[list[int], list[Hashable]]:
    """Return sorted positions and their hashes, replacing each gap with one unique sentinel."""
    positions = sorted(hashes.keys() | {pos + 1 for pos in hashes} | {0})
    return positions, [hashes.get(pos, object()) for pos in positions]


def _without(text: Column, deleted_positions: Column) -> Column:
    """Remove the given lines from ``text``. Only texts with deletions are sent to the Python UDF."""

    @F.arrow_udf("string")
    def delete_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, position_lists in batches:
            rows = zip(texts.cast(pa.binary()), position_lists, strict=True)
            results = [
                (
                    _delete_lines(raw_text.as_py(), set(positions.as_py()))
                    if positions.is_valid
                    else None
                )
                for raw_text, positions in rows
            ]
            yield pa.array(results, pa.binary()).view(pa.string())

    # Mark the UDF nondeterministic so filter pushdown doesn't evaluate it a second time.
    cleaned_text = delete_lines.asNondeterministic()(
        F.when(deleted_positions.isNotNull(), text), deleted_positions
    )
    return F.coalesce(cleaned_text, text)


def _delete_lines(text: bytes, deleted_positions: set[int]) -> bytes:
    output_lines, pos = [], 0
    for line in text.split(b"\n"):
        has_word = bool(line.strip())
        if pos not in deleted_positions or not (
            has_word or pos - 1 in deleted_positions
        ):
            output_lines.append(line)
        pos += has_word
    return b"\n".join(output_lines)
