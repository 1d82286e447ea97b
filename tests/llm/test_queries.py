"""Test every query on tables that contain only null values."""

from __future__ import annotations

from math import log10
from zlib import crc32

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import rows, df_from_tuples
from watchlake.llm import queries

END_TOKEN_LOG_PROB = pytest.approx(log10(2 / 3))
EXPECTED = {
    queries.piece_encoding: (None, None, True, 0),
    queries.token_counts: (None, 0, 0, False),
    queries.language_model_scores: (None, False, 1, 1, 1, END_TOKEN_LOG_PROB),
    queries.quality_verdicts: (None, *[0] * 8, True, False, None),
    queries.deduplicated_lines: (None, None, 0),
    queries.near_duplicate_documents: (None, 0, None),
    queries.stratified_shards: (None, 1, 0, "rows", 0, 0, None),
    queries.packed_pieces: (None, 0, 1, crc32(b"\1\0\0\0"), 1, 0, 0),
    queries.near_duplicate_embeddings: (None, 0, None, True),
}


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("nulls")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        null_row = [None] * len(schema.split(","))
        df_from_tuples(spark, schema, [null_row]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_handles_all_null_row(spark, null_dir, query):
    (row,) = rows(query(spark, null_dir))
    assert row[: len(EXPECTED[query])] == EXPECTED[query]
