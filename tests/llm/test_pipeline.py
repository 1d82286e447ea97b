"""Test the corpus pipeline end to end with injected low-quality and duplicate documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from watchlake.llm.tasks import checkpoint_to_parquet


def test_each_stage_produces_expected_documents(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(100)]
    injected_texts = {
        100: generate_text(100, 150).replace(" ", " # "),
        101: clean_texts[1],
        102: f"{generate_text(102, 120)}\n{clean_texts[2]}",
        103: clean_texts[3].replace("\n", " "),
    }
    texts = [
        *clean_texts,
        *injected_texts.values(),
        *EDGE_CASE_TEXTS,
        clean_texts[4],
        generate_text(999, 150),
    ]
    df = make_documents_df(spark, texts, [*range(len(texts) - 2), 4, None])
    input_df = with_conflicting_columns(
        df.withColumn("n_chars", F.lit(None).cast("bigint"))
    )
    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_to_parquet(stage(spark, outputs[-1], "unused")))
    _, filtered_df, line_deduped_df, deduped_df, packed_df = outputs

    def collect_doc_ids(result):
        return [doc_id for (doc_id,) in rows(result, "doc_id")]

    assert collect_doc_ids(filtered_df) == [
        None,
        *sorted([*range(100), 4]),
        101,
        102,
        103,
    ]
    assert collect_doc_ids(line_deduped_df) == [
        None,
        *sorted([*range(100), 4]),
        102,
        103,
    ]
    expected_text = generate_text(102, 120)
    assert rows(line_deduped_df.filter("doc_id = 102"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    assert (
        collect_doc_ids(deduped_df)
        == collect_doc_ids(packed_df.filter("start = 0"))
        == [None, *range(100), 102]
    )
    assert (
        filtered_df.dtypes
        == line_deduped_df.dtypes
        == deduped_df.dtypes
        == input_df.dtypes
    )
    assert has_intact_conflicting_columns(deduped_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
