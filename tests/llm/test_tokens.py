"""Test the SentencePiece and BPE encoders against their reference libraries."""

from __future__ import annotations

import random
from base64 import b64encode
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_explain_plan, rows, df_from_tuples
from watchlake.llm import byte_pairs, queries, wordwise
from watchlake.llm.arrays import balanced_ranges, lengths_to_offsets
from watchlake.llm.byte_pairs import BytePairEncoder
from watchlake.llm.pieces import (
    PieceEncoder,
    round_trip,
    with_decoded_text,
    with_piece_ids,
)
from watchlake.llm.token_counts import with_token_count
from watchlake.llm.viterbi import Lattice

SENTENCEPIECE_MODEL_PATH = wordwise.vocabulary_path(queries.PIECE_MODEL)
BYTE_BPE_PATH = wordwise.vocabulary_path(queries.BYTE_PAIR_VOCABULARY)
WORD_BPE_PATH = wordwise.vocabulary_path("word_bpe_49k.json")
TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(1, 300)]

_FRAGMENTS = [*" \n\t\r.,!'s1aé×  漢▁", "  ", "the", "'ll", "<|endoftext|>"]
edge_case_texts_strategy = st.lists(
    st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join), max_size=4
)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@cache
def library(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(path: str) -> wordwise.WordwiseEncoder:
    return (PieceEncoder if path.endswith(".model") else BytePairEncoder)(
        Path(path).read_bytes()
    )


def encode_texts(tokenizer: wordwise.WordwiseEncoder, texts: list) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize(
    "path",
    [SENTENCEPIECE_MODEL_PATH, BYTE_BPE_PATH, WORD_BPE_PATH],
    ids=lambda path: Path(path).stem,
)
@property_test_settings
@given(texts=edge_case_texts_strategy)
def test_encode_matches_reference_library(path, texts):
    assert encode_texts(encoder(path), texts) == [library(path)(text) for text in texts]


@pytest.mark.parametrize(
    "path", [SENTENCEPIECE_MODEL_PATH, BYTE_BPE_PATH], ids=lambda path: Path(path).stem
)
def test_small_batches_and_full_cache_preserve_token_ids(path, monkeypatch):
    monkeypatch.setattr(wordwise, "BATCH_BYTES", 100)
    monkeypatch.setattr(wordwise, "_REMEMBERED_WORDS", 20)
    expected = [library(path)(text or "") for text in TEXTS]
    assert encode_texts(encoder(path), TEXTS) == expected
    assert encoder(path).count(pa.array(TEXTS)).tolist() == [
        len(ids) for ids in expected
    ]


@property_test_settings
@given(
    st.lists(st.sampled_from([*_FRAGMENTS, *"+/{9Z。，の한½"]), min_size=10).map(
        "".join
    )
)
def test_chunking_long_words_preserves_token_ids(text):
    with patch.object(byte_pairs, "_CHARACTERS_PER_CALL", 1):
        assert encoder(BYTE_BPE_PATH).encode_words([text, ""]) == [
            library(BYTE_BPE_PATH)(text),
            [],
        ]


@pytest.mark.parametrize(
    "text",
    [
        "漢字とかなの文，次の文。" * 9_000,
        b64encode(random.Random(0).randbytes(80_000)).decode(),
    ],
    ids=["unspaced_prose", "encoded_data"],
)
def test_text_without_whitespace_is_encoded_in_chunks(text):
    tokenizer = encoder(BYTE_BPE_PATH)
    with patch.object(tokenizer, "_encoded", wraps=tokenizer._encoded) as spy:
        assert encode_texts(tokenizer, [text]) == [library(BYTE_BPE_PATH)(text)]
    assert (
        max(len(chunk) for call in spy.call_args_list for chunk in call.args[0])
        < len(text) / 3
    )


def test_batches_are_balanced_by_bytes_and_not_by_rows():
    assert list(balanced_ranges(lengths_to_offsets([90] + [10] * 9), 100)) == [
        (0, 1),
        (1, 10),
    ]
    assert list(balanced_ranges(lengths_to_offsets([0, 0]), 100)) == [(0, 2)]
    assert list(balanced_ranges(lengths_to_offsets([]), 100)) == []


@property_test_settings
@given(
    ids=st.lists(
        st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 35, 200, 259, 28705])
    )
)
def test_decode_matches_reference_library(ids):
    decoded = encoder(SENTENCEPIECE_MODEL_PATH).decode(
        pa.array([ids], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library(SENTENCEPIECE_MODEL_PATH).__self__.decode(ids)
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_matches_reference_library(byte_fallback):
    # Use the public vocabulary with synthetic scores that are exactly representable in float32.
    model = ModelProto.FromString(Path(SENTENCEPIECE_MODEL_PATH).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del model.pieces[3:259]
    scores = np.random.default_rng(0).permutation(len(model.pieces)) / -4096 - 1
    for piece, score in zip(model.pieces, scores, strict=True):
        piece.score = score
    model_bytes = model.SerializeToString()
    texts = [generate_text(2, 40), "unknown 𓀀𓀁 signs\n\n𓀂", "𓀀", ""]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert encode_texts(PieceEncoder(model_bytes), texts) == expected


def make_model_with_symbols(symbols: list[str]) -> ModelProto:
    model = ModelProto.FromString(Path(SENTENCEPIECE_MODEL_PATH).read_bytes())
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    return model


def test_user_defined_symbols_match_reference_library():
    # Synthetic symbols that overlap each other and regular pieces.
    symbols = ["<turn>", "<turn>user", "\n\n", "▁the▁end", "zing漢"]
    model_bytes = make_model_with_symbols(symbols).SerializeToString()
    rng = random.Random(0)
    fragments = [*_FRAGMENTS, "<turn>", "user", "<tu", " the end", "amazing"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(1000)]
    processor = SentencePieceProcessor(model_proto=model_bytes)
    tokenizer = PieceEncoder(model_bytes)
    expected = processor.encode(texts)
    assert set(range(32_000, 32_005)) <= {
        token_id for ids in expected for token_id in ids
    }
    assert encode_texts(tokenizer, texts) == expected
    decoded = tokenizer.decode(pa.array(expected, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [processor.decode(ids) for ids in expected]


def test_rejects_unigram_model_with_user_defined_symbols():
    model = make_model_with_symbols(["<turn>"])
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="only in byte-pair models"):
        PieceEncoder(model.SerializeToString())


def test_text_without_spaces_is_split_into_short_words():
    text = "漢字とかなの文，次の文。" * 2_000
    tokenizer = PieceEncoder(Path(SENTENCEPIECE_MODEL_PATH).read_bytes())
    with patch.object(tokenizer, "encode_words", wraps=tokenizer.encode_words) as spy:
        assert encode_texts(tokenizer, [text]) == [
            library(SENTENCEPIECE_MODEL_PATH)(text)
        ]
    assert max(map(len, spy.call_args.args[0])) < 12


def test_each_trie_node_is_evaluated_once():
    evaluated_prefixes = []

    class SpyLattice(Lattice):
        def _best_step(self, word, path):
            evaluated_prefixes.append(word[: len(path)])
            return super()._best_step(word, path)

    lattice = SpyLattice(
        {"a": -2.0, "b": -2.0, "c": -2.0, "ab": -3.0, "bc": -1.0}, merged=False
    )
    assert lattice.segment(["abc", "b", "ab", "abz"]) == [
        ["a", "bc"],
        ["b"],
        ["ab"],
        ["ab", "z"],
    ]
    assert evaluated_prefixes == ["a", "ab", "abc", "abz", "b"]


def test_round_trip_preserves_rows_and_text(spark):
    texts = [*TEXTS, generate_text(3, 60_000)]
    df = with_conflicting_columns(make_documents_df(spark, texts))
    result = with_decoded_text(
        with_piece_ids(df, SENTENCEPIECE_MODEL_PATH), SENTENCEPIECE_MODEL_PATH
    )
    ids = [
        None if text is None else library(SENTENCEPIECE_MODEL_PATH)(text)
        for text in texts
    ]
    assert rows(result, "doc_id", "ids", "decoded") == [
        (i, ids[i], t) for i, t in enumerate(texts)
    ]
    assert has_intact_conflicting_columns(result)
    assert rows(round_trip(df, SENTENCEPIECE_MODEL_PATH)) == [
        (i, token_ids, True) for i, token_ids in enumerate(ids)
    ]


def test_lossy_round_trip_is_flagged_and_invalid_ids_decode_to_null(spark):
    round_trip_df = round_trip(
        make_documents_df(spark, ["a▁b", "a b"], [None, None]), SENTENCEPIECE_MODEL_PATH
    )
    assert rows(round_trip_df, "doc_id", "restored") == [(None, False), (None, True)]
    invalid_df = df_from_tuples(
        spark, "ids array<int>", [([264, 32_000],), ([-1],), ([None],), ([264],)]
    )
    assert rows(with_decoded_text(invalid_df, SENTENCEPIECE_MODEL_PATH), "decoded") == [
        (None,)
    ] * 3 + [("a",)]


@pytest.mark.parametrize(
    "path", [SENTENCEPIECE_MODEL_PATH, BYTE_BPE_PATH], ids=lambda path: Path(path).stem
)
def test_token_counts_for_edge_case_texts(spark, path):
    texts = [*TEXTS, "word " * 500_000 + "end"]
    expected = [len(library(path)(text or "")) for text in TEXTS] + [500_001]
    df = with_conflicting_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result = with_token_count(df, path)
    assert rows(result, "doc_id", "n_tokens") == list(enumerate(expected))
    assert result.columns == df.columns and has_intact_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        rows(
            with_decoded_text(
                with_piece_ids(empty_df, SENTENCEPIECE_MODEL_PATH),
                SENTENCEPIECE_MODEL_PATH,
            )
        )
        == []
    )
    assert (
        rows(round_trip(empty_df, SENTENCEPIECE_MODEL_PATH))
        == rows(with_token_count(empty_df, BYTE_BPE_PATH))
        == []
    )


def test_queries_match_reference_libraries_without_shuffle(spark, tiny_dir):
    documents = rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    pieces_df = queries.piece_encoding(spark, tiny_dir)
    counts_df = queries.token_counts(spark, tiny_dir)
    assert rows(pieces_df) == [
        (i, ids := library(SENTENCEPIECE_MODEL_PATH)(t), True, len(ids))
        for i, t in documents
    ]
    assert rows(counts_df) == [
        (i, len(t.encode()), n := len(library(BYTE_BPE_PATH)(t)), n > 512)
        for i, t in documents
    ]
    assert "Exchange" not in get_explain_plan(pieces_df) + get_explain_plan(counts_df)
