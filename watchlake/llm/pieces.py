"""Shuffle-free SentencePiece encoding (using shared-prefix Viterbi) and decoding."""

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from watchlake.llm.arrays import (
    balanced_ranges,
    to_list_array,
    lengths_to_offsets,
    row_counts,
    expand_spans,
    unpack_binary,
)
from watchlake.llm.tasks import (
    BATCH_BYTES,
    split_by_bytes,
    map_batches,
    select_id_and_text,
)
from watchlake.llm.viterbi import Lattice
from watchlake.llm.words import get_word_positions
from watchlake.llm.wordwise import BroadcastEncoder, WordwiseEncoder

# SentencePiece marks the start of a word with this character. Internally we use a space instead.
_WORD_START_MARKER = "▁"
_PieceType = ModelProto.SentencePiece

# Lowest UTF-8 lead byte for U+0800 and above, which covers the scripts written without spaces.
_MIN_THREE_BYTE_LEAD = 0xE0

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def with_piece_ids(documents: DataFrame, model: str) -> DataFrame:
    """Add ``ids`` by encoding ``text`` with a unigram or BPE SentencePiece ``model``.

    The ids match the SentencePiece library's, without BOS and EOS tokens. Text may be any length;
    null text produces null and empty text an empty array. All rows (including duplicates) and
    columns are preserved, but an existing ``ids`` is replaced. Empty input produces empty output.
    """
    encoder = BroadcastEncoder(documents.sparkSession, PieceEncoder, model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.get().encode(texts)
        return to_list_array(ids.astype(np.int32), offsets, texts.is_null())

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [encode_batch(chunk) for chunk in split_by_bytes(texts)]
            )

    return documents.withColumn("ids", encode_udf(F.col("text").cast("string")))


def with_decoded_text(df: DataFrame, model: str) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``.

    Control tokens produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. The result
    is null if ``ids`` is null or contains a null or out-of-range id.
    """
    encoder = BroadcastEncoder(df.sparkSession, PieceEncoder, model)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encoder.get().decode, batches)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, model: str) -> DataFrame:
    """Encode and decode in one task, returning ``doc_id``, ``ids`` and a ``restored`` flag.

    Rows are handled as in ``with_piece_ids``. ``restored`` is true if the text is null or
    round-trips unchanged. It is false if the model's normalisation changes the text, or if the
    text contains the word-start marker U+2581.
    """
    encoder = BroadcastEncoder(documents.sparkSession, PieceEncoder, model)

    def encode_and_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        values, offsets = encoder.get().encode(texts)
        ids = to_list_array(values.astype(np.int32), offsets, texts.is_null())
        restored = pc.equal(encoder.get().decode(ids), texts).fill_null(True)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "restored": restored}
        )

    schema = "doc_id bigint, ids array<int>, restored boolean"
    return map_batches(
        select_id_and_text(documents), encode_and_decode, schema, balance="text"
    )


class PieceEncoder(WordwiseEncoder):
    """SentencePiece encoder that segments with ``Lattice``, using the library only to normalise."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        _validate_model(model)
        super().__init__(len(model.pieces))
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._adds_mark = model.normalizer_spec.add_dummy_prefix
        self._unknown_id = model.trainer_spec.unk_id

        self._ids = {}
        self._byte_ids = {}
        scores = {}
        symbols = []
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece, surface = entry.piece.replace(_WORD_START_MARKER, " "), b""
            if entry.type == _PieceType.NORMAL:
                self._ids[piece], scores[piece], surface = (
                    (piece_id,),
                    entry.score,
                    piece.encode(),
                )
            elif entry.type == _PieceType.USER_DEFINED:
                self._ids[piece], surface = (piece_id,), piece.encode()
                symbols.append(piece)
            elif entry.type == _PieceType.BYTE:
                surface = bytes([int(piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == _PieceType.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._spellings, self._spelling_offsets = unpack_binary(pa.array(surfaces))
        self._is_marked = np.array(
            [entry.piece.startswith(_WORD_START_MARKER) for entry in model.pieces]
        )
        self._lattice = Lattice(
            scores, merged=model.trainer_spec.model_type == TrainerSpec.BPE
        )
        symbol_pattern = "|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(f"({symbol_pattern})") if symbols else None

        self._joined_in_a_piece = np.zeros((256, 256), bool)
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._joined_in_a_piece[pair] = True

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        # Spaces (word markers), newlines, digits and common punctuation precede letters in ASCII.
        candidates = np.flatnonzero(
            (data[1:] < ord("A")) | (data[1:] >= _MIN_THREE_BYTE_LEAD)
        )
        return (
            candidates[~self._joined_in_a_piece[data[candidates], data[candidates + 1]]]
            + 1
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [
            [
                piece_id
                for piece in pieces
                for piece_id in self._ids.get(piece) or self._unknown(piece)
            ]
            for pieces in self._segmented(words)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self._normalize(text.decode(errors="replace_each_byte")) for text in raw
        ]
        unescaped = pa.array(
            [text.replace(_WORD_START_MARKER, " ") for text in normalized],
            pa.large_string(),
        )
        ids, offsets = super().encode(unescaped)
        if self._byte_ids:
            return ids, offsets
        # Without byte fallback, consecutive unknown characters collapse into one unknown token.
        is_unknown = ids == self._unknown_id
        keep_mask = ~(
            is_unknown & np.roll(is_unknown, 1) & (get_word_positions(offsets) > 0)
        )
        return ids[keep_mask], lengths_to_offsets(row_counts(keep_mask, offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self.encode(texts)[1])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids, returning null for a null list or one with an invalid id."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ranges = balanced_ranges(offsets, BATCH_BYTES // 4)
        return pa.array(
            [t for a, b in ranges for t in self._texts(id_lists[a:b])], pa.string()
        )

    def _segmented(self, words: list[str]) -> list[list[str]]:
        """Segment each word into pieces. User-defined symbols are never split or merged."""
        if self._symbols is None:
            return self._lattice.segment(words)
        split_words = [self._symbols.split(word) for word in words]
        text_parts = list({part for parts in split_words for part in parts[::2]})
        segmentations = dict(
            zip(text_parts, self._lattice.segment(text_parts), strict=True)
        )
        return [
            [piece for part in parts for piece in segmentations.get(part, [part])]
            for parts in split_words
        ]

    def _texts(self, id_lists: pa.Array) -> Iterator[str | None]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self._is_marked))
        is_decodable = np.asarray(id_lists.is_valid()) & (
            row_counts(is_invalid, offsets) == 0
        )
        ids = np.where(is_invalid, self._unknown_id, ids)

        byte_lengths = np.diff(self._spelling_offsets)[ids]
        data = self._spellings[
            expand_spans(self._spelling_offsets[ids], byte_lengths)
        ].tobytes()
        byte_offsets = lengths_to_offsets(byte_lengths)
        row_byte_offsets = byte_offsets[offsets]
        first_nonempty_token = (
            np.searchsorted(byte_offsets, row_byte_offsets, "right") - 1
        )
        for row, (start, end) in enumerate(pairwise(row_byte_offsets.tolist())):
            if (
                self._adds_mark
                and start < end
                and self._is_marked[ids[first_nonempty_token[row]]]
            ):
                start += 1
            yield (
                data[start:end].decode(errors="replace_each_byte")
                if is_decodable[row]
                else None
            )

    def _unknown(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown_id]
        return [self._byte_ids[byte] for byte in character.encode()]


def _validate_model(model: ModelProto) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and byte-pair models are supported")
    piece_types = {entry.type for entry in model.pieces}
    if _PieceType.UNUSED in piece_types:
        raise ValueError("models with unused pieces are not supported")
    if (
        _PieceType.USER_DEFINED in piece_types
        and model.trainer_spec.model_type != TrainerSpec.BPE
    ):
        raise ValueError("user-defined symbols are supported only in byte-pair models")
    whitespace_is_prefix = not model.trainer_spec.treat_whitespace_as_suffix
    if not (whitespace_is_prefix and model.normalizer_spec.escape_whitespaces):
        raise ValueError("the model has to mark the start of each word")
