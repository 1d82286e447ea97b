"""Single-pass, shuffle-free token counting. Python workers return only the counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.byte_pairs import BytePairEncoder
from watchlake.llm.pieces import PieceEncoder
from watchlake.llm.tasks import split_by_bytes
from watchlake.llm.wordwise import BroadcastEncoder


def with_token_count(documents: DataFrame, vocab_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text``, excluding BOS, EOS and padding tokens.

    ``vocab_path`` points to a SentencePiece ``.model`` or a ``tokenizers`` JSON file, and counts
    match the corresponding library. Texts are encoded in batches balanced by byte size. Long texts
    are split across batches at boundaries that no token crosses.

    Null or empty texts have 0 tokens. All rows, including duplicates, and all columns are
    preserved; an existing ``n_tokens`` is replaced. Empty input produces empty output.
    """
    encoder_cls = PieceEncoder if vocab_path.endswith(".model") else BytePairEncoder
    encoder = BroadcastEncoder(documents.sparkSession, encoder_cls, vocab_path)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [encoder.get().count(chunk) for chunk in split_by_bytes(texts)]
                )
            )

    return documents.withColumn("n_tokens", count_tokens(F.col("text").cast("string")))
