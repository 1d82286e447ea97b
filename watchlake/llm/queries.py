"""Queries that run each operator with production parameters on the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.embedding_dedup import find_near_duplicate_vectors
from watchlake.llm.jaccard import find_near_duplicate_groups
from watchlake.llm.language_model import score_documents
from watchlake.llm.line_dedup import dedup_lines
from watchlake.llm.packing import pack_documents
from watchlake.llm.pieces import round_trip
from watchlake.llm.quality import evaluate_quality
from watchlake.llm.sharding import assign_shards
from watchlake.llm.token_counts import with_token_count
from watchlake.llm.wordwise import vocabulary_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
END_ID = 1
SHARDS = 8


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def piece_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that decoding restores its text."""
    documents = read_table(spark, input_dir, "documents")
    encoded_df = round_trip(documents, vocabulary_path(PIECE_MODEL))
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint")
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    documents = read_table(spark, input_dir, "documents")
    return with_token_count(documents, vocabulary_path(BYTE_PAIR_VOCABULARY)).select(
        "doc_id",
        F.octet_length(_text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, input_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's quality statistics and flag outliers by language and source."""
    return evaluate_quality(read_table(spark, input_dir, "documents"))


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, input_dir, "documents"))


def stratified_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the manifest for eight shards with balanced row counts and the same source mix."""
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return assign_shards(documents, SHARDS).select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the manifest for all documents packed into 2,048-token sequences."""
    return build_training_chunks(read_table(spark, input_dir, "documents")).drop("ids")


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Return the chunks packed into 2,048-token sequences, with token ids and their checksum."""
    chunks = pack_documents(
        documents, vocabulary_path(BYTE_PAIR_VOCABULARY), end_id=END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's match count and group at a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(read_table(spark, input_dir, "embeddings"))


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
