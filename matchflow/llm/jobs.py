"""One entry point per operator: ``(spark, source_dir)`` to its result over the whole table.

``source_dir`` holds the tables documents, benchmark, embeddings, pages and conversations as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import (archives, byte_pairs, conversations, decontamination, language, markov, neighbours, packing,
                           repeated_lines, repeated_passages, simhash, whitening)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Whether a document is in the held-out one of ``parts`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, up to two of 13 words replaced."""
    return decontamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_copies(_table(spark, source_dir, "documents"), shingle=3, max_bits=2)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_id")


def texts_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without runs of lines that stand earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text")


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, as chat text."""
    return conversations.format_conversations(_table(spark, source_dir, "conversations"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by largest inner product."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from web archives written for it."""
    return archives.archive_round_trip(_table(spark, source_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three folds in four."""
    return language.identify_languages(_table(spark, source_dir, "documents"), _fold(4))


def texts_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and digest of every document without passages that stand anywhere else."""
    return repeated_passages.passage_digests(_table(spark, source_dir, "documents"), size=35)


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of six folds in seven."""
    return markov.score_texts(_table(spark, source_dir, "documents"), _fold(7))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, digest of its token ids, and of the text they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(_table(spark, source_dir, "documents"), ranks)
    return byte_pairs.decode_texts(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's first 32 components, each with mean zero and variance one."""
    return whitening.whitened_components(_table(spark, source_dir, "embeddings"), k=32)
