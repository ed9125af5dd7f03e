"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last one returns the packed pieces. Stages are written and read again, so
each runs on its own and a lost executor repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import decontamination, jobs, language, packing, repeated_lines, simhash
from matchflow.llm.tables import stored


def _without(docs: DataFrame, rejected: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the ids in ``rejected``. The ids are stored first, so their size is known
    when the join is planned and few of them do not cause a shuffle of the texts."""
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), purpose)
    return docs.join(ids, docs["doc_id"] == ids["_rejected"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those for which no language wins its duels. Where no document
    has a language to learn from, every text with a letter stays."""
    model = language.learn_languages(docs)
    if not model.families:
        return docs.where(r"text rlike '\\p{L}'")
    found = language.predict_languages(docs, model)
    return _without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)), "no-language")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus."""
    kept = repeated_lines.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = simhash.near_copies(docs, shingle=3, max_bits=2)
    return _without(docs, groups.where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, benchmark), "leaks")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
