"""The raw zone as response tables.

Every HTTP response the extractor landed is one row: ``response_id``,
``snapshot_date`` (the run date it was filed under), ``resource_key``, ``page``,
``file_name``, ``status``, ``body`` (text as received), ``error`` and ``fetched_at``.
A *slot* is one (snapshot_date, resource_key, page) of a dataset; retries, reruns
and late landings put several rows in one slot.

A body is *usable* when the status is 200 and the text is one JSON object. Per slot
the usable row with the latest ``fetched_at`` (then the highest ``response_id``)
stands for the slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions.json import CORRUPT, decode, decoded_is_object
from matchflow.functions.schemas import DOCUMENT_SCHEMAS

# Dataset name -> table of landed responses.
TABLES = {
    "catalogue": "catalogue_responses",
    "competition": "competition_responses",
    "teams": "team_responses",
    "matches": "match_responses",
}

# Datasets that came later; the reports over every dataset do not cover them.
LATER_TABLES = {
    "standings": "standings_responses",
    "all_matches": "all_matches_responses",
    "lineups": "lineup_responses",
}

SLOT = ["snapshot_date", "resource_key", "page"]

RESPONSE_COLUMNS = [
    "response_id", "snapshot_date", "resource_key", "page", "file_name", "status", "body", "error",
    "fetched_at",
]


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


# Bytes of a table that a scan gives to one task at most, unless configured otherwise.
TASK_SHARE = 128 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that fits one task's share of a scan over all task slots.

    Response bodies compress about twenty to one, so one small file can hold more JSON than
    one task should parse. What is moved is bounded by ``TASK_SHARE``; larger tables are split
    by the scan itself and never shuffled before they are parsed.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size <= TASK_SHARE else df


def read_responses(spark: SparkSession, source_dir: str, dataset: str,
                   dates: tuple | None = None) -> DataFrame:
    """Responses of one dataset, optionally only run dates in ``dates`` = (first, last).

    The date bound is a plain column predicate, so it reaches the Parquet scan as a
    pushed filter (and prunes partitions when the zone is partitioned by date).
    """
    df = read_table(spark, source_dir, {**TABLES, **LATER_TABLES}[dataset])
    if dates is not None:
        first, last = dates
        df = df.where(F.col("snapshot_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return spread(df)


def read_all_responses(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """All four response tables in one frame with a ``dataset`` column."""
    cols = columns or RESPONSE_COLUMNS
    frames = [
        read_table(spark, source_dir, table).select(F.lit(name).alias("dataset"), *cols)
        for name, table in TABLES.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def decode_bodies(responses: DataFrame, schema, doc: str = "doc") -> DataFrame:
    """Status-200 rows with their body decoded into ``doc`` and a ``usable`` flag.

    The body is parsed once, before any shuffle, so only the declared fields travel
    further; the raw text is dropped. The parse sits inside a one-element generator:
    a filter on the decoded value can then not be rewritten into a second parse
    below it (the optimizer would otherwise inline the decode into the filter).
    """
    rows = responses.where(F.col("status") == 200)
    keep = [c for c in rows.columns if c != "body"]
    parsed = rows.select(*keep, "body", F.explode(F.array(decode(F.col("body"), schema))).alias("_decoded"))
    return (
        parsed.withColumn("usable", decoded_is_object(F.col("body"), F.col("_decoded")))
        .withColumn(doc, F.col("_decoded").dropFields(CORRUPT))
        .drop("_decoded", "body")
    )


def latest_first(*cols: str) -> list[Column]:
    """Sort order: latest ``fetched_at`` first, then the highest ``response_id``, then ``cols`` descending."""
    return [F.col("fetched_at").desc(), F.col("response_id").desc()] + [F.col(c).desc() for c in cols]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    ``row_number() = 1`` over a window lets Spark cut each group to one row on the
    map side before the shuffle (a partial per-group limit), so a hot key costs no
    more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Compressed bytes of responses that one task should hold at a time while it sorts them.
SORTED_SHARE = 4 << 20
# Up to this many parts, a shuffle writes rows straight to their parts instead of sorting them in memory.
UNSORTED_PARTS = 200


def standing(rows: DataFrame, keys: list[str], order: list[Column], share: int = SORTED_SHARE) -> DataFrame:
    """``keep_first`` for rows that carry whole documents.

    Rows are dealt by key before they are sorted, about ``share`` compressed bytes to a task. Text
    compresses about twenty to one, so one part of a scan may hold more documents than a task can sort.
    """
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    slots = rows.sparkSession.sparkContext.defaultParallelism
    parts = min(max(int(str(size)) // share, slots), max(UNSORTED_PARTS, slots))
    return keep_first(rows.repartition(parts, *keys), keys, order)


def usable_documents(responses: DataFrame, dataset: str, schema=None) -> DataFrame:
    """The standing document of every slot: the usable row with the latest
    ``fetched_at``, then the highest ``response_id``.

    Output: slot columns, ``response_id``, ``fetched_at``, ``file_name``, ``doc``.
    """
    schema = schema or DOCUMENT_SCHEMAS[dataset]
    decoded = decode_bodies(responses, schema).where("usable").drop("usable")
    cols = SLOT + ["response_id", "fetched_at", "file_name", "doc"]
    return standing(decoded.select(*cols), SLOT, latest_first())


def latest_run_date(spark: SparkSession, source_dir: str, dataset: str = "matches") -> dt.date:
    """The most recent run date present in a dataset's responses."""
    row = read_table(spark, source_dir, TABLES[dataset]).agg(F.max("snapshot_date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no {dataset} responses under {source_dir}")
    return row[0]


def run_date_range(spark: SparkSession, source_dir: str, dataset: str = "matches") -> tuple[dt.date, dt.date]:
    """First and last run date present in a dataset's responses."""
    row = read_table(spark, source_dir, TABLES[dataset]).agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no {dataset} responses under {source_dir}")
    return row[0], row[1]
