"""An archive of the raw zone's daily full copies that holds every distinct body once.

``<archive>/bodies`` has one row per dataset and distinct body, added to by each run;
``<archive>/index`` says, per date, which body stood in which slot. A date can be restored from
these two alone. Bodies are told apart by their SHA-256, so only digests meet in joins; each
text is moved once, when it is first stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.session import work_dir
from matchflow.sinks import lake
from matchflow.sources.responses import LATER_TABLES, SLOT, TABLES, keep_first, latest_first, read_table

DATASETS = ["competition", "standings", "matches", "teams", "all_matches"]
BODY = ["dataset", "digest"]


def _digest() -> Column:
    return F.sha2(F.col("body").cast("binary"), 256)


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every body landed with status 200, readable or not."""
    out = None
    for dataset in DATASETS:
        rows = read_table(spark, source_dir, {**TABLES, **LATER_TABLES}[dataset]).where("status = 200 and body is not null")
        rows = rows.select(F.lit(dataset).alias("dataset"), *SLOT, "response_id", "fetched_at", "body")
        out = rows if out is None else out.unionByName(rows)
    return out


def _stored_bodies(spark: SparkSession, archive: str) -> DataFrame | None:
    runs = lake.complete_versions(spark, f"{archive}/bodies")
    return spark.read.parquet(*runs) if runs else None


def add_to_archive(spark: SparkSession, source_dir: str, archive: str) -> DataFrame:
    """Archive the file standing in every slot; returns them with digest and length, without bodies.

    Bodies are stored before the index that names them, so a run that fails leaves no entry without
    its body, and archiving a date again adds none.
    """
    landed = _landed(spark, source_dir)
    chosen = keep_first(landed.select("dataset", *SLOT, "response_id", "fetched_at", _digest().alias("digest"),
                                      F.octet_length("body").cast("long").alias("bytes")), ["dataset", *SLOT], latest_first())
    path = work_dir(spark, "archived-files")
    chosen.write.parquet(path)
    files = spark.read.parquet(path)

    missing = files.groupBy(*BODY).agg(F.min("response_id").alias("response_id"))
    known = _stored_bodies(spark, archive)
    if known is not None:
        missing = missing.join(known.select(*BODY), BODY, "left_anti")
    texts = landed.select("dataset", "response_id", "body").join(missing, ["dataset", "response_id"])
    # A response landed twice under one id may hold two bodies.
    lake.write_next_version(texts.where(F.col("digest") == _digest()).select(*BODY, "body").dropDuplicates(BODY),
                            f"{archive}/bodies")
    dates = [r[0] for r in files.select("snapshot_date").distinct().collect()]
    lake.write_dates(files.select("dataset", *SLOT, "digest"), f"{archive}/index", dates)
    return files


def restore(spark: SparkSession, archive: str, first=None, last=None) -> DataFrame:
    """The files of the dates ``first``..``last`` (default: all) as they were: dataset, slot and body."""
    index = lake.read_dates(spark, f"{archive}/index", first, last)
    return index.join(_stored_bodies(spark, archive), BODY).select("dataset", *SLOT, "body")


def archive_report(spark: SparkSession, files: DataFrame, archive: str) -> DataFrame:
    """Per dataset and date: files and bytes, what was new on that date, and how many files the archive
    gives back exactly.

    Each stored text is digested anew and followed through the index to its slots, so the texts
    themselves are not copied for every date that they stood on.
    """
    texts = _stored_bodies(spark, archive).select(*BODY, _digest().alias("restored"))
    index = lake.read_dates(spark, f"{archive}/index")
    restored = index.join(texts, BODY).select("dataset", *SLOT, "restored")
    compared = files.join(restored, ["dataset", *SLOT], "left").groupBy("dataset", "snapshot_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("restored") == F.col("digest")).alias("restored_files"))
    new = (files.groupBy(*BODY).agg(F.min("snapshot_date").alias("snapshot_date"), F.first("bytes").alias("bytes"))
           .groupBy("dataset", "snapshot_date").agg(F.count(F.lit(1)).alias("new_bodies"), F.sum("bytes").alias("new_bytes")))
    none = F.lit(0).cast("long")
    return compared.join(new, ["dataset", "snapshot_date"], "left").select(
        "dataset", "snapshot_date", "files", "bytes", F.coalesce("new_bodies", none).alias("new_bodies"),
        F.coalesce("new_bytes", none).alias("new_bytes"), "restored_files")
