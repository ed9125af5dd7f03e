"""Published daily summaries, corrected when later landings change them.

``<table>/first`` keeps what each day's run could know, ``<table>/current`` what is published now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import utc_date
from matchflow.functions.schemas import DOCUMENT_SCHEMAS, prune
from matchflow.operators import formatting
from matchflow.operators.summary import SUMMARY_COLUMNS, competition_summary
from matchflow.plans.formatted import SUMMARY_COMPETITION_FIELDS, SUMMARY_MATCH_FIELDS
from matchflow.session import work_dir
from matchflow.sinks import lake
from matchflow.sources.responses import TABLES, read_table, spread, usable_documents

SUMMARY = ("competitionId bigint, name string, totalHalfTimeScore bigint, totalFullTimeScore bigint, totalMatch bigint, "
           "totalTeams bigint, snapshot_date date")
TOTALS = {"match": "totalMatch", "full_time": "totalFullTimeScore", "half_time": "totalHalfTimeScore", "teams": "totalTeams"}


def _late() -> Column:
    return utc_date("fetched_at") > F.col("snapshot_date")


def _summary(spark: SparkSession, source_dir: str, wanted: Column) -> DataFrame:
    """The summary of every date, from the ``wanted`` responses alone."""
    def documents(dataset: str, fields: list[str]) -> DataFrame:
        landed = spread(read_table(spark, source_dir, TABLES[dataset]).where(wanted))
        return usable_documents(landed, dataset, prune(DOCUMENT_SCHEMAS[dataset], fields))

    competitions = documents("competition", SUMMARY_COMPETITION_FIELDS)
    return competition_summary(formatting.format_matches(documents("matches", SUMMARY_MATCH_FIELDS)),
                               formatting.format_competitions(competitions), formatting.format_seasons(competitions)
                               ).select("snapshot_date", *SUMMARY_COLUMNS)


def restate(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Publish the first version of dates not published yet, then correct the dates that later landings
    changed; returns the totals before and after per date and competition that differ.

    Only dates with a late response are computed again, and only those whose rows differ are replaced.
    """
    landed = [read_table(spark, source_dir, TABLES[d]).where("status = 200") for d in ("matches", "competition")]
    dates = sorted(r[0] for r in read_table(spark, source_dir, TABLES["matches"]).select("snapshot_date").distinct().collect())
    first, current = f"{table}/first", f"{table}/current"
    new = [d for d in dates if not lake.has_date(spark, current, d)]
    if new:
        lake.write_dates(_summary(spark, source_dir, ~_late() & F.col("snapshot_date").isin(new)), first, new)
        lake.write_dates(lake.read_dates(spark, first, schema=SUMMARY).where(F.col("snapshot_date").isin(new)), current, new)

    touched = reduce(DataFrame.union, [r.where(_late()).select("snapshot_date") for r in landed]).distinct()
    late = F.col("snapshot_date").isin(sorted({r[0] for r in touched.collect()} & set(dates)))
    path = work_dir(spark, "restated")
    _summary(spark, source_dir, late).write.parquet(path)
    final = spark.read.parquet(path)
    published = lake.read_dates(spark, current, schema=SUMMARY).where(late).select(final.columns)
    differing = published.exceptAll(final).union(final.exceptAll(published)).select("snapshot_date").distinct()
    changed = sorted(r[0] for r in differing.collect())
    if changed:
        lake.write_dates(final.where(F.col("snapshot_date").isin(changed)), current, changed)

    def version(folder: str, name: str) -> DataFrame:
        rows = lake.read_dates(spark, folder, schema=SUMMARY).where(late)
        return rows.select("snapshot_date", "competitionId", F.struct(
            *(F.col(total).alias(short) for short, total in TOTALS.items())).alias(name))

    both = version(first, "first").join(version(current, "final"), ["snapshot_date", "competitionId"], "full")
    kind = (F.when(F.col("first").isNull(), "added").when(F.col("final").isNull(), "removed")
            .when(~F.col("first").eqNullSafe(F.col("final")), "changed"))
    return both.select("snapshot_date", "competitionId", kind.alias("kind"), *(
        F.col(f"{name}.{short}").alias(f"{name}_{short}") for short in TOTALS for name in ("first", "final"))).where("kind is not null")
