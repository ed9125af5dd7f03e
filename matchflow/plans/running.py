"""Competition totals kept up to date from the matches that changed.

Three tables are the state after a run date: the current version of every match, how many current
matches each competition has with each away team, and the totals. Applying later dates reads only
their responses: a match whose version changed takes its old values out of the totals and puts the
new ones in. Each run writes the next version of the tables, the progress last, so a run that was
cut short changes nothing and the next one goes on after the last finished date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions.dates import parse_run_date
from matchflow.operators import history
from matchflow.operators.summary import goals
from matchflow.sinks import lake
from matchflow.sources.responses import keep_first, latest_first, read_responses

TOTALS = ["totalMatch", "totalHalfTimeScore", "totalFullTimeScore", "totalTeams"]
# What a match adds to its competition; goals count where both sides are known.
PARTS = ["matches", "half", "half_known", "full", "full_known"]
UNTIL_NOW = (Window.unboundedPreceding, 0)


def _versions(responses: DataFrame) -> DataFrame:
    """The newest version of each match on each date, with what it adds."""
    newest = keep_first(history.match_versions(responses).where("matchId is not null"), ["matchId", "snapshot_date"], latest_first())
    half, full = goals("scoreHalfTime"), goals("scoreFullTime")
    return newest.select("matchId", "snapshot_date", F.struct(
        "fetched_at", "response_id", F.col("snapshot_date").alias("filed"), "competitionId", "awayTeamId", F.lit(1).cast("bigint").alias("matches"),
        F.coalesce(half, F.lit(0)).alias("half"), half.isNotNull().cast("bigint").alias("half_known"),
        F.coalesce(full, F.lit(0)).alias("full"), full.isNotNull().cast("bigint").alias("full_known")).alias("version"))


def _changes(matches: DataFrame) -> DataFrame:
    """Versions that came (+1) and went (-1) on each date. ``matches`` has the state's versions, without
    a date, and the new ones; a version filed later but fetched earlier never replaces a newer one."""
    by_date = Window.partitionBy("matchId").orderBy(F.col("snapshot_date").asc_nulls_first())
    standing = matches.withColumn("now", F.max("version").over(by_date.rowsBetween(*UNTIL_NOW)))
    moved = standing.withColumn("before", F.lag("now").over(by_date)).where("snapshot_date is not null and not (now <=> before)")
    return moved.select("snapshot_date", F.explode(F.map_from_arrays(
        F.array(F.lit(1), F.lit(-1)), F.array("now", "before"))).alias("sign", "v")).where("v is not null").select("snapshot_date", "sign", "v.*")


def _summed(columns: list[str]) -> list[Column]:
    return [F.sum(F.col("sign") * F.col(c)).alias(c) for c in columns]


def advance(spark: SparkSession, source_dir: str, table: str, until=None) -> DataFrame:
    """Apply every run date after the last finished one, up to ``until`` (default: all landed).

    Returns (snapshot_date, competitionId, totals) of every date so far on which a competition's totals
    differ from the date before; goals total null while no score is known.
    """
    progress = lake.read_current(spark, f"{table}/progress")
    done = progress.first()["until"] if progress is not None else None
    old = progress.first()["version"] if progress is not None else None
    responses = read_responses(spark, source_dir, "matches")
    if done is not None:
        responses = responses.where(F.col("snapshot_date") > F.lit(done))
    if until is not None:
        responses = responses.where(F.col("snapshot_date") <= F.lit(parse_run_date(until)))
    last = responses.agg(F.max("snapshot_date")).first()[0]
    if last is None and old is not None:
        return spark.read.parquet(f"{old}/changes")
    new = lake.next_version(spark, f"{table}/state")

    def state(name: str, like: DataFrame) -> DataFrame:
        """A table of the last version, or an empty one."""
        return spark.read.schema(like.schema).parquet(f"{old}/{name}") if old else like.limit(0)

    added = _versions(responses)
    known = state("matches", added.select("matchId", "version"))
    timeline = known.select("matchId", F.lit(None).cast("date").alias("snapshot_date"), "version").unionByName(added)
    timeline.groupBy("matchId").agg(F.max("version").alias("version")).write.parquet(f"{new}/matches")

    # Only matches with a new version can change anything.
    touched = timeline.join(added.select("matchId").distinct(), "matchId", "left_semi")
    _changes(touched).write.parquet(f"{new}/moves")
    moves = spark.read.parquet(f"{new}/moves")

    def running(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """Sums up to each date."""
        order = Window.partitionBy(*keys).orderBy(F.col("snapshot_date").asc_nulls_first()).rowsBetween(*UNTIL_NOW)
        return rows.select("snapshot_date", *keys, *(F.sum(c).over(order).alias(c) for c in columns))

    per_team = moves.where("awayTeamId is not null").groupBy("snapshot_date", "competitionId", "awayTeamId").agg(*_summed(["matches"]))
    teams = state("teams", per_team.drop("snapshot_date")).withColumn("snapshot_date", F.lit(None).cast("date"))
    counts = running(teams.unionByName(per_team), ["competitionId", "awayTeamId"], ["matches"])
    order = Window.partitionBy("competitionId", "awayTeamId").orderBy(F.col("snapshot_date").asc_nulls_first())
    present = (F.col("matches") > 0).cast("bigint")
    arrived = (counts.withColumn("teams", present - F.coalesce(F.lag(present).over(order), F.lit(0))).where("snapshot_date is not null")
               .groupBy("snapshot_date", "competitionId").agg(F.sum("teams").alias("teams")))
    keep_last = ["competitionId", "awayTeamId"]
    (teams.drop("snapshot_date").unionByName(per_team.drop("snapshot_date")).groupBy(*keep_last).agg(F.sum("matches").alias("matches"))
     .where("matches > 0").write.parquet(f"{new}/teams"))

    columns = [*PARTS, "teams"]
    per_date = (moves.groupBy("snapshot_date", "competitionId").agg(*_summed(PARTS)).withColumn("teams", F.lit(0).cast("bigint"))
                .unionByName(arrived, allowMissingColumns=True).groupBy("snapshot_date", "competitionId")
                .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns)))
    totals = state("totals", per_date.drop("snapshot_date")).withColumn("snapshot_date", F.lit(None).cast("date"))
    sums = running(totals.unionByName(per_date), ["competitionId"], columns)
    (totals.drop("snapshot_date").unionByName(per_date.drop("snapshot_date")).groupBy("competitionId")
     .agg(*(F.sum(c).alias(c) for c in columns)).write.parquet(f"{new}/totals"))

    shown = F.struct(F.col("matches").alias(TOTALS[0]), F.when(F.col("half_known") > 0, F.col("half")).alias(TOTALS[1]),
                     F.when(F.col("full_known") > 0, F.col("full")).alias(TOTALS[2]), F.col("teams").alias(TOTALS[3]))
    nothing = F.struct(F.lit(0).cast("bigint").alias(TOTALS[0]), F.lit(None).cast("bigint").alias(TOTALS[1]),
                       F.lit(None).cast("bigint").alias(TOTALS[2]), F.lit(0).cast("bigint").alias(TOTALS[3]))
    by_date = Window.partitionBy("competitionId").orderBy(F.col("snapshot_date").asc_nulls_first())
    changed = (sums.select("snapshot_date", "competitionId", shown.alias("now"))
               .withColumn("before", F.coalesce(F.lag("now").over(by_date), nothing))
               .where("snapshot_date is not null and not (now <=> before)").select("snapshot_date", "competitionId", "now.*"))
    state("changes", changed).unionByName(changed).write.parquet(f"{new}/changes")
    spark.createDataFrame([(last, new)], "until date, version string").write.parquet(lake.next_version(spark, f"{table}/progress"))
    return spark.read.parquet(f"{new}/changes")
