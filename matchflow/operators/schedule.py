"""Matches on a timeline: what was known before kick-off, and who is due too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.history import FLAGGED


def kick_off() -> Column:
    """The kick-off of a match as a time; null if its date does not read as one."""
    return F.expr("try_cast(date AS TIMESTAMP)")


def prematch_standing(matches: DataFrame, tables: DataFrame) -> DataFrame:
    """Per match with a kick-off, both teams' position and points in the last table published before it.

    Matches and table lines of a team in a competition are merged into one timeline, on which every
    match takes the last line before it: one sort, and no match meets more than its own team's lines.
    ``matches`` are current states; ``tables`` decoded standings responses of any date.
    """
    line = F.col("line")
    lines = (tables.select("fetched_at", "response_id", F.col("doc.competition.id").alias("competitionId"), F.explode("doc.standings").alias("s"))
             .where("s.type = 'TOTAL'").select("fetched_at", "response_id", "competitionId", F.explode("s.table").alias("line"))
             .select("competitionId", line["team"]["id"].alias("teamId"), F.col("fetched_at").alias("at"), "response_id",
                     line["playedGames"].alias("played"), line["position"].alias("position"), line["points"].alias("points"))
             .where("competitionId is not null and teamId is not null"))
    due = matches.select("matchId", "competitionId", kick_off().alias("at"), "homeTeamId", "awayTeamId").where("at is not null")
    sides = due.select("matchId", "competitionId", "at", F.explode(F.map_from_arrays(
        F.array(F.lit("home"), F.lit("away")), F.array("homeTeamId", "awayTeamId"))).alias("side", "teamId"))
    # At the same moment a match stands before a line, which it therefore does not see.
    timeline = lines.withColumn("known", F.struct("position", "points", F.col("at").alias("known_at"))).unionByName(
        sides.where("competitionId is not null and teamId is not null"), allowMissingColumns=True)
    order = (Window.partitionBy("competitionId", "teamId")
             .orderBy("at", F.col("known").isNotNull(), "response_id", "played", F.col("position").desc_nulls_first(), "points")
             .rowsBetween(Window.unboundedPreceding, 0))
    seen = timeline.select("matchId", "side", F.last("known", ignorenulls=True).over(order).alias("known")).where("matchId is not null")
    both = seen.groupBy("matchId").agg(*(F.max(F.when(F.col("side") == s, F.col("known"))).alias(s) for s in ("home", "away")))
    return due.select("matchId").join(both, "matchId", "left").select("matchId", *(
        F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("home", "away") for c in ("position", "points", "known_at")))


def fixture_congestion(matches: DataFrame, hours: int = 48) -> DataFrame:
    """Pairs of matches of one team or referee that kick off less than ``hours`` apart.

    Time is cut into spans of that length, so a match is compared with those of its own and the next
    span only. Matches called off do not count. ``matches`` are current states with referees.
    """
    span = hours * 3600 * 1_000_000
    open_ = matches.where(~F.coalesce(F.col("status").isin(FLAGGED), F.lit(False))).select(
        "matchId", F.unix_micros(kick_off()).alias("at"), F.array("homeTeamId", "awayTeamId").alias("team"),
        F.col("referees.id").alias("referee")).where("at is not null")
    involved = open_.select("matchId", "at", F.explode(F.map_from_arrays(
        F.array(F.lit("team"), F.lit("referee")), F.array("team", "referee"))).alias("kind", "ids"))
    due = (involved.select("matchId", "at", "kind", F.explode(F.array_distinct("ids")).alias("id")).where("id is not null")
           .withColumn("span", F.floor(F.col("at") / span)))
    first = due.select("kind", "id", F.col("matchId").alias("first_match"), F.col("at").alias("first_at"),
                       F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"))
    later = (F.col("at") > F.col("first_at")) | ((F.col("at") == F.col("first_at")) & (F.col("matchId") > F.col("first_match")))
    return (first.join(due, ["kind", "id", "span"]).where(later & (F.col("at") - F.col("first_at") < span))
            .select("kind", "id", "first_match", F.col("matchId").alias("second_match"),
                    F.floor((F.col("at") - F.col("first_at")) / 60_000_000).alias("minutes_apart")))
