"""What a match day changes: tables with live scores, suspensions, the opponents still to come, and
one document per team that brings them together.

Matches are formatted matches (``operators.formatting.format_matches``) of one or more run dates;
every key carries ``snapshot_date``, so dates never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.results import FINISHED, team_results
from matchflow.operators.standings import TABLE, open_matches
from matchflow.sources.responses import keep_first, latest_first


def live_table(matches: DataFrame, finished: DataFrame, scores: DataFrame) -> DataFrame:
    """Every table with a match on its date that is not yet counted, as it stands with the live scores.

    ``finished`` are the matches that the published table counts, ``scores`` the last known live score
    per match. Both tables come from one grouping of the teams' results: the one before, which gives
    ``base_position`` (null for a team that had not played), and the one with the live matches.
    """
    today = matches.where(F.col("date").startswith(F.col("snapshot_date").cast("string"))
                          & F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull())
    playing = (keep_first(today, ["snapshot_date", "matchId"], latest_first())
               .join(finished.select("snapshot_date", "matchId"), ["snapshot_date", "matchId"], "left_anti")
               .join(scores.select(F.col("match_id").alias("matchId"), "score_home", "score_away"), "matchId"))
    none = F.lit(0).cast("long")
    live = playing.select("snapshot_date", "matchId", "competitionId", "group", "date", "homeTeamId", "awayTeamId",
                          F.coalesce("score_home", none).alias("home_goals"),
                          F.coalesce("score_away", none).alias("away_goals"))
    played = team_results(finished).withColumn("live", F.lit(False)).unionByName(
        team_results(live).withColumn("live", F.lit(True)))
    figures = {"played": F.lit(1), "goals_for": F.col("goals_for"),
               "goal_difference": F.col("goals_for") - F.col("goals_against"),
               "points": F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)}
    teams = played.groupBy("snapshot_date", *TABLE, "teamId").agg(
        *(F.sum(value).alias(name) for name, value in figures.items()),
        *(F.sum(F.when(~F.col("live"), value)).alias(f"base_{name}") for name, value in figures.items()),
        F.max("live").alias("live"))
    table = Window.partitionBy("snapshot_date", *TABLE)

    def position(prefix: str) -> Column:
        return F.row_number().over(table.orderBy(
            *(F.col(prefix + name).desc_nulls_last() for name in ("points", "goal_difference", "goals_for")), "teamId"))

    return (teams.withColumn("shown", F.max("live").over(table)).withColumn("position", position(""))
            .withColumn("base_position", F.when(F.col("base_played").isNotNull(), position("base_")))
            .where("shown")
            .select("snapshot_date", *TABLE, "teamId", "position", "base_position", *figures))


def suspensions(matches: DataFrame, sheets: DataFrame) -> DataFrame:
    """Players sent off in their team's last match, per team and date.

    ``sheets`` has the decoded line-up responses; the latest one of a match counts. A team without a
    line-up for its last match has no rows. Only red cards suspend, two yellow ones don't.
    """
    over = matches.where(F.col("status").isin(FINISHED) & F.col("matchId").isNotNull() & F.col("date").isNotNull())
    last = (over.select("snapshot_date", "date", "matchId", F.explode(F.array("homeTeamId", "awayTeamId")).alias("teamId"))
            .where("teamId is not null").groupBy("snapshot_date", "teamId")
            .agg(F.max(F.struct("date", "matchId")).alias("last")).select("snapshot_date", "teamId", "last.matchId"))
    latest = keep_first(sheets.where("doc.id is not null").select(
        F.col("doc.id").alias("matchId"), "doc.bookings", "fetched_at", "response_id"), ["matchId"], latest_first())
    sent_off = (latest.select("matchId", F.explode("bookings").alias("b")).where("b.card = 'RED' and b.player.id is not null")
                .groupBy("matchId", F.col("b.team.id").alias("teamId"), F.col("b.player.id").alias("playerId"))
                .agg(F.min("b.player.name").alias("player")))
    return last.join(sent_off, ["matchId", "teamId"]).select("snapshot_date", "teamId", "playerId", "player", "matchId")


def schedule_strength(matches: DataFrame, table: DataFrame) -> DataFrame:
    """How many matches each team has left, and the mean points per match of the opponents in them.

    ``table`` is the league table of the same dates. An opponent counts once for every match left
    against it; one that has not played yet is left out of the mean.
    """
    keys = ["snapshot_date", *TABLE]
    sides = open_matches(matches).select(*keys, F.inline(F.array(
        F.struct(F.col("homeTeamId").alias("teamId"), F.col("awayTeamId").alias("opponentId")),
        F.struct(F.col("awayTeamId").alias("teamId"), F.col("homeTeamId").alias("opponentId")))))
    rates = table.select(*keys, F.col("teamId").alias("opponentId"), (F.col("points") / F.col("played")).alias("rate"))
    same = F.lit(True)
    for key in [*keys, "opponentId"]:  # a null group is a table of its own
        same = same & F.col(f"side.{key}").eqNullSafe(F.col(f"rates.{key}"))
    left = sides.alias("side").join(rates.alias("rates"), same, "left").select(
        *(f"side.{key}" for key in keys), "side.teamId", F.lit(1).cast("long").alias("left"), "rates.rate")
    return (left.unionByName(table.select(*keys, "teamId", F.lit(0).cast("long").alias("left")), allowMissingColumns=True)
            .groupBy(*keys, "teamId")
            .agg(F.sum("left").alias("remaining"), F.avg("rate").alias("opponent_points_per_match")))


def dossiers(teams: DataFrame, tables: DataFrame, form: DataFrame, fixtures: DataFrame, suspended: DataFrame) -> DataFrame:
    """One row per team: attributes, standings, form, next matches and suspended players of one date.

    A team is in few tables and has few fixtures and suspended players, so each list fits its row.
    """
    standing = tables.groupBy("teamId").agg(F.array_sort(F.collect_list(
        F.struct(*TABLE, "position", "played", "points"))).alias("standings"))
    names = teams.select(F.col("id").alias("opponentId"), F.col("name").alias("opponent"))
    coming = (fixtures.join(names, "opponentId", "left").groupBy("teamId")
              .agg(F.array_sort(F.collect_list(F.struct("n", "matchId", "date", "opponentId", "opponent", "home"))).alias("m"))
              .select("teamId", F.transform("m", lambda m: m.dropFields("n")).alias("next_matches")))
    out = suspended.groupBy("teamId").agg(F.array_sort(F.collect_list("playerId")).alias("suspended"))
    rows = teams.select(F.col("id").alias("teamId"), "name", "venue")
    for part in (standing, form.select("teamId", "form"), coming, out):
        rows = rows.join(part, "teamId", "left")
    return rows.select("teamId", "name", "venue", F.coalesce("standings", F.array()).alias("standings"), "form",
                       F.coalesce("next_matches", F.array()).alias("next_matches"),
                       F.coalesce("suspended", F.array()).alias("suspended"))
