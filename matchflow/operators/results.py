"""Analytics over the finished matches of a run date.

Input is the formatted match table (``operators.formatting.format_matches``) of one
or more run dates; every grouping key carries ``snapshot_date``. A finished match
has status FINISHED or AWARDED and both full-time sides present; a match listed on
several pages of a date counts once. Goals are taken as given (extra time and
penalties included when the feed includes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.sources.responses import keep_first, latest_first

FINISHED = ["FINISHED", "AWARDED"]
UPCOMING = ["SCHEDULED", "TIMED"]


def finished_matches(matches: DataFrame) -> DataFrame:
    """Finished matches, one per (snapshot_date, matchId), with ``home_goals``/``away_goals``."""
    ft = F.col("scoreFullTime")
    done = matches.where(F.col("status").isin(FINISHED) & ft["home"].isNotNull() & ft["away"].isNotNull())
    return keep_first(done, ["snapshot_date", "matchId"], latest_first()).select(
        "snapshot_date", "matchId", "competitionId", "group", "matchDay", "date", "homeTeamId", "awayTeamId",
        ft["home"].alias("home_goals"), ft["away"].alias("away_goals"),
    )


def team_results(finished: DataFrame) -> DataFrame:
    """Each finished match from both teams' view: one row per side with a team id.

    Columns: snapshot_date, matchId, competitionId, group, date, teamId, opponentId,
    home, goals_for, goals_against, result (W, D or L).
    """
    sides = F.array(
        F.struct(F.col("homeTeamId").alias("teamId"), F.col("awayTeamId").alias("opponentId"),
                 F.lit(True).alias("home"), F.col("home_goals").alias("goals_for"),
                 F.col("away_goals").alias("goals_against")),
        F.struct(F.col("awayTeamId").alias("teamId"), F.col("homeTeamId").alias("opponentId"),
                 F.lit(False).alias("home"), F.col("away_goals").alias("goals_for"),
                 F.col("home_goals").alias("goals_against")),
    )
    rows = finished.select("snapshot_date", "matchId", "competitionId", "group", "date",
                           F.inline(sides)).where(F.col("teamId").isNotNull())
    result = (F.when(F.col("goals_for") > F.col("goals_against"), "W")
              .when(F.col("goals_for") == F.col("goals_against"), "D").otherwise("L"))
    return rows.withColumn("result", result)


def league_table(finished: DataFrame) -> DataFrame:
    """Standings per (snapshot_date, competition, group): played, won, drawn, lost,
    goals, points (3/1/0) and position by points, goal difference, goals for, then team id."""
    r = team_results(finished)
    table = r.groupBy("snapshot_date", "competitionId", "group", "teamId").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("result") == "W", 1)).alias("won"),
        F.count(F.when(F.col("result") == "D", 1)).alias("drawn"),
        F.count(F.when(F.col("result") == "L", 1)).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    table = (table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", F.col("won") * 3 + F.col("drawn")))
    w = Window.partitionBy("snapshot_date", "competitionId", "group").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("teamId").asc())
    return table.withColumn("position", F.row_number().over(w)).select(
        "snapshot_date", "competitionId", "group", "teamId", "position", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points",
    )


def team_form(finished: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last ``last`` finished matches (by date, then matchId, newest first)
    as a W/D/L string, with their number and points."""
    r = team_results(finished)
    w = Window.partitionBy("snapshot_date", "teamId").orderBy(F.col("date").desc(), F.col("matchId").desc())
    recent = r.withColumn("n", F.row_number().over(w)).where(F.col("n") <= last)
    points = F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)
    return recent.groupBy("snapshot_date", "teamId").agg(
        F.count(F.lit(1)).cast("int").alias("matches"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "result"))), lambda x: x["result"]),
                     "").alias("form"),
        F.sum(points).cast("int").alias("points"),
    )


def head_to_head(finished: DataFrame) -> DataFrame:
    """Every unordered pair of distinct teams that met: meetings, wins each, draws, goals each."""
    pairs = finished.where(F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull()
                           & (F.col("homeTeamId") != F.col("awayTeamId")))
    a_home = F.col("homeTeamId") < F.col("awayTeamId")
    a_goals = F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    return (
        pairs.select("snapshot_date", F.least("homeTeamId", "awayTeamId").alias("team_a"),
                     F.greatest("homeTeamId", "awayTeamId").alias("team_b"),
                     a_goals.alias("ga"), b_goals.alias("gb"))
        .groupBy("snapshot_date", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("a_wins"),
            F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("b_wins"),
            F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
            F.sum("ga").alias("a_goals"),
            F.sum("gb").alias("b_goals"),
        )
    )


def goals_rollup(finished: DataFrame) -> DataFrame:
    """Finished matches and goals by (competition, matchday), per competition, and overall.

    ``level`` is detail, competition or all; rolled-up keys are NULL. A NULL matchday
    of the feed stays its own detail row (told apart by the grouping id).
    """
    keyed = finished.select("snapshot_date", "competitionId", "matchDay",
                            (F.col("home_goals") + F.col("away_goals")).alias("_goals"))
    g = keyed.groupingSets(
        [["snapshot_date", "competitionId", "matchDay"], ["snapshot_date", "competitionId"], ["snapshot_date"]],
        "snapshot_date", "competitionId", "matchDay",
    ).agg(F.count(F.lit(1)).alias("matches"), F.sum("_goals").alias("goals"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "competition").otherwise("all")
    return g.select("snapshot_date", level.alias("level"), "competitionId", "matchDay", "matches", "goals")


def status_cube(matches: DataFrame) -> DataFrame:
    """Match elements counted over every combination of competition type and status.

    Counts every appearance (no deduplication, every status); ``all_types`` and
    ``all_statuses`` flag the rolled-up columns.
    """
    keyed = matches.select("snapshot_date", F.col("competitionType").alias("competition_type"), "status")
    sets = [["snapshot_date", "competition_type", "status"], ["snapshot_date", "competition_type"],
            ["snapshot_date", "status"], ["snapshot_date"]]
    return (
        keyed.groupingSets(sets, "snapshot_date", "competition_type", "status")
        .agg(F.count(F.lit(1)).alias("matches"), F.grouping("competition_type").alias("_gt"),
             F.grouping("status").alias("_gs"))
        .select("snapshot_date", "competition_type", "status",
                (F.col("_gt") == 1).alias("all_types"), (F.col("_gs") == 1).alias("all_statuses"), "matches")
    )


def home_advantage(finished: DataFrame) -> DataFrame:
    """Per competition: finished matches, home wins, draws, away wins and mean goals per side."""
    h, a = F.col("home_goals"), F.col("away_goals")
    return finished.groupBy("snapshot_date", "competitionId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(h > a, 1)).alias("home_wins"),
        F.count(F.when(h == a, 1)).alias("draws"),
        F.count(F.when(h < a, 1)).alias("away_wins"),
        F.avg(h).alias("mean_home_goals"),
        F.avg(a).alias("mean_away_goals"),
    )


def top_scoring_matches(finished: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-scoring finished matches per competition (goals desc, matchId asc).

    The rank filter lets Spark keep only ``top`` rows per competition on the map
    side, so a competition holding most matches does not load one task.
    """
    scored = finished.withColumn("goals", F.col("home_goals") + F.col("away_goals"))
    w = Window.partitionBy("snapshot_date", "competitionId").orderBy(F.col("goals").desc(), F.col("matchId").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("snapshot_date", "competitionId", "rank", "matchId", "goals"))


def upcoming_fixtures(matches: DataFrame, next_n: int = 3) -> DataFrame:
    """Each team's next ``next_n`` scheduled matches (date, then matchId), both sides."""
    up = matches.where(F.col("status").isin(UPCOMING) & F.col("date").isNotNull())
    up = keep_first(up, ["snapshot_date", "matchId"], latest_first())
    sides = F.array(
        F.struct(F.col("homeTeamId").alias("teamId"), F.col("awayTeamId").alias("opponentId"),
                 F.lit(True).alias("home")),
        F.struct(F.col("awayTeamId").alias("teamId"), F.col("homeTeamId").alias("opponentId"),
                 F.lit(False).alias("home")),
    )
    rows = up.select("snapshot_date", "matchId", "date", F.inline(sides)).where(F.col("teamId").isNotNull())
    w = Window.partitionBy("snapshot_date", "teamId").orderBy(F.col("date").asc(), F.col("matchId").asc())
    return (rows.withColumn("n", F.row_number().over(w)).where(F.col("n") <= next_n)
            .select("snapshot_date", "teamId", "n", "matchId", "date", "opponentId", "home"))


def title_counts(seasons: DataFrame) -> DataFrame:
    """Titles per (competition, winner) from season rows; a season listed twice counts once."""
    won = seasons.where(F.col("winnerTeamId").isNotNull())
    won = keep_first(won, ["snapshot_date", "competitionId", "id"],
                     [F.col("winnerTeamId").asc(), F.col("endDate").desc_nulls_last()])
    return won.groupBy("snapshot_date", "competitionId", "winnerTeamId").agg(
        F.count(F.lit(1)).alias("titles"), F.max("endDate").alias("last_title"))
