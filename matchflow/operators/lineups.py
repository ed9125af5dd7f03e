"""Who played, for how long, and what happened meanwhile."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchflow.operators.live import goals
from matchflow.sources.responses import keep_first, latest_first

FULL_TIME = 90
LINEUP_COLUMNS = ["matchId", "competitionId", "teamId", "playerId", "player", "started", "minute_on", "minute_off",
                  "minutes"]


def _list(column: str) -> Column:
    """The non-null elements of an array; none if it is null."""
    return F.filter(F.coalesce(F.col(column), F.array()), lambda x: x.isNotNull())


def players_fielded(sheets: DataFrame) -> DataFrame:
    """One row per match, team and player on the pitch, with the minutes played and the match day.

    ``sheets`` has the decoded line-up responses (``doc``, ``fetched_at``, ``response_id``); the
    latest one of a match counts. A team without a line-up gives no rows. A player leaves when
    substituted or sent off, else after 90 minutes.
    """
    latest = keep_first(sheets.where(F.col("doc.id").isNotNull()).select(
        F.col("doc.id").alias("matchId"), "doc", "fetched_at", "response_id"), ["matchId"], latest_first())
    sides = latest.select(
        "matchId", F.col("doc.competition.id").alias("competitionId"),
        F.expr("try_cast(substr(doc.utcDate, 1, 10) AS DATE)").alias("day"), _list("doc.substitutions").alias("changes"),
        _list("doc.bookings").alias("bookings"),
        F.explode(F.array("doc.homeTeam", "doc.awayTeam")).alias("side"),
    ).where(F.col("side.id").isNotNull() & (F.size(_list("side.lineup")) > 0))
    team = F.col("side.id")
    start = F.transform(_list("side.lineup"), lambda p: F.struct(
        p["id"].alias("playerId"), p["name"].alias("player"), F.lit(True).alias("started"),
        F.lit(0).cast("long").alias("on")))
    brought_on = F.transform(F.filter("changes", lambda c: c["team"]["id"] == team), lambda c: F.struct(
        c["playerIn"]["id"].alias("playerId"), c["playerIn"]["name"].alias("player"), F.lit(False).alias("started"),
        c["minute"].alias("on")))
    left = F.concat(
        F.transform(F.filter("changes", lambda c: c["team"]["id"] == team), lambda c: F.struct(
            c["playerOut"]["id"].alias("id"), c["minute"].alias("minute"))),
        F.transform(F.filter("bookings", lambda b: (b["team"]["id"] == team) & (b["card"] == "RED")), lambda b: F.struct(
            b["player"]["id"].alias("id"), b["minute"].alias("minute"))))
    fielded = (sides.select("matchId", "competitionId", "day", team.alias("teamId"), left.alias("left"),
                            F.explode(F.concat(start, brought_on)).alias("p"))
               .where(F.col("p.playerId").isNotNull())
               .select("matchId", "competitionId", "day", "teamId", "p.*", F.array_min(F.transform(
                   F.filter("left", lambda x: x["id"] == F.col("p.playerId")), lambda x: x["minute"])).alias("off")))
    return (fielded.groupBy("matchId", "competitionId", "day", "teamId", "playerId")
            .agg(F.min("player").alias("player"), F.max("started").alias("started"), F.min("on").alias("minute_on"),
                 F.coalesce(F.min("off"), F.lit(FULL_TIME)).cast("long").alias("minute_off"))
            .withColumn("minutes", F.when(F.col("minute_on").isNotNull(), F.greatest(
                F.col("minute_off") - F.col("minute_on"), F.lit(0).cast("long"))))
            .select(*LINEUP_COLUMNS, "day"))


def plus_minus(fielded: DataFrame, events: DataFrame) -> DataFrame:
    """Goals each player's team scored and conceded while the player was on the pitch.

    ``events`` are live events, one per event id. At the minute of a change a goal falls to
    the player going off.
    """
    scored = (events.where((F.col("type") == "goal") & F.col("match_id").isNotNull() & F.col("team_id").isNotNull()
                           & F.col("minute").isNotNull())
              .groupBy("match_id").agg(F.collect_list(F.struct("team_id", "minute")).alias("goals")))
    on = fielded.where(F.col("minutes").isNotNull()).join(scored, F.col("matchId") == F.col("match_id"), "left")
    seen = on.withColumn("goals", F.filter(F.coalesce("goals", F.array()), lambda g: (
        g["minute"] > F.col("minute_on")) & (g["minute"] <= F.col("minute_off"))))
    own = F.size(F.filter("goals", lambda g: g["team_id"] == F.col("teamId")))
    return (seen.select("competitionId", "teamId", "playerId", "matchId", "minutes", own.alias("own"),
                        (F.size("goals") - own).alias("other"))
            .groupBy("competitionId", "teamId", "playerId")
            .agg(F.count("matchId").alias("matches"), F.sum("minutes").alias("minutes"),
                 F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"))
            .withColumn("plus_minus", F.col("goals_for") - F.col("goals_against")))


def scorer_rates(fielded: DataFrame, events: DataFrame) -> DataFrame:
    """Goals per 90 minutes played of every scorer, matched to the line-ups by name."""
    name = F.regexp_replace("player", r"^\s+|\s+$", "")
    played = (fielded.where(F.col("player").isNotNull() & F.col("minutes").isNotNull())
              .groupBy("competitionId", "matchId", "teamId", name.alias("player")).agg(F.sum("minutes").alias("minutes")))
    scored = (goals(events).groupBy(F.col("match_id").alias("matchId"), F.col("team_id").alias("teamId"), "player")
              .agg(F.count(F.lit(1)).alias("goals")))
    return (played.join(scored, ["matchId", "teamId", "player"], "left")
            .groupBy("competitionId", "teamId", "player")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("minutes").alias("minutes"), F.sum("goals").alias("goals"))
            .where("goals > 0")
            .withColumn("goals_per_90", F.when(F.col("minutes") > 0, F.col("goals") * 90.0 / F.col("minutes"))))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without outer white space and accents."""
    spelt = names.str.normalize("NFD").str.replace(r"[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]", "", regex=True)
    return spelt.str.lower().str.strip()


def scorer_identities(fielded: DataFrame, events: DataFrame, most: int = 2) -> DataFrame:
    """The player id of each goal's scorer: whoever of the team's fielded players has the name that
    takes the fewest changed characters, ``most`` at most; of several the lowest id.

    Only players of the goal's own match and team are compared. Own goals are left out.
    """
    scored = events.where((F.col("type") == "goal") & ~F.col("own_goal").eqNullSafe(True) & F.col("player").isNotNull()).select(
        "event_id", "match_id", "team_id", "player", plain_name("player").alias("said"))
    players = fielded.where(F.col("player").isNotNull()).select(
        F.col("matchId").alias("match_id"), F.col("teamId").alias("team_id"), "playerId", plain_name("player").alias("listed"))
    distance = F.levenshtein("said", "listed", most)
    best = F.min(F.when(distance >= 0, F.struct(distance.alias("distance"), "playerId")))
    return (scored.join(players, ["match_id", "team_id"], "left").groupBy("event_id", "match_id", "team_id", "player")
            .agg(best.alias("best")).select("event_id", "match_id", "team_id", "player", "best.playerId", "best.distance"))


def daily_players(fielded: DataFrame) -> DataFrame:
    """One sketch of the players each competition fielded on a day: (day, competitionId, players).
    A sketch takes 16 kB at most and merges with others."""
    return (fielded.where(F.col("competitionId").isNotNull() & F.col("day").isNotNull())
            .groupBy("day", "competitionId").agg(F.hll_sketch_agg("playerId", 14).alias("players")))


def players_used(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated number of players fielded in the ``days`` days up to each day with a match, from
    ``daily_players`` alone. The standard error is below one percent."""
    later = sketches.select("competitionId", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "players")
    return (later.join(sketches.select("day", "competitionId"), ["day", "competitionId"], "left_semi")
            .groupBy("day", "competitionId").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players")))
