"""Published standings and listings, checked against what the match pages say."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = ["SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "POSTPONED", "SUSPENDED"]
TABLE = ["competitionId", "group"]
SIMULATIONS = 20_000
BATCH = 2_500


def standings_lines(documents: DataFrame) -> DataFrame:
    """Every line of every published table, as published."""
    tables = documents.select(
        "snapshot_date", F.col("doc.competition.id").alias("competitionId"), F.col("doc.season.id").alias("seasonId"),
        F.explode("doc.standings").alias("s")).where(F.col("s").isNotNull())
    lines = tables.select("snapshot_date", "competitionId", "seasonId", "s.stage", "s.type", "s.group",
                          F.explode("s.table").alias("t")).where(F.col("t").isNotNull())
    return lines.select("snapshot_date", "competitionId", "seasonId", "stage", "type", "group", "t.position",
                        F.col("t.team.id").alias("teamId"), "t.playedGames", "t.won", "t.draw", "t.lost", "t.points",
                        "t.goalsFor", "t.goalsAgainst", "t.goalDifference")


def standings_differences(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Teams whose published matches, goal difference or points differ from the computed ones.

    Only tables with a published line are compared; a team missing on one side counts as 0.
    """
    figures = ["played", "points", "goal_difference"]
    theirs = published.where(F.col("type") == "TOTAL").select(
        "snapshot_date", *TABLE, "teamId", F.struct(
            F.col("playedGames").alias("played"), "points", F.col("goalDifference").alias("goal_difference"))
        .alias("published"))
    ours = computed.select("snapshot_date", *TABLE, "teamId", F.struct(
        *[F.col(c).cast("long").alias(c) for c in figures]).alias("computed"))
    # Grouping treats null groups as equal, which a join would not.
    both = (theirs.unionByName(ours, allowMissingColumns=True).where(F.col("teamId").isNotNull())
            .groupBy("snapshot_date", *TABLE, "teamId")
            .agg(F.max("published").alias("published"), F.max("computed").alias("computed")))
    w = Window.partitionBy("snapshot_date", *TABLE)
    shown = both.withColumn("_shown", F.max(F.col("published").isNotNull()).over(w)).where("_shown")

    def figure(side: str, name: str) -> Column:
        return F.when(F.col(side).isNull(), F.lit(0).cast("long")).otherwise(F.col(side)[name])

    out = ["played", "goal_difference", "points"]
    rows = shown.select("snapshot_date", *TABLE, "teamId", *[
        figure(side, name).alias(f"{side}_{name}") for name in out for side in ("published", "computed")])
    same = [F.col(f"published_{name}").eqNullSafe(F.col(f"computed_{name}")) for name in out]
    return rows.where(~(same[0] & same[1] & same[2]))


def listing_differences(pages: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches that a date's all-matches listing and its match pages do not show alike.

    ``pages`` are the decoded listing pages, ``matches`` the formatted matches of all dates.
    """
    spans = pages.groupBy("snapshot_date").agg(F.min("doc.filters.dateFrom").alias("first"),
                                               F.max("doc.filters.dateTo").alias("last"))

    def state(status: str, date: str, goals: str) -> Column:
        # Text, so that nulls are equal.
        return F.to_json(F.struct(F.col(status).alias("s"), F.col(date).alias("d"), F.col(f"{goals}.home").alias("h"),
                                  F.col(f"{goals}.away").alias("a")), {"ignoreNullFields": "false"})

    listed = (pages.select("snapshot_date", F.explode("doc.matches").alias("m")).where(F.col("m.id").isNotNull())
              .select("snapshot_date", F.col("m.id").alias("matchId"),
                      state("m.status", "m.utcDate", "m.score.fullTime").alias("listed")))
    day = F.substring("date", 1, 10)
    paged = matches.where(F.col("matchId").isNotNull()).join(spans, "snapshot_date").select(
        "snapshot_date", "matchId", state("status", "date", "scoreFullTime").alias("paged"),
        F.coalesce(day.between(F.col("first"), F.col("last")), F.lit(False)).alias("due"))
    both = (listed.unionByName(paged, allowMissingColumns=True).groupBy("snapshot_date", "matchId")
            .agg(F.collect_set("listed").alias("listed"), F.collect_set("paged").alias("paged"),
                 F.max("due").alias("due")))
    kind = (F.when(F.size("paged") == 0, "not_paged")
            .when(F.size("listed") == 0, F.when(F.col("due"), "not_listed"))
            .when(~F.arrays_overlap("listed", "paged"), "differs"))
    return both.select("snapshot_date", "matchId", kind.alias("kind")).where(F.col("kind").isNotNull())


def open_matches(matches: DataFrame) -> DataFrame:
    """Matches still to be played or finished, one per date (if there are dates) and match id, where both teams are known."""
    keys = [c for c in ("snapshot_date", "matchId") if c in matches.columns]
    return (matches.where(F.col("status").isin(OPEN) & F.col("homeTeamId").isNotNull() & F.col("awayTeamId").isNotNull())
            .groupBy(*keys).agg(F.min(F.struct(*TABLE, "homeTeamId", "awayTeamId")).alias("m"))
            .select(*keys, "m.*"))


def _play_out(table: pd.DataFrame) -> pd.DataFrame:
    """Play the remaining matches of one table ``BATCH`` times; share of first places per team."""
    first = table.iloc[0]
    teams, batch = np.array(first["teams"]), int(first["batch"])
    points = np.tile(np.array(first["points"], dtype=np.int32), (BATCH, 1))
    place = {team: i for i, team in enumerate(teams)}
    draws = np.random.default_rng([int(first["seed"]) & 0xFFFFFFFF, batch])
    for home, away in zip(first["homes"], first["aways"]):
        luck = draws.random(BATCH)
        won, lost = luck < first["home_share"], luck >= first["home_share"] + first["draw_share"]
        points[:, place[home]] += np.where(won, 3, np.where(lost, 0, 1)).astype(np.int32)
        points[:, place[away]] += np.where(lost, 3, np.where(won, 0, 1)).astype(np.int32)
    top = points == points.max(axis=1, keepdims=True)
    share = (top / top.sum(axis=1, keepdims=True)).mean(axis=0)
    return pd.DataFrame({"table": first["table"], "teamId": teams, "share": share})


def title_odds(matches: DataFrame, finished: DataFrame, standings: DataFrame) -> DataFrame:
    """Each team's chance of ending on top of its table, by playing out the matches left.

    Outcomes follow the shares of home wins, draws and away wins among the competition's
    finished matches (a third each without any). Teams level on top share the title. Every
    table is played 20,000 times, in batches that run as separate tasks; the standard error is
    below 0.004. Results are the same on every run.
    """
    key = F.to_json(F.struct(*TABLE), {"ignoreNullFields": "false"}).alias("table")
    left = open_matches(matches).select(key, *TABLE, "matchId", "homeTeamId", "awayTeamId")
    sides = left.select("table", *TABLE, F.explode(F.array("homeTeamId", "awayTeamId")).alias("teamId"),
                        F.lit(1).cast("long").alias("remaining"))
    lines = standings.select(key, *TABLE, "teamId", F.col("points").cast("long").alias("points"))
    teams = (sides.unionByName(lines, allowMissingColumns=True).groupBy("table", *TABLE, "teamId")
             .agg(F.coalesce(F.sum("points"), F.lit(0).cast("long")).alias("points"),
                  F.coalesce(F.sum("remaining"), F.lit(0).cast("long")).alias("remaining")))
    ahead = F.sign(F.col("home_goals") - F.col("away_goals"))
    shares = finished.groupBy(F.coalesce(F.col("competitionId").cast("string"), F.lit("none")).alias("competition")).agg(
        F.avg((ahead > 0).cast("double")).alias("home_share"), F.avg((ahead == 0).cast("double")).alias("draw_share"))
    # A table has at most a few dozen teams and a season's matches, so it fits one row.
    squads = (teams.groupBy("table", *TABLE).agg(F.array_sort(F.collect_list(F.struct("teamId", "points"))).alias("t"))
              .select("table", F.coalesce(F.col("competitionId").cast("string"), F.lit("none")).alias("competition"),
                      F.col("t.teamId").alias("teams"), F.col("t.points").alias("points")))
    games = left.groupBy("table").agg(F.array_sort(F.collect_list(F.struct("matchId", "homeTeamId", "awayTeamId")))
                                      .alias("g"))
    third = F.lit(1 / 3)
    plays = (squads.join(games, "table", "left").join(shares, "competition", "left")
             .select("table", "teams", "points", F.coalesce("g.homeTeamId", F.array()).alias("homes"),
                     F.coalesce("g.awayTeamId", F.array()).alias("aways"),
                     F.coalesce("home_share", third).alias("home_share"),
                     F.coalesce("draw_share", third).alias("draw_share"), F.xxhash64("table").alias("seed"),
                     F.explode(F.sequence(F.lit(0), F.lit(SIMULATIONS // BATCH - 1))).alias("batch")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(len(rows)):
                yield _play_out(rows.iloc[i:i + 1])

    odds = (plays.repartition("table", "batch").mapInPandas(run, "table string, teamId long, share double")
            .groupBy("table", "teamId").agg(F.avg("share").alias("title_probability")))
    return teams.join(odds, ["table", "teamId"]).select(*TABLE, "teamId", "points", "remaining", "title_probability")
