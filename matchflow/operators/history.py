"""State across run dates: current tables, change logs and dated histories.

A *version* of a match (or team, or competition) is its element in any usable
response of any date (status 200, body one JSON object). Versions carry the
response's ``snapshot_date``, ``fetched_at`` and ``response_id``; the newest fetch
is the newest state, whatever folder date it was filed under (a late landing with
an older fetch never replaces a newer state).

Every operator here groups by an entity id (match, team, competition): fine-grained
keys, so no group grows with the data beyond one entity's own history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.json import matchday_of
from matchflow.functions.schemas import DOCUMENT_SCHEMAS, prune
from matchflow.sources.responses import decode_bodies, keep_first, latest_first

FLAGGED = ["POSTPONED", "SUSPENDED", "CANCELLED"]
TEAM_ATTRIBUTES = ["name", "shortName", "tla", "crest", "address", "website", "founded", "clubColors", "venue"]


def usable_rows(responses: DataFrame, dataset: str, fields: list[str] | None = None) -> DataFrame:
    """Every usable response with its decoded ``doc`` (no slot selection), decoded with
    only ``fields`` when given."""
    schema = DOCUMENT_SCHEMAS[dataset]
    return decode_bodies(responses, prune(schema, fields) if fields else schema).where("usable").drop("usable")


# Fields of match pages the version-based jobs read.
VERSION_FIELDS = ["competition.id", "matches.id", "matches.status", "matches.utcDate", "matches.lastUpdated",
                  "matches.homeTeam.id", "matches.awayTeam.id", "matches.score.fullTime", "matches.score.halfTime",
                  "matches.score.duration"]


def match_versions(match_responses: DataFrame, with_referees: bool = False) -> DataFrame:
    """One row per match element of every usable match page of any date."""
    m = F.col("m")
    fields = VERSION_FIELDS + (["matches.referees"] if with_referees else [])
    docs = usable_rows(match_responses, "matches", fields)
    referees = (m["referees"] if with_referees
                else F.lit(None).cast("array<struct<id:bigint,name:string,type:string,nationality:string>>"))
    return (
        docs.select("snapshot_date", "fetched_at", "response_id", "doc", F.explode("doc.matches").alias("m"))
        .where(m.isNotNull())
        .select(
            "snapshot_date", "fetched_at", "response_id",
            m["id"].alias("matchId"),
            F.col("doc.competition.id").alias("competitionId"),
            m["status"].alias("status"),
            m["utcDate"].alias("date"),
            m["score"]["fullTime"].alias("scoreFullTime"),
            m["score"]["halfTime"].alias("scoreHalfTime"),
            m["score"]["duration"].alias("scoreDuration"),
            m["lastUpdated"].alias("lastUpdated"),
            m["homeTeam"]["id"].alias("homeTeamId"),
            m["awayTeam"]["id"].alias("awayTeamId"),
            referees.alias("referees"),
        )
    )


CURRENT_MATCH_COLUMNS = ["matchId", "competitionId", "status", "date", "scoreFullTime", "scoreHalfTime",
                         "lastUpdated", "snapshot_date", "response_id"]


def current_matches(versions: DataFrame) -> DataFrame:
    """The newest version of every match: latest fetch, then highest response id, then latest date.

    Merging is idempotent and order-free: ``current_matches(current ∪ new)`` equals
    the result over all versions at once, so it serves as the upsert of a date.
    """
    return keep_first(versions.where(F.col("matchId").isNotNull()), ["matchId"], latest_first("snapshot_date"))


def upsert_matches(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Merge new match versions into a current table (same columns as the versions)."""
    merged = versions if current is None else current.unionByName(versions, allowMissingColumns=True)
    return current_matches(merged)


def competition_latest(competition_responses: DataFrame) -> DataFrame:
    """Latest state of every competition over all dates (empty seasons kept)."""
    d = F.col("doc")
    rows = usable_rows(competition_responses, "competition").where(d["id"].isNotNull()).select(
        d["id"].alias("id"), d["code"].alias("code"), d["name"].alias("name"),
        d["currentSeason"]["id"].alias("currentSeasonId"),
        matchday_of(d["currentSeason"]).alias("currentMatchDay"),
        d["lastUpdated"].alias("lastUpdated"), "snapshot_date", "response_id", "fetched_at",
    )
    return keep_first(rows, ["id"], latest_first()).drop("fetched_at")


def team_versions(team_responses: DataFrame) -> DataFrame:
    """One row per team element of every usable team page of any date, with its position."""
    t = F.col("t")
    return (
        usable_rows(team_responses, "teams")
        .select("snapshot_date", "fetched_at", "response_id", "page", F.posexplode("doc.teams").alias("pos", "t"))
        .where(t.isNotNull())
        .select("snapshot_date", "fetched_at", "response_id", "page", "pos", t["id"].alias("id"),
                *[t[c].alias(c) for c in TEAM_ATTRIBUTES])
    )


def team_latest(versions: DataFrame) -> DataFrame:
    """Latest attributes per team id and the last date it was seen.

    One aggregation: ``max_by`` on (fetched_at, response_id, -position) picks the
    newest element and ``max`` the last date; both combine map-side before the shuffle.
    """
    order = F.struct("fetched_at", "response_id", (-F.col("pos")).alias("p"))
    attrs = F.struct("name", "shortName", "tla", "venue", "founded")
    return (
        versions.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(attrs, order).alias("a"), F.max("snapshot_date").alias("last_seen"))
        .select("id", "a.name", "a.shortName", "a.tla", "a.venue", "a.founded", "last_seen")
    )


def _same_pair(a: Column, b: Column) -> Column:
    """Two home/away pairs equal with NULLs equal."""
    return (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull() & a["home"].eqNullSafe(b["home"]) & a["away"].eqNullSafe(b["away"])
    )


def match_change_log(versions: DataFrame) -> DataFrame:
    """Insert and update events of matches between consecutive run dates.

    Per (match, date) the newest version stands; a row is written for the first
    one and for each that differs from the previous date's in status, kick-off
    date or full-time pair.
    """
    # Clustering by match id once serves both windows below (one shuffle instead of two).
    by_match = versions.where(F.col("matchId").isNotNull()).repartition("matchId")
    daily = keep_first(by_match, ["matchId", "snapshot_date"], latest_first())
    w = Window.partitionBy("matchId").orderBy("snapshot_date")
    prev = {c: F.lag(c).over(w) for c in ["status", "date", "scoreFullTime", "snapshot_date"]}
    logged = daily.select(
        "matchId", "snapshot_date", "status", "date", "scoreFullTime",
        prev["snapshot_date"].alias("_prev_date"), prev["status"].alias("prev_status"),
        prev["date"].alias("prev_date"), prev["scoreFullTime"].alias("prev_full_time"),
    )
    first = F.col("_prev_date").isNull()
    changed = (~F.col("status").eqNullSafe(F.col("prev_status")) | ~F.col("date").eqNullSafe(F.col("prev_date"))
               | ~_same_pair(F.col("scoreFullTime"), F.col("prev_full_time")))
    return logged.where(first | changed).select(
        "matchId", "snapshot_date",
        F.when(first, "insert").otherwise("update").alias("change"),
        "prev_status", "status", "prev_date", "date", "prev_full_time",
        F.col("scoreFullTime").alias("full_time"),
    )


def result_corrections(versions: DataFrame) -> DataFrame:
    """Finished matches whose full-time pair changed across versions (by fetch order)."""
    fin = versions.where((F.col("status") == "FINISHED") & F.col("matchId").isNotNull())
    w = Window.partitionBy("matchId").orderBy("fetched_at", "response_id")
    prev = F.lag("scoreFullTime").over(w)
    rn = F.row_number().over(w)
    steps = fin.select("matchId", "scoreFullTime", "fetched_at", "response_id",
                       F.when(rn > 1, ~_same_pair(F.col("scoreFullTime"), prev)).alias("changed"))
    order = F.struct("fetched_at", "response_id")
    return (
        steps.groupBy("matchId")
        .agg(F.min_by("scoreFullTime", order).alias("first_full_time"),
             F.max_by("scoreFullTime", order).alias("final_full_time"),
             F.count(F.when(F.col("changed"), 1)).alias("changes"))
        .where(F.col("changes") > 0)
    )


def postponement_report(versions: DataFrame) -> DataFrame:
    """Matches ever shown postponed, suspended or cancelled: when first seen so, and latest state."""
    v = versions.where(F.col("matchId").isNotNull())
    flagged = F.col("status").isin(FLAGGED)
    first_key = F.struct("snapshot_date", (-F.unix_micros("fetched_at")).alias("f"),
                         (-F.col("response_id")).alias("r"))
    latest_key = F.struct("fetched_at", "response_id")
    return (
        v.groupBy("matchId")
        .agg(
            F.min_by(F.when(flagged, F.struct("snapshot_date", "status")),
                     F.when(flagged, first_key)).alias("_first"),
            F.max_by(F.struct("status", "date"), latest_key).alias("_latest"),
        )
        .where(F.col("_first").isNotNull())
        .select("matchId", F.col("_first.snapshot_date").alias("first_flagged"),
                F.col("_first.status").alias("first_flag"), F.col("_latest.status").alias("latest_status"),
                F.col("_latest.date").alias("latest_date"))
    )


def referee_workload(current: DataFrame) -> DataFrame:
    """Matches per (competition, referee) over the current state of every match.

    Only referees of type REFEREE with an id count, once per match; the name is
    taken from the match with the greatest id.
    """
    r = F.col("r")
    refs = (
        current.select("matchId", "competitionId", "status", F.explode("referees").alias("r"))
        .where(r.isNotNull() & (r["type"] == "REFEREE") & r["id"].isNotNull())
        .select("matchId", "competitionId", "status", r["id"].alias("refereeId"), r["name"].alias("name"))
    )
    per_match = refs.groupBy("matchId", "competitionId", "refereeId").agg(
        F.first("status").alias("status"), F.min("name").alias("name"))
    return per_match.groupBy("competitionId", "refereeId").agg(
        F.max_by("name", "matchId").alias("name"),
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("status") == "FINISHED", 1)).alias("finished"),
    ).select("competitionId", "refereeId", "name", "matches", "finished")


def match_facts(current: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Current match state with competition and team names; lookups that fail give NULL."""
    comp = competitions.select(F.col("id").alias("competitionId"), F.col("name").alias("competitionName"),
                               F.col("code").alias("competitionCode"))
    home = teams.select(F.col("id").alias("homeTeamId"), F.col("name").alias("homeTeamName"))
    away = teams.select(F.col("id").alias("awayTeamId"), F.col("name").alias("awayTeamName"))
    return (
        current.join(comp, "competitionId", "left")
        .join(home, "homeTeamId", "left")
        .join(away, "awayTeamId", "left")
        .select("matchId", "competitionId", "competitionName", "competitionCode", "date", "status",
                "homeTeamId", "homeTeamName", "awayTeamId", "awayTeamName",
                F.col("scoreFullTime.home").alias("full_home"), F.col("scoreFullTime.away").alias("full_away"))
    )


def team_history(daily_teams: DataFrame) -> DataFrame:
    """Dated versions of team attributes (type 2 history).

    ``daily_teams`` holds one row per (id, snapshot_date). A version starts on the
    first date and on each date whose attributes differ from the team's previous
    date present; ``valid_to`` is the day before the next version, NULL for the last.
    ``seen_on`` lists the dates that showed the version, which later merges need.
    """
    attrs = F.struct(*TEAM_ATTRIBUTES)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    marked = daily_teams.select("id", "snapshot_date", attrs.alias("_now"), F.lag(attrs).over(w).alias("_prev"))
    changed = ~F.col("_now").eqNullSafe(F.col("_prev"))
    versions = (marked.withColumn("_version", F.count(F.when(changed, 1)).over(w))
                .groupBy("id", "_version")
                .agg(F.min("snapshot_date").alias("valid_from"), F.min_by("_now", "snapshot_date").alias("_now"),
                     F.sort_array(F.collect_list("snapshot_date")).alias("seen_on")))
    after = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", F.date_sub(after, 1).alias("valid_to"), "_now.*", "seen_on")


def daily_team_states(team_elements: DataFrame) -> DataFrame:
    """One team row per (id, snapshot_date): the element from the latest fetch."""
    # Clustered by team id once, which also serves the per-team history window after it.
    rows = team_elements.where(F.col("id").isNotNull()).repartition("id")
    return keep_first(rows, ["id", "snapshot_date"], latest_first()).select("id", "snapshot_date",
                                                                              *TEAM_ATTRIBUTES)


def merge_team_history(history: DataFrame, daily_teams: DataFrame, first, last) -> DataFrame:
    """Merge the team states of ``first``..``last`` into an existing history table.

    Versions are expanded back to the dates that showed them, those of the merged range are
    replaced, and the history is derived again. Merging dates in any order, or a corrected
    date again, so gives what one pass over all dates gives.
    """
    states = history.select("id", F.explode("seen_on").alias("snapshot_date"), *TEAM_ATTRIBUTES)
    kept = states.where(~F.col("snapshot_date").between(F.lit(first), F.lit(last)))
    return team_history(kept.unionByName(daily_teams.select("id", "snapshot_date", *TEAM_ATTRIBUTES)))
