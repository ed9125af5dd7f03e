"""Flatten standing documents into the four formatted tables.

Each function takes the frame of standing documents of a dataset (one per slot,
see ``sources.responses.usable_documents``: slot columns plus ``doc``) and returns
flat rows that keep ``snapshot_date``, so the same code serves one date or a range
of dates. Only projections and ``explode`` run here: no shuffle, except the
deduplication of competitions by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.sources.responses import keep_first

COMPETITION_COLUMNS = [
    "id", "code", "name", "type", "emblem", "lastUpdated", "areaId", "areaCode", "areaName",
    "areaFlag", "currentSeasonId", "currentMatchDay", "seasonId", "seasonWinnerId",
]
SEASON_COLUMNS = ["competitionId", "competitionCode", "id", "startDate", "endDate", "winnerTeamId",
                  "currentMatchDay"]
MATCH_COLUMNS = [
    "matchId", "competitionId", "homeTeamId", "awayTeamId", "group", "matchDay", "stage", "date",
    "status", "areaId", "winner", "scoreDuration", "scoreFullTime", "scoreHalfTime", "scoreRegularTime",
    "scoreExtraTime", "penalties",
]
TEAM_COLUMNS = ["id", "name", "shortName", "tla", "crest", "address", "website", "founded", "clubColors",
                "venue"]


def pick(col: Column, dtype: T.DataType, path: str, default: T.DataType = T.StringType()) -> Column:
    """``col.<path>`` when the declared type has it, else a typed NULL.

    Lets the formatters run over documents decoded with a pruned schema.
    """
    for name in path.split("."):
        if isinstance(dtype, T.StructType) and name in dtype.fieldNames():
            col, dtype = col[name], dtype[name].dataType
        else:
            return F.lit(None).cast(default)
    return col


def _doc_type(docs: DataFrame) -> T.StructType:
    return docs.schema["doc"].dataType


def _element_type(docs: DataFrame, array_field: str) -> T.DataType:
    return _doc_type(docs)[array_field].dataType.elementType


def _elements(docs: DataFrame, array_field: str, alias: str, *keep: str) -> DataFrame:
    """One row per non-null element of ``doc.<array_field>``; NULL or empty arrays give none."""
    return (
        docs.select(*keep, "doc", F.explode(F.col(f"doc.{array_field}")).alias(alias))
        .where(F.col(alias).isNotNull())
    )


def format_competitions(docs: DataFrame) -> DataFrame:
    """One row per (snapshot_date, competition id) with area, current and first listed season.

    Documents whose ``seasons`` is NULL or empty give nothing. Among documents
    sharing an id, the greatest ``lastUpdated`` text wins, then the latest fetch.
    The first array element is taken directly, without exploding the seasons.
    """
    d, dt = F.col("doc"), _doc_type(docs)
    L = T.LongType()
    season_type = dt["seasons"].dataType.elementType
    first = d["seasons"].getItem(0)
    current_type = dt["currentSeason"].dataType if "currentSeason" in dt.fieldNames() else T.NullType()
    current = d["currentSeason"] if "currentSeason" in dt.fieldNames() else F.lit(None)
    flat = docs.where((F.size(d["seasons"]) > 0) & d["id"].isNotNull()).select(
        "snapshot_date",
        "fetched_at",
        "response_id",
        d["id"].alias("id"),
        pick(d, dt, "code").alias("code"),
        pick(d, dt, "name").alias("name"),
        pick(d, dt, "type").alias("type"),
        pick(d, dt, "emblem").alias("emblem"),
        pick(d, dt, "lastUpdated").alias("lastUpdated"),
        pick(d, dt, "area.id", L).alias("areaId"),
        pick(d, dt, "area.code").alias("areaCode"),
        pick(d, dt, "area.name").alias("areaName"),
        pick(d, dt, "area.flag").alias("areaFlag"),
        pick(d, dt, "currentSeason.id", L).alias("currentSeasonId"),
        F.coalesce(pick(current, current_type, "currentMatchDay", L),
                   pick(current, current_type, "currentMatchDayAlt", L)).alias("currentMatchDay"),
        pick(first, season_type, "id", L).alias("seasonId"),
        pick(first, season_type, "winner.id", L).alias("seasonWinnerId"),
    )
    order = [F.col("lastUpdated").desc_nulls_last(), F.col("fetched_at").desc(), F.col("response_id").desc()]
    return keep_first(flat, ["snapshot_date", "id"], order).select("snapshot_date", *COMPETITION_COLUMNS)


def format_seasons(docs: DataFrame) -> DataFrame:
    """Every non-null season listed in each document, with its parent competition keys.

    Not deduplicated: a season listed twice gives two rows.
    """
    s, st = F.col("season"), _element_type(docs, "seasons")
    L = T.LongType()
    return _elements(docs, "seasons", "season", "snapshot_date").select(
        "snapshot_date",
        F.col("doc.id").alias("competitionId"),
        pick(F.col("doc"), _doc_type(docs), "code").alias("competitionCode"),
        pick(s, st, "id", L).alias("id"),
        pick(s, st, "startDate").alias("startDate"),
        pick(s, st, "endDate").alias("endDate"),
        pick(s, st, "winner.id", L).alias("winnerTeamId"),
        F.coalesce(pick(s, st, "currentMatchDay", L), pick(s, st, "currentMatchDayAlt", L)).alias("currentMatchDay"),
    )


def format_matches(docs: DataFrame) -> DataFrame:
    """One row per non-null match element of each page; the competition id comes from
    the page envelope, and the five score pairs stay whole structs.

    Besides the formatted columns it carries ``fetched_at``, ``response_id``,
    ``competitionType``, ``lastUpdated`` and ``referees`` for the jobs that need them;
    unused ones are pruned by the optimizer.
    """
    m, mt = F.col("m"), _element_type(docs, "matches")
    d, dt = F.col("doc"), _doc_type(docs)
    L = T.LongType()
    pair = T.StructType([T.StructField("home", L), T.StructField("away", L)])
    return _elements(docs, "matches", "m", "snapshot_date", "fetched_at", "response_id").select(
        "snapshot_date",
        "fetched_at",
        "response_id",
        pick(d, dt, "competition.type").alias("competitionType"),
        pick(m, mt, "lastUpdated").alias("lastUpdated"),
        pick(m, mt, "referees", T.ArrayType(T.StructType([T.StructField("id", L), T.StructField("name", T.StringType()),
                                                          T.StructField("type", T.StringType())]))).alias("referees"),
        pick(m, mt, "id", L).alias("matchId"),
        pick(d, dt, "competition.id", L).alias("competitionId"),
        pick(m, mt, "homeTeam.id", L).alias("homeTeamId"),
        pick(m, mt, "awayTeam.id", L).alias("awayTeamId"),
        pick(m, mt, "group").alias("group"),
        pick(m, mt, "matchday", L).alias("matchDay"),
        pick(m, mt, "stage").alias("stage"),
        pick(m, mt, "utcDate").alias("date"),
        pick(m, mt, "status").alias("status"),
        pick(m, mt, "area.id", L).alias("areaId"),
        pick(m, mt, "score.winner").alias("winner"),
        pick(m, mt, "score.duration").alias("scoreDuration"),
        pick(m, mt, "score.fullTime", pair).alias("scoreFullTime"),
        pick(m, mt, "score.halfTime", pair).alias("scoreHalfTime"),
        pick(m, mt, "score.regularTime", pair).alias("scoreRegularTime"),
        pick(m, mt, "score.extraTime", pair).alias("scoreExtraTime"),
        pick(m, mt, "score.penalties", pair).alias("penalties"),
    )


def format_teams(docs: DataFrame) -> DataFrame:
    """One row per non-null team of each listing page, ten attributes; ``venue`` is read
    from ``venue``."""
    t = F.col("t")
    return _elements(docs, "teams", "t", "snapshot_date", "fetched_at", "response_id").select(
        "snapshot_date", "fetched_at", "response_id", *[t[c].alias(c) for c in TEAM_COLUMNS]
    )
