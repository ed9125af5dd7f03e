"""Declared schemas of the feed's JSON documents.

Declaring the schema skips the inference pass over the raw zone, keeps a missing
optional field from failing a job (it reads as NULL), and lets the JSON reader skip
everything a job does not use. Keys match with exact case, so the current-matchday
key is declared under both spellings the feed uses; ``matchday_of`` merges them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


def _ordered(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# A home/away pair of goals.
PAIR = _ordered(("home", L), ("away", L))

# The short team reference embedded in matches.
TEAM_REF = _ordered(("id", L), ("name", S), ("shortName", S), ("tla", S), ("crest", S))

# The full team object of the team listing and of season winners.
TEAM = _ordered(
    ("id", L), ("name", S), ("shortName", S), ("tla", S), ("crest", S), ("address", S),
    ("website", S), ("founded", L), ("clubColors", S), ("venue", S), ("lastUpdated", S),
)

# Both spellings of the current-matchday key appear in the feed.
SEASON = _ordered(
    ("id", L), ("startDate", S), ("endDate", S), ("currentMatchDay", L), ("currentMatchday", L),
    ("winner", TEAM),
)

AREA = _ordered(("id", L), ("name", S), ("code", S), ("flag", S))

COMPETITION_REF = _ordered(("id", L), ("name", S), ("code", S), ("type", S), ("emblem", S))

COMPETITION_DOC = _ordered(
    ("area", AREA), ("id", L), ("name", S), ("code", S), ("type", S), ("emblem", S),
    ("currentSeason", SEASON), ("seasons", T.ArrayType(SEASON)), ("lastUpdated", S),
)

SCORE = _ordered(
    ("winner", S), ("duration", S), ("fullTime", PAIR), ("halfTime", PAIR),
    ("regularTime", PAIR), ("extraTime", PAIR), ("penalties", PAIR),
)

REFEREE = _ordered(("id", L), ("name", S), ("type", S), ("nationality", S))

MATCH = _ordered(
    ("id", L), ("utcDate", S), ("status", S), ("matchday", L), ("stage", S), ("group", S),
    ("area", _ordered(("id", L), ("name", S))), ("competition", COMPETITION_REF),
    ("season", SEASON), ("lastUpdated", S), ("homeTeam", TEAM_REF), ("awayTeam", TEAM_REF),
    ("score", SCORE), ("referees", T.ArrayType(REFEREE)),
)

MATCH_PAGE = _ordered(
    ("competition", COMPETITION_REF), ("matches", T.ArrayType(MATCH)),
)

TEAM_ENTRY = T.StructType(TEAM.fields + [T.StructField("area", _ordered(("id", L), ("name", S)))])

TEAM_PAGE = _ordered(("count", L), ("teams", T.ArrayType(TEAM_ENTRY)))

CATALOGUE_ENTRY = _ordered(
    ("id", L), ("area", AREA), ("name", S), ("code", S), ("type", S), ("emblem", S), ("plan", S),
    ("currentSeason", _ordered(("id", L), ("startDate", S), ("endDate", S))), ("lastUpdated", S),
)

CATALOGUE_PAGE = _ordered(("count", L), ("competitions", T.ArrayType(CATALOGUE_ENTRY)))

TEAM_ID = _ordered(("id", L))

STANDINGS_DOC = _ordered(
    ("competition", _ordered(("id", L))), ("season", _ordered(("id", L))),
    ("standings", T.ArrayType(_ordered(
        ("stage", S), ("type", S), ("group", S),
        ("table", T.ArrayType(_ordered(
            ("position", L), ("team", TEAM_ID), ("playedGames", L), ("won", L), ("draw", L), ("lost", L),
            ("points", L), ("goalsFor", L), ("goalsAgainst", L), ("goalDifference", L)))),
    ))),
)

ALL_MATCHES_PAGE = _ordered(
    ("filters", _ordered(("dateFrom", S), ("dateTo", S))),
    ("matches", T.ArrayType(_ordered(("id", L), ("utcDate", S), ("status", S), ("score", _ordered(("fullTime", PAIR)))))),
)

PLAYER = _ordered(("id", L), ("name", S))
SHEET = _ordered(("id", L), ("lineup", T.ArrayType(PLAYER)))

LINEUP_DOC = _ordered(
    ("id", L), ("utcDate", S), ("competition", _ordered(("id", L))), ("homeTeam", SHEET), ("awayTeam", SHEET),
    ("substitutions", T.ArrayType(_ordered(("minute", L), ("team", TEAM_ID), ("playerOut", PLAYER), ("playerIn", PLAYER)))),
    ("bookings", T.ArrayType(_ordered(("minute", L), ("team", TEAM_ID), ("player", PLAYER), ("card", S)))),
)

# Document schema per dataset of the raw zone.
DOCUMENT_SCHEMAS = {
    "catalogue": CATALOGUE_PAGE,
    "competition": COMPETITION_DOC,
    "teams": TEAM_PAGE,
    "matches": MATCH_PAGE,
    "standings": STANDINGS_DOC,
    "all_matches": ALL_MATCHES_PAGE,
    "lineups": LINEUP_DOC,
}

# Top-level keys the feed documents, per dataset (exact case).
DOCUMENTED_KEYS = {
    "catalogue": ["count", "filters", "competitions"],
    "competition": ["area", "id", "name", "code", "type", "emblem", "currentSeason", "seasons", "lastUpdated"],
    "teams": ["count", "filters", "teams"],
    "matches": ["filters", "resultSet", "competition", "matches"],
}

def prune(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of ``schema`` holding only the dotted ``paths`` (arrays are stepped through).

    A narrower schema makes the JSON reader skip everything else, and keeps the
    decoded rows that travel through shuffles small.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        dtype = f.dataType
        if sub and isinstance(dtype, T.StructType):
            dtype = prune(dtype, sub)
        elif sub and isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            dtype = T.ArrayType(prune(dtype.elementType, sub), dtype.containsNull)
        fields.append(T.StructField(f.name, dtype, f.nullable))
    return T.StructType(fields)


# Field names the analyzer could confuse with another field of the same struct
# (it resolves names ignoring case): parsed under the first name, then renamed.
ALTERNATE_SPELLINGS = {"currentMatchday": "currentMatchDayAlt"}


def resolvable(schema: T.DataType) -> T.DataType:
    """The schema with alternate spellings renamed, for a positional cast after parsing."""
    if isinstance(schema, T.StructType):
        return T.StructType([
            T.StructField(ALTERNATE_SPELLINGS.get(f.name, f.name), resolvable(f.dataType), f.nullable)
            for f in schema.fields
        ])
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(resolvable(schema.elementType), schema.containsNull)
    return schema


# One message of the live match-event feed.
LIVE_EVENT = _ordered(
    ("event_id", S), ("match_id", L), ("competition_id", L), ("type", S), ("minute", L), ("ts", S),
    ("team_id", L), ("score", PAIR), ("player", S), ("penalty", T.BooleanType()),
    ("own_goal", T.BooleanType()), ("card", S), ("player_in", S), ("player_out", S),
)

# Columns of the live feed table (one row per delivery).
LIVE_MESSAGE = _ordered(("msg_offset", L), ("channel", T.IntegerType()), ("received_at", T.TimestampType()),
                        ("value", S))
