"""What each query returns, stated as DuckDB SQL over the response tables.

Each constant is one query's definition, run by DuckDB over views named after the
tables (``match_responses``, ``live_messages``, ...). The tests run the Spark job
and the definition on the same data and compare. The SQL works on the JSON text
with DuckDB's own JSON functions, so it shares no code with the Spark side.

Default parameters match the jobs: the latest run date landed for the query's main
dataset, or every landed date for ranges.
"""

from __future__ import annotations


def _latest(table: str) -> str:
    return f"(SELECT max(snapshot_date) FROM {table})"


def _usable(table: str, where: str = "TRUE") -> str:
    """Standing usable row per slot: status 200, one JSON object, latest fetch then highest id."""
    return f"""(
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY snapshot_date, resource_key, page
                                   ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM {table} r
    WHERE ({where}) AND r.status = 200 AND coalesce(json_valid(r.body), false)
      AND (CASE WHEN json_valid(r.body) THEN json_type(r.body) END) = 'OBJECT'
  ) WHERE rn = 1
)"""


def _objects(table: str, where: str = "TRUE") -> str:
    """Every status-200 row whose body is one JSON object (no slot selection)."""
    return f"""(
  SELECT r.* FROM {table} r
  WHERE ({where}) AND r.status = 200 AND coalesce(json_valid(r.body), false)
    AND (CASE WHEN json_valid(r.body) THEN json_type(r.body) END) = 'OBJECT'
)"""


def _pair(expr: str, path: str) -> str:
    return (f"CASE WHEN json_type({expr}, '{path}') = 'OBJECT' THEN "
            f"{{'home': ({expr}->>'{path}.home')::BIGINT, 'away': ({expr}->>'{path}.away')::BIGINT}} END")


def _match_elements(source: str) -> str:
    """Formatted match rows of the pages in ``source`` (keeps snapshot_date, fetched_at, response_id)."""
    return f"""(
  SELECT snapshot_date, fetched_at, response_id,
         (m->>'$.id')::BIGINT AS matchId,
         (body->>'$.competition.id')::BIGINT AS competitionId,
         body->>'$.competition.type' AS competitionType,
         (m->>'$.homeTeam.id')::BIGINT AS homeTeamId,
         (m->>'$.awayTeam.id')::BIGINT AS awayTeamId,
         m->>'$.group' AS "group",
         (m->>'$.matchday')::BIGINT AS matchDay,
         m->>'$.stage' AS stage,
         m->>'$.utcDate' AS date,
         m->>'$.status' AS status,
         (m->>'$.area.id')::BIGINT AS areaId,
         m->>'$.score.winner' AS winner,
         m->>'$.score.duration' AS scoreDuration,
         m->>'$.lastUpdated' AS lastUpdated,
         {_pair('m', '$.score.fullTime')} AS scoreFullTime,
         {_pair('m', '$.score.halfTime')} AS scoreHalfTime,
         {_pair('m', '$.score.regularTime')} AS scoreRegularTime,
         {_pair('m', '$.score.extraTime')} AS scoreExtraTime,
         {_pair('m', '$.score.penalties')} AS penalties,
         m AS element
  FROM (SELECT snapshot_date, fetched_at, response_id, body,
               unnest(json_extract(body, '$.matches[*]')) AS m FROM {source})
  WHERE json_type(m) <> 'NULL'
)"""


def _season_elements(source: str) -> str:
    return f"""(
  SELECT snapshot_date, (body->>'$.id')::BIGINT AS competitionId, body->>'$.code' AS competitionCode,
         (s->>'$.id')::BIGINT AS id, s->>'$.startDate' AS startDate, s->>'$.endDate' AS endDate,
         (s->>'$.winner.id')::BIGINT AS winnerTeamId,
         coalesce((s->>'$.currentMatchDay')::BIGINT, (s->>'$.currentMatchday')::BIGINT) AS currentMatchDay
  FROM (SELECT snapshot_date, body, unnest(json_extract(body, '$.seasons[*]')) AS s FROM {source})
  WHERE json_type(s) <> 'NULL'
)"""


def _competition_rows(source: str) -> str:
    return f"""(
  SELECT * EXCLUDE (k) FROM (
    SELECT snapshot_date, (body->>'$.id')::BIGINT AS id, body->>'$.code' AS code, body->>'$.name' AS name,
           body->>'$.type' AS type, body->>'$.emblem' AS emblem, body->>'$.lastUpdated' AS lastUpdated,
           (body->>'$.area.id')::BIGINT AS areaId, body->>'$.area.code' AS areaCode,
           body->>'$.area.name' AS areaName, body->>'$.area.flag' AS areaFlag,
           (body->>'$.currentSeason.id')::BIGINT AS currentSeasonId,
           coalesce((body->>'$.currentSeason.currentMatchDay')::BIGINT,
                    (body->>'$.currentSeason.currentMatchday')::BIGINT) AS currentMatchDay,
           (body->>'$.seasons[0].id')::BIGINT AS seasonId,
           (body->>'$.seasons[0].winner.id')::BIGINT AS seasonWinnerId,
           row_number() OVER (PARTITION BY snapshot_date, (body->>'$.id')::BIGINT
                              ORDER BY body->>'$.lastUpdated' DESC NULLS LAST, fetched_at DESC,
                                       response_id DESC) AS k
    FROM {source}
    WHERE json_type(body, '$.seasons') = 'ARRAY' AND json_array_length(body, '$.seasons') > 0
      AND (body->>'$.id') IS NOT NULL
  ) WHERE k = 1
)"""


def _team_elements(source: str) -> str:
    return f"""(
  SELECT snapshot_date, fetched_at, response_id,
         (t->>'$.id')::BIGINT AS id, t->>'$.name' AS name, t->>'$.shortName' AS shortName,
         t->>'$.tla' AS tla, t->>'$.crest' AS crest, t->>'$.address' AS address,
         t->>'$.website' AS website, (t->>'$.founded')::BIGINT AS founded,
         t->>'$.clubColors' AS clubColors, t->>'$.venue' AS venue
  FROM (SELECT snapshot_date, fetched_at, response_id, unnest(json_extract(body, '$.teams[*]')) AS t
        FROM {source})
  WHERE json_type(t) <> 'NULL'
)"""


_MATCH_DAY = f"snapshot_date = {_latest('match_responses')}"
_COMP_DAY = f"snapshot_date = {_latest('competition_responses')}"
_TEAM_DAY = f"snapshot_date = {_latest('team_responses')}"

# Formatted tables of the default run date.
MATCHES_OF_DAY = _match_elements(_usable("match_responses", _MATCH_DAY))
COMPETITIONS_OF_DAY = _competition_rows(_usable("competition_responses", _COMP_DAY))
SEASONS_OF_DAY = _season_elements(_usable("competition_responses", _COMP_DAY))
TEAMS_OF_DAY = _team_elements(_usable("team_responses", _TEAM_DAY))

FORMAT_MATCHES = f"""
SELECT matchId, competitionId, homeTeamId, awayTeamId, "group", matchDay, stage, date, status, areaId,
       winner, scoreDuration, scoreFullTime, scoreHalfTime, scoreRegularTime, scoreExtraTime, penalties
FROM {MATCHES_OF_DAY}
"""

FORMAT_COMPETITIONS = f"""
SELECT id, code, name, type, emblem, lastUpdated, areaId, areaCode, areaName, areaFlag,
       currentSeasonId, currentMatchDay, seasonId, seasonWinnerId
FROM {COMPETITIONS_OF_DAY}
"""

FORMAT_SEASONS = f"""
SELECT competitionId, competitionCode, id, startDate, endDate, winnerTeamId, currentMatchDay
FROM {SEASONS_OF_DAY}
"""

FORMAT_TEAMS = f"""
SELECT id, name, shortName, tla, crest, address, website, founded, clubColors, venue FROM {TEAMS_OF_DAY}
"""

# Matches, competitions and seasons of the latest match run date (all three tables on that date).
_M = _match_elements(_usable("match_responses", _MATCH_DAY))
_C = _competition_rows(_usable("competition_responses", _MATCH_DAY))
_S = _season_elements(_usable("competition_responses", _MATCH_DAY))

ENRICH_MATCHES = f"""
SELECT m.matchId, m.competitionId, c.name AS competitionName, c.seasonId, m.homeTeamId, m.awayTeamId,
       m.status, m.scoreFullTime, m.scoreHalfTime
FROM {_M} m
JOIN {_C} c ON m.competitionId = c.id
JOIN {_S} s ON c.seasonId = s.id
"""

COMPETITION_SUMMARY = f"""
SELECT m.competitionId, c.name,
       CAST(sum(m.scoreHalfTime.home + m.scoreHalfTime.away) AS BIGINT) AS totalHalfTimeScore,
       CAST(sum(m.scoreFullTime.home + m.scoreFullTime.away) AS BIGINT) AS totalFullTimeScore,
       count(m.matchId) AS totalMatch,
       count(DISTINCT m.awayTeamId) AS totalTeams
FROM {_M} m
JOIN {_C} c ON m.competitionId = c.id
JOIN {_S} s ON c.seasonId = s.id
GROUP BY m.competitionId, c.name
"""

PREVIEW = f"""
SELECT matchId, competitionId, status, date FROM {MATCHES_OF_DAY}
ORDER BY matchId ASC NULLS LAST, competitionId ASC NULLS LAST, status ASC NULLS LAST
LIMIT 20
"""

# Finished matches of the default date: one per matchId.
FINISHED_OF_DAY = f"""(
  SELECT * EXCLUDE (k), scoreFullTime.home AS home_goals, scoreFullTime.away AS away_goals FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM {MATCHES_OF_DAY}
    WHERE status IN ('FINISHED', 'AWARDED') AND scoreFullTime.home IS NOT NULL AND scoreFullTime.away IS NOT NULL
  ) WHERE k = 1
)"""

TEAM_RESULTS_OF_DAY = f"""(
  SELECT matchId, competitionId, "group", date, teamId, opponentId, home, goals_for, goals_against,
         CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result
  FROM (
    SELECT matchId, competitionId, "group", date, homeTeamId AS teamId, awayTeamId AS opponentId, true AS home,
           home_goals AS goals_for, away_goals AS goals_against FROM {FINISHED_OF_DAY}
    UNION ALL
    SELECT matchId, competitionId, "group", date, awayTeamId, homeTeamId, false, away_goals, home_goals
    FROM {FINISHED_OF_DAY}
  ) WHERE teamId IS NOT NULL
)"""

LEAGUE_TABLE = f"""
WITH t AS (
  SELECT competitionId, "group", teamId, count(*) AS played,
         count(*) FILTER (WHERE result = 'W') AS won, count(*) FILTER (WHERE result = 'D') AS drawn,
         count(*) FILTER (WHERE result = 'L') AS lost,
         CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM {TEAM_RESULTS_OF_DAY} GROUP BY ALL
)
SELECT competitionId, "group", teamId,
       CAST(row_number() OVER (PARTITION BY competitionId, "group"
                               ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC,
                                        teamId ASC) AS INTEGER) AS position,
       played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       won * 3 + drawn AS points
FROM t
"""

TEAM_FORM = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY teamId ORDER BY date DESC, matchId DESC) AS n
  FROM {TEAM_RESULTS_OF_DAY}
)
SELECT teamId, CAST(count(*) AS INTEGER) AS matches, string_agg(result, '' ORDER BY n) AS form,
       CAST(sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS INTEGER) AS points
FROM r WHERE n <= 5 GROUP BY teamId
"""

HEAD_TO_HEAD = f"""
WITH p AS (
  SELECT least(homeTeamId, awayTeamId) AS team_a, greatest(homeTeamId, awayTeamId) AS team_b,
         CASE WHEN homeTeamId < awayTeamId THEN home_goals ELSE away_goals END AS ga,
         CASE WHEN homeTeamId < awayTeamId THEN away_goals ELSE home_goals END AS gb
  FROM {FINISHED_OF_DAY}
  WHERE homeTeamId IS NOT NULL AND awayTeamId IS NOT NULL AND homeTeamId <> awayTeamId
)
SELECT team_a, team_b, count(*) AS played, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY team_a, team_b
"""

GOALS_ROLLUP = f"""
SELECT 'detail' AS level, competitionId, matchDay, count(*) AS matches,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
FROM {FINISHED_OF_DAY} GROUP BY competitionId, matchDay
UNION ALL
SELECT 'competition', competitionId, NULL, count(*), CAST(sum(home_goals + away_goals) AS BIGINT)
FROM {FINISHED_OF_DAY} GROUP BY competitionId
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(home_goals + away_goals) AS BIGINT) FROM {FINISHED_OF_DAY}
"""

STATUS_CUBE = f"""
SELECT competitionType AS competition_type, status, false AS all_types, false AS all_statuses, count(*) AS matches
FROM {MATCHES_OF_DAY} GROUP BY competitionType, status
UNION ALL
SELECT competitionType, NULL, false, true, count(*) FROM {MATCHES_OF_DAY} GROUP BY competitionType
UNION ALL
SELECT NULL, status, true, false, count(*) FROM {MATCHES_OF_DAY} GROUP BY status
UNION ALL
SELECT NULL, NULL, true, true, count(*) FROM {MATCHES_OF_DAY}
"""

HOME_ADVANTAGE = f"""
SELECT competitionId, count(*) AS matches, count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals
FROM {FINISHED_OF_DAY} GROUP BY competitionId
"""

TOP_SCORING_MATCHES = f"""
SELECT competitionId, rank, matchId, goals FROM (
  SELECT competitionId, matchId, home_goals + away_goals AS goals,
         CAST(row_number() OVER (PARTITION BY competitionId ORDER BY home_goals + away_goals DESC, matchId ASC)
              AS INTEGER) AS rank
  FROM {FINISHED_OF_DAY}
) WHERE rank <= 3
"""

UPCOMING_FIXTURES = f"""
WITH up AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM {MATCHES_OF_DAY} WHERE status IN ('SCHEDULED', 'TIMED') AND date IS NOT NULL
  ) WHERE k = 1
), sides AS (
  SELECT homeTeamId AS teamId, matchId, date, awayTeamId AS opponentId, true AS home FROM up
  UNION ALL
  SELECT awayTeamId, matchId, date, homeTeamId, false FROM up
)
SELECT teamId, n, matchId, date, opponentId, home FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY teamId ORDER BY date ASC, matchId ASC) AS INTEGER) AS n
  FROM sides WHERE teamId IS NOT NULL
) WHERE n <= 3
"""

TITLE_COUNTS = f"""
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY competitionId, id
                                 ORDER BY winnerTeamId ASC, endDate DESC NULLS LAST) AS k
    FROM {SEASONS_OF_DAY} WHERE winnerTeamId IS NOT NULL
  ) WHERE k = 1
)
SELECT competitionId, winnerTeamId, count(*) AS titles, max(endDate) AS last_title
FROM s GROUP BY competitionId, winnerTeamId
"""

_T = _team_elements(_usable("team_responses", _MATCH_DAY))

ORPHAN_REFERENCES = f"""
WITH refs AS (
  SELECT matchId, competitionId, 'home' AS side, homeTeamId AS teamId FROM {MATCHES_OF_DAY}
  UNION ALL
  SELECT matchId, competitionId, 'away', awayTeamId FROM {MATCHES_OF_DAY}
)
SELECT DISTINCT matchId, competitionId, side, teamId FROM refs
WHERE teamId IS NOT NULL AND teamId NOT IN (SELECT id FROM {_T} WHERE id IS NOT NULL)
"""

SCORE_CONSISTENCY_CHECK = f"""
WITH f AS (SELECT * FROM {MATCHES_OF_DAY} WHERE status IN ('FINISHED', 'AWARDED')),
r AS (
  SELECT matchId, competitionId, 'missing_full_time' AS rule FROM f
  WHERE scoreFullTime.home IS NULL OR scoreFullTime.away IS NULL
  UNION ALL
  SELECT matchId, competitionId, 'half_exceeds_full' FROM f
  WHERE coalesce(scoreHalfTime.home > scoreFullTime.home, false)
     OR coalesce(scoreHalfTime.away > scoreFullTime.away, false)
  UNION ALL
  SELECT matchId, competitionId, 'winner_mismatch' FROM f
  WHERE scoreFullTime.home IS NOT NULL AND scoreFullTime.away IS NOT NULL
    AND winner IS DISTINCT FROM (CASE WHEN scoreFullTime.home > scoreFullTime.away THEN 'HOME_TEAM'
                                      WHEN scoreFullTime.home < scoreFullTime.away THEN 'AWAY_TEAM'
                                      ELSE 'DRAW' END)
  UNION ALL
  SELECT matchId, competitionId, 'duration_mismatch' FROM f
  WHERE (scoreDuration = 'REGULAR' AND (scoreExtraTime IS NOT NULL OR penalties IS NOT NULL))
     OR (scoreDuration = 'PENALTY_SHOOTOUT' AND penalties IS NULL)
)
SELECT DISTINCT matchId, competitionId, rule FROM r
"""

# Every match element of every usable match page of any date.
MATCH_VERSIONS = _match_elements(_objects("match_responses"))

CURRENT_MATCHES = f"""(
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId
                                 ORDER BY fetched_at DESC, response_id DESC, snapshot_date DESC) AS k
    FROM {MATCH_VERSIONS} WHERE matchId IS NOT NULL
  ) WHERE k = 1
)"""

MATCHES_CURRENT_UPSERT = f"""
SELECT matchId, competitionId, status, date, scoreFullTime, scoreHalfTime, lastUpdated, snapshot_date, response_id
FROM {CURRENT_MATCHES}
"""

COMPETITION_LATEST = f"""
SELECT id, code, name, currentSeasonId, currentMatchDay, lastUpdated, snapshot_date, response_id FROM (
  SELECT (body->>'$.id')::BIGINT AS id, body->>'$.code' AS code, body->>'$.name' AS name,
         (body->>'$.currentSeason.id')::BIGINT AS currentSeasonId,
         coalesce((body->>'$.currentSeason.currentMatchDay')::BIGINT,
                  (body->>'$.currentSeason.currentMatchday')::BIGINT) AS currentMatchDay,
         body->>'$.lastUpdated' AS lastUpdated, snapshot_date, response_id,
         row_number() OVER (PARTITION BY (body->>'$.id')::BIGINT ORDER BY fetched_at DESC, response_id DESC) AS k
  FROM {_objects("competition_responses")}
  WHERE (body->>'$.id') IS NOT NULL
) WHERE k = 1
"""

TEAM_VERSIONS = _team_elements(_objects("team_responses"))

TEAM_LATEST = f"""
SELECT id, name, shortName, tla, venue, founded, last_seen FROM (
  SELECT *, max(snapshot_date) OVER (PARTITION BY id) AS last_seen,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) AS k
  FROM {TEAM_VERSIONS} WHERE id IS NOT NULL
) WHERE k = 1
"""

MATCH_CHANGE_LOG = f"""
WITH daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId, snapshot_date ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM {MATCH_VERSIONS} WHERE matchId IS NOT NULL
  ) WHERE k = 1
), l AS (
  SELECT matchId, snapshot_date, status, date, scoreFullTime,
         lag(snapshot_date) OVER w AS prev_snapshot, lag(status) OVER w AS prev_status,
         lag(date) OVER w AS prev_date, lag(scoreFullTime) OVER w AS prev_full_time
  FROM daily WINDOW w AS (PARTITION BY matchId ORDER BY snapshot_date)
)
SELECT matchId, snapshot_date, CASE WHEN prev_snapshot IS NULL THEN 'insert' ELSE 'update' END AS change,
       prev_status, status, prev_date, date, prev_full_time, scoreFullTime AS full_time
FROM l
WHERE prev_snapshot IS NULL OR status IS DISTINCT FROM prev_status OR date IS DISTINCT FROM prev_date
   OR scoreFullTime IS DISTINCT FROM prev_full_time
"""

RESULT_CORRECTIONS = f"""
WITH f AS (
  SELECT matchId, scoreFullTime, fetched_at, response_id,
         row_number() OVER w AS n, lag(scoreFullTime) OVER w AS prev
  FROM {MATCH_VERSIONS} WHERE status = 'FINISHED' AND matchId IS NOT NULL
  WINDOW w AS (PARTITION BY matchId ORDER BY fetched_at, response_id)
)
SELECT matchId, arg_min_null(scoreFullTime, (fetched_at, response_id)) AS first_full_time,
       arg_max_null(scoreFullTime, (fetched_at, response_id)) AS final_full_time,
       count(*) FILTER (WHERE n > 1 AND scoreFullTime IS DISTINCT FROM prev) AS changes
FROM f GROUP BY matchId
HAVING count(DISTINCT coalesce(CAST(scoreFullTime AS VARCHAR), 'none')) > 1
"""

POSTPONEMENT_REPORT = f"""
WITH v AS (SELECT * FROM {MATCH_VERSIONS} WHERE matchId IS NOT NULL),
flag AS (
  SELECT matchId, snapshot_date AS first_flagged, status AS first_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY snapshot_date ASC, fetched_at DESC,
                                                               response_id DESC) AS k
    FROM v WHERE status IN ('POSTPONED', 'SUSPENDED', 'CANCELLED')
  ) WHERE k = 1
), latest AS (
  SELECT matchId, status AS latest_status, date AS latest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, response_id DESC) AS k FROM v
  ) WHERE k = 1
)
SELECT f.matchId, f.first_flagged, f.first_flag, l.latest_status, l.latest_date
FROM flag f JOIN latest l USING (matchId)
"""

REFEREE_WORKLOAD = f"""
WITH c AS (SELECT matchId, competitionId, status, element FROM {CURRENT_MATCHES}),
r AS (
  SELECT matchId, competitionId, status, (x->>'$.id')::BIGINT AS refereeId, x->>'$.name' AS name
  FROM (SELECT *, unnest(json_extract(element, '$.referees[*]')) AS x FROM c)
  WHERE x->>'$.type' = 'REFEREE' AND (x->>'$.id') IS NOT NULL
), per_match AS (
  SELECT matchId, competitionId, refereeId, any_value(status) AS status, min(name) AS name
  FROM r GROUP BY ALL
)
SELECT competitionId, refereeId, arg_max_null(name, matchId) AS name, count(*) AS matches,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished
FROM per_match GROUP BY competitionId, refereeId
"""

MATCH_FACTS = f"""
WITH comp AS ({COMPETITION_LATEST}), team AS ({TEAM_LATEST})
SELECT m.matchId, m.competitionId, c.name AS competitionName, c.code AS competitionCode, m.date, m.status,
       m.homeTeamId, h.name AS homeTeamName, m.awayTeamId, a.name AS awayTeamName,
       m.scoreFullTime.home AS full_home, m.scoreFullTime.away AS full_away
FROM {CURRENT_MATCHES} m
LEFT JOIN comp c ON c.id = m.competitionId
LEFT JOIN team h ON h.id = m.homeTeamId
LEFT JOIN team a ON a.id = m.awayTeamId
"""

TEAM_HISTORY_SCD2 = f"""
WITH daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM {_team_elements(_usable("team_responses"))} WHERE id IS NOT NULL
  ) WHERE k = 1
), marked AS (
  SELECT *, row_number() OVER w AS n,
         lag({{'name': name, 'shortName': shortName, 'tla': tla, 'crest': crest, 'address': address,
              'website': website, 'founded': founded, 'clubColors': clubColors, 'venue': venue}}) OVER w AS prev
  FROM daily WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
), starts AS (
  SELECT * FROM marked
  WHERE n = 1 OR prev IS DISTINCT FROM {{'name': name, 'shortName': shortName, 'tla': tla, 'crest': crest,
                                        'address': address, 'website': website, 'founded': founded,
                                        'clubColors': clubColors, 'venue': venue}}
)
SELECT id, snapshot_date AS valid_from,
       CAST(lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
       name, shortName, tla, crest, address, website, founded, clubColors, venue
FROM starts
"""

ALL_RESPONSES = """(
  SELECT 'catalogue' AS dataset, * FROM catalogue_responses
  UNION ALL SELECT 'competition', * FROM competition_responses
  UNION ALL SELECT 'teams', * FROM team_responses
  UNION ALL SELECT 'matches', * FROM match_responses
)"""

_IS_OBJECT = ("(coalesce(json_valid(body), false) AND "
              "(CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT')")

SPLIT_RESPONSES = """
SELECT response_id, coalesce(status = 200, false) AS accepted,
       CASE WHEN status = 200 THEN NULL WHEN status IS NULL THEN 'status missing'
            ELSE 'status ' || CAST(status AS VARCHAR) END AS reason
FROM match_responses
"""

QUARANTINE_BAD_DOCUMENTS = f"""
SELECT dataset, response_id, snapshot_date, resource_key, file_name,
       CASE WHEN body IS NULL OR regexp_replace(body, '\\s', '', 'g') = '' THEN 'empty'
            WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM {ALL_RESPONSES}
WHERE status = 200 AND NOT {_IS_OBJECT}
"""

LATE_LANDINGS = f"""
SELECT dataset, response_id, snapshot_date, resource_key, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_date,
       CAST(CAST(timezone('UTC', fetched_at) AS DATE) - snapshot_date AS INTEGER) AS days_late
FROM {ALL_RESPONSES}
WHERE status = 200 AND CAST(timezone('UTC', fetched_at) AS DATE) > snapshot_date
"""

RESPONSE_QUALITY_REPORT = f"""
WITH slot AS (
  SELECT dataset, snapshot_date, resource_key, page, count(*) AS responses,
         count(*) FILTER (WHERE status = 200) AS ok,
         count(*) FILTER (WHERE status = 429) AS rate_limited,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
         count(*) FILTER (WHERE status = 200 AND NOT {_IS_OBJECT}) AS unparsable,
         count(*) FILTER (WHERE status = 200 AND CAST(timezone('UTC', fetched_at) AS DATE) > snapshot_date) AS late
  FROM {ALL_RESPONSES} GROUP BY ALL
)
SELECT dataset, snapshot_date, CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(ok) AS BIGINT) AS ok,
       CAST(sum(rate_limited) AS BIGINT) AS rate_limited, CAST(sum(server_errors) AS BIGINT) AS server_errors,
       CAST(sum(unparsable) AS BIGINT) AS unparsable, CAST(sum(greatest(ok - 1, 0)) AS BIGINT) AS reruns,
       CAST(sum(late) AS BIGINT) AS late
FROM slot GROUP BY dataset, snapshot_date
"""

SCHEMA_DRIFT_REPORT = f"""
WITH standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, snapshot_date, resource_key, page
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM {ALL_RESPONSES} WHERE status = 200 AND {_IS_OBJECT}
  ) WHERE rn = 1
), documented(dataset, field) AS (
  VALUES ('catalogue', 'count'), ('catalogue', 'filters'), ('catalogue', 'competitions'),
         ('competition', 'area'), ('competition', 'id'), ('competition', 'name'), ('competition', 'code'),
         ('competition', 'type'), ('competition', 'emblem'), ('competition', 'currentSeason'),
         ('competition', 'seasons'), ('competition', 'lastUpdated'),
         ('teams', 'count'), ('teams', 'filters'), ('teams', 'teams'),
         ('matches', 'filters'), ('matches', 'resultSet'), ('matches', 'competition'), ('matches', 'matches')
), keys AS (
  SELECT DISTINCT dataset, snapshot_date, resource_key, page, unnest(json_keys(body)) AS field FROM standing
)
SELECT k.dataset, k.snapshot_date, k.field, count(*) AS documents
FROM keys k ANTI JOIN documented d ON d.dataset = k.dataset AND d.field = k.field
GROUP BY ALL
"""

_CODES_ALL = f"""(
  SELECT DISTINCT c->>'$.code' AS code
  FROM (SELECT unnest(json_extract(body, '$.competitions[*]')) AS c FROM {_objects("catalogue_responses")})
  WHERE (c->>'$.code') IS NOT NULL
)"""

PENDING_INPUTS = f"""
WITH bounds AS (SELECT min(snapshot_date) AS s, max(snapshot_date) AS e FROM catalogue_responses),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM bounds),
expected AS (
  SELECT d.snapshot_date, x.dataset, x.resource_key FROM days d,
    (SELECT 'catalogue' AS dataset, 'competitions' AS resource_key UNION ALL SELECT 'teams', 'teams'
     UNION ALL SELECT 'competition', code FROM {_CODES_ALL} UNION ALL SELECT 'matches', code FROM {_CODES_ALL}) x
), landed AS (
  SELECT DISTINCT dataset, snapshot_date, resource_key FROM {ALL_RESPONSES} WHERE status = 200 AND {_IS_OBJECT}
)
SELECT e.snapshot_date, e.dataset, e.resource_key FROM expected e
ANTI JOIN landed l ON l.dataset = e.dataset AND l.snapshot_date = e.snapshot_date AND l.resource_key = e.resource_key
"""

PLAN_REQUESTS = f"""
WITH codes AS (
  SELECT DISTINCT c->>'$.code' AS code
  FROM (SELECT unnest(json_extract(body, '$.competitions[*]')) AS c
        FROM {_usable("catalogue_responses", "snapshot_date = " + _latest("catalogue_responses"))})
  WHERE (c->>'$.code') IS NOT NULL
)
SELECT 'competition' AS dataset, code AS resource_key, 'https://api.example.org/v4/competitions/' || code AS url
FROM codes
UNION ALL SELECT 'standings', code, 'https://api.example.org/v4/competitions/' || code || '/standings' FROM codes
UNION ALL SELECT 'matches', code, 'https://api.example.org/v4/competitions/' || code || '/matches' FROM codes
UNION ALL SELECT 'teams', 'teams', 'https://api.example.org/v4/teams'
"""

EXTRACT_AND_LAND = f"""
SELECT dataset, snapshot_date, resource_key, page, count(*) AS attempts,
       arg_max_null(status, (fetched_at, response_id)) AS last_status,
       arg_max_null(response_id, (fetched_at, response_id)) FILTER (WHERE status = 200 AND {_IS_OBJECT})
         AS landed_response_id
FROM {ALL_RESPONSES}
GROUP BY dataset, snapshot_date, resource_key, page
"""

# Live feed: one row per (channel, msg_offset), decoded.
LIVE_DECODED = """(
  SELECT channel, msg_offset, received_at, value, j,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN (j->>'$.event_id') IS NULL AND (j->>'$.type') IS DISTINCT FROM 'heartbeat' THEN 'no_event_id'
              WHEN (j->>'$.event_id') IS NOT NULL AND (j->>'$.type') IS DISTINCT FROM 'heartbeat' THEN 'event'
              ELSE 'heartbeat' END AS kind,
         j->>'$.event_id' AS event_id, TRY_CAST(j->>'$.match_id' AS BIGINT) AS match_id,
         TRY_CAST(j->>'$.competition_id' AS BIGINT) AS competition_id, j->>'$.type' AS type,
         TRY_CAST(j->>'$.minute' AS BIGINT) AS minute, TRY_CAST(j->>'$.team_id' AS BIGINT) AS team_id,
         TRY_CAST(j->>'$.ts' AS TIMESTAMPTZ) AS event_ts,
         TRY_CAST(j->>'$.score.home' AS BIGINT) AS score_home, TRY_CAST(j->>'$.score.away' AS BIGINT) AS score_away,
         json_type(j, '$.score') = 'OBJECT' AS has_score,
         j->>'$.player' AS player, TRY_CAST(j->>'$.own_goal' AS BOOLEAN) AS own_goal, j->>'$.card' AS card
  FROM (
    SELECT DISTINCT channel, msg_offset, received_at, value,
           CASE WHEN coalesce(json_valid(value), false)
                 AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT' THEN value END AS j
    FROM live_messages
  )
)"""

LIVE_EVENTS = f"(SELECT * FROM {LIVE_DECODED} WHERE kind = 'event')"

# Events deduplicated by event id: the earliest delivery.
LIVE_FIRST = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_offset) AS k FROM {LIVE_EVENTS}
  ) WHERE k = 1
)"""

# Objects with an event id of any type, first delivery per event id (all deliveries, copies included).
LIVE_ANY_FIRST = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_offset) AS k
    FROM {LIVE_DECODED} WHERE j IS NOT NULL AND event_id IS NOT NULL
  ) WHERE k = 1
)"""

LIVE_FEED_INGEST = f"""
SELECT channel, msg_offset, received_at, event_id, match_id, competition_id, type, minute, team_id, event_ts,
       score_home, score_away
FROM {LIVE_EVENTS}
"""

LIVE_REJECTS = f"""
SELECT channel, msg_offset, received_at, value, kind AS reason FROM {LIVE_DECODED}
WHERE kind IN ('not_json', 'no_event_id')
"""

LIVE_EVENT_DEDUP = f"""
SELECT event_id, match_id, type, minute, event_ts, received_at, msg_offset FROM {LIVE_FIRST}
"""

LIVE_SCORE_STATE = f"""
SELECT match_id, count(DISTINCT event_id) FILTER (WHERE type = 'goal') AS goals,
       arg_max_null(score_home, (minute, event_ts, event_id)) FILTER (WHERE has_score) AS score_home,
       arg_max_null(score_away, (minute, event_ts, event_id)) FILTER (WHERE has_score) AS score_away,
       coalesce(bool_or(type = 'full_time'), false) AS finished, max(event_ts) AS last_event_ts
FROM {LIVE_FIRST} WHERE match_id IS NOT NULL GROUP BY match_id
"""

LIVE_GOALS_WINDOWED = f"""
SELECT match_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(DISTINCT event_id) AS goals
FROM (
  SELECT match_id, event_id, to_timestamp(floor(epoch(event_ts) / 900) * 900) AS window_start
  FROM {LIVE_FIRST} WHERE type = 'goal' AND match_id IS NOT NULL AND event_ts IS NOT NULL
) GROUP BY match_id, window_start
"""

LIVE_MATCH_SESSIONS = f"""
WITH e AS (
  SELECT match_id, event_ts, event_id,
         CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 10 MINUTE
              THEN 1 ELSE 0 END AS new
  FROM {LIVE_FIRST} WHERE match_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY match_id ORDER BY event_ts, event_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY match_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM e
)
SELECT match_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM s GROUP BY match_id, sid
"""

LIVE_VS_FINAL_RECONCILE = f"""
WITH finals AS (
  SELECT match_id, arg_max_null(score_home, (event_ts, event_id)) AS live_home,
         arg_max_null(score_away, (event_ts, event_id)) AS live_away
  FROM {LIVE_FIRST} WHERE type = 'full_time' AND match_id IS NOT NULL GROUP BY match_id
), bounds AS (SELECT min(event_ts) AS lo, max(event_ts) AS hi FROM {LIVE_EVENTS}),
pub AS (
  SELECT matchId AS match_id, date, scoreFullTime.home AS final_home, scoreFullTime.away AS final_away
  FROM {CURRENT_MATCHES} WHERE status = 'FINISHED' AND scoreDuration = 'REGULAR'
)
SELECT coalesce(f.match_id, p.match_id) AS match_id,
       CASE WHEN f.match_id IS NOT NULL AND p.match_id IS NOT NULL THEN 'mismatch'
            WHEN p.match_id IS NULL THEN 'missing_published' ELSE 'missing_live' END AS kind,
       f.live_home, f.live_away, p.final_home, p.final_away
FROM finals f FULL OUTER JOIN pub p ON f.match_id = p.match_id, bounds b
WHERE (f.match_id IS NOT NULL AND p.match_id IS NOT NULL
       AND (f.live_home IS DISTINCT FROM p.final_home OR f.live_away IS DISTINCT FROM p.final_away))
   OR (p.match_id IS NULL)
   OR (f.match_id IS NULL AND TRY_CAST(p.date AS TIMESTAMPTZ) BETWEEN b.lo AND b.hi)
"""

_LIVE_GOALS = f"""(
  SELECT competition_id, regexp_replace(player, '^\\s+|\\s+$', '', 'g') AS player
  FROM {LIVE_ANY_FIRST}
  WHERE type = 'goal' AND own_goal IS DISTINCT FROM true AND player IS NOT NULL
)"""

SCORERS_LEADERBOARD = f"""
SELECT competition_id, rank, player, goals FROM (
  SELECT competition_id, player, count(*) AS goals,
         CAST(row_number() OVER (PARTITION BY competition_id ORDER BY count(*) DESC, player ASC) AS INTEGER) AS rank
  FROM {_LIVE_GOALS} GROUP BY competition_id, player
) WHERE rank <= 10
"""

CARDS_PER_TEAM = f"""
SELECT competition_id, team_id, count(*) FILTER (WHERE card = 'yellow') AS yellow,
       count(*) FILTER (WHERE card = 'red') AS red
FROM {LIVE_ANY_FIRST} WHERE type = 'card' AND team_id IS NOT NULL GROUP BY competition_id, team_id
"""

SCORER_HEAVY_HITTERS = f"""
SELECT player, count(*) AS goals FROM {_LIVE_GOALS} GROUP BY player
HAVING count(*) >= 0.005 * (SELECT count(*) FROM {_LIVE_GOALS})
"""

# Formatted tables over every date (for ranges).
_M_ALL = _match_elements(_usable("match_responses"))
_C_ALL = _competition_rows(_usable("competition_responses"))
_S_ALL = _season_elements(_usable("competition_responses"))

BACKFILL_SNAPSHOTS = f"""
SELECT m.snapshot_date, m.competitionId, c.name,
       CAST(sum(m.scoreHalfTime.home + m.scoreHalfTime.away) AS BIGINT) AS totalHalfTimeScore,
       CAST(sum(m.scoreFullTime.home + m.scoreFullTime.away) AS BIGINT) AS totalFullTimeScore,
       count(m.matchId) AS totalMatch, count(DISTINCT m.awayTeamId) AS totalTeams
FROM {_M_ALL} m
JOIN {_C_ALL} c ON m.snapshot_date = c.snapshot_date AND m.competitionId = c.id
JOIN {_S_ALL} s ON c.snapshot_date = s.snapshot_date AND c.seasonId = s.id
GROUP BY m.snapshot_date, m.competitionId, c.name
"""

SUMMARY_DAILY_DELTA = f"""
SELECT snapshot_date, competitionId, totalMatch,
       totalMatch - lag(totalMatch) OVER w AS delta_match, totalFullTimeScore,
       totalFullTimeScore - lag(totalFullTimeScore) OVER w AS delta_full_time, totalTeams,
       totalTeams - lag(totalTeams) OVER w AS delta_teams
FROM ({BACKFILL_SNAPSHOTS})
WINDOW w AS (PARTITION BY competitionId ORDER BY snapshot_date)
"""

RAW_TO_FORMATTED = f"""
SELECT 'competition' AS table_name, count(*) AS row_count FROM {_C}
UNION ALL SELECT 'season', count(*) FROM {_S}
UNION ALL SELECT 'matches', count(*) FROM {_M}
UNION ALL SELECT 'teams', count(*) FROM {_T}
"""

LAND_KEYED = """
SELECT dataset, snapshot_date, resource_key, page, response_id, CAST(coalesce(length(body), 0) AS BIGINT) AS body_chars
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, snapshot_date, resource_key, page
                               ORDER BY fetched_at DESC, response_id DESC) AS k
  FROM (SELECT 'competition' AS dataset, * FROM competition_responses WHERE status = 200
        UNION ALL SELECT 'matches', * FROM match_responses WHERE status = 200)
) WHERE k = 1
"""

LAND_DAILY = """
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, page ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM team_responses WHERE status = 200
  ) WHERE k = 1
), parsed AS (
  SELECT snapshot_date,
         CASE WHEN coalesce(json_valid(body), false)
               AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS j
  FROM pages
)
SELECT snapshot_date, count(*) AS pages, count(j) AS parsed_pages,
       CAST(coalesce(sum(CASE WHEN j IS NOT NULL THEN
         len(list_filter(json_extract(j, '$.teams[*]'), lambda x: json_type(x) <> 'NULL')) ELSE 0 END), 0) AS BIGINT)
         AS teams
FROM parsed GROUP BY snapshot_date
"""

_FINISHED_ALL = f"""(
  SELECT * EXCLUDE (k), scoreFullTime.home AS home_goals, scoreFullTime.away AS away_goals FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, matchId ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM {_match_elements(_usable("match_responses"))}
    WHERE status IN ('FINISHED', 'AWARDED') AND scoreFullTime.home IS NOT NULL AND scoreFullTime.away IS NOT NULL
  ) WHERE k = 1
)"""

LEAGUE_TABLE_HISTORY = f"""
WITH r AS (
  SELECT snapshot_date, competitionId, "group", teamId, goals_for, goals_against,
         CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result
  FROM (
    SELECT snapshot_date, competitionId, "group", homeTeamId AS teamId, home_goals AS goals_for,
           away_goals AS goals_against FROM {_FINISHED_ALL}
    UNION ALL
    SELECT snapshot_date, competitionId, "group", awayTeamId, away_goals, home_goals FROM {_FINISHED_ALL}
  ) WHERE teamId IS NOT NULL
), t AS (
  SELECT snapshot_date, competitionId, "group", teamId, count(*) AS played,
         count(*) FILTER (WHERE result = 'W') AS won, count(*) FILTER (WHERE result = 'D') AS drawn,
         count(*) FILTER (WHERE result = 'L') AS lost,
         CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM r GROUP BY ALL
)
SELECT snapshot_date, competitionId, "group", teamId,
       CAST(row_number() OVER (PARTITION BY snapshot_date, competitionId, "group"
                               ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC,
                                        teamId ASC) AS INTEGER) AS position,
       played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       won * 3 + drawn AS points
FROM t
"""

DEFINITIONS = {
    "format_matches": FORMAT_MATCHES,
    "format_competitions": FORMAT_COMPETITIONS,
    "format_seasons": FORMAT_SEASONS,
    "format_teams": FORMAT_TEAMS,
    "enrich_matches": ENRICH_MATCHES,
    "competition_summary": COMPETITION_SUMMARY,
    "preview": PREVIEW,
    "league_table": LEAGUE_TABLE,
    "team_form": TEAM_FORM,
    "head_to_head": HEAD_TO_HEAD,
    "goals_rollup": GOALS_ROLLUP,
    "status_cube": STATUS_CUBE,
    "home_advantage": HOME_ADVANTAGE,
    "top_scoring_matches": TOP_SCORING_MATCHES,
    "upcoming_fixtures": UPCOMING_FIXTURES,
    "title_counts": TITLE_COUNTS,
    "orphan_references": ORPHAN_REFERENCES,
    "score_consistency_check": SCORE_CONSISTENCY_CHECK,
    "matches_current_upsert": MATCHES_CURRENT_UPSERT,
    "competition_latest": COMPETITION_LATEST,
    "team_latest": TEAM_LATEST,
    "match_change_log": MATCH_CHANGE_LOG,
    "result_corrections": RESULT_CORRECTIONS,
    "postponement_report": POSTPONEMENT_REPORT,
    "referee_workload": REFEREE_WORKLOAD,
    "match_facts": MATCH_FACTS,
    "team_history_scd2": TEAM_HISTORY_SCD2,
    "split_responses": SPLIT_RESPONSES,
    "quarantine_bad_documents": QUARANTINE_BAD_DOCUMENTS,
    "late_landings": LATE_LANDINGS,
    "response_quality_report": RESPONSE_QUALITY_REPORT,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "pending_inputs": PENDING_INPUTS,
    "plan_requests": PLAN_REQUESTS,
    "extract_and_land": EXTRACT_AND_LAND,
    "live_feed_ingest": LIVE_FEED_INGEST,
    "live_rejects": LIVE_REJECTS,
    "live_event_dedup": LIVE_EVENT_DEDUP,
    "live_score_state": LIVE_SCORE_STATE,
    "live_goals_windowed": LIVE_GOALS_WINDOWED,
    "live_match_sessions": LIVE_MATCH_SESSIONS,
    "live_vs_final_reconcile": LIVE_VS_FINAL_RECONCILE,
    "scorers_leaderboard": SCORERS_LEADERBOARD,
    "cards_per_team": CARDS_PER_TEAM,
    "scorer_heavy_hitters": SCORER_HEAVY_HITTERS,
    "raw_to_formatted": RAW_TO_FORMATTED,
    "formatted_to_usage": COMPETITION_SUMMARY,
    "refresh_snapshot": COMPETITION_SUMMARY,
    "backfill_snapshots": BACKFILL_SNAPSHOTS,
    "summary_daily_delta": SUMMARY_DAILY_DELTA,
    "land_keyed": LAND_KEYED,
    "land_daily": LAND_DAILY,
    "league_table_history": LEAGUE_TABLE_HISTORY,
}
