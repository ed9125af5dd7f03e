"""Published standings, listings, line-ups, title odds, extraction and the run from raw files."""

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from builders import  response_rows, write_tables
from matchflow.operators import standings
from matchflow.plans import  jobs
from matchflow.sinks import lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _standing_bodies(folder, table, slot=("snapshot_date", "resource_key", "page")):
    """The latest readable body of every slot, found row by row."""
    rows = duckdb.sql(f"SELECT * FROM '{folder}/{table}.parquet' WHERE status = 200 ORDER BY fetched_at, response_id")
    names, best = rows.columns, {}
    for values in rows.fetchall():
        row = dict(zip(names, values))
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            best[tuple(row[c] for c in slot)] = (row["snapshot_date"], body)
    return list(best.values())


def test_standings_lines_match_the_bodies(spark, odd_dir):
    expected = []
    for date, body in _standing_bodies(odd_dir, "standings_responses"):
        for s in filter(None, body.get("standings") or []):
            for t in filter(None, s.get("table") or []):
                expected.append((date, (body.get("competition") or {}).get("id"), (body.get("season") or {}).get("id"),
                                 s.get("stage"), s.get("type"), s.get("group"), t.get("position"),
                                 (t.get("team") or {}).get("id"), *(t.get(c) for c in (
                                     "playedGames", "won", "draw", "lost", "points", "goalsFor", "goalsAgainst",
                                     "goalDifference"))))
    assert _rows(jobs.standings_snapshot(spark, odd_dir)) == sorted(expected, key=repr)


def test_lineups_match_the_sheets(spark, odd_dir):
    latest = {}
    rows = duckdb.sql(f"SELECT body FROM '{odd_dir}/lineup_responses.parquet' WHERE status = 200 "
                      "ORDER BY fetched_at, response_id").fetchall()
    for (text,) in rows:
        try:
            body = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("id") is not None:
            latest[body["id"]] = body
    expected = []
    for match, body in latest.items():
        subs = [s for s in body.get("substitutions") or [] if s]
        for side in (body.get("homeTeam"), body.get("awayTeam")):
            sheet = [p for p in (side or {}).get("lineup") or [] if p]
            if not sheet or side.get("id") is None:
                continue
            team, on, names, off = side["id"], {}, defaultdict(set), defaultdict(list)
            mine = [s for s in subs if (s.get("team") or {}).get("id") == team]
            for s in mine:
                player = s.get("playerIn") or {}
                on.setdefault(player.get("id"), []).append(s.get("minute"))
                names[player.get("id")].add(player.get("name"))
                off[(s.get("playerOut") or {}).get("id")].append(s.get("minute"))
            for b in filter(None, body.get("bookings") or []):
                if (b.get("team") or {}).get("id") == team and b.get("card") == "RED":
                    off[(b.get("player") or {}).get("id")].append(b.get("minute"))
            starters = {p.get("id") for p in sheet}
            for p in sheet:
                names[p.get("id")].add(p.get("name"))
            for player in (starters | set(on)) - {None}:
                began = 0 if player in starters else min((m for m in on[player] if m is not None), default=None)
                ended = min((m for m in off[player] if m is not None), default=90)
                expected.append((match, (body.get("competition") or {}).get("id"), team, player,
                                 min((n for n in names[player] if n is not None), default=None), player in starters,
                                 began, ended, None if began is None else max(0, ended - began)))
    assert _rows(jobs.match_lineups(spark, odd_dir)) == sorted(expected, key=repr)


def test_goals_fall_to_those_on_the_pitch(spark):
    fielded = spark.createDataFrame(
        [(1, 9, 10, 100, " A ", True, 0, 60, 60), (1, 9, 10, 101, "B", False, 60, 90, 30),
         (1, 9, 20, 200, "C", True, 0, 90, 90), (2, 9, 10, 100, "A", True, 0, 90, 90)],
        "matchId long, competitionId long, teamId long, playerId long, player string, started boolean, "
        "minute_on long, minute_off long, minutes long")
    events = spark.createDataFrame(
        [("goal", 1, 10, 60, "A", None), ("goal", 1, 10, 61, "B", False), ("goal", 1, 20, 70, "X", True),
         ("card", 1, 20, 71, "C", None)],
        "type string, match_id long, team_id long, minute long, player string, own_goal boolean")
    from matchflow.operators import lineups

    assert _rows(lineups.plus_minus(fielded, events)) == [
        (9, 10, 100, 2, 150, 1, 0, 1), (9, 10, 101, 1, 30, 1, 1, 0), (9, 20, 200, 1, 90, 1, 2, -1)]
    assert _rows(lineups.scorer_rates(fielded, events)) == [(9, 10, "A", 2, 150, 1, 0.6), (9, 10, "B", 1, 30, 1, 3.0)]


def test_standings_differences(spark):
    day = dt.date(2025, 9, 1)
    published = spark.createDataFrame(
        [(day, 1, None, 5, "TOTAL", 2, 4, 1), (day, 1, None, 6, "TOTAL", 2, 3, 0), (day, 1, None, 6, "HOME", 9, 9, 9),
         (day, 1, None, 7, "TOTAL", 0, None, 0)],
        "snapshot_date date, competitionId long, group string, teamId long, type string, playedGames long, "
        "points long, goalDifference long")
    computed = spark.createDataFrame(
        [(day, 1, None, 5, 2, 4, 1), (day, 1, None, 6, 2, 6, 0), (day, 1, None, 8, 1, 0, -1), (day, 2, None, 5, 1, 3, 1)],
        "snapshot_date date, competitionId long, group string, teamId long, played long, points long, "
        "goal_difference long")
    assert [r[3:] for r in _rows(standings.standings_differences(published, computed))] == [
        (6, 2, 2, 0, 0, 3, 6), (7, 0, 0, 0, 0, None, 0), (8, 0, 1, 0, -1, 0, 0)]


def test_listing_differences(spark):
    day = dt.date(2025, 9, 2)
    pages = spark.createDataFrame([(day, (("2025-09-01", "2025-09-02"), [
        (1, "2025-09-01T19:00:00Z", "TIMED", ((None, None),)), (2, "2025-09-01T19:00:00Z", "FINISHED", ((1, 0),)),
        (3, "2025-09-02T19:00:00Z", "TIMED", None)]))],
        "snapshot_date date, doc struct<filters:struct<dateFrom:string,dateTo:string>,matches:array<struct<id:long,"
        "utcDate:string,status:string,score:struct<fullTime:struct<home:long,away:long>>>>>")
    matches = spark.createDataFrame(
        [(day, 1, "TIMED", "2025-09-01T19:00:00Z", None), (day, 2, "FINISHED", "2025-09-01T19:00:00Z", (1, 1)),
         (day, 4, "TIMED", "2025-09-02T19:00:00Z", None), (day, 5, "TIMED", "2025-09-03T19:00:00Z", None)],
        "snapshot_date date, matchId long, status string, date string, scoreFullTime struct<home:long,away:long>")
    assert [r[1:] for r in _rows(standings.listing_differences(pages, matches))] == [
        (2, "differs"), (3, "not_paged"), (4, "not_listed")]


def test_title_odds_against_all_outcomes(spark):
    """Two matches left among three teams: the nine outcomes are weighed exactly."""
    matches = spark.createDataFrame(
        [(1, "TIMED", 1, None, 10, 11), (2, "SCHEDULED", 1, None, 12, 10), (3, "FINISHED", 1, None, 11, 12)],
        "matchId long, status string, competitionId long, group string, homeTeamId long, awayTeamId long")
    finished = spark.createDataFrame([(1, 2, 0), (1, 1, 0), (1, 1, 1), (1, 0, 1)],
                                     "competitionId long, home_goals long, away_goals long")
    table = spark.createDataFrame([(1, None, 11, 3), (1, None, 12, 1)],
                                  "competitionId long, group string, teamId long, points long")
    exact = defaultdict(float)
    chances = {(3, 0): 0.5, (1, 1): 0.25, (0, 3): 0.25}
    for (h1, a1), p1 in chances.items():
        for (h2, a2), p2 in chances.items():
            end = {10: h1 + a2, 11: 3 + a1, 12: 1 + h2}
            top = [t for t, points in end.items() if points == max(end.values())]
            for t in top:
                exact[t] += p1 * p2 / len(top)
    got = {r.teamId: r for r in standings.title_odds(matches, finished, table).collect()}
    assert {t: (r.points, r.remaining) for t, r in got.items()} == {10: (0, 2), 11: (3, 1), 12: (1, 1)}
    assert all(abs(r.title_probability - exact[t]) < 0.02 for t, r in got.items())
    assert abs(sum(r.title_probability for r in got.values()) - 1) < 1e-6


def test_extraction_accounts_for_every_request(spark, scratch_dir):
    day = "2025-09-01"
    src = write_tables(spark, scratch_dir, {
        "catalogue_responses": response_rows([{"competitions": [{"code": "AAA"}]}], day),
        "competition_responses": response_rows([{"id": 1}], day, key_of=lambda d, i: "AAA"),
        "standings_responses": response_rows(["{cut off"], day, key_of=lambda d, i: "AAA"),
        "match_responses": response_rows([{"matches": []}], day, key_of=lambda d, i: "BBB"),
        "team_responses": response_rows([{"teams": []}], day, key_of=lambda d, i: "teams"),
        "all_matches_responses": response_rows([None], day, status=500, key_of=lambda d, i: "matches")})
    raw = os.path.join(scratch_dir, "raw")
    for _ in range(2):
        got = {r.dataset: (r.attempts, r.pages, r.landed_pages, r.outcome, r.error is None)
               for r in jobs.daily_extraction(spark, src, raw).collect()}
        assert got == {"competition": (1, 1, 1, "landed", True), "standings": (1, 1, 0, "failed", False),
                       "matches": (0, 0, 0, "unanswered", False), "teams": (1, 1, 1, "landed", True),
                       "all_matches": (1, 1, 0, "failed", False)}
    assert {r.dataset for r in spark.read.parquet(f"{raw}/rejected_requests").collect()} == {
        "standings", "matches", "all_matches"}


def test_extraction_moves_each_answer_once_and_lands_the_latest(spark, scratch_dir, monkeypatch):
    day = "2025-09-01"
    pages = response_rows([{"matches": [n]} for n in range(3)], day, key_of=lambda d, i: "AAA")
    src = write_tables(spark, scratch_dir, {
        "catalogue_responses": response_rows([{"competitions": [{"code": "AAA"}, {"code": None}]}], day),
        "match_responses": [(i, r[1], k, None, *r[4:]) for i, (r, k) in enumerate(zip(pages, ["AAA", "AAA", None]), 1)],
        **{f"{t}_responses": response_rows([], day) for t in ("competition", "standings", "team", "all_matches")}})
    plans, write = [], lake._write_each
    monkeypatch.setattr(lake, "_write_each", lambda rows, *args: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or write(rows, *args))
    raw = os.path.join(scratch_dir, "raw")
    report = {r.dataset: (r.attempts, r.pages, r.landed_pages) for r in jobs.daily_extraction(spark, src, raw).collect()}
    assert report["matches"] == (2, 0, 0)  # answers without a page number are counted, not taken for pages
    landed = lake.read_landed(spark, f"{raw}/answers", "response_id bigint").collect()
    assert [(r.dataset, r.resource_key, r.page, r.response_id) for r in landed] == [("matches", "AAA", None, 2)]
    assert len(plans) == 5
    for plan in plans:  # above the join with the requests, texts are shuffled by page and not once more
        assert plan[:plan.index("Join LeftSemi")].count("Repartition") == 1
        assert "competitions" not in plan  # the catalogue is read once, not for each dataset
