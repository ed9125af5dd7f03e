"""Live tables, suspensions, opponents to come, dossiers, restatements and the archive, each against
a row-by-row version over the odd tables."""

import datetime as dt
import hashlib
import json
from collections import defaultdict

import duckdb
import pytest

from matchflow.operators import matchday
from matchflow.plans import archive, jobs
from matchflow.plans.sql_definitions import DEFINITIONS
from matchflow.sinks import lake
from oracle import json_objects, sorted_rows

TABLES = {"competition": "competition", "standings": "standings", "matches": "match", "teams": "team", "all_matches": "all_matches"}


@pytest.fixture(scope="module")
def matches(odd_dir):
    """Per date, every match element of the pages that stand, with its competition."""
    pages = {(r["snapshot_date"], r["resource_key"], r["page"]): r["doc"] for r in json_objects(odd_dir, "match_responses")}
    out = defaultdict(list)
    for (date, _, _), doc in pages.items():
        competition = (doc.get("competition") or {}).get("id")
        for m in filter(None, doc.get("matches") or []):
            goals = (m.get("score") or {}).get("fullTime") or {}
            out[date].append({"id": m.get("id"), "table": (competition, m.get("group")), "date": m.get("utcDate"), "status": m.get("status"),
                              "teams": [(m.get(side) or {}).get("id") for side in ("homeTeam", "awayTeam")],
                              "goals": (goals.get("home"), goals.get("away"))})
    return out


def _counted(rows):
    """Finished matches with a score, one per id."""
    return {m["id"]: m for m in rows if m["status"] in ("FINISHED", "AWARDED") and None not in m["goals"]}


def _table(played):
    """Lines per table and team: (points, goal difference, goals for, played)."""
    lines = defaultdict(lambda: (0, 0, 0, 0))
    for m in played:
        for team, own, other in zip(m["teams"], m["goals"], m["goals"][::-1]):
            if team is not None:
                points = 3 if own > other else own == other
                lines[m["table"], team] = tuple(a + b for a, b in zip(lines[m["table"], team], (points, own - other, own, 1)))
    return lines


def _positions(lines):
    out = {}
    for table in {t for t, _ in lines}:
        order = sorted((team for t, team in lines if t == table), key=lambda team: (*(-x for x in lines[table, team][:3]), team))
        out.update({(table, team): i for i, team in enumerate(order, 1)})
    return out


def test_live_tables(spark, odd_dir, matches, scratch_dir):
    scores = {r["match_id"]: (r["score_home"] or 0, r["score_away"] or 0) for r in jobs.live_score_state(spark, odd_dir).collect()}
    expected = []
    for date, rows in matches.items():
        counted = _counted(rows)
        live = {m["id"]: {**m, "goals": scores[m["id"]]} for m in rows
                if m["id"] in scores and m["id"] not in counted and (m["date"] or "").startswith(str(date)) and None not in m["teams"]}
        base, now = _table(counted.values()), _table([*counted.values(), *live.values()])
        before, after = _positions(base), _positions(now)
        expected += [(date, *table, team, after[table, team], before.get((table, team)), played, scored, difference, points)
                     for (table, team), (points, difference, scored, played) in now.items() if table in {m["table"] for m in live.values()}]
    assert expected
    for _ in range(2):  # the second call takes up the stream where the first one stopped
        assert sorted_rows(jobs.live_table(spark, odd_dir, scratch_dir)) == sorted(expected, key=repr)


def test_a_first_match_under_way(spark):
    # Made-up matches: teams 1 and 2 have drawn, 3 leads its first match against 1; 4 and 5 don't play today.
    shape = ("snapshot_date date, matchId bigint, competitionId bigint, group string, matchDay bigint, date string, homeTeamId bigint, "
             "awayTeamId bigint, {} fetched_at timestamp, response_id bigint")
    today = dt.date(2025, 9, 7)
    landed = (dt.datetime(2025, 9, 7, 6), 1)
    finished = spark.createDataFrame([(today, 10, 1, None, 1, "2025-08-30T15:00:00Z", 1, 2, 1, 1, *landed),
                                      (today, 11, 1, "B", 1, "2025-08-30T15:00:00Z", 4, 5, 2, 0, *landed)],
                                     shape.format("home_goals bigint, away_goals bigint,"))
    due = spark.createDataFrame([(today, 12, 1, None, 2, "2025-09-07T15:00:00Z", 3, 1, *landed)] * 2, shape.format(""))
    scores = spark.createDataFrame([(12, 2, None), (11, 9, 9)], "match_id bigint, score_home bigint, score_away bigint")
    assert sorted_rows(matchday.live_table(due, finished, scores)) == [
        (today, 1, None, 1, 3, 1, 2, 1, -2, 1), (today, 1, None, 2, 2, 2, 1, 1, 0, 1), (today, 1, None, 3, 1, None, 1, 2, 2, 3)]


def _suspended(folder, matches):
    sheets = {r["doc"]["id"]: r["doc"] for r in json_objects(folder, "lineup_responses") if r["doc"].get("id") is not None}
    for date, rows in matches.items():
        last = {}
        for m in rows:
            if m["status"] in ("FINISHED", "AWARDED") and m["id"] is not None and m["date"] is not None:
                for team in set(m["teams"]) - {None}:
                    last[team] = max(last.get(team, ("",)), (m["date"], m["id"]))
        for team, (_, match) in last.items():
            names = defaultdict(set)
            for b in filter(None, sheets.get(match, {}).get("bookings") or []):
                player = b.get("player") or {}
                if b.get("card") == "RED" and (b.get("team") or {}).get("id") == team and player.get("id") is not None:
                    names[player["id"]].add(player.get("name"))
            for player, said in names.items():
                yield date, team, player, min(said - {None}, default=None), match


def test_suspended_players(spark, odd_dir, matches):
    expected = sorted(_suspended(odd_dir, matches), key=repr)
    assert expected and sorted_rows(jobs.player_availability(spark, odd_dir)) == expected


def test_opponents_to_come(spark, odd_dir, matches):
    expected = {}
    for date, rows in matches.items():
        lines = _table(_counted(rows).values())
        left = {m["id"]: m for m in rows if None not in m["teams"] and m["status"] in (
            "SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "POSTPONED", "SUSPENDED")}
        met = defaultdict(list, {key: [] for key in lines})
        for m in left.values():
            for team, opponent in (m["teams"], m["teams"][::-1]):
                met[m["table"], team].append(lines.get((m["table"], opponent)))
        for (table, team), opponents in met.items():
            rates = [o[0] / o[3] for o in opponents if o]
            expected[date, *table, team] = (len(opponents), sum(rates) / len(rates) if rates else None)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.schedule_strength(spark, odd_dir).collect()}
    assert got.keys() == expected.keys() and any(rate for _, rate in expected.values())
    for key, (remaining, rate) in expected.items():
        assert got[key] == (remaining, None if rate is None else pytest.approx(rate, rel=1e-9)), key


def test_restated_summaries(spark, odd_dir, scratch_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    dates = [r[0] for r in con.sql(f"SELECT DISTINCT snapshot_date FROM '{odd_dir}/match_responses.parquet'").fetchall()]

    def summary(date, known):
        for table in ("match_responses", "competition_responses"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{odd_dir}/{table}.parquet' WHERE snapshot_date = '{date}' AND {known}")
        found = con.execute(DEFINITIONS["competition_summary"])
        rows = [dict(zip((c[0] for c in found.description), r)) for r in found.fetchall()]
        return {r["competitionId"]: r for r in rows}

    expected, stored = [], []
    for date in dates:
        first, final = summary(date, f"fetched_at < TIMESTAMPTZ '{date + dt.timedelta(days=1)} 00:00:00+00'"), summary(date, "true")
        stored += [(date, *(r[c] for c in sorted(r))) for r in final.values()]
        for competition in first.keys() | final.keys():
            a, b = (v.get(competition) for v in (first, final))
            totals = [v and v[c] for c in ("totalMatch", "totalFullTimeScore", "totalHalfTimeScore", "totalTeams") for v in (a, b)]
            if totals[::2] != totals[1::2] or a is None or b is None:
                expected.append((date, competition, "added" if a is None else "removed" if b is None else "changed", *totals))
    assert expected
    for _ in range(2):  # a second run finds the same and changes nothing
        assert sorted_rows(jobs.late_restatement(spark, odd_dir, scratch_dir)) == sorted(expected, key=repr)
        current = lake.read_dates(spark, f"{scratch_dir}/current")
        assert sorted_rows(current.select("snapshot_date", *sorted(set(current.columns) - {"snapshot_date"}))) == sorted(stored, key=repr)


def test_archive_gives_back_every_date(spark, odd_dir, scratch_dir):
    files = {}
    for dataset, table in TABLES.items():
        for date, key, page, body in duckdb.sql(f"""SELECT snapshot_date, resource_key, page, body FROM '{odd_dir}/{table}_responses.parquet'
                                                    WHERE status = 200 AND body IS NOT NULL ORDER BY fetched_at, response_id""").fetchall():
            files[dataset, date, key, page] = body
    seen, expected = set(), []
    for dataset, date in sorted({k[:2] for k in files}):
        bodies = [body for k, body in files.items() if k[:2] == (dataset, date)]
        new = {(dataset, b) for b in bodies} - seen
        seen |= new
        expected.append((dataset, date, len(bodies), sum(len(b.encode()) for b in bodies), len(new), sum(len(b.encode()) for _, b in new), len(bodies)))
    for _ in range(2):
        assert sorted_rows(jobs.raw_archive(spark, odd_dir, scratch_dir)) == sorted(expected, key=repr)
        assert archive._stored_bodies(spark, scratch_dir).count() == len(seen)
    day = max(k[1] for k in files)
    restored = {tuple(r)[:4]: hashlib.md5(r["body"].encode()).digest() for r in archive.restore(spark, scratch_dir, day).collect()}
    assert restored == {k: hashlib.md5(b.encode()).digest() for k, b in files.items() if k[1] == day}
