"""Running totals, what was known before kick-off, congestion, turnarounds, scorers and field paths,
each against a row-by-row version over the odd tables."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchflow.operators import lineups, live, schedule
from matchflow.operators.fields import field_types
from matchflow.plans import jobs
from oracle import json_objects, sorted_rows


def _versions(folder):
    """Every version of every match: (order, date filed, match element, competition id)."""
    for row in json_objects(folder, "match_responses"):
        competition = (row["doc"].get("competition") or {}).get("id")
        for m in filter(None, row["doc"].get("matches") or []):
            if m.get("id") is not None:
                yield (row["fetched_at"], row["response_id"], row["snapshot_date"]), row["snapshot_date"], m, competition


def _current(folder):
    best = {}
    for order, _, m, competition in _versions(folder):
        if m["id"] not in best or order > best[m["id"]][0]:
            best[m["id"]] = (order, m, competition)
    return best


def _time(text):
    try:
        return dt.datetime.fromisoformat(text or "").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _side(m, side):
    return (m.get(side) or {}).get("id")


def _goals(m, part):
    pair = ((m.get("score") or {}).get(part)) or {}
    return None if pair.get("home") is None or pair.get("away") is None else pair["home"] + pair["away"]


def _totals(state):
    out = {}
    for competition in {c for _, _, c in state.values()}:
        own = [m for _, m, c in state.values() if c == competition]
        sums = []
        for part in ("halfTime", "fullTime"):
            known = [g for g in (_goals(m, part) for m in own) if g is not None]
            sums.append(sum(known) if known else None)
        out[competition] = (len(own), *sums, len({_side(m, "awayTeam") for m in own} - {None}))
    return out


def test_running_summary_follows_every_change(spark, odd_dir, scratch_dir):
    filed = defaultdict(list)
    for order, date, m, competition in _versions(odd_dir):
        filed[date].append((order, m, competition))
    state, before, expected = {}, {}, []
    for date in sorted(filed):
        for order, m, competition in filed[date]:
            if m["id"] not in state or order > state[m["id"]][0]:
                state[m["id"]] = (order, m, competition)
        now = _totals(state)
        nothing = (0, None, None, 0)
        expected += [(date, c, *now.get(c, nothing)) for c in now.keys() | before.keys() if now.get(c, nothing) != before.get(c, nothing)]
        before = now
    table, dates = f"{scratch_dir}/running", sorted(filed)
    for until in (dates[len(dates) // 3], dates[len(dates) // 3], dates[len(dates) // 2]):  # the second adds nothing
        part = sorted_rows(jobs.running_summary(spark, odd_dir, table, until))
        assert part == sorted((e for e in expected if e[0] <= until), key=repr)
    assert sorted_rows(jobs.running_summary(spark, odd_dir, table)) == sorted(expected, key=repr)
    assert sorted_rows(jobs.running_summary(spark, odd_dir, table)) == sorted(expected, key=repr)


def test_standing_before_kick_off(spark, odd_dir):
    def falling(value):
        return (value is not None, value if value is not None else 0)

    lines = defaultdict(list)
    for row in json_objects(odd_dir, "standings_responses"):
        competition = (row["doc"].get("competition") or {}).get("id")
        for s in filter(None, row["doc"].get("standings") or []):
            for t in filter(None, (s.get("table") or []) if s.get("type") == "TOTAL" else []):
                order = (row["fetched_at"], row["response_id"], falling(t.get("playedGames")),
                         falling(None if t.get("position") is None else -t["position"]), falling(t.get("points")))
                lines[competition, (t.get("team") or {}).get("id")].append((order, t.get("position"), t.get("points"), row["fetched_at"]))
    expected = []
    for match, (_, m, competition) in _current(odd_dir).items():
        kick_off = _time(m.get("utcDate"))
        if kick_off is None:
            continue
        sides = []
        for side in ("homeTeam", "awayTeam"):
            team = _side(m, side)
            known = [] if competition is None or team is None else [x for x in lines[competition, team] if x[3] < kick_off]
            sides += max(known)[1:] if known else (None, None, None)
        expected.append((match, *sides))
    got = sorted_rows(jobs.prematch_standing(spark, odd_dir))
    assert got == sorted(expected, key=repr) and any(r[1] is not None for r in got)


def test_nothing_published_at_kick_off_is_known_before(spark):
    kick_off = dt.datetime(2025, 9, 1, 15)
    line = {"team": {"id": 7}, "playedGames": 1, "position": 3, "points": 1}
    tables = spark.createDataFrame(
        [(kick_off - dt.timedelta(hours=h), 1, {"competition": {"id": 1}, "standings": [{"type": "TOTAL", "table": [line | {"position": 9 - h}]}]})
         for h in (0, 1, 2)],
        "fetched_at timestamp, response_id bigint, doc struct<competition: struct<id: bigint>, standings: array<struct<type: string, "
        "table: array<struct<team: struct<id: bigint>, playedGames: bigint, position: bigint, points: bigint>>>>>")
    matches = spark.createDataFrame([(1, 1, "2025-09-01T15:00:00Z", 7, 8), (2, 1, "soon", 7, 8)],
                                    "matchId bigint, competitionId bigint, date string, homeTeamId bigint, awayTeamId bigint")
    assert sorted_rows(schedule.prematch_standing(matches, tables)) == [(1, 8, 1, kick_off - dt.timedelta(hours=1), None, None, None)]


@pytest.mark.parametrize("hours", [48, 200])
def test_congested_fixtures(spark, odd_dir, hours):
    due = defaultdict(set)
    for match, (_, m, _) in _current(odd_dir).items():
        kick_off = _time(m.get("utcDate"))
        if kick_off is None or m.get("status") in ("POSTPONED", "SUSPENDED", "CANCELLED"):
            continue
        involved = [("team", _side(m, s)) for s in ("homeTeam", "awayTeam")] + [("referee", (r or {}).get("id")) for r in m.get("referees") or []]
        for who in involved:
            if who[1] is not None:
                due[who].add((kick_off, match))
    expected = [(*who, a[1], b[1], (b[0] - a[0]) // dt.timedelta(minutes=1)) for who, matches in due.items()
                for a in matches for b in matches if a < b and b[0] - a[0] < dt.timedelta(hours=hours)]
    assert expected and sorted_rows(jobs.fixture_congestion(spark, odd_dir, hours)) == sorted(expected, key=repr)


def _events(folder):
    first = {}
    for row in json_objects(folder, "live_messages", "value", "true", "received_at, msg_offset"):
        if row["doc"].get("event_id") is not None:
            first.setdefault(row["doc"]["event_id"], row["doc"])
    return first


def test_turnarounds(spark, odd_dir):
    matches = defaultdict(list)
    for event, e in _events(odd_dir).items():
        score = e.get("score") or {}
        if e.get("type") == "goal" and e.get("match_id") is not None and None not in (score.get("home"), score.get("away")):
            matches[e["match_id"]].append((score["home"] + score["away"], e.get("ts") is None, e.get("ts") or "", event, score["home"] - score["away"]))
    expected = []
    for match, scored in matches.items():
        leads, leader, changes = [g[-1] for g in sorted(scored)], 0, 0
        for lead in leads:
            side = (lead > 0) - (lead < 0)
            changes += side != 0 and leader == -side
            leader = side or leader
        final = (leads[-1] > 0) - (leads[-1] < 0)
        expected.append((match, leads.count(0), changes, max(0, *(-final * lead for lead in leads))))
    assert sorted_rows(jobs.match_turnarounds(spark, odd_dir)) == sorted(expected, key=repr)


def test_a_comeback(spark):
    # A made-up match: 1-0, 1-1, 1-2, 1-3, 2-3, 3-3, 4-3, its goals arriving in any order.
    goals = [(1, 0), (1, 1), (1, 2), (1, 3), (2, 3), (3, 3), (4, 3)]
    rows = [(f"e{i}", 5, "goal", f"t{i}", h, a) for i, (h, a) in enumerate(goals)][::-1]
    events = spark.createDataFrame(rows, "event_id string, match_id bigint, type string, ts string, score_home bigint, score_away bigint")
    assert sorted_rows(live.turnarounds(events)) == [(5, 2, 2, 2)]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower().strip()


def test_scorers_are_found(spark, odd_dir):
    teams = defaultdict(list)
    for r in jobs.match_lineups(spark, odd_dir).where("player is not null").collect():
        teams[r["matchId"], r["teamId"]].append((r["playerId"], _plain(r["player"])))
    expected = []
    for event, e in _events(odd_dir).items():
        if e.get("type") == "goal" and e.get("own_goal") is not True and e.get("player") is not None:
            key = (e.get("match_id"), e.get("team_id"))
            near = [(d, i) for i, name in teams.get(key, []) if (d := _distance(_plain(e["player"]), name)) <= 2]
            distance, player = min(near, default=(None, None))
            expected.append((event, *key, e["player"], player, distance))
    assert sorted_rows(jobs.scorer_identities(spark, odd_dir)) == sorted(expected, key=repr)


def test_spelling_does_not_matter(spark):
    # Made-up players; the feed's names have other accents, cases, outer spaces or up to two wrong letters.
    fielded = spark.createDataFrame([(1, 2, 10, "Łukas Pérez"), (1, 2, 11, "Ana Pérès"), (1, 3, 12, "Jo Ek"), (1, 2, 9, "Jo Ek"), (1, 2, 8, "Jo Ek")],
                                    "matchId bigint, teamId bigint, playerId bigint, player string")
    said = ["  łUKAS PEREZ ", "Lukas Peres", "Ana Perez", "Jo Ok", "Nobody", "Ana Pérès"]
    events = spark.createDataFrame([(str(i), 1, 2, name, "goal", None) for i, name in enumerate(said)],
                                   "event_id string, match_id bigint, team_id bigint, player string, type string, own_goal boolean")
    got = {r["event_id"]: (r["playerId"], r["distance"]) for r in lineups.scorer_identities(fielded, events).collect()}
    assert got == {"0": (10, 0), "1": (10, 2), "2": (11, 1), "3": (8, 1), "4": (None, None), "5": (11, 0)}


def test_players_used_in_four_weeks(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        fielded = jobs._fielded(spark, folder).where("day is not null and competitionId is not null").distinct().collect()
        days = defaultdict(set)
        for r in fielded:
            days[r["day"], r["competitionId"]].add(r["playerId"])
        got = {(r["day"], r["competitionId"]): r["players"] for r in jobs.players_used(spark, folder).collect()}
        assert got.keys() == days.keys() and got
        for (day, competition), players in got.items():
            exact = set().union(*(p for (d, c), p in days.items() if c == competition and 0 <= (day - d).days < 28))
            assert abs(players - len(exact)) <= 0.05 * len(exact)


def test_field_catalogue(spark, odd_dir):
    def walk(value, path):
        if path:
            yield path, {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        for name, inner in value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ():
            yield from walk(inner, path + "[]" if name is None else f"{path}.{name}" if path else name)

    expected = []
    for dataset, table in (("catalogue", "catalogue"), ("competition", "competition"), ("standings", "standings"), ("matches", "match"),
                           ("teams", "team"), ("all_matches", "all_matches"), ("lineup", "lineup")):
        values, documents = Counter(), Counter()
        for row in json_objects(odd_dir, f"{table}_responses"):
            found = Counter(walk(row["doc"], ""))
            values.update(found)
            documents.update(found.keys())
        expected += [(dataset, *key, n, documents[key]) for key, n in values.items()]
    assert sorted_rows(jobs.raw_field_catalogue(spark, odd_dir)) == sorted(expected, key=repr)


def test_repeated_names_and_nested_arrays_are_counted():
    assert field_types('{"a": 1, "a": "x", "b": [[1, null], {"c": true}]}') == Counter({
        ("a", "number"): 1, ("a", "string"): 1, ("b", "array"): 1, ("b[]", "array"): 1, ("b[]", "object"): 1,
        ("b[][]", "number"): 1, ("b[][]", "null"): 1, ("b[].c", "boolean"): 1})
