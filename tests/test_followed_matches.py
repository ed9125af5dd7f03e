"""Matches followed live, against row-by-row versions and over restarts. The messages are made up."""

import datetime as dt
import json
import os
import random

from matchflow.operators import live
from matchflow.plans import jobs

SCHEMA = "msg_offset bigint, channel int, received_at timestamp, value string"
T0 = dt.datetime(2025, 9, 1, 18)
CARDS = "event_id: string, team_id: bigint, card_ts: bigint, goal_event_id: string, goal_team_id: bigint, goal_ts: bigint"


def made_up_feed(seed, n_matches=12):
    rng, events = random.Random(seed), []
    for match in range(n_matches):
        for i in range(rng.randrange(1, 25)):
            kind = rng.choice(["goal", "card", "card", "substitution"])
            at = T0 + dt.timedelta(minutes=rng.randrange(100), seconds=rng.randrange(2) * 30)
            events.append({"event_id": f"{match}-{i}", "match_id": match, "type": kind, "ts": at.isoformat() + "Z", "team_id": rng.randrange(2),
                           "card": rng.choice(["red", "yellow"]) if kind == "card" else None})
    sent = events + rng.sample(events, len(events) // 3)  # some twice, all in any order and up to hours late
    rng.shuffle(sent)
    return events, [(i, i % 3, T0 + dt.timedelta(minutes=3 * i), json.dumps(e)) for i, e in enumerate(sent)]


def expected_cards(events):
    out = []
    for e in events:
        if e["card"] == "red":
            late = [g for g in events if g["type"] == "goal" and g["match_id"] == e["match_id"] and g["ts"] > e["ts"]
                    and dt.datetime.fromisoformat(g["ts"]) - dt.datetime.fromisoformat(e["ts"]) <= dt.timedelta(minutes=10)]
            goal = min(late, key=lambda g: (g["ts"], g["event_id"]), default={})
            out.append((e["event_id"], e["match_id"], e["team_id"], goal.get("event_id"), goal.get("team_id")))
    return sorted(out, key=repr)


def test_sessions_and_cards_of_the_feed(spark, odd_dir):
    expected = live.sessions(jobs._live_events_batch(spark, odd_dir).where("kind = 'event'")).collect()
    assert sorted(map(tuple, jobs.live_match_sessions(spark, odd_dir).collect())) == sorted(map(tuple, expected)) != []
    events = [r.asDict() for r in jobs._live_events_batch(spark, odd_dir).where("match_id is not null and event_ts is not null").collect()]
    cards = []
    for e in events:
        if e["type"] == "card" and e["card"] == "red":
            late = [(g["event_ts"], g["event_id"]) for g in events if g["type"] == "goal" and g["match_id"] == e["match_id"]
                    and dt.timedelta(0) < g["event_ts"] - e["event_ts"] <= dt.timedelta(minutes=10)]
            at, goal = min(late, default=(None, None))
            cards.append((e["event_id"], e["match_id"], e["event_ts"], goal, at))
    got = [(r["event_id"], r["match_id"], r["card_ts"], r["goal_event_id"], r["goal_ts"]) for r in jobs.red_card_aftermath(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(cards, key=repr)
