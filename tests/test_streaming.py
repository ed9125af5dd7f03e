"""Live feed streams: restart from the checkpoint, copies once, state equals batch."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from matchflow.operators import live
from matchflow.streaming import live as live_stream

SCHEMA = "msg_offset bigint, channel int, received_at timestamp, value string"
T0 = dt.datetime(2025, 9, 1, 18, 0, 0)


def _event(eid, match, kind, minute, **extra):
    # Made-up live messages for the test.
    body = {"event_id": eid, "match_id": match, "competition_id": 7, "type": kind, "minute": minute,
            "ts": (T0 + dt.timedelta(minutes=minute)).isoformat() + "Z"}
    body.update(extra)
    return json.dumps(body)


def _messages():
    rows = [
        (1, 0, T0, _event("e1", 10, "kick_off", 0)),
        (2, 0, T0 + dt.timedelta(minutes=20), _event("e2", 10, "goal", 20, team_id=1, player=" A. Striker ",
                                                      score={"home": 1, "away": 0})),
        (3, 1, T0 + dt.timedelta(minutes=21), _event("e2", 10, "goal", 20, team_id=1, player=" A. Striker ",
                                                      score={"home": 1, "away": 0})),
        (4, 0, T0 + dt.timedelta(minutes=30), "PING"),
        (5, 0, T0 + dt.timedelta(minutes=31), '{"type":"heartbeat"}'),
        (6, 0, T0 + dt.timedelta(minutes=32), '{"type":"goal","match_id":10}'),
        (7, 0, T0 + dt.timedelta(minutes=33), '{"event_id":"e9","match_id":10,'),
    ]
    later = [
        (2, 0, T0 + dt.timedelta(minutes=20), _event("e2", 10, "goal", 20, team_id=1, player=" A. Striker ",
                                                      score={"home": 1, "away": 0})),
        (8, 0, T0 + dt.timedelta(minutes=95), _event("e3", 10, "full_time", 90, score={"home": 1, "away": 0})),
        (9, 1, T0 + dt.timedelta(minutes=96), _event("e4", 11, "goal", 5, team_id=3, player="B")),
    ]
    return rows, later


def test_ingest_restart_loses_and_repeats_nothing(spark, scratch_dir):
    first, later = _messages()
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "part-a"))
    events, rejects, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "rejects", "ckpt"))

    def run():
        stream = live_stream.read_feed(spark, feed + "/*", file_glob="*.parquet")
        live_stream.ingest(stream, events, rejects, ckpt)

    run()
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "part-b"))
    run()
    got = live_stream.read_appended(spark, events)
    keys = sorted((r.channel, r.msg_offset) for r in got.collect())
    # Offset 2 of channel 0 arrives twice (a replayed copy) and lands once; the resend on channel 1 stays.
    assert keys == [(0, 1), (0, 2), (0, 8), (1, 3), (1, 9)]
    bad = {(r.msg_offset, r.reason) for r in live_stream.read_appended(spark, rejects).collect()}
    assert bad == {(4, "not_json"), (6, "no_event_id"), (7, "not_json")}


def test_streamed_state_equals_batch(spark, scratch_dir):
    first, later = _messages()
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "part-a"))
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    live_stream.score_state(live_stream.read_feed(spark, feed + "/*", file_glob="*.parquet"), state, ckpt)
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "part-b"))
    live_stream.score_state(live_stream.read_feed(spark, feed + "/*", file_glob="*.parquet"), state, ckpt)
    got = {r.match_id: r for r in live_stream.read_state(spark, state, ["match_id"]).collect()}
    assert got[10].goals == 1 and got[10].finished is True
    assert (got[10].score_home, got[10].score_away) == (1, 0)
    assert got[11].goals == 1 and got[11].finished is False


def test_first_delivery_is_kept(spark):
    first, later = _messages()
    decoded = live.decode_messages(spark.createDataFrame(first + later, SCHEMA))
    dedup = live.first_deliveries(live.events(decoded))
    row = dedup.where(F.col("event_id") == "e2").collect()
    assert len(row) == 1 and row[0].msg_offset == 2


def test_goal_scorer_names_are_trimmed(spark):
    first, later = _messages()
    decoded = live.decode_messages(spark.createDataFrame(first + later, SCHEMA))
    board = live.scorers_leaderboard(live.first_deliveries(live.any_event_id(decoded))).collect()
    assert {(r.player, r.goals) for r in board} == {("A. Striker", 1), ("B", 1)}
