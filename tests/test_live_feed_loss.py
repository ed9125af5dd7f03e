"""Nothing of the live feed may be lost, whatever order and shape it arrives in."""

import datetime as dt
import json

from matchflow.functions.schemas import LIVE_MESSAGE
from matchflow.streaming import live


def message(offset, channel, received, event, ts):
    # Made-up goal messages.
    body = {"event_id": event, "match_id": 7, "competition_id": 1, "type": "goal", "minute": 5, "ts": ts, "team_id": 3}
    return offset, channel, received, json.dumps(body)


def rows(spark, data):
    order = {"msg_offset": 0, "channel": 1, "received_at": 2, "value": 3}
    return spark.createDataFrame([tuple(r[order[f.name]] for f in LIVE_MESSAGE.fields) for r in data], LIVE_MESSAGE)


def test_older_channel_folder_table_and_future_event(spark, scratch_dir):
    day = dt.datetime(2025, 9, 1, 12)
    table, state, seen = f"{scratch_dir}/live_messages.parquet", f"{scratch_dir}/goals", f"{scratch_dir}/seen"
    batches = [[message(1, 0, day, "e1", "2031-01-01T00:00:00Z")],
               [message(1, 1, day - dt.timedelta(hours=5), "e2", "2025-09-01T07:00:00Z"),
                message(1, 0, day, "e1", "2031-01-01T00:00:00Z")]]
    for batch in batches:
        rows(spark, batch).coalesce(1).write.mode("append").parquet(table)
        live.goals_windowed(live.read_feed(spark, scratch_dir), state, f"{scratch_dir}/c1")
        live.run(live.without_copies(live.read_feed(spark, scratch_dir)), {seen: lambda b: b}, f"{scratch_dir}/c2")
    assert sorted(r["channel"] for r in spark.read.parquet(seen).collect()) == [0, 1]
    assert {r["window_start"].year for r in spark.read.parquet(state).collect()} == {2025, 2031}
