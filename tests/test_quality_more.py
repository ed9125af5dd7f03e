"""Rerun conflicts compare documents as JSON values; latency percentiles stay within rank error."""

import datetime as dt
import json
import math
import os
from matchflow.streaming import live as live_stream


def test_latency_percentiles(spark, scratch_dir):
    t0 = dt.datetime(2025, 9, 1, 12, 0, 0)
    delays = [i * 0.5 for i in range(400)]
    rows = []
    for i, d in enumerate(delays):
        ts = t0 + dt.timedelta(seconds=i)
        # Made-up live messages for the test.
        value = json.dumps({"event_id": f"e{i}", "match_id": 1, "type": "card", "ts": ts.isoformat() + "Z"})
        rows.append((i, i % 2, ts + dt.timedelta(seconds=d), value))
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame(rows, "msg_offset bigint, channel int, received_at timestamp, value string") \
        .coalesce(1).write.parquet(os.path.join(feed, "part-a"))
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    live_stream.latency_state(live_stream.read_feed(spark, feed + "/*", file_glob="*.parquet"), state, ckpt)
    got = {r.channel: r for r in live_stream.read_state(spark, state, ["channel", "day"]).collect()}
    for channel in (0, 1):
        exact = sorted(d for i, d in enumerate(delays) if i % 2 == channel)
        n = len(exact)
        assert got[channel].n == n
        for q, value in ((0.5, got[channel].p50), (0.95, got[channel].p95), (0.99, got[channel].p99)):
            lo = exact[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = exact[min(n - 1, math.ceil(q * n + 0.01 * n) - 1)]
            assert lo - 1e-9 <= value <= hi + 1e-9
