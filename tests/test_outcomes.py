"""Results on made-up matches: the outcome model where strong teams beat weak ones, and totals of none."""

import datetime as dt
import math
import random

from builders import response_rows, write_tables
from matchflow.operators import model
from matchflow.plans import jobs


def test_strength_is_learned_and_every_result_is_scored(spark):
    rng, rows, start = random.Random(3), [], dt.datetime(2025, 8, 1, 15)
    for i in range(600):
        home, away = rng.sample(range(10), 2)
        lead = (home < 5) - (away < 5) if rng.random() < 0.9 else rng.choice([-1, 0, 1])
        rows.append((i, (start + dt.timedelta(hours=3 * i)).isoformat() + "Z", home, away, 1 + max(lead, 0), 1 + max(-lead, 0)))
    rows += [(900, "2025-10-05T15:00:00Z", None, 3, 1, 0), (901, "2025-10-05T15:00:00Z", None, None, 1, 0)]
    results = spark.createDataFrame(rows, "matchId bigint, date string, homeTeamId bigint, awayTeamId bigint, home_goals bigint, away_goals bigint")
    got = {r["matchId"]: r[1:] for r in model.fit_and_score(model.prematch_features(results), "2025-10-01").collect()}
    later = [r for r in rows if r[1] >= "2025-10-01"]
    assert got.keys() == {r[0] for r in later} and all(abs(sum(p) - 1) < 1e-6 for p in got.values())

    def outcome(r):
        return 0 if r[4] > r[5] else 1 if r[4] == r[5] else 2

    earlier = [outcome(r) for r in rows if r[1] < "2025-10-01"]
    shares = [earlier.count(k) / len(earlier) for k in range(3)]
    loss, constant = (-sum(math.log(p[outcome(r)]) for r in later for p in [f(r)]) / len(later) for f in (lambda r: got[r[0]], lambda r: shares))
    assert loss < 0.8 * constant


def test_totals_stand_before_the_first_finished_match(spark, scratch_dir):
    page = {"competition": {"id": 7}, "matches": [{"id": 1, "status": "SCHEDULED", "matchday": 1}]}
    write_tables(spark, scratch_dir, {"match_responses": response_rows([page])})
    assert [tuple(r) for r in jobs.goals_rollup(spark, scratch_dir).collect()] == [("all", None, None, 0, None)]
