"""Sampling and approximate summaries against exact answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from matchflow.operators import sketches


def test_stratified_sample_is_exact_in_size_and_reproducible(spark):
    # A hot stratum with most rows, small ones, a one-row stratum and a NULL stratum.
    rows = [(i, 1) for i in range(5000)] + [(10_000 + i, 2) for i in range(150)] + [(20_000, 3)]
    rows += [(30_000 + i, None) for i in range(7)]
    pop = spark.createDataFrame(rows, "matchId bigint, competitionId bigint")
    a = sketches.stratified_sample(pop, "matchId", "competitionId", 0.01, 7).collect()
    b = sketches.stratified_sample(pop, "matchId", "competitionId", 0.01, 7).collect()
    assert sorted(a) == sorted(b)
    sizes = {}
    for r in a:
        sizes[r.competitionId] = sizes.get(r.competitionId, 0) + 1
    assert sizes == {1: 50, 2: 2, 3: 1, None: 1}
    assert len({r.matchId for r in a}) == len(a)
    other = sketches.stratified_sample(pop, "matchId", "competitionId", 0.01, 8).collect()
    assert sorted(other) != sorted(a)


def test_quantiles_within_rank_error(spark):
    goals = np.random.default_rng(3).poisson(2.7, 4000)
    res = spark.createDataFrame([(i, 1, int(g), 0) for i, g in enumerate(goals)],
                                "matchId bigint, competitionId bigint, home_goals bigint, away_goals bigint")
    row = sketches.goal_quantiles(res).collect()[0]
    ordered = np.sort(goals)
    n = len(goals)
    for q, got in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        lo = ordered[max(0, math.floor(q * n - 0.01 * n) - 1)]
        hi = ordered[min(n - 1, math.ceil(q * n + 0.01 * n) - 1)]
        assert lo <= got <= hi
    assert row.n == n


def test_distinct_teams_within_five_percent(spark):
    rows = [(1, i % 3000, (i * 7) % 3000) for i in range(20000)]
    versions = spark.createDataFrame(rows, "competitionId bigint, homeTeamId bigint, awayTeamId bigint")
    got = sketches.approx_distinct_teams(versions).collect()[0].teams
    assert abs(got - 3000) <= 0.05 * 3000


def test_heavy_hitters_thresholds(spark):
    from matchflow.operators import live

    # Made-up goal events: player P0 scores 30, P1 5, and 965 others once each.
    names = ["P0"] * 30 + ["P1"] * 5 + [f"X{i}" for i in range(965)]
    df = spark.createDataFrame([(f"e{i}", "goal", n, None) for i, n in enumerate(names)],
                               "event_id string, type string, player string, own_goal boolean")
    got = {r.player: r.goals for r in live.heavy_hitters(df).collect()}
    assert got == {"P0": 30, "P1": 5}
    assert df.where(F.col("player") == "P1").count() >= 0.005 * 1000
