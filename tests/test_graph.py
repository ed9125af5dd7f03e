"""Iterative graph jobs against direct computations on small made-up results."""

import numpy as np

from matchflow.operators import graph

RESULTS = [  # matchId, date, home, away, home goals, away goals
    (1, "2025-08-01T18:00:00Z", 1, 2, 2, 0),
    (2, "2025-08-01T18:00:00Z", 3, 4, 1, 1),
    (3, "2025-08-08T18:00:00Z", 2, 3, 0, 3),
    (4, "2025-08-08T18:00:00Z", 4, 1, 2, 2),
    (5, "2025-08-15T18:00:00Z", 1, 3, 0, 1),
    (6, "2025-08-15T18:00:00Z", 2, 4, 5, 0),
    (7, "2025-08-22T18:00:00Z", 5, 6, 1, 0),
    (8, "2025-08-22T18:00:00Z", 1, 2, 1, 0),
]
SCHEMA = "matchId bigint, date string, homeTeamId bigint, awayTeamId bigint, home_goals bigint, away_goals bigint"


def _elo_by_hand():
    rating, played = {}, {}
    for _, _, h, a, hg, ag in sorted(RESULTS, key=lambda r: (r[1], r[0])):
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        sh = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        rating[h], rating[a] = rh + 20 * (sh - eh), ra - 20 * (sh - eh)
        played[h], played[a] = played.get(h, 0) + 1, played.get(a, 0) + 1
    return rating, played


def test_elo_rounds_equal_sequential_updates(spark):
    res = spark.createDataFrame(RESULTS, SCHEMA)
    got = {r.teamId: (r.rating, r.matches) for r in graph.elo(res).collect()}
    rating, played = _elo_by_hand()
    assert set(got) == set(rating)
    for team in rating:
        assert abs(got[team][0] - rating[team]) < 1e-9 and got[team][1] == played[team]


def test_pagerank_matches_power_iteration(spark):
    res = spark.createDataFrame(RESULTS, SCHEMA)
    nodes = spark.createDataFrame([(n,) for n in range(1, 7)], "node bigint")
    got = {r.node: r.score for r in graph.pagerank(nodes, graph.result_weights(res)).collect()}
    w = np.zeros((6, 6))
    for _, _, h, a, hg, ag in RESULTS:
        if hg > ag:
            w[a - 1, h - 1] += 1
        elif hg < ag:
            w[h - 1, a - 1] += 1
        else:
            w[a - 1, h - 1] += 0.5
            w[h - 1, a - 1] += 0.5
    p = np.full(6, 1 / 6)
    for _ in range(500):
        out = w.sum(axis=1)
        flow = np.array([sum(p[i] * w[i, j] / out[i] for i in range(6) if out[i] > 0) for j in range(6)])
        dangling = sum(p[i] for i in range(6) if out[i] == 0)
        p = 0.15 / 6 + 0.85 * (flow + dangling / 6)
    for n in range(1, 7):
        assert abs(got[n] - p[n - 1]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_and_positions(spark):
    res = spark.createDataFrame(RESULTS, SCHEMA)
    comps = {r.teamId: (r.component_id, r.size) for r in graph.connected_components(graph.team_edges(res)).collect()}
    assert comps == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 2), 6: (5, 2)}
    scores = spark.createDataFrame([(i, float(i % 3)) for i in range(50)], "node bigint, score double")
    from pyspark.sql import functions as F

    ranked = graph.global_position(scores, [F.col("score").desc(), F.col("node").asc()]).collect()
    expected = sorted(range(50), key=lambda i: (-(i % 3), i))
    assert [r.node for r in sorted(ranked, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in ranked) == list(range(1, 51))
