"""Queries without an exact SQL definition, checked on real tables against exact DuckDB answers."""

import json
import math
import os

import pytest

from matchflow.plans import jobs
from matchflow.plans.sql_definitions import CURRENT_MATCHES, MATCH_VERSIONS
from oracle import duck_rows


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_teams_within_five_percent(spark, src):
    _, exact = duck_rows(src, f"""
        SELECT competitionId, count(DISTINCT t) FROM (
          SELECT competitionId, homeTeamId AS t FROM {MATCH_VERSIONS} UNION ALL
          SELECT competitionId, awayTeamId FROM {MATCH_VERSIONS})
        WHERE competitionId IS NOT NULL AND t IS NOT NULL GROUP BY competitionId""")
    got = {r.competitionId: r.teams for r in jobs.approx_distinct_teams(spark, src).collect()}
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= 0.05 * n


def test_goal_quantiles_within_rank_error(spark, src):
    _, rows = duck_rows(src, f"""
        SELECT competitionId, list(scoreFullTime.home + scoreFullTime.away ORDER BY 1) FROM {CURRENT_MATCHES}
        WHERE status IN ('FINISHED', 'AWARDED') AND scoreFullTime.home IS NOT NULL
          AND scoreFullTime.away IS NOT NULL GROUP BY competitionId""")
    got = {r.competitionId: r for r in jobs.goal_quantiles_approx(spark, src).collect()}
    for comp, goals in rows:
        goals = sorted(goals)
        n = len(goals)
        assert got[comp].n == n
        for q, value in ((0.5, got[comp].q50), (0.9, got[comp].q90), (0.99, got[comp].q99)):
            lo = goals[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = goals[min(n - 1, math.ceil(q * n + 0.01 * n) - 1)]
            assert lo <= value <= hi


def test_stratified_sample_sizes(spark, src):
    _, sizes = duck_rows(src, f"SELECT competitionId, count(*) FROM {CURRENT_MATCHES} GROUP BY competitionId")
    sample = jobs.sample_matches_stratified(spark, src).collect()
    per = {}
    for r in sample:
        per[r.competitionId] = per.get(r.competitionId, 0) + 1
    assert per == {c: math.ceil(0.01 * n) for c, n in sizes}
    assert len({r.matchId for r in sample}) == len(sample)
    again = jobs.sample_matches_stratified(spark, src).collect()
    assert sorted(again) == sorted(sample)


def test_team_components_match_reachability(spark, src):
    _, exact = duck_rows(src, f"""
        WITH RECURSIVE e AS (
          SELECT DISTINCT least(homeTeamId, awayTeamId) AS a, greatest(homeTeamId, awayTeamId) AS b
          FROM {MATCH_VERSIONS}
          WHERE homeTeamId IS NOT NULL AND awayTeamId IS NOT NULL AND homeTeamId <> awayTeamId),
        u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
        reach(x, y) AS (SELECT x, x FROM u UNION SELECT r.x, u.y FROM reach r JOIN u ON u.x = r.y)
        SELECT x, min(y), count(DISTINCT y) FROM reach GROUP BY x""")
    got = {r.teamId: (r.component_id, r.size) for r in jobs.team_components(spark, src).collect()}
    assert got == {x: (c, s) for x, c, s in exact}


def test_index_export_documents_and_ids(spark, src):
    first = jobs.index_export(spark, src).collect()
    second = jobs.index_export(spark, src).collect()
    assert {r.doc_id for r in first} == {r.doc_id for r in second}
    assert len({r.doc_id for r in first}) == len(first)
    summary = jobs.backfill_snapshots(spark, src)
    assert len(first) == summary.count()
    docs = [json.loads(r.doc) for r in first]
    assert all(set(d) == {"snapshot_date", "competitionId", "name", "totalHalfTimeScore", "totalFullTimeScore",
                          "totalMatch", "totalTeams"} for d in docs)
    expected = {(str(r.snapshot_date), r.competitionId, r.totalMatch) for r in summary.collect()}
    assert {(d["snapshot_date"], d["competitionId"], d["totalMatch"]) for d in docs} == expected
