from builders import (
    GOLDEN_COMPETITIONS,
    GOLDEN_MATCH_PAGES,
    GOLDEN_SUMMARY,
    response_rows,
    write_tables,
)
from matchflow.plans import jobs


def _golden(spark, folder):
    comps = response_rows(GOLDEN_COMPETITIONS, key_of=lambda d, i: d["code"])
    pages = response_rows(GOLDEN_MATCH_PAGES, start_id=100, key_of=lambda d, i: f"C{d['competition']['id']}")
    teams = response_rows([{"count": 1, "teams": [{"id": 101, "name": "One", "venue": "Ground", "founded": 1900}]}],
                          start_id=200, key_of=lambda d, i: "teams")
    return write_tables(spark, folder, {"competition_responses": comps, "match_responses": pages,
                                        "team_responses": teams})


def test_golden_summary(spark, scratch_dir):
    src = _golden(spark, scratch_dir)
    rows = {tuple(r) for r in jobs.competition_summary(spark, src).collect()}
    assert rows == GOLDEN_SUMMARY


def test_golden_table_sizes(spark, scratch_dir):
    src = _golden(spark, scratch_dir)
    assert jobs.format_competitions(spark, src).count() == 5
    assert jobs.format_seasons(spark, src).count() == 7
    assert jobs.format_matches(spark, src).count() == 8


def test_golden_enriched_rows_follow_season_multiplicity(spark, scratch_dir):
    src = _golden(spark, scratch_dir)
    enriched = jobs.enrich_matches(spark, src)
    per_comp = {r[0]: r[1] for r in enriched.groupBy("competitionId").count().collect()}
    # Competition 6 lists season 61 twice, so its one match appears twice.
    assert per_comp == {1: 3, 2: 1, 4: 1, 6: 2}


def test_team_venue_comes_from_venue(spark, scratch_dir):
    src = _golden(spark, scratch_dir)
    row = jobs.format_teams(spark, src).collect()[0]
    assert row.venue == "Ground" and row.founded == 1900
