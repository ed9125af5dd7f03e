"""Request planning, executor-side fetching, key spellings and zone paths."""

import datetime as dt

from pyspark.sql import functions as F

from builders import response_rows, write_tables
from matchflow.functions.dates import parse_run_date, snapshot_date_of_path, snapshot_path
from matchflow.plans import jobs
from matchflow.sources import remote


def test_plan_requests_per_code_plus_teams(spark):
    codes = spark.createDataFrame([("AAA",), ("B-2",)], "code string")
    got = {tuple(r) for r in remote.plan_requests(codes, "https://api.example.org/v4/").collect()}
    assert got == {
        ("competition", "AAA", "https://api.example.org/v4/competitions/AAA"),
        ("standings", "AAA", "https://api.example.org/v4/competitions/AAA/standings"),
        ("matches", "AAA", "https://api.example.org/v4/competitions/AAA/matches"),
        ("competition", "B-2", "https://api.example.org/v4/competitions/B-2"),
        ("standings", "B-2", "https://api.example.org/v4/competitions/B-2/standings"),
        ("matches", "B-2", "https://api.example.org/v4/competitions/B-2/matches"),
        ("teams", "teams", "https://api.example.org/v4/teams"),
    }


def test_fetch_turns_failures_into_rows(spark):
    # A made-up transport: the standings URL is rate limited, another raises nothing but fails.
    def transport(url):
        if url.endswith("/standings"):
            return 429, '{"message":"quota"}', f"HTTP 429 Too Many Requests for url: {url}"
        if url.endswith("/teams"):
            return None, None, f"ConnectionError for url: {url}"
        return 200, '{"ok":true}', None

    codes = spark.createDataFrame([("AAA",)], "code string")
    requests = remote.plan_requests(codes, "https://api.example.org/v4")
    fetched = remote.fetch(requests, transport, partitions=2, requests_per_minute=6000).collect()
    by_set = {r.dataset: r for r in fetched}
    assert len(fetched) == 4
    assert by_set["standings"].status == 429 and "429" in by_set["standings"].error
    assert by_set["teams"].status is None and by_set["teams"].error
    assert by_set["competition"].status == 200 and by_set["competition"].fetched_at is not None


def test_page_requests_are_rows(spark):
    pages = remote.page_requests(spark, "teams", "https://api.example.org/v4/teams", pages=3, page_size=500)
    assert [r.url for r in pages.orderBy("page").collect()] == [
        "https://api.example.org/v4/teams?limit=500&offset=0",
        "https://api.example.org/v4/teams?limit=500&offset=500",
        "https://api.example.org/v4/teams?limit=500&offset=1000",
    ]


def test_both_matchday_spellings_are_read(spark, scratch_dir):
    docs = [  # Made-up competition documents using each spelling of the key.
        {"id": 1, "code": "A", "currentSeason": {"id": 5, "currentMatchday": 7}, "seasons": [{"id": 5, "currentMatchday": 7}]},
        {"id": 2, "code": "B", "currentSeason": {"id": 6, "currentMatchDay": 9}, "seasons": [{"id": 6, "currentMatchDay": 9}]},
    ]
    src = write_tables(spark, scratch_dir, {"competition_responses": response_rows(docs)})
    comps = {r.id: r.currentMatchDay for r in jobs.format_competitions(spark, src).collect()}
    seasons = {r.id: r.currentMatchDay for r in jobs.format_seasons(spark, src).collect()}
    assert comps == {1: 7, 2: 9} and seasons == {5: 7, 6: 9}


def test_paths_and_dates(spark):
    path = snapshot_path("gs://lake", "formatted", "matches", "2025-10-26")
    assert path == "gs://lake/formatted/football_data/matches/snapshot_date=2025-10-26"
    df = spark.createDataFrame([(path + "/part-0.parquet",), ("hdfs:///raw/competitions/2024-01-14/PL.json",),
                                ("/no/date/here.json",)], "p string")
    got = [r[0] for r in df.select(snapshot_date_of_path(F.col("p"))).collect()]
    assert got == [dt.date(2025, 10, 26), dt.date(2024, 1, 14), None]
    assert parse_run_date("2024-02-29") == dt.date(2024, 2, 29)


def test_every_recorded_answer_is_replayed(spark, sf0001):
    def recorded(table, date):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        return {r[0] for r in rows.where(F.col("snapshot_date") == F.lit(date)).select("response_id").collect()}

    date = spark.read.parquet(f"{sf0001}/team_responses.parquet").agg(F.max("snapshot_date")).first()[0]
    pages = jobs.fetch_collection(spark, sf0001).collect()
    for dataset, table in (("teams", "team_responses"), ("all_matches", "all_matches_responses")):
        assert {r.response_id for r in pages if r.dataset == dataset} == recorded(table, date)
    answers = jobs.fetch_keyed(spark, sf0001).collect()
    assert {r.dataset for r in answers} == {"competition", "standings", "matches"}
    assert all((r.response_id is None) == (r.error == "no recorded answer") for r in answers)
    assert any(r.dataset == "standings" and r.status == 200 for r in answers)
