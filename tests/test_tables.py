"""Upserted and merged tables obey their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchflow.functions.dates import parse_run_date
from matchflow.operators import history
from matchflow.plans import jobs
from matchflow.sinks import lake
from matchflow.sources.responses import run_date_range


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_any_order_or_twice_gives_the_same_table(spark, src, scratch_dir):
    first, last = run_date_range(spark, src, "matches")
    mid = parse_run_date("2025-09-15")
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    jobs.upsert_current_matches(spark, src, a, (first, mid))
    one = jobs.upsert_current_matches(spark, src, a, (mid, last))
    jobs.upsert_current_matches(spark, src, b, (mid, last))
    jobs.upsert_current_matches(spark, src, b, (first, mid))
    two = jobs.upsert_current_matches(spark, src, b, (first, mid))
    cols = ["matchId", "status", "date", "snapshot_date", "response_id"]
    assert _rows(one.select(*cols)) == _rows(two.select(*cols))
    everything = jobs.matches_current_upsert(spark, src).select(*cols)
    assert _rows(one.select(*cols)) == _rows(everything)


def test_history_merged_by_date_ranges_equals_one_pass(spark, src, scratch_dir):
    first, last = run_date_range(spark, src, "teams")
    mid = parse_run_date("2025-09-15")
    table = os.path.join(scratch_dir, "h")
    jobs.merge_team_history(spark, src, table, first, mid)
    merged = jobs.merge_team_history(spark, src, table, mid, last)
    assert _rows(merged.drop("seen_on")) == _rows(jobs.team_history_scd2(spark, src))


def _team_days(spark, days):
    """One team whose venue is given for each day of January 2025 (made up for the tests)."""
    rows = [(1, dt.date(2025, 1, day), venue) for day, venue in days.items()]
    states = spark.createDataFrame(rows, "id bigint, snapshot_date date, venue string")
    others = [F.lit(None).cast("string").alias(c) for c in history.TEAM_ATTRIBUTES if c != "venue"]
    return states.select("*", *others)


def test_a_corrected_date_splits_the_version_around_it(spark):
    table = history.team_history(_team_days(spark, {1: "A", 2: "A", 3: "A", 4: "A"}))
    day = dt.date(2025, 1, 2)
    merged = history.merge_team_history(table, _team_days(spark, {2: "B"}), day, day)
    assert _rows(merged) == _rows(history.team_history(_team_days(spark, {1: "A", 2: "B", 3: "A", 4: "A"})))
    assert [r.venue for r in merged.orderBy("valid_from").collect()] == ["A", "B", "A"]
    back = history.merge_team_history(merged, _team_days(spark, {2: "A"}), day, day)
    assert _rows(back) == _rows(table)


def test_landed_keys_of_digits_stay_text(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    row = (1, dt.date(2025, 1, 1), "001", 1, "001.json", 200, "{}", None, dt.datetime(2025, 1, 1))
    landed = spark.createDataFrame([row], "response_id bigint, snapshot_date date, resource_key string, page int, "
                                   "file_name string, status int, body string, error string, fetched_at timestamp")
    for table in ("competition_responses", "match_responses"):
        landed.write.parquet(f"{source}/{table}.parquet")
    zone = jobs.land_keyed(spark, source, os.path.join(scratch_dir, "raw"))
    assert {r.resource_key for r in zone.collect()} == {"001"}


def test_dated_writes_make_few_files_and_clear_dates_without_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "dated")
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    rows = spark.range(1000).repartition(8).select("id", F.date_add(F.lit(days[0]), (F.col("id") % 10).cast("int"))
                                                   .alias("snapshot_date"))
    lake.write_dates(rows, table, days)
    assert len(spark.read.parquet(table).inputFiles()) == len(days)
    lake.write_dates(rows.where(F.col("snapshot_date") > F.lit(days[1])), table, days[:4])
    left = lake.read_dates(spark, table).groupBy("snapshot_date").count()
    assert {r[0]: r[1] for r in left.collect()} == {d: 100 for d in days[2:]}
