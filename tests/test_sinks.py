"""Snapshot writes, create-only writes, replicated writes, raw landing and the search index."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import response_rows
from matchflow.sinks import lake

D1, D2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)


def _rows(spark, n, day):
    return spark.range(n).select(F.col("id").alias("x"), F.lit(day).alias("snapshot_date"))


def _counts(spark, table):
    return {r[0]: r[1] for r in lake.read_dates(spark, table).groupBy("snapshot_date").count().collect()}


def test_rerun_replaces_only_its_date_and_empty_rerun_clears(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    lake.write_date(_rows(spark, 3, D1), table, D1)
    lake.write_date(_rows(spark, 5, D2), table, D2)
    lake.write_date(_rows(spark, 4, D1), table, D1)
    assert _counts(spark, table) == {D1: 4, D2: 5}
    lake.write_date(_rows(spark, 0, D2), table, D2)
    assert _counts(spark, table) == {D1: 4}


def test_create_only_refuses_a_present_date(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    lake.write_date_once(_rows(spark, 3, D1), table, D1)
    with pytest.raises(Exception):
        lake.write_date_once(_rows(spark, 9, D1), table, D1)
    assert _counts(spark, table) == {D1: 3}


def test_staged_rows_are_stored_once_and_unchanged(spark):
    rows = spark.createDataFrame([(None, None), (D1, "a"), (D1, "a"), (D2, "")], "snapshot_date date, x string").repartition(3, "x")
    staged = lake.staged(rows)
    assert "Exchange" not in staged._jdf.queryExecution().executedPlan().toString()
    assert sorted(staged.collect(), key=repr) == sorted(rows.collect(), key=repr)
    assert lake.staged(rows.limit(0)).collect() == []


def test_staged_rows_are_read_date_by_date(spark):
    staged = lake.staged_by_date(_rows(spark, 3, D1).union(_rows(spark, 5, D2)))
    one = staged.where(F.col("snapshot_date") == F.lit(D2))
    assert staged.columns == ["x", "snapshot_date"] and one.count() == 5
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan  # other dates' files stay closed
    assert lake.staged_by_date(_rows(spark, 0, D1)).count() == 0


def test_replicated_write_reports_each_root(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    blocked = os.path.join(scratch_dir, "blocked")
    with open(blocked, "w") as handle:
        handle.write("a file where a folder is expected")
    outcomes = lake.write_replicated(_rows(spark, 6, D1), [good, blocked], "matches", D1)
    assert [(root, ok) for root, ok, _ in outcomes] == [(good, True), (blocked, False)]
    assert _counts(spark, os.path.join(good, "matches")) == {D1: 6}


def test_landing_rerun_replaces_the_same_path(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    rows = response_rows([{"a": 1}, {"a": 2}], key_of=lambda d, i: "K")
    rows = [rows[0], (rows[1][0],) + rows[0][1:5] + rows[1][5:]]
    df = spark.createDataFrame(rows, "response_id bigint, snapshot_date date, resource_key string, page int, "
                                     "file_name string, status int, body string, error string, "
                                     "fetched_at timestamp").withColumn("dataset", F.lit("matches"))
    lake.land_responses(df.where(F.col("response_id") == 1), raw)
    lake.land_responses(df, raw)
    landed = spark.read.parquet(raw).collect()
    assert [(r.response_id, r.body) for r in landed] == [(2, '{"a": 2}')]
