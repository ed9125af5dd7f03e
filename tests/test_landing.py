"""Landing one file per response, reading it back, and jobs that leave bodies alone. All rows are made up."""

import datetime as dt
import gzip
import os

from builders import response_rows, write_tables
from matchflow.operators.fields import Fields
from matchflow.plans import jobs
from matchflow.sinks import lake
from matchflow.sources.responses import SLOT, latest_first, standing
from pyspark.sql import functions as F

SCHEMA = ("response_id bigint, snapshot_date date, resource_key string, page int, file_name string, status int, "
          "body string, error string, fetched_at timestamp")
KEYS = ["001", "a/b c", "50%+é", "__x"]


def _responses(spark):
    rows = response_rows([{"n": i, "text": "same words " * 500} for i in range(4)], key_of=lambda d, i: KEYS[i])
    return spark.createDataFrame(rows, SCHEMA).withColumn("dataset", F.lit("matches"))


def _files(folder):
    return [os.path.join(d, n) for d, _, names in os.walk(folder) for n in names]


def test_each_slot_is_one_file_and_is_accounted_for(spark, scratch_dir):
    rows = _responses(spark)
    for _ in range(2):
        account = lake.land_responses(rows, scratch_dir)
        assert {(r.resource_key, r.response_id) for r in account.collect()} == set(zip(KEYS, range(1, 5)))
        assert len(_files(scratch_dir)) == len(KEYS)
    expected = {(r.resource_key, r.page, r.snapshot_date, r.body) for r in rows.collect()}
    for zone in (spark.read.schema(rows.schema).parquet(scratch_dir), lake.read_landed(spark, scratch_dir, "body string")):
        assert {(r.resource_key, r.page, r.snapshot_date, r.body) for r in zone.collect()} == expected


def test_raw_files_are_compressed_and_unchanged(spark, scratch_dir):
    rows = _responses(spark)
    lake.land_files(rows, scratch_dir)
    found = _files(scratch_dir)
    assert sorted(gzip.open(f, "rt").read() for f in found) == sorted(r.body for r in rows.collect())
    assert all(os.path.getsize(f) < 500 for f in found)


def test_documents_are_dealt_by_slot_before_they_are_sorted(spark, scratch_dir):
    src = write_tables(spark, scratch_dir, {"match_responses": response_rows([{"a": 1}, {"a": 2}])})
    plan = standing(spark.read.parquet(f"{src}/match_responses.parquet"), SLOT, latest_first())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert 0 < text.rindex("Sort [") < text.rindex("Exchange hashpartitioning")


def test_slots_without_a_usable_body_are_rejected_with_their_error(spark, scratch_dir):
    day = dt.date(2025, 9, 1)
    tables = {f"{t}_responses": response_rows([{"a": 1}]) for t in ("catalogue", "competition", "team")}
    src = write_tables(spark, scratch_dir, {**tables, "match_responses": response_rows(["{cut off"])})
    raw = os.path.join(scratch_dir, "raw")
    report = {r.dataset: (r.attempts, r.last_status, r.landed_response_id) for r in jobs.extract_and_land(spark, src, raw).collect()}
    assert report == {"catalogue": (1, 200, 1), "competition": (1, 200, 1), "teams": (1, 200, 1), "matches": (1, 200, None)}
    assert [(r.dataset, r.snapshot_date) for r in spark.read.parquet(f"{raw}/rejected_slots").collect()] == [("matches", day)]


def test_a_field_counts_once_per_document_under_all_spellings_of_its_path():
    fields = Fields()
    for _ in range(2):
        fields.add('{"a.b": 1, "a": {"b": 2.5, "b": null}}')
    assert sorted(fields.rows()) == [("a", "object", 2, 2), ("a.b", "null", 2, 2), ("a.b", "number", 4, 2)]


def test_values_of_one_path_are_counted_in_one_step(monkeypatch):
    steps, count = [], Fields._count
    monkeypatch.setattr(Fields, "_count", lambda self, *args: steps.append(args[1:]) or count(self, *args))
    fields = Fields()
    fields.add('{"a": [%s], "b": [], "c": {}}' % ", ".join(['{"x": 1}', '{"x": null, "x": 2}', "[]"] * 100))
    assert len(steps) == 7
    assert sorted(fields.rows()) == [("a", "array", 1, 1), ("a[]", "array", 100, 1), ("a[]", "object", 200, 1), ("a[].x", "null", 100, 1),
                                     ("a[].x", "number", 200, 1), ("b", "array", 1, 1), ("c", "object", 1, 1)]
