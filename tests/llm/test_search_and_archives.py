"""Neighbour search against brute force, and archives by round trip and with damaged bytes."""

import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from matchflow.llm import archives, neighbours


def test_neighbours_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS", 150)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    made = np.random.default_rng(2).normal(size=(600, 24))
    made[100:130] = made[100]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [
        (900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [None] * 24), (980, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (made * made[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert hits >= 0.95 * 300 and len(found) == 300


def test_archive_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "x"), (4, "http://d", "x"), (5, "u", None), (7, "v", long)]
    got = archives.archive_round_trip(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = html == long and i != 7
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None, None))
    assert sorted(map(tuple, got)) == expected


def test_damaged_archives_are_told():
    record = archives.page_record(1, "http://a", b"payload", None, "2025-01-01T00:00:00Z")
    good = archives.member(record)
    assert [r.get("error") for r in archives.read_records(io.BytesIO(good + good))] == [None, None]
    bad = archives.member(record.replace(b"payload", b"pAyload"))
    assert "digest" in next(archives.read_records(io.BytesIO(bad)))["error"]
    assert "ends within" in list(archives.read_records(io.BytesIO(good + good[:-20])))[1]["error"]
    assert "not a gzip" in list(archives.read_records(io.BytesIO(good + b"garbage")))[1]["error"]
