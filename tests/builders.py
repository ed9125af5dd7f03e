"""Small response tables built by the tests. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

RESPONSE_SCHEMA = ("response_id bigint, snapshot_date date, resource_key string, page int, file_name string, "
                   "status int, body string, error string, fetched_at timestamp")


def response_rows(docs, run_date="2025-09-01", start_id=1, status=200, key_of=None):
    """Rows of a response table, one per document (dicts are encoded, text kept as is)."""
    day = dt.date.fromisoformat(run_date)
    rows = []
    for i, doc in enumerate(docs):
        body = doc if isinstance(doc, str) or doc is None else json.dumps(doc)
        key = key_of(doc, i) if key_of else f"K{i}"
        rows.append((start_id + i, day, key, 1, f"{key}.json", status, body, None,
                     dt.datetime.combine(day, dt.time(6, 0)) + dt.timedelta(minutes=i)))
    return rows


def write_tables(spark, folder, tables: dict[str, list[tuple]]):
    """Write response tables (name -> rows) as Parquet files named like the landed tables."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


# The hand-worked case: six competitions and their match pages.
GOLDEN_COMPETITIONS = [
    {"id": 1, "code": "AAA", "name": "Alpha", "currentSeason": {"id": 12},
     "seasons": [{"id": 12}, {"id": 11, "winner": {"id": 101}}]},
    {"id": 2, "code": "BBB", "name": "Beta", "seasons": [{"id": 21, "winner": {"id": 201}}]},
    {"id": 3, "code": "CCC", "name": "Gamma", "seasons": []},
    {"id": 4, "code": "DDD", "name": "Delta", "seasons": [{"id": 41}]},
    {"id": 5, "code": "EEE", "name": "Epsilon", "seasons": [{"id": 51}]},
    {"id": 6, "code": "FFF", "name": "Zeta", "seasons": [{"id": 61}, {"id": 61}]},
]


def _m(mid, home=None, away=None, ft=None, ht=None, status=None, **score):
    m = {"id": mid}
    if status:
        m["status"] = status
    if home is not None:
        m["homeTeam"] = {"id": home}
    if away is not None:
        m["awayTeam"] = {"id": away}
    s = dict(score)
    if ft is not None:
        s["fullTime"] = {"home": ft[0], "away": ft[1]}
    if ht is not None:
        s["halfTime"] = {"home": ht[0], "away": ht[1]}
    if s:
        m["score"] = s
    return m


GOLDEN_MATCH_PAGES = [
    {"competition": {"id": 1}, "matches": [_m(1, 101, 102, (2, 1), (1, 0)), _m(2, 102, 101, status="TIMED"),
                                           _m(3, 103, 101, (4, None), (1, 0))]},
    {"competition": {"id": 2}, "matches": [_m(4, 201, 202, (5, 4), (1, 1), regularTime={"home": 1, "away": 1},
                                              extraTime={"home": 0, "away": 0}, penalties={"home": 4, "away": 3})]},
    {"competition": {"id": 3}, "matches": [_m(5, away=302)]},
    {"competition": {"id": 4}, "matches": [_m(6, away=402, status="TIMED")]},
    {"competition": {"id": 5}, "matches": []},
    {"competition": {"id": 6}, "matches": [_m(7, away=602, ft=(1, 1), ht=(0, 1))]},
    {"competition": {"id": 9}, "matches": [_m(8, away=902)]},
]

GOLDEN_SUMMARY = {
    (1, "Alpha", 2, 3, 3, 2),
    (2, "Beta", 2, 9, 1, 1),
    (4, "Delta", None, None, 1, 1),
    (6, "Zeta", 2, 4, 2, 1),
}
