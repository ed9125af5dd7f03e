"""Crawling paged listings with a made-up source that refuses and fails."""

import json
import time

from matchflow.sources.listing import Paging, crawl, read_listing

SIZES = {"even": 20, "odd": 23, "empty": 0, "broken": 30, "gone": 5, "garbled": 5}


def made_up_source():
    def source(url):
        """Lists of numbers; page 1 of ``broken`` never comes, ``gone`` does not exist, ``garbled`` holds no list."""
        name, query = url.rsplit("/", 1)[1].split("?")
        limit, offset = (int(part.split("=")[1]) for part in query.split("&"))
        if name == "gone":
            return 404, None, "no such listing"
        if name == "garbled":
            return 200, "<html>", None
        if name == "broken" and offset:
            return 503, None, "down"
        return 200, json.dumps({"items": list(range(SIZES[name]))[offset:offset + limit]}), None

    return source


def test_every_request_has_a_row(spark, scratch_dir):
    listings = [(name, f"https://api.example.org/{name}") for name in SIZES]
    paging = Paging("items", size=10, tries=3, pause=0.001, tasks=4)
    rows = sorted((r["listing"], r["offset"], r["attempts"], r["status"], r["items"], r["error"])
                  for r in crawl(spark, listings, made_up_source(), paging, f"{scratch_dir}/pages").collect())
    assert rows == sorted([
        ("even", 0, 1, 200, 10, None), ("even", 10, 1, 200, 10, None), ("even", 20, 1, 200, 0, None),
        ("odd", 0, 1, 200, 10, None), ("odd", 10, 1, 200, 10, None), ("odd", 20, 1, 200, 3, None), ("empty", 0, 1, 200, 0, None),
        ("broken", 0, 1, 200, 10, None), ("broken", 10, 3, 503, None, "down"), ("gone", 0, 1, 404, None, "no such listing"),
        ("garbled", 0, 3, 200, None, "no list of items in the answer")])


def test_refused_pages_are_asked_for_again_within_the_allowance():
    answers = iter([(429, None, "slow down"), (None, None, "timeout"), (200, '{"items": [1]}', None)])
    begun = time.monotonic()
    (row,) = read_listing("a", "https://api.example.org/a?x=1", lambda url: next(answers), Paging("items", pause=0.0), interval=0.05)
    assert row[:6] == ("a", 0, 3, 429, 200, 1) and time.monotonic() - begun >= 0.1
