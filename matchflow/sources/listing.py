"""Paged remote listings of unknown length as a Spark data source.

A listing is read page by page until one is short. Listings are dealt to a fixed number of tasks,
which share the request allowance evenly. A page that is refused (too many requests, or a server
error) is asked for again, with growing pauses; if it never comes, its row keeps the error and the
listing ends there.

Reading is a side effect: ``crawl`` stores every answer before anything is made from it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from matchflow.sources.remote import Transport

PAGES = ("listing string, offset bigint, attempts bigint, first_status int, status int, items bigint, body string, "
         "error string, fetched_at timestamp")


@dataclass
class Listings(InputPartition):
    """The listings of one task: (name, address without paging)."""

    listings: list[tuple[str, str]]


@dataclass
class Paging:
    """How a source is asked for pages. ``member`` of an answer holds the items."""

    member: str
    size: int = 500
    tries: int = 5
    pause: float = 1.0              # seconds before the second try, doubled each time
    requests_per_minute: float = 0  # over all tasks; 0: no limit
    tasks: int = 8


def _items(body: str | None, member: str) -> int | None:
    """How many items an answer holds; None if it cannot be read."""
    try:
        found = json.loads(body or "").get(member)
    except (ValueError, AttributeError):
        return None
    return len(found) if isinstance(found, list) else None


def read_listing(name: str, url: str, transport: Transport, paging: Paging, interval: float) -> Iterator[tuple]:
    """The page rows of one listing, requests at least ``interval`` seconds apart."""
    offset, last = 0, 0.0
    while True:
        first_status, items = None, None
        address = f"{url}{'&' if '?' in url else '?'}limit={paging.size}&offset={offset}"
        for attempt in range(1, paging.tries + 1):
            pause = paging.pause * 2 ** (attempt - 2) if attempt > 1 else 0.0
            time.sleep(max(pause, last + interval - time.monotonic(), 0.0))
            last = time.monotonic()
            status, body, error = transport(address)
            first_status = status if attempt == 1 else first_status
            items = _items(body, paging.member) if status == 200 else None
            if items is not None or status is not None and status != 429 and 400 <= status < 500:
                break
        if status == 200 and items is None:
            error = error or f"no list of {paging.member} in the answer"
        yield (name, offset, attempt, first_status, status, items, body, error,
               dt.datetime.now(dt.timezone.utc))
        if items is None or items < paging.size:
            return
        offset += paging.size


def listing_source(listings: list[tuple[str, str]], transport: Transport, paging: Paging) -> type[DataSource]:
    """A data source over the given listings; ``transport`` goes to the tasks with it."""
    tasks = max(1, min(paging.tasks, len(listings)))
    interval = 60.0 * tasks / paging.requests_per_minute if paging.requests_per_minute > 0 else 0.0

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [Listings(listings[i::tasks]) for i in range(tasks)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            for name, url in partition.listings:
                yield from read_listing(name, url, transport, paging, interval)
                time.sleep(interval)

    class PagedListing(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_listing"

        def schema(self) -> str:
            return PAGES

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    return PagedListing


def crawl(spark: SparkSession, listings: list[tuple[str, str]], transport: Transport, paging: Paging, folder: str) -> DataFrame:
    """Read every listing to its end, store the page rows in ``folder``, and return them as stored.

    Columns: ``PAGES``; one row per request, whatever became of it.
    """
    spark.dataSource.register(listing_source(listings, transport, paging))
    spark.read.format("paged_listing").load().write.parquet(folder)
    return spark.read.parquet(folder)
