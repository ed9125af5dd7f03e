"""Run dates and raw-zone paths."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_run_date(value) -> dt.date:
    """Validate a run date given as ``datetime.date`` or ``yyyy-MM-dd`` text.

    Raises ``ValueError`` for anything else, before a job touches any data.
    """
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.match(value):
        raise ValueError(f"run date must be yyyy-MM-dd, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"run date is not a calendar date: {value!r}") from exc


def parse_date_range(start, end) -> tuple[dt.date, dt.date]:
    first, last = parse_run_date(start), parse_run_date(end)
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    return first, last


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def stamp_snapshot(value=None) -> dt.date:
    """The run date of a job: the given date, else today's UTC date; resolved once per run."""
    return today_utc() if value is None else parse_run_date(value)


def date_literal(value) -> Column:
    return F.lit(parse_run_date(value).isoformat()).cast("date")


def zone_path(root: str, zone: str, table: str) -> str:
    """``<root>/<zone>/football_data/<table>``: the folder of one table of a zone."""
    return f"{root.rstrip('/')}/{zone}/football_data/{table}"


def snapshot_date_of_path(path: Column) -> Column:
    """The run date encoded in a zone path (``.../snapshot_date=YYYY-MM-DD/...`` or a bare
    ``/YYYY-MM-DD/`` folder), e.g. of ``_metadata.file_path``; NULL when there is none."""
    found = F.regexp_extract(path, r"(?:snapshot_date=|/)(\d{4}-\d{2}-\d{2})(?:/|\.json|$)", 1)
    return F.when(found != "", F.to_date(found)).otherwise(F.lit(None).cast("date"))


def snapshot_path(root: str, zone: str, table: str, run_date) -> str:
    """The folder holding one run date of a date-partitioned table."""
    return f"{zone_path(root, zone, table)}/snapshot_date={parse_run_date(run_date).isoformat()}"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight_seconds(day) -> Column:
    """Epoch seconds of 00:00 UTC of a date given as ``yyyy-MM-dd`` text or a date."""
    return F.unix_seconds(F.lit(f"{parse_run_date(str(day)[:10]).isoformat()}T00:00:00Z").cast("timestamp"))
