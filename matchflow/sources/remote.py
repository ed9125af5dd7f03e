"""Requests to the remote football API, planned and fetched as Spark jobs.

The catalogue of a date lists competition codes; each code gives a detail, a
standings and a matches request, and the team listing is one more request. The
request table is a DataFrame, so fetching runs on executors: requests are spread
over ``partitions`` tasks and each task keeps its share of the source's rate
allowance. Responses (status, body, error, fetch time) are returned as rows, never
raised or printed, so a rate-limited fetch shows up as a rejected row.

Fetching is a side effect: write the fetched responses once (``sinks.lake``) before
deriving anything from them, so a recomputed plan never fetches again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Per competition code: dataset name and the path below the base URL (CODE is the code).
KEYED_RESOURCES = [
    ("competition", "competitions/{code}"),
    ("standings", "competitions/{code}/standings"),
    ("matches", "competitions/{code}/matches"),
]
# Listings fetched once per run.
COLLECTION_RESOURCES = [("teams", "teams"), ("all_matches", "matches")]

FETCHED_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("resource_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def catalogue_codes(catalogue_docs: DataFrame) -> DataFrame:
    """Distinct non-null competition codes listed by standing catalogue documents."""
    return (catalogue_docs.select(F.explode("doc.competitions").alias("c"))
            .select(F.col("c.code").alias("code")).where(F.col("code").isNotNull()).distinct())


def plan_requests(codes: DataFrame, base_url: str) -> DataFrame:
    """(dataset, resource_key, url): three requests per code plus the team listing."""
    base = base_url.rstrip("/")
    per_code = F.array(*[
        F.struct(F.lit(name).alias("dataset"),
                 F.concat(F.lit(f"{base}/"), F.lit(path.split("{code}")[0]), F.col("code"),
                          F.lit(path.split("{code}")[1])).alias("url"))
        for name, path in KEYED_RESOURCES
    ])
    keyed = codes.select(F.col("code").alias("resource_key"), F.inline(per_code))
    teams = codes.sparkSession.range(1).select(F.lit("teams").alias("dataset"), F.lit("teams").alias("resource_key"),
                                               F.lit(f"{base}/teams").alias("url"))
    return keyed.select("dataset", "resource_key", "url").unionByName(teams)


def page_requests(spark, dataset: str, url: str, pages: int, page_size: int) -> DataFrame:
    """Page rows of a paged listing, generated by ``spark.range`` (one row per page)."""
    return spark.range(pages).select(
        F.lit(dataset).alias("dataset"), F.lit(dataset).alias("resource_key"),
        (F.col("id") + 1).cast("int").alias("page"),
        F.concat(F.lit(url), F.lit(f"?limit={page_size}&offset="), (F.col("id") * page_size).cast("string")).alias("url"),
    )


Transport = Callable[[str], tuple[int | None, str | None, str | None]]


def http_transport(token: str | None = None, timeout: float = 30.0) -> Transport:
    """A transport over HTTP(S) with the standard library; returns (status, body, error)."""
    import urllib.error
    import urllib.request

    def get(url: str):
        request = urllib.request.Request(url, headers={"X-Auth-Token": token} if token else {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, f"HTTP {exc.code} {exc.reason} for url: {url}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc} for url: {url}"

    return get


def fetch(requests: DataFrame, transport: Transport, partitions: int, requests_per_minute: float) -> DataFrame:
    """Fetch every request row on executors within the source's rate allowance.

    The allowance is divided evenly among ``partitions`` tasks; each task spaces its
    requests accordingly. Output columns: ``FETCHED_SCHEMA``.
    """
    interval = 60.0 * partitions / requests_per_minute if requests_per_minute > 0 else 0.0
    if "page" not in requests.columns:
        requests = requests.withColumn("page", F.lit(1))
    requests = requests.select("dataset", "resource_key", F.col("page").cast("int"), "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                status, body, error = transport(row.url)
                out.append((row.dataset, row.resource_key, row.page, row.url, status, body, error,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())

    return requests.repartition(partitions).mapInPandas(run, FETCHED_SCHEMA)


def replay(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Serve requests from responses recorded earlier instead of the network.

    ``recorded`` holds response rows with ``dataset``; each request gets every
    recorded attempt for its dataset and key, as the live source would have
    answered them. A request without a recorded attempt gives one row with an error.
    A join, so it scales like any other.
    """
    keys = requests.select("dataset", "resource_key", "url").distinct()
    missing = F.when(F.col("response_id").isNull(), F.lit("no recorded answer"))
    return keys.join(recorded, ["dataset", "resource_key"], "left").select(
        "dataset", "resource_key", F.col("page").cast("int"), "url", "status", "body",
        F.coalesce("error", missing).alias("error"), "fetched_at",
        "snapshot_date", "response_id")
