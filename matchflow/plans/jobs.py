"""Query entry points: each takes ``(spark, source_dir)`` plus optional parameters.

``source_dir`` holds the landed response tables (``match_responses.parquet`` and so
on). When a run date is not given, the most recent run date landed for the query's
main dataset is used; date ranges default to every landed date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import parse_date_range, parse_run_date
from matchflow.operators import (fields, graph, history, lineups, live, matchday, model, quality, results, schedule,
                                 sketches, standings)
from matchflow.operators.formatting import COMPETITION_COLUMNS, MATCH_COLUMNS, SEASON_COLUMNS, TEAM_COLUMNS
from matchflow.operators.summary import ENRICHED_COLUMNS, SUMMARY_COLUMNS
from matchflow.plans import formatted as fmt
from matchflow.functions.json import encode, is_json_object
from matchflow.functions.schemas import DOCUMENTED_KEYS
from matchflow.functions.json import decode_fenced
from matchflow.functions.schemas import TEAM_PAGE
from matchflow.plans import archive, daily, extraction, restatement, running
from matchflow.session import lake_root, work_dir
from matchflow.sinks import lake as lake_sink
from matchflow.sinks import search
from matchflow.sources import remote
from matchflow.streaming import live as live_stream
from matchflow.streaming import matches
from matchflow.sources.responses import (
    LATER_TABLES,
    SLOT,
    TABLES,
    keep_first,
    latest_first,
    latest_run_date,
    read_all_responses,
    read_responses,
    read_table,
    run_date_range,
    spread,
    usable_documents,
)


def _all_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_all_responses(spark, source_dir))


def _run_date(spark: SparkSession, source_dir: str, run_date, dataset: str = "matches"):
    return parse_run_date(run_date) if run_date is not None else latest_run_date(spark, source_dir, dataset)


def format_competitions(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """One row per competition of a date: area, current season and first listed season."""
    d = _run_date(spark, source_dir, run_date, "competition")
    return fmt.formatted_competitions(spark, source_dir, d).select(*COMPETITION_COLUMNS)


def format_seasons(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Every season listed in a date's competition documents, with parent keys and winner."""
    d = _run_date(spark, source_dir, run_date, "competition")
    return fmt.formatted_seasons(spark, source_dir, d).select(*SEASON_COLUMNS)


def format_matches(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """One row per match of a date's match pages; competition id from the page envelope."""
    d = _run_date(spark, source_dir, run_date)
    return fmt.formatted_matches(spark, source_dir, d).select(*MATCH_COLUMNS)


def format_teams(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """One row per listed team of a date's team pages, ten attributes."""
    d = _run_date(spark, source_dir, run_date, "teams")
    return fmt.formatted_teams(spark, source_dir, d).select(*TEAM_COLUMNS)


def enrich_matches(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """A date's matches with their competition and its first listed season."""
    d = _run_date(spark, source_dir, run_date)
    return fmt.formatted(spark, source_dir, d, summary_only=True).enriched().select(*ENRICHED_COLUMNS)


def competition_summary(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Per competition of a date: matches, half- and full-time goals and distinct away teams."""
    d = _run_date(spark, source_dir, run_date)
    return fmt.formatted(spark, source_dir, d, summary_only=True).summary().select(*SUMMARY_COLUMNS)


def preview(spark: SparkSession, source_dir: str, run_date=None, rows: int = 20) -> DataFrame:
    """The first ``rows`` matches of a date by matchId (nulls last), competitionId, status."""
    d = _run_date(spark, source_dir, run_date)
    m = fmt.formatted_matches(spark, source_dir, d)
    return (
        m.orderBy(F.col("matchId").asc_nulls_last(), F.col("competitionId").asc_nulls_last(),
                  F.col("status").asc_nulls_last())
        .limit(rows)
        .select("matchId", "competitionId", "status", "date")
    )


def _result_matches(spark, source_dir, d):
    return fmt.formatted_matches(spark, source_dir, d, fields=fmt.RESULT_MATCH_FIELDS)


def _finished(spark, source_dir, run_date):
    d = _run_date(spark, source_dir, run_date)
    return results.finished_matches(_result_matches(spark, source_dir, d))


def league_table(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Standings per competition and group from a date's finished matches."""
    return results.league_table(_finished(spark, source_dir, run_date)).drop("snapshot_date")


def team_form(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Each team's last five finished results as of a date, newest first."""
    return results.team_form(_finished(spark, source_dir, run_date)).drop("snapshot_date")


def head_to_head(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Every pair of teams that met in a date's finished matches."""
    return results.head_to_head(_finished(spark, source_dir, run_date)).drop("snapshot_date")


def goals_rollup(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Finished matches and goals by competition and matchday, with subtotals and total."""
    rolled = results.goals_rollup(_finished(spark, source_dir, run_date)).drop("snapshot_date")
    # The overall row stands also where no match is finished yet.
    none = spark.range(1).select(F.lit("all").alias("level"), F.lit(0).cast("bigint").alias("matches"))
    return rolled.unionByName(none, allowMissingColumns=True).groupBy("level", "competitionId", "matchDay").agg(
        F.sum("matches").alias("matches"), F.sum("goals").alias("goals"))


def status_cube(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """A date's match elements over every combination of competition type and status."""
    d = _run_date(spark, source_dir, run_date)
    return results.status_cube(_result_matches(spark, source_dir, d)).drop("snapshot_date")


def home_advantage(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Home wins, draws, away wins and mean goals per side, per competition."""
    return results.home_advantage(_finished(spark, source_dir, run_date)).drop("snapshot_date")


def top_scoring_matches(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """The three highest-scoring finished matches of each competition."""
    return results.top_scoring_matches(_finished(spark, source_dir, run_date)).drop("snapshot_date")


def upcoming_fixtures(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Each team's next three scheduled matches as seen on a date."""
    d = _run_date(spark, source_dir, run_date)
    return results.upcoming_fixtures(_result_matches(spark, source_dir, d)).drop("snapshot_date")


def title_counts(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Titles per team and competition from a date's season history."""
    d = _run_date(spark, source_dir, run_date, "competition")
    return results.title_counts(fmt.formatted_seasons(spark, source_dir, d)).drop("snapshot_date")


def orphan_references(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Matches of a date whose home or away team is missing from that date's team listing."""
    d = _run_date(spark, source_dir, run_date)
    return quality.orphan_references(_result_matches(spark, source_dir, d),
                                     fmt.formatted_teams(spark, source_dir, d)).drop("snapshot_date")


def score_consistency_check(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Rule violations among a date's finished match scores."""
    d = _run_date(spark, source_dir, run_date)
    return quality.score_violations(_result_matches(spark, source_dir, d)).drop("snapshot_date")


def _match_versions(spark, source_dir, with_referees=False):
    return history.match_versions(read_responses(spark, source_dir, "matches"), with_referees)


def _current_matches(spark, source_dir, with_referees=False):
    return history.current_matches(_match_versions(spark, source_dir, with_referees))


def upsert_current_matches(spark: SparkSession, source_dir: str, table: str, dates=None) -> DataFrame:
    """Merge the match versions of run dates ``dates`` = (first, last) (default: all) into the
    current-matches table at ``table``; returns the new current version.

    The merge keeps, per match id, the newest fetched version among the table and
    the new versions, so merging dates in any order or twice gives the same table.
    """
    versions = history.match_versions(read_responses(spark, source_dir, "matches", dates))
    merged = history.upsert_matches(lake_sink.read_current(spark, table), versions)
    return spark.read.parquet(lake_sink.write_next_version(merged, table))


def matches_current_upsert(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The current state of every match: its newest fetched version over all run dates,
    kept as an upserted table."""
    table = table or f"{lake_root(spark)}/usage/football_data/current_matches"
    return upsert_current_matches(spark, source_dir, table).select(*history.CURRENT_MATCH_COLUMNS)


def competition_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest known state of every competition over all run dates."""
    return history.competition_latest(read_responses(spark, source_dir, "competition"))


def team_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest known attributes of every team, with the last date it was listed."""
    return history.team_latest(history.team_versions(read_responses(spark, source_dir, "teams")))


def match_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert and update events of matches between consecutive run dates."""
    return history.match_change_log(_match_versions(spark, source_dir))


def result_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished matches whose published full-time score changed afterwards."""
    return history.result_corrections(_match_versions(spark, source_dir))


def postponement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches ever shown postponed, suspended or cancelled, with first sighting and latest state."""
    return history.postponement_report(_match_versions(spark, source_dir))


def referee_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per referee and competition over the current state of every match."""
    return history.referee_workload(_current_matches(spark, source_dir, with_referees=True))


def match_facts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Current match state with competition and team names, written as a table for dashboards
    and the index export; returns the written rows."""
    table = table or f"{lake_root(spark)}/usage/football_data/match_facts"
    facts = history.match_facts(_current_matches(spark, source_dir), competition_latest(spark, source_dir),
                                team_latest(spark, source_dir))
    return spark.read.parquet(lake_sink.write_next_version(facts, table))


def merge_team_history(spark: SparkSession, source_dir: str, table: str, first, last) -> DataFrame:
    """Merge the team listings of run dates ``first``..``last`` into the history table."""
    daily_states = history.daily_team_states(fmt.formatted_teams(spark, source_dir, first, last))
    current = lake_sink.read_current(spark, table)
    merged = history.team_history(daily_states) if current is None else history.merge_team_history(
        current, daily_states, first, last)
    return spark.read.parquet(lake_sink.write_next_version(merged, table))


def team_history_scd2(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Dated versions of team attributes over all run dates, kept as a history table."""
    table = table or f"{lake_root(spark)}/usage/football_data/team_history"
    first, last = run_date_range(spark, source_dir, "teams")
    return merge_team_history(spark, source_dir, table, first, last).drop("seen_on")


def split_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every match response split into accepted (status 200) or rejected with the reason."""
    return quality.split_responses(read_table(spark, source_dir, TABLES["matches"])).select(
        "response_id", "accepted", "reason")


def _landed_dates(spark, source_dir):
    """Every run date with a response of any dataset."""
    dates = read_all_responses(spark, source_dir, ["snapshot_date"]).select("snapshot_date").distinct()
    return sorted(r[0] for r in dates.collect() if r[0] is not None)


def quarantine_bad_documents(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Set aside success responses whose body cannot be read: written, raw body and reason
    kept, to a quarantine table partitioned by run date; returns the quarantined rows."""
    table = table or f"{lake_root(spark)}/raw/football_data/quarantine"
    bad = quality.quarantine(_all_responses(spark, source_dir)).select(
        "dataset", "response_id", "snapshot_date", "resource_key", "page", "file_name", "status", "body",
        "error", "fetched_at", "reason")
    lake_sink.write_dates(bad, table, _landed_dates(spark, source_dir))
    return lake_sink.read_dates(spark, table, schema=bad.schema).select(
        "dataset", "response_id", "snapshot_date", "resource_key", "file_name", "reason")


def late_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success responses fetched on a later day than their run date."""
    return quality.late_landings(read_all_responses(spark, source_dir))


def response_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily landing health per dataset and run date."""
    return quality.response_quality(_all_responses(spark, source_dir))


def rerun_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots landed more than once on a date and whether the documents agree."""
    return quality.rerun_conflicts(read_all_responses(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level document keys outside the documented set, per dataset and date."""
    r = _all_responses(spark, source_dir).where(F.col("status") == 200)
    keyed = (r.where(is_json_object(F.col("body")))
             .select("dataset", *SLOT, "fetched_at", "response_id", F.json_object_keys("body").alias("keys")))
    standing = keep_first(keyed, ["dataset"] + SLOT, latest_first())
    return quality.undocumented_keys(standing, DOCUMENTED_KEYS)


def _catalogue_codes(spark, source_dir, dates=None, standing=True):
    r = read_responses(spark, source_dir, "catalogue", dates)
    docs = usable_documents(r, "catalogue") if standing else history.usable_rows(r, "catalogue")
    return remote.catalogue_codes(docs)


def pending_inputs(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Raw inputs still missing for each run date of a range (default: every landed date)."""
    first, last = (parse_date_range(start, end) if start is not None
                   else run_date_range(spark, source_dir, "catalogue"))
    codes = _catalogue_codes(spark, source_dir, (first, last), standing=False)
    landed = (_all_responses(spark, source_dir)
              .where(F.col("snapshot_date").between(F.lit(first), F.lit(last))
                     & (F.col("status") == 200) & is_json_object(F.col("body"))))
    return quality.pending_inputs(codes, landed, first, last)


DEFAULT_BASE_URL = "https://api.example.org/v4"


def plan_requests(spark: SparkSession, source_dir: str, run_date=None, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The requests of a run date: detail, standings and matches per catalogue code, plus teams."""
    d = _run_date(spark, source_dir, run_date, "catalogue")
    return remote.plan_requests(_catalogue_codes(spark, source_dir, (d, d)), base_url)


def extract_and_land(spark: SparkSession, source_dir: str, raw_root: str | None = None) -> DataFrame:
    """Ingest every recorded request slot once: land the standing usable body of each slot
    in the raw zone (body unchanged, fetch time kept), keep failed slots in a reject
    table with their error, and report attempts and outcome per slot."""
    raw = raw_root or f"{lake_root(spark)}/raw/football_data"
    usable = read_all_responses(spark, source_dir).where((F.col("status") == 200) & is_json_object(F.col("body")))
    landed = lake_sink.land_responses(usable, f"{raw}/landed")
    report = quality.slot_report(read_all_responses(spark, source_dir), landed)
    failed = report.where("landed_response_id is null").select(
        "dataset", "snapshot_date", "resource_key", "page", "error", "last_status")
    lake_sink.write_dates(failed, f"{raw}/rejected_slots", _landed_dates(spark, source_dir))
    return report.drop("error")


# Live feed ---------------------------------------------------------------------------


def _feed(spark, source_dir):
    return live_stream.read_feed(spark, source_dir)


def _live_events_batch(spark, source_dir):
    """Decoded live messages with an event id, one per event id (earliest delivery)."""
    messages = spread(read_table(spark, source_dir, "live_messages"))
    return live.first_deliveries(live.any_event_id(live.decode_messages(messages)))


def live_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded events of the live feed, landed by a checkpointed stream (copies land once)."""
    work = work_dir(spark, "live-ingest")
    live_stream.ingest(_feed(spark, source_dir), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint")
    return live_stream.read_appended(spark, f"{work}/events").select(*live.EVENT_COLUMNS)


def live_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live messages that cannot be decoded, with their raw text and the reason."""
    work = work_dir(spark, "live-rejects")
    live_stream.ingest(_feed(spark, source_dir), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint")
    return live_stream.read_appended(spark, f"{work}/rejects")


def _first_deliveries_streamed(spark, source_dir):
    work = work_dir(spark, "live-dedup")
    live_stream.first_delivery_state(_feed(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    return live_stream.read_state(spark, f"{work}/state", ["event_id"])


def live_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per live event id: its earliest delivery, kept as streaming state."""
    return _first_deliveries_streamed(spark, source_dir).select(
        "event_id", "match_id", "type", "minute", "event_ts", "received_at", "msg_offset")


def live_score_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each match's last known live state: goals, score, finished flag and last event time."""
    work = work_dir(spark, "live-score")
    live_stream.score_state(_feed(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    return live_stream.read_state(spark, f"{work}/state", ["match_id"])


def live_goals_windowed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals per match in 15-minute event-time windows."""
    work = work_dir(spark, "live-goals")
    live_stream.goals_windowed(_feed(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    return live_stream.read_state(spark, f"{work}/state", ["match_id", "window_start"])


def live_latency_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-delay percentiles per channel and day."""
    work = work_dir(spark, "live-latency")
    live_stream.latency_state(_feed(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    return live_stream.read_state(spark, f"{work}/state", ["channel", "day"])


def live_match_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity sessions of each match's live events (gaps over ten minutes split them)."""
    work = work_dir(spark, "live-sessions")
    matches.follow_matches(_feed(spark, source_dir), matches.sessions, f"{work}/state", f"{work}/checkpoint")
    found = matches.read_found(spark, f"{work}/state", "session_start: bigint, session_end: bigint, events: bigint")
    return found.select("match_id", *(F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")), "events")


def red_card_aftermath(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each red card of the live feed with the next goal within ten minutes."""
    work = work_dir(spark, "red-cards")
    matches.follow_matches(_feed(spark, source_dir), matches.red_cards, f"{work}/state", f"{work}/checkpoint")
    found = matches.read_found(spark, f"{work}/state", "event_id: string, team_id: bigint, card_ts: bigint, "
                                                       "goal_event_id: string, goal_team_id: bigint, goal_ts: bigint")
    return found.select("event_id", "match_id", "team_id", F.timestamp_micros("card_ts").alias("card_ts"), "goal_event_id",
                        "goal_team_id", F.timestamp_micros("goal_ts").alias("goal_ts"))


def live_vs_final_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose live full-time score disagrees with, or lacks, the published final score."""
    work = work_dir(spark, "live-reconcile")
    live_stream.live_finals(_feed(spark, source_dir), f"{work}/finals", f"{work}/checkpoint")
    finals = live_stream.read_state(spark, f"{work}/finals", ["match_id"])
    work2 = work_dir(spark, "live-bounds")
    live_stream.ingest(_feed(spark, source_dir), f"{work2}/events", f"{work2}/rejects", f"{work2}/checkpoint")
    bounds = live_stream.read_appended(spark, f"{work2}/events").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    published = (_current_matches(spark, source_dir)
                 .where((F.col("status") == "FINISHED") & (F.col("scoreDuration") == "REGULAR"))
                 .select(F.col("matchId").alias("match_id"), "date",
                         F.col("scoreFullTime.home").alias("final_home"),
                         F.col("scoreFullTime.away").alias("final_away")))
    return live.reconcile(finals, published, bounds.select("first").scalar(), bounds.select("last").scalar())


def scorers_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten goal scorers per competition from the live feed, each goal event once."""
    return live.scorers_leaderboard(_live_events_batch(spark, source_dir))


def cards_per_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow and red cards per team and competition from the live feed."""
    return live.cards_per_team(_live_events_batch(spark, source_dir))


def scorer_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players scoring at least half a percent of all live-feed goals."""
    return live.heavy_hitters(_live_events_batch(spark, source_dir))


# Pipeline, landing and publishing -------------------------------------------------------


def raw_to_formatted(spark: SparkSession, source_dir: str, run_date=None, lake: str | None = None) -> DataFrame:
    """Write a run date's four formatted tables (and rejects); row count per table."""
    d = _run_date(spark, source_dir, run_date)
    return daily.raw_to_formatted(spark, source_dir, lake or lake_root(spark), d)


def formatted_to_usage(spark: SparkSession, source_dir: str, run_date=None, lake: str | None = None) -> DataFrame:
    """Format a run date, then summarise its formatted tables into the usage zone and publish."""
    d = _run_date(spark, source_dir, run_date)
    root = lake or lake_root(spark)
    daily.raw_to_formatted(spark, source_dir, root, d)
    return daily.formatted_to_usage(spark, root, d)


def refresh_snapshot(spark: SparkSession, source_dir: str, run_date=None, lake: str | None = None) -> DataFrame:
    """The daily refresh of one run date: formatted tables, then the usage summary."""
    d = _run_date(spark, source_dir, run_date)
    return daily.refresh_snapshot(spark, source_dir, lake or lake_root(spark), d)


def _range(spark, source_dir, start, end, dataset="matches"):
    return parse_date_range(start, end) if start is not None else run_date_range(spark, source_dir, dataset)


def backfill_snapshots(spark: SparkSession, source_dir: str, start=None, end=None,
                       lake: str | None = None) -> DataFrame:
    """Formatted tables and summaries for a range of run dates (default: every landed date)."""
    first, last = _range(spark, source_dir, start, end)
    return daily.backfill_snapshots(spark, source_dir, lake or lake_root(spark), first, last)


def summary_daily_delta(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """How each competition's totals move from one run date to the next."""
    return daily.summary_daily_delta(backfill_snapshots(spark, source_dir, start, end))


def index_export(spark: SparkSession, source_dir: str, dataset_path: str | None = None,
                 index: str = "football_usage", id_columns=("snapshot_date", "competitionId")) -> DataFrame:
    """Export a Parquet dataset to a search index as documents with stable ids.

    Without a dataset path, the usage summary of every landed date is built first.
    Returns the documents as the index holds them.
    """
    if dataset_path is None:
        root = lake_root(spark)
        first, last = run_date_range(spark, source_dir, "matches")
        daily.backfill_snapshots(spark, source_dir, root, first, last)
        dataset_path = daily.Zones(root).usage
    target = work_dir(spark, "index")
    docs = search.documents(spark.read.parquet(dataset_path), list(id_columns))
    search.publish(docs, index, target)
    return search.read_bulk(spark, target, index)


def land_keyed(spark: SparkSession, source_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land competition details and match pages by dataset, date, key and page; read the zone back."""
    raw = raw_root or f"{lake_root(spark)}/raw/football_data/keyed"
    responses = [read_responses(spark, source_dir, dataset).where(F.col("status") == 200).withColumn("dataset", F.lit(dataset))
                 for dataset in ("competition", "matches")]
    lake_sink.land_responses(responses[0].unionByName(responses[1]), raw)
    zone = lake_sink.read_landed(spark, raw, "response_id bigint, body string")
    return zone.select("dataset", "snapshot_date", "resource_key", "page", "response_id",
                       F.coalesce(F.char_length("body"), F.lit(0)).cast("long").alias("body_chars"))


def land_daily(spark: SparkSession, source_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land each date's team listing pages as that date's collection; read back per date."""
    raw = raw_root or f"{lake_root(spark)}/raw/football_data"
    r = read_responses(spark, source_dir, "teams").where(F.col("status") == 200)
    lake_sink.land_daily(r, f"{raw}/collections", "teams")
    landed = spark.read.parquet(f"{raw}/collections/teams")
    decoded = decode_fenced(landed, "body", TEAM_PAGE, "doc")
    n_teams = F.size(F.filter(F.coalesce(F.col("doc.teams"), F.array()), lambda t: t.isNotNull()))
    return decoded.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("doc_ok"), 1)).alias("parsed_pages"),
        F.sum(F.when(F.col("doc_ok"), n_teams).otherwise(0)).cast("long").alias("teams"),
    )


def write_replicated(spark: SparkSession, source_dir: str, run_date=None, roots: list[str] | None = None) -> DataFrame:
    """Write a date's formatted matches under two storage roots, computed once."""
    d = _run_date(spark, source_dir, run_date)
    roots = roots or [work_dir(spark, "replica-a"), work_dir(spark, "replica-b")]
    rows = fmt.formatted_matches(spark, source_dir, d, d).select("snapshot_date", *MATCH_COLUMNS)
    outcomes = lake_sink.write_replicated(rows, roots, "formatted/football_data/matches", d)
    report = []
    for root, ok, _error in outcomes:
        count = (lake_sink.read_dates(spark, f"{root}/formatted/football_data/matches", d).count() if ok else None)
        report.append((root, count, ok))
    failed = [(root, err) for root, ok, err in outcomes if not ok]
    if failed:
        raise RuntimeError(f"replicated write failed at {len(failed)} of {len(outcomes)} roots: {failed}; "
                           f"report: {report}")
    return spark.createDataFrame(report, "root string, row_count bigint, succeeded boolean")


def _recorded(spark, source_dir, d):
    frames = [read_responses(spark, source_dir, ds, (d, d)).withColumn("dataset", F.lit(ds))
              for ds in ("competition", "standings", "matches")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fetch_keyed(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Fetch detail, standings and matches of every catalogue code of a date.

    Offline, the recorded responses of that date answer the requests (replay);
    ``sources.remote.fetch`` with ``http_transport`` does the same against the API.
    """
    d = _run_date(spark, source_dir, run_date, "catalogue")
    requests = remote.plan_requests(_catalogue_codes(spark, source_dir, (d, d)), DEFAULT_BASE_URL)
    return remote.replay(requests.where(F.col("dataset") != "teams"), _recorded(spark, source_dir, d))


def fetch_collection(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Fetch the paged team and all-matches listings of a date as page rows (replayed from
    recorded responses)."""
    d = _run_date(spark, source_dir, run_date, "teams")
    requests = spark.createDataFrame([("teams", "teams", f"{DEFAULT_BASE_URL}/teams"),
                                      ("all_matches", "matches", f"{DEFAULT_BASE_URL}/matches")],
                                     "dataset string, resource_key string, url string")
    recorded = [read_responses(spark, source_dir, ds, (d, d)).withColumn("dataset", F.lit(ds))
                for ds in ("teams", "all_matches")]
    return remote.replay(requests, recorded[0].unionByName(recorded[1]))


# Sketches, graphs and models -------------------------------------------------------------


def _results(spark, source_dir):
    return sketches.results(_current_matches(spark, source_dir))


def approx_distinct_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct teams per competition over all match versions."""
    return sketches.approx_distinct_teams(_match_versions(spark, source_dir))


def goal_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of goals per finished match, per competition."""
    return sketches.goal_quantiles(_results(spark, source_dir))


def sample_matches_stratified(spark: SparkSession, source_dir: str, seed: int = 42,
                              fraction: float = 0.01) -> DataFrame:
    """A reproducible one-percent random sample of current matches per competition."""
    population = _current_matches(spark, source_dir).select("matchId", "competitionId")
    return sketches.stratified_sample(population, "matchId", "competitionId", fraction, seed)


def team_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of teams linked by any match they played."""
    return graph.connected_components(graph.team_edges(_match_versions(spark, source_dir)))


def team_power_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of teams over the results graph (losers hand weight to winners)."""
    res = _results(spark, source_dir)
    nodes = (res.select(F.explode(F.array("homeTeamId", "awayTeamId")).alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    scores = graph.pagerank(nodes, graph.result_weights(res))
    ranked = graph.global_position(scores, [F.col("score").desc(), F.col("node").asc()])
    return ranked.select(F.col("node").alias("teamId"), "score", "position")


def elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elo rating and matches played of every team over all results in kick-off order."""
    return graph.elo(_results(spark, source_dir))


def outcome_model(spark: SparkSession, source_dir: str, cutoff: str = "2025-10-01") -> DataFrame:
    """Home/draw/away probabilities for results from ``cutoff`` on, learned from earlier ones."""
    return model.fit_and_score(model.prematch_features(_results(spark, source_dir)), cutoff)


def league_table_history(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Standings of every run date in a range (default: every landed date), keyed by date,
    so movements in position and points can be followed from day to day."""
    first, last = _range(spark, source_dir, start, end)
    matches = fmt.formatted_matches(spark, source_dir, first, last, fields=fmt.RESULT_MATCH_FIELDS)
    return results.league_table(results.finished_matches(matches))


# Published standings, listings and line-ups ----------------------------------------------


def standings_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the published standings of all dates, as published."""
    return standings.standings_lines(usable_documents(read_responses(spark, source_dir, "standings"), "standings"))


def standings_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams whose published standing disagrees with the one computed from the match pages."""
    return standings.standings_differences(standings_snapshot(spark, source_dir),
                                           league_table_history(spark, source_dir))


def all_matches_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches that a date's all-matches listing and its match pages do not show alike."""
    pages = usable_documents(read_responses(spark, source_dir, "all_matches"), "all_matches")
    first, last = run_date_range(spark, source_dir, "matches")
    matches = fmt.formatted_matches(spark, source_dir, first, last, fields=fmt.RESULT_MATCH_FIELDS)
    return standings.listing_differences(pages, matches)


def title_odds(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Each team's chance of finishing top of its table, by playing out a date's open matches."""
    matches = _result_matches(spark, source_dir, _run_date(spark, source_dir, run_date))
    finished = results.finished_matches(matches)
    return standings.title_odds(matches, finished, results.league_table(finished))


def _fielded(spark, source_dir):
    return lineups.players_fielded(history.usable_rows(read_responses(spark, source_dir, "lineups"), "lineups"))


def match_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players fielded per match and team, with minutes played."""
    return _fielded(spark, source_dir).select(*lineups.LINEUP_COLUMNS)


def player_plus_minus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals scored and conceded by each player's team while the player was on the pitch."""
    return lineups.plus_minus(match_lineups(spark, source_dir), _live_events_batch(spark, source_dir))


def scorer_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals per 90 minutes played of every scorer in the live feed."""
    return lineups.scorer_rates(match_lineups(spark, source_dir), _live_events_batch(spark, source_dir))


def daily_extraction(spark: SparkSession, source_dir: str, raw_root: str | None = None) -> DataFrame:
    """Request, land and account for every resource of every catalogue date."""
    return extraction.daily_extraction(spark, source_dir, raw_root or f"{lake_root(spark)}/raw/football_data")


def daily_lake_run(spark: SparkSession, source_dir: str, lake: str | None = None) -> DataFrame:
    """The whole daily chain for all dates, from raw JSON files to the published summary."""
    return extraction.daily_lake_run(spark, source_dir, lake or lake_root(spark))


# Timelines, identities and running totals --------------------------------------------------


def raw_field_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every nested field of the raw documents, with its JSON types and how often it is filled."""
    tables = {**TABLES, **LATER_TABLES, "lineup": LATER_TABLES["lineups"]}
    out = None
    for name in ("catalogue", "competition", "standings", "matches", "teams", "all_matches", "lineup"):
        r = spread(read_table(spark, source_dir, tables[name]).where(F.col("status") == 200).select("body"))
        found = r.where(is_json_object(F.col("body"))).select(F.lit(name).alias("dataset"), "body")
        out = found if out is None else out.union(found)
    return fields.field_catalogue(out)


def running_summary(spark: SparkSession, source_dir: str, table: str | None = None, until=None) -> DataFrame:
    """Each competition's totals on every date that changed them, kept up to date from changed matches."""
    table = table or f"{lake_root(spark)}/usage/football_data/running_summary"
    return running.advance(spark, source_dir, table, until)


def prematch_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both teams' published position and points as last known before each match."""
    tables = history.usable_rows(read_responses(spark, source_dir, "standings"), "standings")
    return schedule.prematch_standing(_current_matches(spark, source_dir), tables)


def fixture_congestion(spark: SparkSession, source_dir: str, hours: int = 48) -> DataFrame:
    """Teams and referees due at two matches less than ``hours`` apart."""
    return schedule.fixture_congestion(_current_matches(spark, source_dir, with_referees=True), hours)


def match_turnarounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equalisers, lead changes and the deficit overcome in each match of the live feed."""
    return live.turnarounds(_live_events_batch(spark, source_dir))


def scorer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player id of each goal's scorer, found in the line-ups also where the name is misspelt."""
    return lineups.scorer_identities(match_lineups(spark, source_dir), _live_events_batch(spark, source_dir))


def players_used(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Estimated number of players each competition fielded in four weeks, from stored daily sketches."""
    table = table or f"{lake_root(spark)}/usage/football_data/players_daily"
    return lineups.players_used(spark.read.parquet(lake_sink.write_next_version(
        lineups.daily_players(_fielded(spark, source_dir)), table)))


# Match days, restatements and the archive --------------------------------------------------


def _match_states(spark, source_dir, run_date=None):
    """Matches of one date (default: every landed date), decoded once and stored for jobs that use them twice."""
    first, last = (run_date, run_date) if run_date is not None else run_date_range(spark, source_dir, "matches")
    path = work_dir(spark, "matches")
    (fmt.formatted_matches(spark, source_dir, first, last, fields=fmt.RESULT_MATCH_FIELDS)
     .select("snapshot_date", "matchId", "competitionId", "group", "matchDay", "date", "status", "homeTeamId", "awayTeamId",
             "scoreFullTime", "fetched_at", "response_id").write.parquet(path))
    return spark.read.parquet(path)


def live_table(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Every league table with matches on its date, as it stands with the live scores.

    The live feed is followed as a stream; with the same ``feed_state`` folder a later call reads
    only what has arrived since.
    """
    work = feed_state or work_dir(spark, "live-table")
    live_stream.score_state(_feed(spark, source_dir), f"{work}/state", f"{work}/checkpoint")
    matches = _match_states(spark, source_dir)
    return matchday.live_table(matches, results.finished_matches(matches),
                               live_stream.read_state(spark, f"{work}/state", ["match_id"]))


def _suspensions(spark, source_dir, matches):
    sheets = history.usable_rows(read_responses(spark, source_dir, "lineups"), "lineups", ["id", "bookings"])
    return matchday.suspensions(matches, sheets)


def player_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players suspended on each date after a red card in their team's last match."""
    first, last = run_date_range(spark, source_dir, "matches")
    return _suspensions(spark, source_dir, fmt.formatted_matches(spark, source_dir, first, last, fields=fmt.RESULT_MATCH_FIELDS))


def schedule_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's matches left on each date and the mean points per match of its opponents in them."""
    matches = _match_states(spark, source_dir)
    return matchday.schedule_strength(matches, results.league_table(results.finished_matches(matches)))


def team_dossier(spark: SparkSession, source_dir: str, run_date=None, lake: str | None = None,
                 index: str = "football_teams") -> DataFrame:
    """One document per team, for a team page: attributes, standings, form, next matches, suspended players.

    Kept as a table and published from it under the team's id, so that a later run replaces each document.
    """
    root = lake or lake_root(spark)
    matches = _match_states(spark, source_dir, _run_date(spark, source_dir, run_date))
    finished = results.finished_matches(matches)
    rows = matchday.dossiers(team_latest(spark, source_dir), results.league_table(finished), results.team_form(finished),
                             results.upcoming_fixtures(matches), _suspensions(spark, source_dir, matches))
    written = spark.read.parquet(lake_sink.write_next_version(rows, f"{root}/usage/football_data/team_dossiers"))
    search.publish(written.select(F.col("teamId").cast("string").alias("doc_id"), encode(F.struct(*written.columns)).alias("doc")),
                   index, f"{root}/index")
    return written


def late_restatement(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Summaries that responses landed after their date changed, with the totals before and after."""
    return restatement.restate(spark, source_dir, table or f"{lake_root(spark)}/usage/football_data/restated_competitions")


def raw_archive(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the raw zone with every distinct body stored once, and check that each date can be restored."""
    folder = folder or f"{lake_root(spark)}/archive/football_data"
    return archive.archive_report(spark, archive.add_to_archive(spark, source_dir, folder), folder)
