"""Formatted tables built straight from the response tables for one date or a range."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.dates import parse_date_range, parse_run_date
from matchflow.operators import formatting
from matchflow.operators.summary import competition_summary, enrich_matches
from matchflow.functions.schemas import DOCUMENT_SCHEMAS, prune
from matchflow.sources.responses import read_responses, usable_documents


@dataclass
class Formatted:
    """The four formatted tables (each with ``snapshot_date``) of a date range; the team
    table is only planned when asked for."""

    competition: DataFrame
    season: DataFrame
    matches: DataFrame
    make_teams: Callable[[], DataFrame]

    @property
    def teams(self) -> DataFrame:
        return self.make_teams()

    def enriched(self) -> DataFrame:
        return enrich_matches(self.matches, self.competition, self.season)

    def summary(self) -> DataFrame:
        return competition_summary(self.matches, self.competition, self.season)


# Fields the competition summary and the enriched matches read; decoding only these
# keeps the parse and the shuffled documents small.
SUMMARY_MATCH_FIELDS = ["competition.id", "matches.id", "matches.status", "matches.homeTeam.id",
                        "matches.awayTeam.id", "matches.score.fullTime", "matches.score.halfTime"]
SUMMARY_COMPETITION_FIELDS = ["id", "name", "code", "lastUpdated", "seasons.id"]
# Fields of match pages that result analytics and score checks read.
RESULT_MATCH_FIELDS = ["competition.id", "competition.type", "matches.id", "matches.status", "matches.group",
                       "matches.matchday", "matches.utcDate", "matches.homeTeam.id", "matches.awayTeam.id",
                       "matches.score.winner", "matches.score.duration", "matches.score.fullTime",
                       "matches.score.halfTime", "matches.score.extraTime", "matches.score.penalties"]


def standing_documents(spark: SparkSession, source_dir: str, dataset: str, first, last=None,
                       fields: list[str] | None = None) -> DataFrame:
    """Standing document per slot for run dates ``first``..``last`` (one date if ``last`` is None),
    decoded with only ``fields`` when given."""
    dates = parse_date_range(first, last) if last is not None else (parse_run_date(first),) * 2
    schema = prune(DOCUMENT_SCHEMAS[dataset], fields) if fields else None
    return usable_documents(read_responses(spark, source_dir, dataset, dates), dataset, schema)


def competition_docs(spark, source_dir, first, last=None, fields=None) -> DataFrame:
    return standing_documents(spark, source_dir, "competition", first, last, fields)


def formatted_competitions(spark, source_dir, first, last=None) -> DataFrame:
    return formatting.format_competitions(competition_docs(spark, source_dir, first, last))


def formatted_seasons(spark, source_dir, first, last=None) -> DataFrame:
    return formatting.format_seasons(competition_docs(spark, source_dir, first, last))


def formatted_matches(spark, source_dir, first, last=None, fields=None) -> DataFrame:
    return formatting.format_matches(standing_documents(spark, source_dir, "matches", first, last, fields))


def formatted_teams(spark, source_dir, first, last=None) -> DataFrame:
    return formatting.format_teams(standing_documents(spark, source_dir, "teams", first, last))


def formatted(spark: SparkSession, source_dir: str, first, last=None, summary_only: bool = False) -> Formatted:
    """All four formatted tables; with ``summary_only`` the documents are decoded with only
    the fields the summary and the enriched matches read (other columns are NULL)."""
    comp_fields = SUMMARY_COMPETITION_FIELDS if summary_only else None
    match_fields = SUMMARY_MATCH_FIELDS if summary_only else None
    docs = competition_docs(spark, source_dir, first, last, comp_fields)
    return Formatted(
        competition=formatting.format_competitions(docs),
        season=formatting.format_seasons(docs),
        matches=formatted_matches(spark, source_dir, first, last, match_fields),
        make_teams=lambda: formatted_teams(spark, source_dir, first, last),
    )
