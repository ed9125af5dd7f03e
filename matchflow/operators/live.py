"""The live match-event feed: decoding messages and event-level analytics.

A message is an *event* when its text is one JSON object with a non-null
``event_id`` and a type other than ``heartbeat``. Messages that are not JSON
objects, and objects without ``event_id`` that are not heartbeats, are rejects.
Event time ``event_ts`` is the ``ts`` member read as a UTC timestamp (NULL when it
does not parse). The provider resends messages (same text, new offset) and a
consumer restart replayed exact copies of rows (same channel and offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.json import decode_fenced
from matchflow.functions.schemas import LIVE_EVENT

EVENT_COLUMNS = ["channel", "msg_offset", "received_at", "event_id", "match_id", "competition_id", "type",
                 "minute", "team_id", "event_ts", "score_home", "score_away"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded members and a ``kind``: event, heartbeat or a reject
    reason (``not_json``, ``no_event_id``)."""
    d = decode_fenced(messages, "value", LIVE_EVENT, "e")
    e = F.col("e")
    not_heartbeat = ~e["type"].eqNullSafe("heartbeat")
    kind = (F.when(~F.col("e_ok"), "not_json")
            .when(e["event_id"].isNull() & not_heartbeat, "no_event_id")
            .when(e["event_id"].isNotNull() & not_heartbeat, "event")
            .otherwise("heartbeat"))
    return d.select(
        "channel", "msg_offset", "received_at", "value", kind.alias("kind"),
        e["event_id"].alias("event_id"), e["match_id"].alias("match_id"),
        e["competition_id"].alias("competition_id"), e["type"].alias("type"), e["minute"].alias("minute"),
        e["team_id"].alias("team_id"), e["ts"].alias("ts"), F.expr("try_cast(e.ts AS TIMESTAMP)").alias("event_ts"),
        e["score"]["home"].alias("score_home"), e["score"]["away"].alias("score_away"),
        e["score"].isNotNull().alias("has_score"), e["player"].alias("player"), e["own_goal"].alias("own_goal"), e["card"].alias("card"),
    )


def events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind") == "event")


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind").isin("not_json", "no_event_id")).select(
        "channel", "msg_offset", "received_at", "value", F.col("kind").alias("reason"))


def first_deliveries(messages_with_event_id: DataFrame) -> DataFrame:
    """One row per event_id: the earliest delivery (received_at, then msg_offset)."""
    w = Window.partitionBy("event_id").orderBy("received_at", "msg_offset")
    return (messages_with_event_id.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n"))


def any_event_id(decoded: DataFrame) -> DataFrame:
    """Decoded JSON objects with a non-null event_id (whatever their type)."""
    return decoded.where((F.col("kind") != "not_json") & F.col("event_id").isNotNull())


def goals(deduped: DataFrame) -> DataFrame:
    """Goal events that count for the scorer: not own goals, with a player (outer white space trimmed)."""
    return (deduped.where((F.col("type") == "goal") & ~F.col("own_goal").eqNullSafe(True)
                          & F.col("player").isNotNull())
            .withColumn("player", F.regexp_replace(F.col("player"), r"^\s+|\s+$", "")))


def scorers_leaderboard(deduped: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` scorers per competition by goals, ties by player name (code point order)."""
    per_player = goals(deduped).groupBy("competition_id", "player").agg(F.count(F.lit(1)).alias("goals"))
    w = Window.partitionBy("competition_id").orderBy(F.col("goals").desc(), F.col("player").asc())
    return (per_player.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("competition_id", "rank", "player", "goals"))


def cards_per_team(deduped: DataFrame) -> DataFrame:
    """Yellow and red cards per (competition, team)."""
    cards = deduped.where((F.col("type") == "card") & F.col("team_id").isNotNull())
    return cards.groupBy("competition_id", "team_id").agg(
        F.count(F.when(F.col("card") == "yellow", 1)).alias("yellow"),
        F.count(F.when(F.col("card") == "red", 1)).alias("red"),
    )


def heavy_hitters(deduped: DataFrame, share: float = 0.005) -> DataFrame:
    """Players with at least ``share`` of all counted goals, with their exact goal counts.

    Counts combine map-side per player (memory per task is bounded by the players
    it sees), and the total is a scalar subquery evaluated once; no list of
    players is gathered anywhere. Exact counts meet any error bound.
    """
    g = goals(deduped)
    per_player = g.groupBy("player").agg(F.count(F.lit(1)).alias("goals"))
    total = g.agg(F.count(F.lit(1))).scalar()
    return per_player.where(F.col("goals") >= F.lit(share) * total).select("player", "goals")


def sessions(deduped: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Activity sessions per match: consecutive events at most ``gap_minutes`` apart."""
    ev = deduped.where(F.col("match_id").isNotNull() & F.col("event_ts").isNotNull())
    w = Window.partitionBy("match_id").orderBy("event_ts", "event_id")
    gap = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(w))
    starts = ev.withColumn("_new", F.coalesce(gap > gap_minutes * 60 * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("match_id", "_session").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_session")


def reconcile(live_finals: DataFrame, published: DataFrame, first_ts, last_ts) -> DataFrame:
    """Compare live full-time scores with published final scores.

    ``live_finals``: match_id, live_home, live_away. ``published``: match_id, date
    (kick-off text), final_home, final_away. Kinds: ``mismatch`` (both exist and
    differ), ``missing_published`` (live only) and ``missing_live`` (published,
    kicked off between ``first_ts`` and ``last_ts``, no live final).
    """
    pub = (published.withColumn("_kickoff", F.expr("try_cast(date AS TIMESTAMP)"))
           .withColumn("_pub", F.lit(True)))
    j = live_finals.withColumn("_live", F.lit(True)).join(pub, "match_id", "full_outer")
    same = F.col("live_home").eqNullSafe(F.col("final_home")) & F.col("live_away").eqNullSafe(F.col("final_away"))
    has_live = F.coalesce(F.col("_live"), F.lit(False))
    has_pub = F.coalesce(F.col("_pub"), F.lit(False))
    within = F.col("_kickoff").between(F.lit(first_ts), F.lit(last_ts))
    kind = (F.when(has_live & has_pub & ~same, "mismatch")
            .when(has_live & ~has_pub, "missing_published")
            .when(~has_live & has_pub & F.coalesce(within, F.lit(False)), "missing_live"))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("match_id", "kind", "live_home", "live_away", "final_home", "final_away"))


def turnarounds(deduped: DataFrame) -> DataFrame:
    """Per match with a goal: equalisers, lead changes and the deficit the final leader overcame.

    Goals are ordered by the number scored so far, then by event time and id, so late and repeated
    messages change nothing.
    """
    scored = deduped.where((F.col("type") == "goal") & F.col("match_id").isNotNull()
                           & F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    order = Window.partitionBy("match_id").orderBy(F.col("score_home") + F.col("score_away"), F.col("ts").asc_nulls_last(), "event_id")
    lead = F.col("score_home") - F.col("score_away")
    side = F.nullif(F.signum(lead), F.lit(0.0))
    steps = scored.select("match_id", lead.alias("lead"), side.alias("side"), F.row_number().over(order).alias("nth"),
                          F.last(side, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    final = F.signum("last")
    return (steps.groupBy("match_id").agg(
        F.count_if(F.col("side").isNull()).alias("equalisers"), F.count_if(F.col("side") != F.col("before")).alias("lead_changes"),
        F.max_by("lead", "nth").alias("last"), F.max("lead").alias("most"), F.min("lead").alias("least"))
        .select("match_id", "equalisers", "lead_changes", F.when(final > 0, F.greatest(-F.col("least"), F.lit(0)))
                .when(final < 0, F.greatest("most", F.lit(0))).otherwise(0).cast("bigint").alias("deficit_overcome")))
