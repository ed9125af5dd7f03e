"""Structured Streaming jobs over the live match-event feed.

The feed is read as a stream of rows (``msg_offset, channel, received_at,
value``); here from a folder of Parquet files, in production any source with the
same columns (for instance Kafka with the value cast to text).

Outputs are written with ``foreachBatch`` into one folder per micro-batch
(``batch_id=N``), replaced as a whole if the batch runs again after a failure, so
a restart from the checkpoint neither loses nor repeats rows. Aggregating jobs run
in update mode and write each batch's changed rows; the current state of a key is
its row from the highest batch (``read_state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchflow.functions.dates import utc_date
from matchflow.functions.schemas import LIVE_MESSAGE
from matchflow.operators import live
from matchflow.sources.responses import keep_first


def read_feed(spark: SparkSession, folder: str, file_glob: str = "live_messages*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over the tables of ``folder`` that match ``file_glob``,
    each a Parquet file or a folder of part files."""
    reader = spark.readStream.schema(LIVE_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def without_copies(messages: DataFrame) -> DataFrame:
    """Drop copies of rows (same channel and offset) from the stream.

    There is no time limit: a channel may deliver its messages long after the others, and
    none may be lost. The offsets seen are kept as state.
    """
    return messages.dropDuplicates(["channel", "msg_offset"])


def _batch_writer(outputs: dict[str, callable]):
    """foreachBatch function writing each named output of a batch to ``<path>/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            for path, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def start(stream: DataFrame, outputs: dict[str, callable], checkpoint: str, mode: str = "append",
          available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query writing ``outputs`` (path -> batch selector) with a checkpoint.

    A new checkpoint fixes the number of state partitions for good; it is taken as
    ``state_partitions`` (default: the cluster's parallelism) rather than whatever
    shuffle setting the session happens to carry. A restarted query keeps its own.
    """
    spark = stream.sparkSession
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(outputs)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions",
                   str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run(stream: DataFrame, outputs: dict[str, callable], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, then stop."""
    start(stream, outputs, checkpoint, mode).awaitTermination()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by a stream (every batch folder)."""
    return spark.read.parquet(path).drop("batch_id")


def read_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state per key of an update-mode stream: the row of the latest batch."""
    rows = spark.read.parquet(path)
    return keep_first(rows, keys, [F.col("batch_id").desc()]).drop("batch_id")


# Stream definitions --------------------------------------------------------------


def ingest(messages: DataFrame, events_path: str, rejects_path: str, checkpoint: str) -> None:
    """Decode the feed, append events and rejects (raw text kept), once per row."""
    decoded = live.decode_messages(without_copies(messages))
    run(decoded, {
        events_path: lambda b: live.events(b).select(*live.EVENT_COLUMNS),
        rejects_path: live.rejects,
    }, checkpoint)


def first_delivery_state(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Per event_id the earliest delivery (received_at, then msg_offset), whatever the gap."""
    ev = live.events(live.decode_messages(messages))
    order = F.struct("received_at", "msg_offset")
    cols = F.struct("match_id", "competition_id", "type", "minute", "team_id", "event_ts", "received_at",
                    "msg_offset", "score_home", "score_away", "player", "own_goal", "card", "channel")
    agg = ev.groupBy("event_id").agg(F.min_by(cols, order).alias("e")).select("event_id", "e.*")
    run(agg, {path: lambda b: b}, checkpoint, mode="update")


def score_state(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Running live score per match: goals, last known score, finished flag, last event time."""
    ev = live.events(live.decode_messages(messages)).where(F.col("match_id").isNotNull())
    has_score = F.col("has_score")
    agg = ev.groupBy("match_id").agg(
        F.size(F.collect_set(F.when(F.col("type") == "goal", F.col("event_id")))).cast("long").alias("goals"),
        F.max_by(F.when(has_score, F.struct("score_home", "score_away")),
                 F.when(has_score, F.struct("minute", "event_ts", "event_id"))).alias("_score"),
        F.max(F.col("type") == "full_time").alias("finished"),
        F.max("event_ts").alias("last_event_ts"),
    ).select("match_id", "goals", F.col("_score.score_home").alias("score_home"),
             F.col("_score.score_away").alias("score_away"),
             F.coalesce(F.col("finished"), F.lit(False)).alias("finished"), "last_event_ts")
    run(agg, {path: lambda b: b}, checkpoint, mode="update")


def goals_windowed(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Goals per match in 15-minute event-time windows, however late a message comes.

    Event times are the provider's own: a watermark on them would let one event dated in the
    future drop the goals that follow. A match has few windows, so all are kept as state.
    """
    ev = (live.events(live.decode_messages(messages))
          .where((F.col("type") == "goal") & F.col("match_id").isNotNull() & F.col("event_ts").isNotNull()))
    agg = (ev.groupBy("match_id", F.window("event_ts", "15 minutes").alias("w"))
           .agg(F.size(F.collect_set("event_id")).cast("long").alias("goals"))
           .select("match_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "goals"))
    run(agg, {path: lambda b: b}, checkpoint, mode="update")


def latency_state(messages: DataFrame, path: str, checkpoint: str, accuracy: int = 10000) -> None:
    """Delivery delay percentiles per channel and UTC day of arrival (every delivery counts)."""
    ev = live.events(live.decode_messages(messages)).where(F.col("event_ts").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / 1e6
    agg = (ev.select("channel", utc_date("received_at").alias("day"), delay.alias("delay"))
           .groupBy("channel", "day")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("p"))
           .select("channel", "day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                   F.col("p")[2].alias("p99")))
    run(agg, {path: lambda b: b}, checkpoint, mode="update")


def live_finals(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Per match the score of its full_time event (the latest by event time if several)."""
    ev = live.events(live.decode_messages(messages)).where(
        (F.col("type") == "full_time") & F.col("match_id").isNotNull())
    agg = ev.groupBy("match_id").agg(
        F.max_by(F.struct("score_home", "score_away"), F.struct("event_ts", "event_id")).alias("s")
    ).select("match_id", F.col("s.score_home").alias("live_home"), F.col("s.score_away").alias("live_away"))
    run(agg, {path: lambda b: b}, checkpoint, mode="update")
