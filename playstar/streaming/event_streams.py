"""Streaming jobs over the event log and the raw log lines.

Each job reads its table as a file stream, keeps its state in a checkpoint
folder, and writes micro-batches through an ``EpochSink``; running it again
with the same checkpoint and output folders resumes where it stopped, with no
row lost or counted twice. No watermark is set: no row is ever dropped as late,
so state is kept for every key (hour, song, day, user session, distinct row).

``start_*`` functions take the input stream and folders and run until the
input available now is processed; ``*_result`` functions read the final
answer back as a batch DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from playstar.functions.calendar import MS_PER_HOUR, event_day, floor_div
from playstar.operators.activity import USER_VISITS_SQL
from playstar.operators.quality import DEDUPE_EVENTS_SQL
from playstar.operators.star import event_day_sql
from playstar.schemas import STAGING_EVENTS, column_names
from playstar.sources import event_log
from playstar.streaming.sinks import EpochSink, run_available

# Visits split at gaps of more than 30 minutes: a session window joins rows
# less than its gap apart, so the gap is 30 minutes plus the smallest step of
# the timestamp type (one microsecond); rows exactly 30 minutes apart stay in
# one visit.
VISIT_GAP = "1800000001 microseconds"


@dataclass(frozen=True)
class StreamFolders:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.root.rstrip('/')}/{name}"


HOURLY_PLAYS = StructType([StructField("window_start", LongType()), StructField("plays", LongType())])


def start_hourly_plays(events: DataFrame, folders: StreamFolders) -> None:
    """Song plays per event-time hour, updated as rows arrive, late rows included."""
    counted = events.where((F.col("page") == "PlaySong") & F.col("ts").isNotNull())
    hourly = counted.groupBy((floor_div(F.col("ts"), MS_PER_HOUR) * F.lit(MS_PER_HOUR)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    run_available(hourly, EpochSink(folders.output()), folders.checkpoint, "update")


def hourly_plays_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Final hourly play counts from the stream's output."""
    return EpochSink(folders.output()).read_latest(spark, HOURLY_PLAYS, ["window_start"])


SONG_COUNTS = StructType(
    [StructField("song", StringType()), StructField("artist", StringType()), StructField("plays", LongType())]
)


def start_song_counts(events: DataFrame, folders: StreamFolders) -> None:
    """Running play counts per (song, artist) spelling."""
    plays = events.where(
        (F.col("page") == "PlaySong")
        & F.col("userId").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
    )
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    run_available(counts, EpochSink(folders.output()), folders.checkpoint, "update")


def song_counts_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Final play counts per (song, artist) from the stream's output."""
    return EpochSink(folders.output()).read_latest(spark, SONG_COUNTS, ["song", "artist"])


DAILY_LISTENERS = StructType([StructField("day", DateType()), StructField("active_users", LongType())])


def start_daily_listeners(events: DataFrame, folders: StreamFolders) -> None:
    """Exact distinct listeners per day: distinct (day, user) state feeding a per-day count."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        event_day("ts").alias("day"), "userId"
    )
    counts = rows.dropDuplicates(["day", "userId"]).groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    run_available(counts, EpochSink(folders.output()), folders.checkpoint, "update")


def daily_listeners_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Final distinct listeners per day from the stream's output."""
    return EpochSink(folders.output()).read_latest(spark, DAILY_LISTENERS, ["day"])


def start_dedupe_events(events: DataFrame, folders: StreamFolders) -> None:
    """Each distinct event row once, however late its repeats arrive."""
    run_available(events.dropDuplicates(), EpochSink(folders.output()), folders.checkpoint, "append")


def dedupe_events_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Distinct event rows emitted by the stream."""
    return EpochSink(folders.output()).read_appended(spark, STAGING_EVENTS).select(*column_names(STAGING_EVENTS))


VISITS = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("visit_start", LongType()),
        StructField("visit_end", LongType()),
        StructField("events", LongType()),
        StructField("plays", LongType()),
    ]
)


def start_user_visits(events: DataFrame, folders: StreamFolders) -> None:
    """User visits as session windows over event time; a late row may merge two visits."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "_t", F.timestamp_millis("ts")
    )
    visits = rows.groupBy(F.col("userId").alias("user_id"), F.session_window("_t", VISIT_GAP)).agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "PlaySong").alias("plays"),
    )
    run_available(visits.drop("session_window"), EpochSink(folders.output()), folders.checkpoint, "complete")


def user_visits_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Final visits from the stream's latest complete output."""
    return EpochSink(folders.output()).read_last_epoch(spark, VISITS)


LINE_COUNTS = StructType(
    [StructField("file_path", StringType()), StructField("good_lines", LongType()), StructField("bad_lines", LongType())]
)


class LogIngestSink:
    """foreachBatch target judging raw lines into staging, quarantine and per-file counts."""

    def __init__(self, folders: StreamFolders, paths: list[str]):
        self.staging = EpochSink(folders.output("staging_events"))
        self.quarantine = EpochSink(folders.output("staging_events_quarantine"))
        self.counts = EpochSink(folders.output("line_counts"))
        self.paths = paths

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        judged = event_log.judge_lines(batch, self.paths).persist()
        try:
            self.staging(event_log.good_rows(judged), epoch)
            self.quarantine(event_log.bad_rows(judged), epoch)
            per_file = judged.groupBy("file_path").agg(
                F.count_if(F.col("reason").isNull()).alias("good_lines"),
                F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
            )
            files = batch.select("file_path").distinct()
            self.counts(
                files.join(per_file, "file_path", "left").select(
                    "file_path",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("good_lines", "bad_lines")],
                ),
                epoch,
            )
        finally:
            judged.unpersist()


def start_log_ingest(lines: DataFrame, folders: StreamFolders, paths: list[str]) -> None:
    """Judge raw log lines as they arrive: good lines to staging, bad ones to the quarantine."""
    query = (
        lines.writeStream.option("checkpointLocation", folders.checkpoint)
        .foreachBatch(LogIngestSink(folders, paths))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def log_ingest_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Good and bad line counts per raw file from the stream's output."""
    counts = EpochSink(folders.output("line_counts")).read_appended(spark, LINE_COUNTS)
    return counts.groupBy("file_path").agg(
        F.sum("good_lines").cast("long").alias("good_lines"), F.sum("bad_lines").cast("long").alias("bad_lines")
    )


def log_ingest_staging(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Staging rows written by the ingesting stream."""
    return EpochSink(folders.output("staging_events")).read_appended(spark, STAGING_EVENTS)


# Reference SQL (DuckDB dialect): each stream's final result equals a batch query.

STREAM_HOURLY_PLAYS_SQL = """
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start, count(*) AS plays
FROM listen_events WHERE page = 'PlaySong' AND ts IS NOT NULL GROUP BY 1"""

STREAM_SONG_COUNTS_SQL = """
SELECT song, artist, count(*) AS plays FROM listen_events
WHERE page = 'PlaySong' AND userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2"""

STREAM_DAILY_LISTENERS_SQL = f"""
SELECT {event_day_sql("ts")} AS day, count(DISTINCT userId) AS active_users
FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

# Distinct rows and user visits equal their batch definitions.
STREAM_DEDUPE_EVENTS_SQL = DEDUPE_EVENTS_SQL
STREAM_USER_VISITS_SQL = USER_VISITS_SQL
