"""Streaming jobs run over a data folder: each reads its table as a stream to the end.

The checkpoint and output folders are new folders under the cluster's
checkpoint root; ``playstar.streaming.event_streams`` has the restartable jobs
for callers that keep their own folders across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.schemas import STAGING_EVENTS
from playstar.session import fresh_dir
from playstar.sources import event_log
from playstar.sources.tables import LOG_LINES, event_paths, table_path
from playstar.streaming import event_streams as S
from playstar.streaming.sinks import single_file_glob, table_stream


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, single_file_glob(table_path(data_dir, "listen_events")), STAGING_EVENTS)


def _folders(spark: SparkSession, name: str) -> S.StreamFolders:
    return S.StreamFolders(fresh_dir(spark, f"stream-{name}"))


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per event-time hour, read as a stream."""
    folders = _folders(spark, "hourly-plays")
    S.start_hourly_plays(_events(spark, data_dir), folders)
    return S.hourly_plays_result(spark, folders)


def stream_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running play counts per (song, artist), read as a stream."""
    folders = _folders(spark, "song-counts")
    S.start_song_counts(_events(spark, data_dir), folders)
    return S.song_counts_result(spark, folders)


def stream_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct listeners per day, read as a stream."""
    folders = _folders(spark, "daily-listeners")
    S.start_daily_listeners(_events(spark, data_dir), folders)
    return S.daily_listeners_result(spark, folders)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event row once, read as a stream."""
    folders = _folders(spark, "dedupe-events")
    S.start_dedupe_events(_events(spark, data_dir), folders)
    return S.dedupe_events_result(spark, folders)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """User visits split at 30 minutes of inactivity, read as a stream."""
    folders = _folders(spark, "user-visits")
    S.start_user_visits(_events(spark, data_dir), folders)
    return S.user_visits_result(spark, folders)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines judged into staging and quarantine as a stream; per-file counts."""
    folders = _folders(spark, "log-ingest")
    paths = event_log.path_list(event_paths(spark, data_dir))
    lines = table_stream(spark, single_file_glob(table_path(data_dir, "log_lines")), LOG_LINES)
    S.start_log_ingest(lines, folders, paths)
    return S.log_ingest_result(spark, folders)
