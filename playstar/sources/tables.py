"""Read the landed tables of the streaming service.

``listen_events`` and ``catalog_songs`` hold what the bulk loads landed, typed
like ``staging_events`` and ``staging_songs``; ``log_lines``, ``song_files`` and
``event_paths`` hold the raw JSON text those loads read. ``play_history`` holds the plays
of the web player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from playstar.schemas import STAGING_EVENTS, STAGING_SONGS

LOG_LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
SONG_FILES = StructType([StructField("path", StringType()), StructField("body", StringType())])
EVENT_PATHS = StructType([StructField("position", IntegerType()), StructField("path", StringType())])
PLAY_HISTORY = StructType(
    [
        StructField("play_id", LongType()),
        StructField("account_id", LongType()),
        StructField("song_id", StringType()),
        StructField("artist_id", StringType()),
        StructField("played_at", LongType()),
    ]
)

LANDED = {
    "listen_events": STAGING_EVENTS,
    "catalog_songs": STAGING_SONGS,
    "log_lines": LOG_LINES,
    "song_files": SONG_FILES,
    "event_paths": EVENT_PATHS,
    "play_history": PLAY_HISTORY,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table's Parquet file in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(data_dir, name))


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed event log."""
    return read_landed(spark, data_dir, "listen_events")


def catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed song catalog."""
    return read_landed(spark, data_dir, "catalog_songs")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event-log lines."""
    return read_landed(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw song files."""
    return read_landed(spark, data_dir, "song_files")


def event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON path list of the event log."""
    return read_landed(spark, data_dir, "event_paths")


def play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of the web player."""
    return read_landed(spark, data_dir, "play_history")
