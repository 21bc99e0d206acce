"""Preview what a load would read under a key prefix, before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.json_values import is_blank
from playstar.sources.event_log import in_prefix

DEFAULT_LOG_SCAN_PREFIX = "log_data/2020/"
DEFAULT_SONG_SCAN_PREFIX = "song_data/A/"


def scan_log_prefix(log_lines: DataFrame, prefix: str = DEFAULT_LOG_SCAN_PREFIX) -> DataFrame:
    """One row per log file under ``prefix`` with its line and blank-line counts."""
    return (
        log_lines.where(in_prefix(F.col("file_path"), prefix))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col("line"))).alias("blank_lines"))
    )


def folder_of(path: F.Column) -> F.Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def scan_song_prefix(song_files: DataFrame, prefix: str = DEFAULT_SONG_SCAN_PREFIX) -> DataFrame:
    """Song files under ``prefix`` counted per folder, with empty bodies counted apart."""
    return (
        song_files.where(in_prefix(F.col("path"), prefix))
        .groupBy(folder_of(F.col("path")).alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"), F.count_if(is_blank(F.col("body"))).alias("empty_files"))
    )


# Reference SQL (DuckDB dialect) for the default prefixes.

SCAN_LOG_PREFIX_SQL = f"""
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS blank_lines
FROM log_lines WHERE starts_with(file_path, '{DEFAULT_LOG_SCAN_PREFIX}') GROUP BY file_path"""

SCAN_SONG_PREFIX_SQL = f"""
SELECT regexp_extract(path, '^(.*/)', 1) AS folder, count(*) AS files,
       count(*) FILTER (WHERE regexp_matches(body, '^\\s*$')) AS empty_files
FROM song_files WHERE starts_with(path, '{DEFAULT_SONG_SCAN_PREFIX}') GROUP BY 1"""
