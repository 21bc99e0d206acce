"""Small hand-made inputs for the tests. All names, songs and events are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from playstar.schemas import STAGING_EVENTS
from playstar.sources.tables import EVENT_PATHS, LOG_LINES, SONG_FILES

# Made-up catalog: one song per file.
SONGS = [
    '{"song_id":"SO1","num_songs":1,"title":"Low Tide","artist_id":"AR1","artist_name":"Glass Harbor","artist_location":"Oslo","artist_latitude":59.5,"artist_longitude":10.75,"year":2001,"duration":200.5}',
    '{"song_id":"SO2","num_songs":1,"title":"Tin Kite","artist_id":"AR1","artist_name":"Glass Harbor","artist_location":"","artist_latitude":null,"artist_longitude":null,"year":0,"duration":180.25}',
    '{"song_id":"SO3","num_songs":1,"title":"Low Tide","artist_id":"AR2","artist_name":"Nova Fern","artist_location":"Lima","year":1999,"duration":240.0}',
    '{"song_id":"SO4","num_songs":1,"title":"Echo Lane","artist_id":"AR2","artist_name":"Nova Fern","artist_location":"Lima","year":2005,"duration":150.0}',
    '{"song_id":"SO5","num_songs":1,"title":"Echo Lane","artist_id":"AR2","artist_name":"Nova Fern","artist_location":"Lima","year":2015,"duration":310.0}',
    '{"song_id":"SO6","num_songs":1,"title":"Stille","artist_id":"AR3","artist_name":"Zoë Öl","artist_location":"Köln","year":2020,"duration":99.5}',
]

# Made-up event log lines, exercising quoted numbers, missing keys, duplicates,
# a guest, case mismatches, an unknown level and a missing time.
EVENTS = [
    '{"userId":"1","firstName":"Ada","lastName":"Ek","gender":"F","level":"free","song":"Low Tide","artist":"Glass Harbor","ts":1609459199999,"sessionId":10,"itemInSession":0,"page":"Play","length":200.5,"auth":"in","method":"PUT","status":200,"registration":1600000000000.0,"location":"Bergen","userAgent":"ua/1"}',
    '{"userId":"1","firstName":"Ada","lastName":"Ek","gender":"F","level":"paid","song":"Tin Kite","artist":"Glass Harbor","ts":1609459200000,"sessionId":10,"itemInSession":1,"page":"Play"}',
    '{"userId":2,"firstName":"Bo","lastName":"Li","gender":"M","level":"free","song":"Echo Lane","artist":"Nova Fern","ts":1609632000000,"sessionId":20,"page":"Play","length":150.0}',
    '{"userId":"3","firstName":"Cy","level":"paid","song":"Low Tide","artist":"Nova Fern","ts":1735516800000,"sessionId":30,"page":"Home"}',
    '{"userId":"3","firstName":"Cy","level":"paid","song":"Low Tide","artist":"Nova Fern","ts":1735516800000,"sessionId":30,"page":"Home"}',
    '{"userId":"","level":"free","song":"Low Tide","artist":"Glass Harbor","ts":1709210096789,"sessionId":40,"page":"Play"}',
    '{"userId":"2","firstName":"Bo","lastName":"Li","gender":"M","level":"free","song":"low tide","artist":"Glass Harbor","ts":1709210096001,"sessionId":21,"page":"Play"}',
    '{"userId":"4","firstName":"Di","lastName":"Oz","gender":"F","level":"trial","ts":1710037800000,"sessionId":50,"page":"Home"}',
    '{"userId":"5","firstName":"Em","lastName":"Yu","gender":"F","song":"Low Tide","artist":"Glass Harbor","sessionId":60,"page":"Play"}',
    '{"userId":"1","firstName":"Ada","lastName":"Vik","gender":"F","level":"paid","ts":1710037800000,"sessionId":11,"page":"Home"}',
]

# JSON paths in staging_events column order; the fifth differs in case from its column.
PATHS = [f"$['{f.name}']" for f in STAGING_EVENTS.fields]
PATHS[4] = "$['itemInSession']"


def log_lines_df(spark: SparkSession, lines: list[str], file_path: str = "log_data/2024/01/2024-01-01-c000.json") -> DataFrame:
    return spark.createDataFrame([(file_path, i + 1, line) for i, line in enumerate(lines)], LOG_LINES)


def log_files_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES)


def song_files_df(spark: SparkSession, bodies: list[str], folder: str = "song_data/A/A/B/") -> DataFrame:
    return spark.createDataFrame([(f"{folder}TR{i}.json", body) for i, body in enumerate(bodies)], SONG_FILES)


def event_paths_df(spark: SparkSession, paths: list[str] = PATHS) -> DataFrame:
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(paths)], EVENT_PATHS)


def event_line(**fields) -> str:
    """A made-up event as one JSON line."""
    return json.dumps(fields)
