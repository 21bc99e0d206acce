"""Declared schemas of the seven warehouse tables.

Every string column carries its width limit, counted in UTF-8 bytes, in the
field metadata under ``max_bytes``; loads and appends check values against it.
Column order matters: the event log's JSON path list fills columns by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# A bare VARCHAR without a declared width holds up to 256 bytes.
DEFAULT_STRING_BYTES = 256


def _s(name: str, max_bytes: int = DEFAULT_STRING_BYTES) -> StructField:
    return StructField(name, StringType(), True, {"max_bytes": max_bytes})


def _f(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, True)


STAGING_EVENTS = StructType(
    [
        _s("artist", 256),
        _s("auth", 64),
        _s("firstName", 256),
        _s("gender", 64),
        _f("iteminSession", IntegerType()),
        _s("lastName", 256),
        _f("length", FloatType()),
        _s("level", 64),
        _s("location", 512),
        _s("method", 64),
        _s("page", 128),
        _f("registration", LongType()),
        _f("sessionId", IntegerType()),
        _s("song", 512),
        _f("status", IntegerType()),
        _f("ts", LongType()),
        _s("userAgent", 512),
        _f("userId", IntegerType()),
    ]
)

STAGING_SONGS = StructType(
    [
        _s("song_id", 64),
        _f("num_songs", IntegerType()),
        _s("title", 512),
        _s("artist_name", 512),
        _f("artist_latitude", FloatType()),
        _f("year", IntegerType()),
        _f("duration", FloatType()),
        _s("artist_id", 64),
        _f("artist_longitude", FloatType()),
        _s("artist_location", 512),
    ]
)

# The surrogate key is a long so the fact can outgrow 2**31 rows.
SONGPLAYS = StructType(
    [
        _f("songplay_id", LongType()),
        _f("start_time", LongType()),
        _f("user_id", IntegerType()),
        _s("level", 64),
        _s("song_id", 64),
        _s("artist_id", 64),
        _f("session_id", IntegerType()),
        _s("location", 512),
        _s("user_agent", 512),
    ]
)

USERS = StructType(
    [
        _f("user_id", IntegerType()),
        _s("first_name", 256),
        _s("last_name", 256),
        _s("gender", 64),
        _s("level", 64),
    ]
)

SONGS = StructType(
    [
        _s("song_id", 30),
        _s("artist_id"),
        _s("title", 512),
        _f("year", IntegerType()),
        _f("duration", FloatType()),
    ]
)

ARTISTS = StructType(
    [
        _s("artist_id"),
        _s("artist_name", 512),
        _s("artist_location", 512),
        _f("artist_latitude", FloatType()),
        _f("artist_longitude", FloatType()),
    ]
)

TIME = StructType(
    [
        _f("start_time", LongType()),
        _f("hour", IntegerType()),
        _f("day", IntegerType()),
        _f("week", IntegerType()),
        _f("month", IntegerType()),
        _f("year", IntegerType()),
        _f("weekday", IntegerType()),
    ]
)

# Tables in the order they are created and loaded.
TABLES: dict[str, StructType] = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}


def max_bytes(field: StructField) -> int | None:
    """Width limit of a string column in UTF-8 bytes, or None when it has none."""
    if isinstance(field.dataType, StringType) and "max_bytes" in field.metadata:
        return int(field.metadata["max_bytes"])
    return None


def column_names(schema: StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
