"""Build the star schema from the two staging tables.

``songplays`` is the fact; ``users``, ``songs``, ``artists`` and ``time`` are its
dimensions. The builds keep the warehouse's semantics exactly, including the
ones that look surprising:

* a play is any event with a user whose song title *and* artist name equal a
  catalog row's exactly; nothing is normalized, and each matching catalog row
  gives its own fact;
* ``users`` has one row per distinct (id, names, gender, level), so a user who
  changed level or surname has several rows;
* ``artists`` has one row per distinct attribute combination of an artist id;
* ``time`` has one row per distinct event millisecond over *all* events.

Each build is one declarative plan; Catalyst prunes the scans to the columns
used and pushes the not-null filters into the Parquet reader. Widths are checked
where rows are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.calendar import calendar_parts
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, column_names
from playstar.session import stored


def matched_plays(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Pairs of a logged-in event and a catalog row with the same title and artist name.

    Carries the event columns the fact needs plus ``song_id``, ``artist_id`` and
    ``duration`` of the catalog row and ``length`` of the event. The join is a
    plain equi-join: Spark broadcasts the catalog side only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise
    shuffles both sides, with adaptive execution splitting hot songs.
    """
    e = staging_events.where(F.col("userId").isNotNull()).select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
    )
    c = staging_songs.select("title", "artist_name", "song_id", "artist_id", "duration")
    return e.join(c, (e.song == c.title) & (e.artist == c.artist_name), "inner")


def assign_ids(df: DataFrame, start: int = 0, column: str = "songplay_id", dense: bool = False) -> DataFrame:
    """Give each row a distinct non-negative long id, all at least ``start``.

    By default the ids come from the partition index and the row's position in
    it, so no row moves between partitions and no shuffle is needed; a retried
    task recreates the same id range. Appends pass the stored maximum plus one.

    ``dense=True`` numbers the rows ``start, start + 1, ...`` in the order of
    all their columns instead, at the price of sorting them: the rows are cut
    into range slices of that order (with the input position as a final tie
    break, so even a large group of identical rows is split), each slice is
    counted, and a slice's ids start after the rows of all earlier slices.
    """
    if not dense:
        return df.withColumn(column, F.monotonically_increasing_id() + F.lit(start).cast("long"))
    order = [F.col(c).asc_nulls_first() for c in df.columns] + [F.col("_pos")]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since counting and numbering must see the same cut.
    cut = stored(
        df.withColumn("_pos", F.monotonically_increasing_id())
        .repartitionByRange(slices, *order)
        .withColumn("_slice", F.spark_partition_id()),
        "slices",
    )
    sizes = cut.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: a running total over them is cheap on one task.
    offsets = sizes.select(
        "_slice",
        (F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = cut.withColumn("_rank", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    return numbered.join(offsets, "_slice").select(
        *df.columns,
        (F.lit(start).cast("long") + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank") - 1).alias(column),
    )


def build_songplays(
    staging_events: DataFrame, staging_songs: DataFrame, start_id: int = 0, dense_ids: bool = False
) -> DataFrame:
    """The songplays fact, one row per matching (event, catalog row) pair; see ``assign_ids`` for the ids."""
    plays = matched_plays(staging_events, staging_songs).select(*column_names(SONGPLAYS)[1:])
    return assign_ids(plays, start_id, dense=dense_ids).select(*column_names(SONGPLAYS))


def build_users(staging_events: DataFrame) -> DataFrame:
    """Distinct (id, names, gender, level) over every event that has a user."""
    return (
        staging_events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_songs(staging_songs: DataFrame) -> DataFrame:
    """Every catalog row projected to the songs columns."""
    return staging_songs.select(*column_names(SONGS))


def build_artists(staging_songs: DataFrame) -> DataFrame:
    """Distinct artist id, name, location and coordinates over the catalog."""
    return staging_songs.select(*column_names(ARTISTS)).distinct()


def build_time(staging_events: DataFrame) -> DataFrame:
    """One row per distinct event millisecond with its six calendar parts.

    Distinct times are found first, so the calendar parts are computed once per
    millisecond rather than once per event.
    """
    times = staging_events.select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return times.select("start_time", *[parts[c].alias(c) for c in column_names(TIME)[1:]])


def build_star(
    staging_events: DataFrame, staging_songs: DataFrame, start_id: int = 0, dense_ids: bool = False
) -> dict[str, DataFrame]:
    """The five star tables, keyed by table name."""
    return {
        "songplays": build_songplays(staging_events, staging_songs, start_id, dense_ids),
        "users": build_users(staging_events),
        "songs": build_songs(staging_songs),
        "artists": build_artists(staging_songs),
        "time": build_time(staging_events),
    }


# Reference SQL (DuckDB dialect) over the landed tables ``listen_events`` and
# ``catalog_songs``, used by the tests to check the builds.

SONGPLAYS_CTE_SQL = """
songplays AS (
    SELECT e.ts AS start_time, e.userId AS user_id, e.level, c.song_id, c.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM listen_events e
    JOIN catalog_songs c ON c.title = e.song AND c.artist_name = e.artist
    WHERE e.userId IS NOT NULL
)"""

USERS_CTE_SQL = """
users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM listen_events WHERE userId IS NOT NULL
)"""

SONGS_CTE_SQL = """
songs AS (SELECT song_id, artist_id, title, year, duration FROM catalog_songs)"""

ARTISTS_CTE_SQL = """
artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM catalog_songs
)"""



def wall_clock_sql(column: str) -> str:
    """DuckDB wall clock of a millisecond time: whole seconds truncated toward zero, no zone."""
    return f"make_timestamp((({column} - {column} % 1000) // 1000) * 1000000)"


def event_day_sql(column: str) -> str:
    """DuckDB calendar date of a millisecond time, as ``event_day`` computes it."""
    return f"CAST({wall_clock_sql(column)} AS DATE)"


WALL_CLOCK_SQL = wall_clock_sql("ts")

TIME_CTE_SQL = f"""
time AS (
    SELECT ts AS start_time,
           CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
           CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
           CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
    FROM (SELECT ts, {WALL_CLOCK_SQL} AS t FROM (SELECT DISTINCT ts FROM listen_events))
)"""

BUILD_SONGPLAYS_SQL = f"WITH {SONGPLAYS_CTE_SQL} SELECT * FROM songplays"
BUILD_USERS_SQL = f"WITH {USERS_CTE_SQL} SELECT * FROM users"
BUILD_SONGS_SQL = f"WITH {SONGS_CTE_SQL} SELECT * FROM songs"
BUILD_ARTISTS_SQL = f"WITH {ARTISTS_CTE_SQL} SELECT * FROM artists"
BUILD_TIME_SQL = f"WITH {TIME_CTE_SQL} SELECT * FROM time"
