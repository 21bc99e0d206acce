"""What gets played: rankings, trends, transitions and audience breakdowns.

Per-group top-k rankings use ``row_number`` with a rank filter, which Spark
turns into a group-limited window: each task keeps only the top rows per group
before the shuffle, so the sort never sees all candidates of a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.calendar import event_day, month_of, week_start, year_of
from playstar.operators.quality import distinct_rows
from playstar.operators.sequences import consecutive_pairs
from playstar.operators.star import SONGPLAYS_CTE_SQL, event_day_sql, wall_clock_sql

PLAY_PAGE = "PlaySong"


def logged_plays(events: DataFrame) -> DataFrame:
    """Song-play events with a user, song and artist."""
    return events.where(
        (F.col("page") == PLAY_PAGE)
        & F.col("userId").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
    )


def top_songs_per_day(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of each calendar day."""
    plays = logged_plays(events).where(F.col("ts").isNotNull())
    counts = plays.groupBy(event_day("ts").alias("day"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(F.desc("plays"), "song", "artist")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "song", "artist", "plays")


def top_artists_per_month(songplays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist ids with most plays in each calendar month."""
    plays = songplays.where(F.col("start_time").isNotNull())
    counts = plays.groupBy(
        year_of("start_time").alias("year"), month_of("start_time").alias("month"), "artist_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("plays"), "artist_id")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "artist_id", "plays")


def song_weekly_trend(songplays: DataFrame) -> DataFrame:
    """Plays per song and week (starting Monday), with the plays of the week before."""
    plays = songplays.where(F.col("start_time").isNotNull())
    weekly = plays.groupBy("song_id", week_start(event_day("start_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    # Week number since a Monday epoch; a range frame of exactly one week back
    # finds the previous calendar week's plays, or nothing.
    week_no = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("long")
    w = Window.partitionBy("song_id").orderBy(week_no).rangeBetween(-1, -1)
    return weekly.withColumn("prev_plays", F.coalesce(F.sum("plays").over(w), F.lit(0)).cast("long"))


def next_song_transitions(events: DataFrame) -> DataFrame:
    """How often a (song, artist) is followed by another as the next play of the same session.

    Exact repeated rows are removed first; a session's plays are ordered by
    ts, position in session, song and artist.
    """
    # The row filter commutes with removing exact repeats, so it runs first and
    # only play rows are shuffled for the all-column distinct.
    plays = distinct_rows(logged_plays(events).where(F.col("ts").isNotNull()))
    pairs = consecutive_pairs(
        plays.select("sessionId", "ts", "iteminSession", "song", "artist"),
        "sessionId",
        "ts",
        ["ts", "iteminSession", "song", "artist"],
        ["song", "artist"],
    )
    return pairs.groupBy("from_song", "from_artist", "to_song", "to_artist").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def listeners_per_song(events: DataFrame) -> DataFrame:
    """Distinct listeners and play events per (song, artist) spelling."""
    return logged_plays(events).groupBy("song", "artist").agg(
        F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("play_events")
    )


def platform_of(user_agent: Column) -> Column:
    """Client platform from a user agent string, by the first matching substring."""
    ua = user_agent
    return (
        F.when(ua.isNull(), F.lit(None).cast("string"))
        .when(ua.contains("iPhone"), "iOS")
        .when(ua.contains("Android"), "Android")
        .when(ua.contains("Windows"), "Windows")
        .when(ua.contains("Mac OS X"), "Mac")
        .when(ua.contains("Linux") | ua.contains("X11"), "Linux")
        .otherwise("Other")
    )


def user_agent_platforms(events: DataFrame) -> DataFrame:
    """Per client platform derived from the user agent: events and distinct users."""
    return events.groupBy(platform_of(F.col("userAgent")).alias("platform")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users")
    )


def plays_by_location(events: DataFrame) -> DataFrame:
    """Song-play events and distinct listeners per user home location."""
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull())
    return plays.groupBy("location").agg(
        F.count(F.lit(1)).alias("play_events"), F.count_distinct("userId").alias("listeners")
    )


def plays_by_level_month(songplays: DataFrame) -> DataFrame:
    """Song plays per calendar month, split by the listener's level at play time."""
    plays = songplays.where(F.col("start_time").isNotNull())
    return plays.groupBy(year_of("start_time").alias("year"), month_of("start_time").alias("month"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


# Reference SQL (DuckDB dialect) over ``listen_events`` and ``catalog_songs``.

_LOGGED_PLAYS_SQL = """
SELECT * FROM listen_events
WHERE page = 'PlaySong' AND userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL"""

TOP_SONGS_PER_DAY_SQL = f"""
WITH c AS (SELECT {event_day_sql("ts")} AS day, song, artist, count(*) AS plays
           FROM ({_LOGGED_PLAYS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song, artist) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, song, artist, plays FROM r WHERE rk <= 5"""

TOP_ARTISTS_PER_MONTH_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
c AS (SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, artist_id, count(*) AS plays
      FROM (SELECT artist_id, {wall_clock_sql("start_time")} AS t FROM songplays WHERE start_time IS NOT NULL)
      GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist_id) AS rk FROM c)
SELECT year, month, CAST(rk AS INTEGER) AS rank, artist_id, plays FROM r WHERE rk <= 10"""

SONG_WEEKLY_TREND_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
w AS (SELECT song_id, CAST(date_trunc('week', {event_day_sql("start_time")}) AS DATE) AS wk, count(*) AS plays
      FROM songplays WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT a.song_id, a.wk AS week_start, a.plays, coalesce(b.plays, 0) AS prev_plays
FROM w a LEFT JOIN w b ON a.song_id = b.song_id AND b.wk = a.wk - 7"""

NEXT_SONG_TRANSITIONS_SQL = f"""
WITH p AS (SELECT sessionId, ts, iteminSession, song, artist
           FROM (SELECT DISTINCT * FROM listen_events)
           WHERE page = 'PlaySong' AND userId IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT song AS from_song, artist AS from_artist, lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist,
             lead(1) OVER w AS has_next
      FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, iteminSession, song, artist))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions FROM n WHERE has_next IS NOT NULL
GROUP BY 1, 2, 3, 4"""

LISTENERS_PER_SONG_SQL = f"""
SELECT song, artist, count(DISTINCT userId) AS listeners, count(*) AS play_events
FROM ({_LOGGED_PLAYS_SQL}) GROUP BY 1, 2"""

USER_AGENT_PLATFORMS_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'iPhone') THEN 'iOS'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Mac OS X') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') OR contains(userAgent, 'X11') THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS events, count(DISTINCT userId) AS users
FROM listen_events GROUP BY 1"""

PLAYS_BY_LOCATION_SQL = """
SELECT location, count(*) AS play_events, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'PlaySong' AND userId IS NOT NULL GROUP BY 1"""

PLAYS_BY_LEVEL_MONTH_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, level, count(*) AS plays
FROM (SELECT level, {wall_clock_sql("start_time")} AS t FROM songplays WHERE start_time IS NOT NULL)
GROUP BY 1, 2, 3"""


def unplayed_catalog_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog songs (distinct song_id, title, artist_name) that no logged-in event played by exact match."""
    played = (
        events.where(F.col("userId").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select(F.col("song").alias("title"), F.col("artist").alias("artist_name"))
        .distinct()
    )
    songs = catalog.select("song_id", "title", "artist_name").distinct()
    return songs.join(played, ["title", "artist_name"], "left_anti").select("song_id", "title", "artist_name")


def artist_reach(songplays: DataFrame) -> DataFrame:
    """Distinct listeners per artist id, and their share of all listeners with a play."""
    per_artist = songplays.groupBy("artist_id").agg(F.count_distinct("user_id").alias("listeners"))
    total = songplays.agg(F.count_distinct("user_id")).first()[0] or 1
    return per_artist.withColumn("listener_share", F.col("listeners") / F.lit(float(total)))


UNPLAYED_CATALOG_SONGS_SQL = """
SELECT DISTINCT c.song_id, c.title, c.artist_name FROM catalog_songs c
WHERE NOT EXISTS (SELECT 1 FROM listen_events e
                  WHERE e.userId IS NOT NULL AND e.song = c.title AND e.artist = c.artist_name)"""

ARTIST_REACH_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT artist_id, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM songplays) AS listener_share
FROM songplays GROUP BY artist_id"""
