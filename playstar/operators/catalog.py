"""Song-catalog profiling, conflict detection and conformed dimensions.

The catalog repeats songs (exact copies and same id with other values) and
lets artist ids carry several names, places or coordinates. These jobs measure
that and build one-row-per-id dimensions by majority vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_year_profile(songs: DataFrame) -> DataFrame:
    """Songs, artists and mean duration per release year (0 = unknown)."""
    return songs.groupBy("year").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.avg(F.col("duration").cast("double")).alias("avg_duration"),
    )


def artist_geo_grid(songs: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Distinct artists and songs per latitude/longitude cell of ``cell_degrees``."""
    located = songs.where(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())

    def cell(c: str) -> F.Column:
        return (F.floor(F.col(c).cast("double") / cell_degrees) * cell_degrees).cast("int")

    return located.groupBy(cell("artist_latitude").alias("lat_cell"), cell("artist_longitude").alias("lon_cell")).agg(
        F.count_distinct("artist_id").alias("artists"), F.count_distinct("song_id").alias("songs")
    )


SONG_ATTRIBUTES = [
    "num_songs", "title", "artist_name", "artist_latitude", "year", "duration",
    "artist_id", "artist_longitude", "artist_location",
]
ARTIST_ATTRIBUTES = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def song_id_conflicts(songs: DataFrame) -> DataFrame:
    """Song ids whose rows carry two or more distinct attribute tuples."""
    variants = songs.groupBy("song_id", *SONG_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("song_id")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def artist_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids with several attribute tuples, and names shared by several ids."""
    by_id = (
        songs.select("artist_id", *ARTIST_ATTRIBUTES)
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
        .select(F.lit("id").alias("kind"), F.col("artist_id").alias("value"), "variants")
    )
    by_name = (
        songs.groupBy("artist_name")
        .agg(F.count_distinct("artist_id").alias("variants"))
        .where(F.col("variants") >= 2)
        .select(F.lit("name").alias("kind"), F.col("artist_name").alias("value"), "variants")
    )
    return by_id.unionByName(by_name)


def _most_frequent(rows: DataFrame, key: str, value_cols: list[str], tie: list) -> DataFrame:
    """Per key, the value tuple with the most rows; ties by ``tie`` (ascending sort columns)."""
    counts = rows.groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(-F.col("_n"), *tie)
    return counts.groupBy(key).agg(F.min_by(F.struct(*value_cols), order).alias("_best"))


def artist_conformed(songs: DataFrame) -> DataFrame:
    """One row per artist id with its most common name, location and coordinates."""
    rows = songs.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "song_id")
    names = _most_frequent(rows, "artist_id", ["artist_name"], [F.col("artist_name")]).select(
        "artist_id", F.col("_best.artist_name").alias("artist_name")
    )
    real_loc = rows.where(F.col("artist_location").isNotNull() & (F.col("artist_location") != ""))
    locations = _most_frequent(real_loc, "artist_id", ["artist_location"], [F.col("artist_location")]).select(
        "artist_id", F.col("_best.artist_location").alias("_loc")
    )
    coords_rows = rows.where(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
    coords = _most_frequent(
        coords_rows, "artist_id", ["artist_latitude", "artist_longitude"],
        [F.col("artist_latitude"), F.col("artist_longitude")],
    ).select(
        "artist_id", F.col("_best.artist_latitude").alias("artist_latitude"),
        F.col("_best.artist_longitude").alias("artist_longitude"),
    )
    per_artist = rows.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.bool_or(F.col("artist_location") == "").alias("_has_empty"),
    )
    return (
        per_artist.join(names, "artist_id")
        .join(locations, "artist_id", "left")
        .join(coords, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            F.coalesce(F.col("_loc"), F.when(F.col("_has_empty"), F.lit(""))).alias("artist_location"),
            "artist_latitude",
            "artist_longitude",
            "songs",
        )
    )


def song_conformed(songs: DataFrame) -> DataFrame:
    """One row per song id with its most common (artist_id, title, year, duration) tuple."""
    tuple_cols = ["artist_id", "title", "year", "duration"]
    counts = songs.groupBy("song_id", *tuple_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(-F.col("_n"), -F.col("year"), F.col("duration"), F.col("artist_id"), F.col("title"))
    return counts.groupBy("song_id").agg(
        F.min_by(F.struct(*tuple_cols), order).alias("_best"),
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("variants"),
    ).select("song_id", *[F.col(f"_best.{c}").alias(c) for c in tuple_cols], "records", "variants")


# Reference SQL (DuckDB dialect) over ``catalog_songs``.

CATALOG_YEAR_PROFILE_SQL = """
SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       avg(CAST(duration AS DOUBLE)) AS avg_duration
FROM catalog_songs GROUP BY year"""

ARTIST_GEO_GRID_SQL = """
SELECT CAST(floor(CAST(artist_latitude AS DOUBLE) / 10) * 10 AS INTEGER) AS lat_cell,
       CAST(floor(CAST(artist_longitude AS DOUBLE) / 10) * 10 AS INTEGER) AS lon_cell,
       count(DISTINCT artist_id) AS artists, count(DISTINCT song_id) AS songs
FROM catalog_songs WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants
FROM (SELECT song_id, num_songs, title, artist_name, artist_latitude, year, duration, artist_id,
             artist_longitude, artist_location, count(*) AS n
      FROM catalog_songs GROUP BY ALL)
GROUP BY song_id HAVING count(*) >= 2"""

ARTIST_CONFLICTS_SQL = """
SELECT 'id' AS kind, artist_id AS value, count(*) AS variants
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM catalog_songs)
GROUP BY artist_id HAVING count(*) >= 2
UNION ALL
SELECT 'name', artist_name, count(DISTINCT artist_id) FROM catalog_songs
GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2"""

ARTIST_CONFORMED_SQL = """
WITH n AS (SELECT artist_id, artist_name, count(*) AS c FROM catalog_songs GROUP BY 1, 2),
nm AS (SELECT artist_id, first(artist_name ORDER BY c DESC, artist_name) AS artist_name FROM n GROUP BY 1),
l AS (SELECT artist_id, artist_location, count(*) AS c FROM catalog_songs
      WHERE artist_location IS NOT NULL AND artist_location <> '' GROUP BY 1, 2),
lm AS (SELECT artist_id, first(artist_location ORDER BY c DESC, artist_location) AS loc FROM l GROUP BY 1),
g AS (SELECT artist_id, artist_latitude AS la, artist_longitude AS lo, count(*) AS c FROM catalog_songs
      WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2, 3),
gm AS (SELECT artist_id, first(la ORDER BY c DESC, la, lo) AS la, first(lo ORDER BY c DESC, la, lo) AS lo
       FROM g GROUP BY 1),
a AS (SELECT artist_id, count(DISTINCT song_id) AS songs, bool_or(artist_location = '') AS has_empty
      FROM catalog_songs GROUP BY 1)
SELECT a.artist_id, nm.artist_name, coalesce(lm.loc, CASE WHEN a.has_empty THEN '' END) AS artist_location,
       gm.la AS artist_latitude, gm.lo AS artist_longitude, a.songs
FROM a JOIN nm USING (artist_id) LEFT JOIN lm USING (artist_id) LEFT JOIN gm USING (artist_id)"""

SONG_CONFORMED_SQL = """
WITH t AS (SELECT song_id, artist_id, title, year, duration, count(*) AS n FROM catalog_songs GROUP BY ALL)
SELECT song_id,
       first(artist_id ORDER BY n DESC, year DESC, duration, artist_id, title) AS artist_id,
       first(title ORDER BY n DESC, year DESC, duration, artist_id, title) AS title,
       first(year ORDER BY n DESC, year DESC, duration, artist_id, title) AS year,
       first(duration ORDER BY n DESC, year DESC, duration, artist_id, title) AS duration,
       CAST(sum(n) AS BIGINT) AS records, count(*) AS variants
FROM t GROUP BY song_id"""
