"""Star-schema builds and the thirteen reports, run from the landed tables.

``listen_events`` stands in for ``staging_events`` and ``catalog_songs`` for
``staging_songs``; the star tables are built in the same plan as the report, so
each report reads only the columns it needs from the landed Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.operators import reports, star
from playstar.plans.warehouse import Warehouse
from playstar.session import fresh_dir, stored
from playstar.sources.tables import catalog_songs, listen_events


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.build_star(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def _appended(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a table of a new warehouse and read the table."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.create_tables([table])
    wh.append(table, rows)
    return wh.read(table)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored songplays fact, built from the landed event log and catalog."""
    plays = star.build_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))
    return _appended(spark, "songplays", plays)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users dimension, built from the landed event log."""
    return _appended(spark, "users", star.build_users(listen_events(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored songs dimension, built from the landed catalog."""
    return _appended(spark, "songs", star.build_songs(catalog_songs(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored artists dimension, built from the landed catalog."""
    return _appended(spark, "artists", star.build_artists(catalog_songs(spark, data_dir)))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored time dimension, built from the landed event log."""
    return _appended(spark, "time", star.build_time(listen_events(spark, data_dir)))


def free_and_paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of paid users-dimension rows whose user also held the free level."""
    return reports.free_and_paid_users(star.build_users(listen_events(spark, data_dir)))


def user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven counts describing the users dimension."""
    return reports.user_type_counts(star.build_users(listen_events(spark, data_dir)))


def song_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the songs dimension."""
    return reports.song_count(star.build_songs(catalog_songs(spark, data_dir)))


def artist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the artists dimension."""
    return reports.artist_count(star.build_artists(catalog_songs(spark, data_dir)))


def plays_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by plays joined to the users dimension."""
    s = _star(spark, data_dir)
    return reports.plays_by_user(s["songplays"], s["users"])


def _plays_by(part: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        # A single build has one time row per event millisecond, so the
        # calendar part is derived from the fact without joining `time`.
        return reports.plays_by_calendar_part(_star(spark, data_dir)["songplays"], part)

    job.__name__ = f"plays_by_{part}"
    job.__doc__ = f"Plays per {part} of the play time, ascending."
    return job


plays_by_year = _plays_by("year")
plays_by_day = _plays_by("day")
plays_by_week = _plays_by("week")
plays_by_month = _plays_by("month")
plays_by_hour = _plays_by("hour")
plays_by_weekday = _plays_by("weekday")


def popular_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names ranked by plays joined to the artists dimension."""
    s = _star(spark, data_dir)
    return reports.popular_artists(s["songplays"], s["artists"])


def popular_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song titles ranked by plays joined to the songs dimension."""
    s = _star(spark, data_dir)
    return reports.popular_songs(s["songplays"], s["songs"])


def materialized_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The fact and its dimensions as the reports read them, stored once.

    Several reports read the same tables; storing them means the event log is
    scanned and matched to the catalog once, not once per report. Columns that no
    report reads are left out, as is the time dimension: a single build has one
    time row per event millisecond, so calendar parts come from the fact.
    """
    tables = _star(spark, data_dir)
    read = {
        "songplays": tables["songplays"].select("start_time", "user_id", "song_id", "artist_id"),
        "users": tables["users"],
        "songs": tables["songs"].select("song_id", "title"),
        "artists": tables["artists"].select("artist_id", "artist_name"),
    }
    return {table: stored(rows, table) for table, rows in read.items()}


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report suite over a freshly built star: kept rows of each report, at most 35."""
    return reports.run_reports(materialized_star(spark, data_dir), join_time=False)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 35 rows of each report, under its title."""
    return reports.report_rows(materialized_star(spark, data_dir), join_time=False)
