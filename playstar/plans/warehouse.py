"""The warehouse: seven tables stored as Parquet folders under one root.

A warehouse root is a folder on the cluster's shared file system; each table is
a Parquet folder named after it. Loads and inserts append by design, so
running the job twice without a reset doubles the staging tables and rebuilds
the star from all staged rows; ``reset`` first gives a clean rebuild.

``run_etl`` is the whole job: load both staging tables from raw JSON, build and
append the five star tables from everything staged, then run the report suite.
``reset`` replaces every table with an empty one of its declared schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from playstar.functions.conform import conform_to
from playstar.operators import reports, star
from playstar.schemas import TABLES
from playstar.sources import event_log, song_catalog

EVENT_QUARANTINE = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)
SONG_QUARANTINE = StructType(
    [StructField("path", StringType()), StructField("body", StringType()), StructField("reason", StringType())]
)
ARCHIVE_QUARANTINE = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)
LOADED_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("good_lines", LongType()),
        StructField("bad_lines", LongType()),
    ]
)

# Side tables kept next to the seven warehouse tables.
SIDE_TABLES: dict[str, StructType] = {
    "staging_events_quarantine": EVENT_QUARANTINE,
    "staging_songs_quarantine": SONG_QUARANTINE,
    "log_archives_quarantine": ARCHIVE_QUARANTINE,
    "loaded_log_files": LOADED_FILES,
}

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


class Warehouse:
    """Tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @staticmethod
    def schema(table: str) -> StructType:
        return TABLES.get(table) or SIDE_TABLES[table]

    def _write_empty(self, table: str, mode: str) -> None:
        self.spark.createDataFrame([], self.schema(table)).write.mode(mode).parquet(self.path(table))

    def create_tables(self, tables=None, exist_ok: bool = False) -> None:
        """Create the given tables empty, by default all seven.

        A table that exists keeps its rows; that is an error unless ``exist_ok``.
        """
        for table in tables or TABLES:
            self._write_empty(table, "ignore" if exist_ok else "error")

    def reset(self) -> None:
        """Replace the seven tables, whatever they hold, with empty ones."""
        for table in TABLES:
            self._write_empty(table, "overwrite")

    def publish(self, database: str) -> None:
        """Name the seven tables in ``database`` (made if missing), so that SQL finds them as ``database.songplays``.

        The tables stay where they are and show what is appended later. A name that is taken is an error.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for table in TABLES:
            self.spark.catalog.createTable(f"`{database}`.`{table}`", self.path(table), "parquet", self.schema(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table after fitting them to its schema and widths."""
        conform_to(rows, self.schema(table), table).write.mode("append").parquet(self.path(table))

    def star(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in STAR_TABLES}

    def next_songplay_id(self) -> int:
        """One more than the largest stored surrogate key, or 0 for an empty fact."""
        top = self.read("songplays").agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def run_reports(self) -> DataFrame:
        """Run the report suite; each run's rows are kept in a folder of its own under ``report_rows``."""
        return reports.run_reports(self.star(), folder=f"{self.root}/report_rows/run={uuid.uuid4()}")

    def row_counts(self, tables=None) -> DataFrame:
        """One row per table with its current ``row_count``, in one job."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in tables or TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def build_star_tables(wh: Warehouse, dense_ids: bool = False) -> None:
    """Build the five star tables from everything staged and append them."""
    staged_events, staged_songs = wh.read("staging_events"), wh.read("staging_songs")
    start = wh.next_songplay_id()
    for table, rows in star.build_star(staged_events, staged_songs, start, dense_ids).items():
        wh.append(table, rows)


def run_etl(
    wh: Warehouse,
    log_lines: DataFrame,
    event_paths: DataFrame,
    song_files: DataFrame,
    event_prefix: str = event_log.DEFAULT_LOG_PREFIX,
    song_prefix: str = song_catalog.DEFAULT_SONG_PREFIX,
    report: bool = True,
    dense_ids: bool = False,
) -> DataFrame:
    """Load both staging tables, append the star tables, then run the reports.

    A bad record fails its load, which stops the job before any star table is
    built. Returns the row count of every table after the run. ``dense_ids``
    numbers new facts consecutively (a sort of the new facts) instead of the
    default shuffle-free distinct ids.
    """
    paths = event_log.path_list(event_paths)
    wh.append("staging_events", event_log.load_strict(log_lines, paths, event_prefix))
    wh.append("staging_songs", song_catalog.load_strict(song_files, song_prefix))
    build_star_tables(wh, dense_ids)
    if report:
        wh.run_reports()
    return wh.row_counts()
