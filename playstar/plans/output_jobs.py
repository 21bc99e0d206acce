"""Jobs that write results for downstream readers, and the maintained user dimension.

Output folders default to new folders under the cluster's checkpoint root;
callers pass their own to publish elsewhere. Every writer overwrites its
target, so a rerun replaces earlier output instead of adding to it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.calendar import event_day
from playstar.operators import activity, publishing, reports
from playstar.operators.star import event_day_sql, matched_plays
from playstar.plans.star_jobs import materialized_star
from playstar.session import fresh_dir, stored
from playstar.sources.tables import catalog_songs, listen_events

DEFAULT_UPSERT_CUTOFF = 1_593_561_600_000  # 2020-07-01 00:00:00


def write_events_by_day(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store every event under ``folder``, partitioned by event day (NULL time in its own partition).

    Returns one row per partition with its row count, read back from the
    written folder.
    """
    folder = folder or fresh_dir(spark, "events-by-day")
    events = listen_events(spark, data_dir)
    # Range-partitioning on (day, ts) gives each task a contiguous slice of
    # days, so a day lands in few files, while a busy day can still be split
    # over several tasks.
    (
        events.withColumn("day", event_day("ts"))
        .repartitionByRange("day", "ts")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(folder)
    )
    written = spark.read.parquet(folder)
    return written.groupBy(F.col("day").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def write_report_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each report's full result under ``folder/<report_name>/``; rows written per report.

    The landed tables serve as staging; the star tables are built from them
    once into a warehouse folder, and every report reads them from there.
    """
    folder = (folder or fresh_dir(spark, "reports")).rstrip("/")
    names = []
    # A single build's time dimension has one row per millisecond, so calendar
    # parts come from the fact directly.
    for name, report in reports.report_suite(materialized_star(spark, data_dir), join_time=False):
        report.write.mode("overwrite").parquet(f"{folder}/{name}")
        names.append(name)
    counts = [
        spark.read.parquet(f"{folder}/{name}")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("report_name"), "rows_written")
        for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def user_dimension_upsert(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_UPSERT_CUTOFF, folder: str | None = None
) -> DataFrame:
    """Build the one-row-per-user dimension from events before ``cutoff``, then merge later events.

    Each version of the dimension is written to its own subfolder; the merge
    reads the stored version and writes the next one.
    """
    folder = (folder or fresh_dir(spark, "user-dimension")).rstrip("/")
    events = listen_events(spark, data_dir)
    initial = activity.latest_user_rows(events.where(F.col("ts") < F.lit(cutoff)))
    initial.write.mode("overwrite").parquet(f"{folder}/v1")
    updates = activity.latest_user_rows(events.where(F.col("ts") >= F.lit(cutoff)))
    merged = activity.merge_user_dimension(spark.read.parquet(f"{folder}/v1"), updates)
    merged.write.mode("overwrite").parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2").select(
        "user_id", "first_name", "last_name", "gender", "level", "last_seen"
    )


def sample_events(spark: SparkSession, data_dir: str, seed: int = 1, fraction: float = 0.01) -> DataFrame:
    """Each event row independently with probability ``fraction``.

    A row's place in its file decides, so the sample doesn't depend on how the files are split.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return listen_events(spark, data_dir).where(F.pmod(draw, F.lit(1_000_000)) < int(fraction * 1_000_000))


def publish_plays_for_research(
    spark: SparkSession, data_dir: str, folder: str | None = None, secret: str | None = None, least_listeners: int = 5
) -> DataFrame:
    """Write song plays without names, ids or telling places to the new folder ``folder``, and read them back.

    Listeners get the same numbers in every release made with the same ``secret``.
    Without one, a new secret is drawn and forgotten, so releases can't be linked.
    """
    folder = folder or fresh_dir(spark, "research-plays")
    plays = matched_plays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))
    plays = stored(plays.select("user_id", "start_time", "location", "song_id", "artist_id"), "located-plays")
    released = publishing.plays_for_research(plays, secret or secrets.token_hex(32), least_listeners)
    # Rows leave the order of the log, which would tell the time of day and who played next to whom.
    released.sortWithinPartitions(*released.columns[1:], "listener").write.parquet(folder)
    return spark.read.schema(released.schema).parquet(folder)


# Reference SQL (DuckDB dialect): rows per event-day partition.
EVENTS_BY_DAY_SQL = f"SELECT {event_day_sql('ts')} AS day, count(*) AS rows FROM listen_events GROUP BY 1"
