"""Streaming jobs: results equal the batch answers, including across a stop and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from playstar.operators import activity, quality
from playstar.schemas import STAGING_EVENTS
from playstar.session import fresh_dir
from playstar.sources.tables import listen_events
from playstar.streaming import event_streams as S
from playstar.streaming.sinks import table_stream
from tests.conftest import sf_dir
from tests.oracle import as_multiset


@pytest.fixture(scope="module")
def split_events(spark):
    """The small event table split into four files by row position, written in two halves."""
    events = listen_events(spark, sf_dir("sf0.001"))
    root = fresh_dir(spark, "split-events")
    parts = events.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(4))).repartition(4, "_part")
    for k in range(4):
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(os.path.join(root, f"part{k}"))
    return events, root


def _stage(spark, root, parts, incoming):
    """Copy the given part folders' files into the watched folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(incoming)
    target.getFileSystem(conf).mkdirs(target)
    for k in parts:
        src = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"part{k}"))
        fs = src.getFileSystem(conf)
        for status in fs.listStatus(src):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                jvm.org.apache.hadoop.fs.FileUtil.copy(
                    fs, status.getPath(), fs, jvm.org.apache.hadoop.fs.Path(os.path.join(incoming, f"p{k}-{name}")), False, conf
                )


CASES = {
    "hourly": (
        S.start_hourly_plays,
        S.hourly_plays_result,
        lambda ev: ev.where("page = 'PlaySong' and ts is not null")
        .groupBy((F.floor(F.col("ts") / 3600000) * 3600000).cast("long"))
        .count(),
    ),
    "songs": (
        S.start_song_counts,
        S.song_counts_result,
        lambda ev: ev.where("page = 'PlaySong' and userId is not null and song is not null and artist is not null")
        .groupBy("song", "artist")
        .count(),
    ),
    "daily": (
        S.start_daily_listeners,
        S.daily_listeners_result,
        lambda ev: activity.daily_active_users(ev).select("day", "active_users"),
    ),
    "dedupe": (S.start_dedupe_events, S.dedupe_events_result, quality.dedupe_events),
    "visits": (S.start_user_visits, S.user_visits_result, activity.user_visits),
}


@pytest.mark.parametrize("case", list(CASES))
def test_stream_resumes_to_the_batch_answer(spark, split_events, case):
    start, result, batch = CASES[case]
    events, root = split_events
    incoming = fresh_dir(spark, f"incoming-{case}")
    folders = S.StreamFolders(fresh_dir(spark, f"stream-{case}"))
    _stage(spark, root, [0, 1], incoming)
    start(table_stream(spark, incoming, STAGING_EVENTS, max_files_per_trigger=1), folders)
    # The stream stops; more files arrive, including rows that are late in event time.
    _stage(spark, root, [2, 3], incoming)
    start(table_stream(spark, incoming, STAGING_EVENTS, max_files_per_trigger=1), folders)
    got = [tuple(r) for r in result(spark, folders).collect()]
    expected = [tuple(r) for r in batch(events).collect()]
    assert as_multiset(got) == as_multiset(expected)


def test_log_ingest_resumes_without_loss_or_repeats(spark):
    from playstar.sources.tables import LOG_LINES
    from tests import fixtures as fx

    bad = '{"userId":"n/a","ts":1}'
    first = fx.log_files_df(spark, {"log_data/2024/01/2024-01-01-c000.json": fx.EVENTS[:5] + [bad, ""]})
    second = fx.log_files_df(spark, {"log_data/2024/01/2024-01-02-c000.json": fx.EVENTS[5:] + fx.EVENTS[:1]})
    incoming = fresh_dir(spark, "incoming-lines")
    folders = S.StreamFolders(fresh_dir(spark, "stream-lines"))
    first.write.mode("append").parquet(incoming)
    S.start_log_ingest(table_stream(spark, incoming, LOG_LINES), folders, fx.PATHS)
    second.write.mode("append").parquet(incoming)
    S.start_log_ingest(table_stream(spark, incoming, LOG_LINES), folders, fx.PATHS)
    S.start_log_ingest(table_stream(spark, incoming, LOG_LINES), folders, fx.PATHS)
    counts = {r[0]: (r[1], r[2]) for r in S.log_ingest_result(spark, folders).collect()}
    assert counts == {
        "log_data/2024/01/2024-01-01-c000.json": (5, 1),
        "log_data/2024/01/2024-01-02-c000.json": (6, 0),
    }
    assert S.log_ingest_staging(spark, folders).count() == 11
