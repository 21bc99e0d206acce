"""Writers, sampling, quarantine totals and tolerant matching, checked by round trips and brute force."""

import collections
import datetime
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from playstar.functions.calendar import event_day
from playstar.plans import analytics_jobs as A
from playstar.plans import output_jobs as O
from playstar.plans import star_jobs as J
from playstar.session import fresh_dir
from playstar.sources import event_log
from playstar.sources.tables import catalog_songs, event_paths, listen_events, log_lines
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def data_dir():
    return sf_dir("odd")


def test_events_by_day_round_trip(spark, data_dir):
    folder = fresh_dir(spark, "by-day")
    counts = {r[0]: r[1] for r in O.write_events_by_day(spark, data_dir, folder).collect()}
    events = listen_events(spark, data_dir)
    expected = {r[0]: r[1] for r in events.groupBy(event_day("ts")).count().collect()}
    assert counts == expected and None in counts
    back = spark.read.parquet(folder).drop("day")
    assert sorted(map(tuple, back.select(*events.columns).collect()), key=repr) == sorted(
        map(tuple, events.collect()), key=repr
    )
    # A rerun replaces the earlier output.
    O.write_events_by_day(spark, data_dir, folder)
    assert spark.read.parquet(folder).count() == events.count()


def test_sample_is_repeatable_and_near_one_percent(spark):
    data_dir = sf_dir("sf0.01")
    n = listen_events(spark, data_dir).count()
    first = O.sample_events(spark, data_dir, seed=3)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, O.sample_events(spark, data_dir, seed=3).collect()), key=repr)


def _norm(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def test_tolerant_matching_by_brute_force(spark, data_dir):
    events = listen_events(spark, data_dir).where("userId is not null and song is not null and artist is not null")
    catalog = catalog_songs(spark, data_dir).collect()
    by_norm = collections.defaultdict(list)
    exact = set()
    for c in catalog:
        if c["title"] is not None and c["artist_name"] is not None:
            by_norm[(_norm(c["title"]), _norm(c["artist_name"]))].append(c["song_id"])
            exact.add((c["title"], c["artist_name"]))
    ev = events.select("song", "artist").collect()
    expected_plays = sum(len(by_norm.get((_norm(s), _norm(a)), [])) for s, a in ev)
    assert A.normalized_songplays(spark, data_dir).count() == expected_plays
    counts = collections.Counter((s, a) for s, a in ev if (s, a) not in exact)
    expected = {k: (n, (_norm(k[0]), _norm(k[1])) in by_norm) for k, n in counts.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.unmatched_song_events(spark, data_dir).collect()}
    assert got == expected
    # Every exact play is also a tolerant play.
    exact_plays = J.build_songplays(spark, data_dir).drop("songplay_id")
    tolerant = A.normalized_songplays(spark, data_dir)
    assert exact_plays.exceptAll(tolerant).count() == 0


def test_late_lines_by_brute_force(spark, data_dir):
    got = {(r[0], r[1]): r[4] for r in A.late_log_lines(spark, data_dir).collect()}
    # The judge's rules are tested in test_ingest; its good lines are reused here.
    paths = event_log.path_list(event_paths(spark, data_dir))
    judged = event_log.judge_lines(log_lines(spark, data_dir).where(F.col("file_path").startswith("log_data/")), paths)
    expected = {}
    for r in judged.where("reason is null and ts is not null").select("file_path", "line_no", "ts").collect():
        secs = r["ts"] // 1000 if r["ts"] >= 0 else -((-r["ts"]) // 1000)
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=secs // 86400)
        file_day = datetime.date.fromisoformat(r["file_path"].split("/")[-1][:10])
        if file_day > day:
            expected[(r["file_path"], r["line_no"])] = (file_day - day).days
    assert got == expected


def test_redelivered_lines_by_brute_force(spark, data_dir):
    rows = log_lines(spark, data_dir).collect()
    by_line = collections.defaultdict(list)
    for r in rows:
        if r["line"].strip(" \t\n\r\f\v"):
            by_line[r["line"]].append(r["file_path"])
    expected = {k: (len(v), min(v), max(v)) for k, v in by_line.items() if len(v) >= 2}
    got = {r[0]: (r[1], r[2], r[3]) for r in A.redelivered_log_lines(spark, data_dir).collect()}
    assert got == expected
