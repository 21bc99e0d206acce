"""The whole job on a ten-event, six-song fixture, with every expected value worked out by hand."""

import pytest
from pyspark.sql import functions as F
from playstar.plans.warehouse import Warehouse, run_etl
from playstar.session import fresh_dir
from tests import fixtures as fx


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = Warehouse(spark, fresh_dir(spark, "hand-fixture"))
    wh.create_tables()
    run_etl(wh, fx.log_lines_df(spark, fx.EVENTS), fx.event_paths_df(spark), fx.song_files_df(spark, fx.SONGS))
    return wh


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_counts(warehouse):
    counts = dict(rows(warehouse.row_counts()))
    assert counts == {
        "staging_events": 10, "staging_songs": 6, "songplays": 7, "users": 7, "songs": 6, "artists": 4, "time": 8,
    }


def test_songplays_pairs(warehouse):
    got = sorted(rows(warehouse.read("songplays").select("user_id", "song_id")), key=str)
    assert got == sorted([(5, "SO1"), (1, "SO1"), (1, "SO2"), (2, "SO4"), (2, "SO5"), (3, "SO3"), (3, "SO3")], key=str)
    ids = [r[0] for r in rows(warehouse.read("songplays").select("songplay_id"))]
    assert len(set(ids)) == len(ids) and min(ids) >= 0


def test_time_parts_without_zone(warehouse):
    t = {r[0]: r[1:] for r in rows(warehouse.read("time"))}
    assert t[None] == (None,) * 6
    assert t[1609459199999] == (23, 31, 53, 12, 2020, 4)
    assert t[1609459200000] == (0, 1, 53, 1, 2021, 5)
    assert t[1609632000000] == (0, 3, 53, 1, 2021, 0)
    assert t[1709210096001] == (12, 29, 9, 2, 2024, 4)
    assert t[1710037800000] == (2, 10, 10, 3, 2024, 0)
    assert t[1735516800000] == (0, 30, 1, 12, 2024, 1)


EXPECTED_REPORTS = {
    "free_and_paid_users": [(1,), (1,)],
    "user_type_counts": [(7, 7, 6, 2, 2, 1, 1)],
    "song_count": [(6,)],
    "artist_count": [(4,)],
    "plays_by_user": [(1, 6), (2, 2), (3, 2), (5, 1)],
    "plays_by_year": [(2020, 1), (2021, 3), (2024, 2)],
    "plays_by_day": [(1, 1), (3, 2), (30, 2), (31, 1)],
    "plays_by_week": [(1, 2), (53, 4)],
    "plays_by_month": [(1, 3), (12, 3)],
    "plays_by_hour": [(0, 5), (23, 1)],
    "plays_by_weekday": [(0, 2), (1, 2), (4, 1), (5, 1)],
    "popular_artists": [(6, "Glass Harbor"), (4, "Nova Fern")],
    "popular_songs": [(4, "Low Tide"), (2, "Echo Lane"), (1, "Tin Kite")],
}


def test_report_rows_are_kept_in_order(warehouse):
    kept = warehouse.spark.read.parquet(f"{warehouse.root}/report_rows")
    got = rows(kept.select("report_no", "row_no", "cells").orderBy("report_no", "row_no"))
    assert got == [
        (no, i, [str(v) for v in row])
        for no, report in enumerate(EXPECTED_REPORTS.values(), start=1)
        for i, row in enumerate(report, start=1)
    ]


def test_tables_are_found_by_name(warehouse):
    warehouse.publish("hand_fixture")
    assert warehouse.spark.sql("SELECT count(*) FROM hand_fixture.songplays").first()[0] == 7


def test_second_run_appends_everything(spark):
    wh = Warehouse(spark, fresh_dir(spark, "rerun"))
    wh.create_tables()
    inputs = (fx.log_lines_df(spark, fx.EVENTS), fx.event_paths_df(spark), fx.song_files_df(spark, fx.SONGS))
    once = dict(rows(run_etl(wh, *inputs, report=False, dense_ids=True)))
    twice = dict(rows(run_etl(wh, *inputs, report=False, dense_ids=True)))
    factor = {"staging_events": 2, "staging_songs": 2, "songplays": 5, "users": 2, "songs": 3, "artists": 2, "time": 2}
    assert twice == {t: once[t] * f for t, f in factor.items()}
    ids = wh.read("songplays").agg(F.count("*"), F.count_distinct("songplay_id"), F.min("songplay_id"), F.max("songplay_id")).first()
    assert ids[0] == ids[1] and (ids[2], ids[3]) == (0, ids[0] - 1)
    wh.reset()
    again = dict(rows(run_etl(wh, *inputs, report=False)))
    assert again == once


def test_dense_ids_number_rows_in_order(spark):
    from playstar.operators import star

    # Made-up rows, with many identical copies and NULLs.
    rows = [(i % 3, None if i % 5 == 0 else f"v{i % 4}") for i in range(500)] + [(9, "same")] * 300
    df = spark.createDataFrame(rows, "a int, b string")
    got = star.assign_ids(df, start=10, dense=True).collect()
    ids = sorted(r["songplay_id"] for r in got)
    assert ids == list(range(10, 10 + len(rows)))
    ordered = [tuple(r)[:2] for r in sorted(got, key=lambda r: r["songplay_id"])]
    assert ordered == sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
