"""Invariants: totals agree across reports, and results do not depend on layout or time zone."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from playstar.functions.calendar import calendar_parts, event_day
from playstar.plans import star_jobs as J
from tests.conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning_or_zone(spark):
    data_dir = sf_dir("odd")
    before = (_rows(J.popular_songs(spark, data_dir)), _rows(J.build_time(spark, data_dir)))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = (_rows(J.popular_songs(spark, data_dir)), _rows(J.build_time(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert before == after


def _expected_parts(ts):
    secs = ts // 1000 if ts >= 0 else -((-ts) // 1000)
    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=secs)
    iso = t.isocalendar()
    return (t.hour, t.day, iso[1], t.month, t.year, (t.isoweekday() % 7), t.date())


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-3_000_000_000_000, max_value=4_000_000_000_000), min_size=200, max_size=200))
def test_calendar_parts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    parts = calendar_parts("ts")
    got = df.select(
        "ts", *[parts[c] for c in ("hour", "day", "week", "month", "year", "weekday")], event_day("ts")
    ).collect()
    for row in got:
        assert tuple(row[1:]) == _expected_parts(row[0]), row[0]
