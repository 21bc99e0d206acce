"""Published plays against plain Python, and what must not be in them."""

import collections
import datetime
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from playstar.operators import publishing
from playstar.operators.star import matched_plays
from playstar.plans.output_jobs import publish_plays_for_research
from playstar.sources.tables import catalog_songs, listen_events
from tests.conftest import sf_dir

PLAYS = "user_id int, start_time long, location string, song_id string, artist_id string"


def expected_places(plays, least):
    """Place of each published play, in plain Python; None stands for a play without a place."""
    users = collections.defaultdict(set)
    for p in plays:
        users[p.location].add(p.user_id)
    rest = [p for p in plays if p.location is None or len(users[p.location]) < least]
    region = lambda p: p.location.rsplit(", ", 1)[1] if p.location and ", " in p.location else None
    regions = collections.defaultdict(set)
    for p in rest:
        regions[region(p)].add(p.user_id)
    last = [p for p in rest if region(p) is None or len(regions[region(p)]) < least]
    shown = len({p.user_id for p in last}) >= least
    out = []
    for p in plays:
        if p.location is not None and len(users[p.location]) >= least:
            out.append((p, p.location))
        elif region(p) is not None and len(regions[region(p)]) >= least:
            out.append((p, region(p)))
        elif shown:
            out.append((p, None))
    return out


def rows_of(published):
    day = lambda ts: datetime.date(1970, 1, 1) + datetime.timedelta(days=int(ts / 1000) // 86_400)
    return collections.Counter((day(p.start_time), place, p.song_id, p.artist_id) for p, place in published)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_plays_are_published_as_defined(spark, scale, tmp_path):
    data_dir = sf_dir(scale)
    plays = matched_plays(listen_events(spark, data_dir), catalog_songs(spark, data_dir)).where("start_time is not null").collect()
    folder = str(tmp_path / "out")
    got = publish_plays_for_research(spark, data_dir, folder, "a made-up secret").collect()
    expected = expected_places(plays, 5)
    assert collections.Counter(tuple(r)[1:] for r in got) == rows_of(expected)
    per_user = collections.Counter(collections.Counter(p.user_id for p, _ in expected).values())
    assert per_user == collections.Counter(collections.Counter(r.listener for r in got).values())
    listeners = collections.defaultdict(set)
    for r in got:
        listeners[r.place].add(r.listener)
    assert min(map(len, listeners.values())) >= 5
    assert not any(b"a made-up secret" in p.read_bytes() for p in pathlib.Path(folder).iterdir())


@pytest.mark.parametrize("least", [1, 2, 3, 6, 40])
def test_places_of_made_up_plays(spark, least):
    rng = random.Random(least)
    places = ["Oslo, NO", "Bergen, NO", "Voss, NO", "NO", "A, B, NO", "Lima", "", "Rome, ", None, "Ulm, DE", "ulm, de"]
    rows = [(rng.randrange(-5, 9), rng.choice([None, -1, 10**12]), rng.choice(places), "s", "a") for _ in range(60)]
    plays = spark.createDataFrame(rows, PLAYS)
    got = publishing.plays_for_research(plays, "made up", least).collect()
    expected = expected_places(plays.where("start_time is not null").collect(), least)
    assert collections.Counter(tuple(r)[1:] for r in got) == rows_of(expected)
    assert publishing.plays_for_research(plays.limit(0), "made up", least).count() == 0


def test_listener_numbers_depend_on_the_secret_and_never_meet(spark):
    ids = spark.range(-50_000, 50_000).select(F.col("id").cast("int").alias("u"))
    number = lambda secret: ids.select("u", publishing.listener_number(F.col("u"), F.lit(secret)).alias("n"))
    assert number("x").select("n").distinct().count() == 100_000
    assert number("x").join(number("y"), ["u", "n"]).count() == 0
    assert number("x").exceptAll(number("x")).count() == 0


def test_plans_do_not_show_the_secret(spark):
    plays = spark.createDataFrame([(i, 0, "Oslo", "s", "a") for i in range(9)], PLAYS)
    published = publishing.plays_for_research(plays, "made-up-secret", 5)
    assert published.count() == 9
    assert "made-up-secret" not in published._jdf.queryExecution().toString()
