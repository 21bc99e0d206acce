"""Usage jobs against plain Python on made-up plays and on the landed tables."""

import collections
import datetime
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from playstar.operators import key_audit, listening, star
from playstar.plans import analytics_jobs as A
from playstar.sources.files import number_lines
from playstar.sources.tables import catalog_songs, listen_events
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plays_take_the_version_of_their_time(spark, scale):
    data_dir = sf_dir(scale)
    known = collections.defaultdict(dict)
    last = lambda r: [(x is None, x or "") for x in (r.level, r.lastName, r.firstName, r.gender)]
    for r in listen_events(spark, data_dir).where("userId is not null and ts is not null").collect():
        held = known[r.userId].get(r.ts)
        known[r.userId][r.ts] = min(held, r, key=last) if held else r
    plays = A.plays_with_user_version(spark, data_dir).collect()
    assert plays
    for p in plays:
        at = max((t for t in known[p.user_id] if t <= p.start_time), default=None)
        v = known[p.user_id].get(at)
        expected = (v.firstName, v.lastName, v.gender, v.level, at) if v else (None,) * 5
        assert (p.first_name, p.last_name, p.gender, p.level, p.version_time) == expected


def test_cube_totals_are_exact_and_listeners_close(spark):
    data_dir = sf_dir("sf0.01")
    plays = star.build_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir)).where("start_time is not null")
    cells = plays.select("user_id", "level", *(c.alias(n) for n, c in listening.calendar_parts("start_time").items())).collect()
    users, counts = collections.defaultdict(set), collections.Counter()
    for r in cells:
        for subset in itertools.chain.from_iterable(itertools.combinations(listening.CUBE, n) for n in range(6)):
            key = (",".join(subset), *(r[c] if c in subset else None for c in listening.CUBE))
            users[key].add(r.user_id)
            counts[key] += 1
    got = {tuple(r)[:6]: (r.plays, r.listeners_est) for r in A.plays_cube(spark, data_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert all(abs(got[k][1] - len(u)) <= max(2, 0.1 * len(u)) for k, u in users.items())
    assert listening.plays_cube(listening.listener_summaries(plays.limit(0))).count() == 0


def test_song_sets_equal_brute_force(spark):
    rng = random.Random(2)
    liked = [["a", "b", "c"], ["b", "d"], ["e"], ["a", "d", "f", "g"]]
    baskets = {i: {s for s in rng.choice(liked) if rng.random() < 0.8} | {rng.choice("abcdefghij")} for i in range(300)}
    rows = [(i, s) for i, songs in baskets.items() for s in songs for _ in range(rng.randrange(1, 3))] + [(None, "a")] * 50
    held = collections.Counter(c for b in baskets.values() for n in range(1, 6) for c in itertools.combinations(sorted(b), n))
    expected = {
        c: (n, n / 300 / math.prod(held[(s,)] / 300 for s in c)) for c, n in held.items() if len(c) > 1 and n >= 12
    }
    history = spark.createDataFrame(rows, "account_id long, song_id string")
    got = {tuple(r.songs): (r.accounts, r.lift) for r in listening.songs_played_together(history, 10, 0.04).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()} and len(got) > 5
    assert all(math.isclose(got[k][1], expected[k][1]) for k in got)
    assert listening.songs_played_together(history.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_key_audit_equals_real_joins(spark, scale):
    data_dir = sf_dir(scale)
    songs = catalog_songs(spark, data_dir)
    tables = {"staging_songs": songs, **star.build_star(listen_events(spark, data_dir), songs)}
    got = {(r.check_kind, r.table_name, r.column_name): tuple(r)[3:] for r in A.audit_star_keys(spark, data_dir).collect()}
    assert len(got) == 10
    for table, column in key_audit.KEYS.items():
        values = collections.Counter(r[0] for r in tables[table].select(column).collect())
        nulls = values.pop(None, 0)
        repeated = sum(n > 1 for n in values.values())
        assert got["key", table, column] == (sum(values.values()) + nulls, nulls, repeated, None)
    plays = tables["songplays"]
    for column, table in key_audit.REFERENCES.items():
        dangling = plays.where(F.col(column).isNotNull()).join(tables[table], column, "left_anti").count()
        found = got["reference", "songplays", column]
        assert found[0] == plays.count() and found[2:] == (dangling, plays.join(tables[table], column).count())


def test_delays_per_collector(spark):
    data_dir = sf_dir("sf0.01")
    late = A.late_line_delay_profile(spark, data_dir).collect()
    judged = A._judged_lines(spark, data_dir).where("reason is null and ts is not null").select("file_path", "line", "ts").collect()
    first = {}
    for r in judged:
        name = r.file_path.rsplit("/", 1)[-1]
        day = (datetime.date.fromisoformat(name[:10]) - datetime.date(1970, 1, 1)).days - (math.trunc(r.ts / 1000) // 86400)
        key = name[11:-5], r.line
        first[key] = min(first.get(key, day), day)
    counts = collections.Counter((c, d) for (c, _), d in first.items())
    assert {(r.collector, r.days_late): r.lines for r in late} == counts
    for r in late:
        within = sum(n for (c, d), n in counts.items() if c == r.collector and d <= r.days_late)
        assert math.isclose(r.share_within, within / sum(n for (c, _), n in counts.items() if c == r.collector))


def test_large_files_are_numbered_whole_whatever_the_parts(spark, tmp_path):
    rng = random.Random(4)
    folder = str(tmp_path / "logs")
    os.makedirs(folder + "/deep")
    expected = {}
    for name, count in (("a.txt", 3000), ("deep/b.txt", 700), ("c.txt", 1), ("d.txt", 0)):
        # Made-up lines: empty ones, carriage returns and wide characters are part of their text.
        lines = ["".join(rng.choice(["x", "é", "\r", " ", "𝄞"]) for _ in range(rng.choice([0, 1, 30, 400]))) for _ in range(count)]
        at = 0
        for n, line in enumerate(lines, 1):
            expected[name, n] = (at, line)
            at += len(line.encode()) + 1
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    for size in ("1000", "65536", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            lines = number_lines(spark, folder)
            got = lines.collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(got) == len(expected) and {(r.path, r.line_no): (r.byte_start, r.line) for r in got} == expected
