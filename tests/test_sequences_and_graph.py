"""Skew-safe sequence helpers, graph jobs and sketches, checked against brute force."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.operators import approximate, graph, popularity, star
from playstar.sources.tables import listen_events
from tests.conftest import sf_dir


def random_rows(seed=3, users=4, n=400):
    """Made-up (key, ts, value) rows with repeats, exact-gap ties and bucket crossings."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.randrange(users)
        ts = rng.choice([rng.randrange(0, 20_000), rng.randrange(0, 40) * 1800, -rng.randrange(0, 5000)])
        rows.append((key, ts, rng.choice(["free", "paid", "trial"])))
    rows += rows[:20]
    return rows


@pytest.fixture(scope="module")
def seq_df(spark):
    return spark.createDataFrame(random_rows(), "k int, ts long, v string")


@pytest.fixture(scope="module")
def small_events(spark):
    return listen_events(spark, sf_dir("sf0.001"))


def _sets(events):
    rows = (
        events.where("page = 'PlaySong' and userId is not null and artist is not null")
        .select("userId", "artist")
        .distinct()
        .collect()
    )
    sets = collections.defaultdict(set)
    for u, a in rows:
        sets[u].add(a)
    return sets


def test_listener_components_match_union_find(small_events):
    sets = _sets(small_events)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, arts in sets.items():
        for a in arts:
            parent[find(("a", a))] = find(("u", u))
    comp = collections.defaultdict(list)
    for u in sets:
        comp[find(("u", u))].append(u)
    expected = {u: (min(m), len(m)) for m in comp.values() for u in m}
    got = {r[0]: (r[1], r[2]) for r in graph.listener_components(small_events).collect()}
    assert got == expected


def test_artist_rank_matches_dense_power_iteration(small_events):
    sets = _sets(small_events)
    artists = sorted({a for s in sets.values() for a in s})
    idx = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    w = np.zeros((n, n))
    for s in sets.values():
        for a, b in itertools.permutations(s, 2):
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    got = {row[0]: row[1] for row in graph.artist_colisten_rank(small_events).collect()}
    assert set(got) == set(artists)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[a] - r[idx[a]]) for a in artists) < 1e-8


def test_similar_listeners_find_every_close_pair(spark):
    # Made-up listeners: clusters of near-identical taste plus unrelated users.
    rng = random.Random(11)
    rows = []
    songs = [f"song{i}" for i in range(400)]
    for cluster in range(6):
        base = rng.sample(songs, 30)
        for member in range(4):
            taste = base[: 30 - rng.randrange(0, 12)] + rng.sample(songs, rng.randrange(0, 6))
            rows += [(cluster * 10 + member, s, "band", "PlaySong") for s in taste]
    for u in range(100, 140):
        rows += [(u, s, "band", "PlaySong") for s in rng.sample(songs, 25)]
    events = spark.createDataFrame(rows, "userId int, song string, artist string, page string")
    sets = collections.defaultdict(set)
    for u, s, a, _ in rows:
        sets[u].add((s, a))
    exact = {}
    for a, b in itertools.combinations(sorted(u for u in sets if len(sets[u]) >= 10), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        exact[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in graph.similar_listeners(events).collect()}
    must = {p for p, j in exact.items() if j >= 0.6}
    assert must and must <= set(got)
    assert all(exact[p] >= 0.4 and abs(exact[p] - j) <= 0.1 for p, j in got.items())


def test_sketches_stay_within_their_bounds(spark):
    events = listen_events(spark, sf_dir("sf0.01"))
    plays = popularity.logged_plays(events)
    exact = {(r[0], r[1]): r[2] for r in plays.groupBy("song", "artist").agg(F.count_distinct("userId")).collect()}
    est = {(r[0], r[1]): r[2] for r in approximate.approx_song_listeners(events).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    per_user_exact = {
        r[0]: r[1] for r in plays.groupBy("userId").agg(F.count_distinct(F.struct("song", "artist"))).collect()
    }
    per_user_est = {r[0]: r[1] for r in approximate.approx_distinct_songs_per_user(events).collect()}
    assert per_user_est.keys() == per_user_exact.keys()
    assert all(abs(per_user_est[k] - v) <= 0.05 * v for k, v in per_user_exact.items())
    counts = {(r[0], r[1]): r[2] for r in plays.groupBy("song", "artist").count().collect()}
    total = sum(counts.values())
    top = {(r[0], r[1]): r[2] for r in approximate.approx_top_songs(events).collect()}
    assert {k for k, c in counts.items() if c >= 0.002 * total} <= set(top)
    assert all(counts[k] >= 0.001 * total and abs(counts[k] - v) <= 0.0005 * total for k, v in top.items())
    lengths = sorted(
        r[0] for r in events.where("page = 'PlaySong' and userId is not null and length is not null").select(F.col("length").cast("double")).collect()
    )
    n = len(lengths)
    for q, value in approximate.approx_length_quantiles(events).collect():
        ranks = [i + 1 for i, x in enumerate(lengths) if x == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.005 * n


def test_communities_recover_planted_groups(spark):
    # Made-up listeners in three groups, each playing mostly its own artists.
    rng = random.Random(5)
    rows = []
    for g in range(3):
        for u in range(20):
            user = g * 100 + u
            for _ in range(30):
                own = rng.random() < 0.9
                artist = f"a{g}-{rng.randrange(8)}" if own else f"a{rng.randrange(3)}-{rng.randrange(8)}"
                rows.append((user, artist, "PlaySong"))
    events = spark.createDataFrame(rows, "userId int, artist string, page string")
    got = {r[0]: r[1] for r in graph.listener_communities(events).collect()}
    assert len(got) == 60
    for g in range(3):
        labels = collections.Counter(got[g * 100 + u] for u in range(20))
        assert labels.most_common(1)[0][1] >= 18
    assert len(set(got.values())) >= 3
