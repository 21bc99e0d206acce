"""What one task or the driver holds stays small on large inputs."""

import numpy as np
from pyspark.sql import functions as F

from playstar.operators import graph, popularity
from playstar.operators.quality import dedupe_events, distinct_rows
from playstar.plans.star_updates import new_rows

PLAYS = "userId int, artist string, page string"


def test_distinct_rows_are_compared_in_small_parts(spark):
    rows = spark.range(6000, numPartitions=1).select(
        (F.col("id") % 3000).alias("a"), F.when(F.col("id") % 2 == 0, "even").alias("b"), (F.col("id") % 3000 / 7).cast("float").alias("c")
    )
    found = distinct_rows(rows, at_once=500)
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 3000 and max(parts) < 1000


def test_whole_events_are_not_gathered_before_they_are_dealt(spark, monkeypatch, capsys):
    kind = "userId int, sessionId int, ts long, iteminSession int, song string, artist string, page string, length float"
    events = spark.createDataFrame([(1, 1, t, 0, "s", "a", "PlaySong", 2.5) for t in (5, 5, 6)], kind)
    dedupe_events(events).explain()
    pairs = popularity.consecutive_pairs
    monkeypatch.setattr(popularity, "consecutive_pairs", lambda rows, *rest: rows.explain() or pairs(rows, *rest))
    assert [r.transitions for r in popularity.next_song_transitions(events).collect()] == [1]
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 2
    for plan in plans:
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_artist_ranks_solve_their_equations_and_iterations_move_no_names(spark, monkeypatch):
    moved, materialize = [], graph._materialize
    monkeypatch.setattr(graph, "_materialize", lambda df: moved.append(df.columns) or materialize(df))
    plays = {(1, "a"), (1, "b"), (1, "c"), (2, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "f"), (5, "c"), (5, "e")}
    events = spark.createDataFrame([(u, a, "PlaySong") for u, a in sorted(plays)], PLAYS)
    ranks = {r.artist: r["rank"] for r in graph.artist_colisten_rank(events).collect()}
    names = sorted(ranks)
    listens = np.array([[float((u, a) in plays) for a in names] for u in range(1, 6)])
    weights = listens.T @ listens
    np.fill_diagonal(weights, 0)
    out = weights.sum(axis=1)
    moves = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1 / len(names))
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * moves.T, np.full(len(names), 0.15 / len(names)))
    assert np.allclose([ranks[a] for a in names], expected, atol=1e-9)
    assert moved and not any("artist" in columns for columns in moved)


def test_new_rows_are_found_without_copies_to_each_task(spark, capsys):
    kind = "user_id int, level string"
    rows, known = spark.createDataFrame([(1, None), (1, None), (2, "paid"), (3, None)], kind), spark.createDataFrame([(3, None), (2, "free")], kind)
    found = new_rows(rows, known)
    assert sorted(map(tuple, found.collect())) == [(1, None), (2, "paid")]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
