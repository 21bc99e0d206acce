"""Vector operators against plain brute force on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstar.llm.hard_negatives import _spread_directions, angles_between, hard_negatives, score_bounds
from playstar.llm.vantage_trees import LEAF, VantageTree, nearest_rows
from playstar.llm.vector_codes import encode_vectors, nearest_entries
from playstar.llm.vectors import products

SCHEMA = "vec_id long, embedding array<float>, label int, query string, score string, id int"


def made_up_rows(count, width=8, seed=5):
    """Clusters and loose vectors, copies, ties, short vectors, zeros, and vectors that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(count):
        vector = (centres[i % 6] + rng.normal(size=width) * rng.choice([0.01, 0.3, 2])).astype(np.float32).tolist()
        rows.append([i, vector, int(rng.integers(4))])
    for i in range(0, count, 9):
        rows[i][1] = rows[i // 2][1]
    rows[3][1], rows[4][1], rows[5][1], rows[10][1] = None, [None] + [1.0] * (width - 1), [math.nan] * width, [math.inf] * width
    rows[6][1], rows[7][2], rows[8][1], rows[20][1] = [0.0] * width, None, rows[8][1][:5], []
    random.Random(seed).shuffle(rows)
    return [(*row, "x", "y", 1) for row in rows]


def usable(rows, width=8):
    return {i: np.array(v + [0.0] * (width - len(v))) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def test_codes_equal_a_plain_run_of_the_rounds(spark):
    rows = made_up_rows(700)
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(usable(rows).items())}
    books = [[v[p : p + 2] for v in list(vectors.values())[:16]] for p in (0, 2, 4, 6)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(3):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in vectors.values():
                part = v[2 * p : 2 * p + 2]
                held[nearest(part, book)[1]].append(part)
            books[p] = [[sum(c) // len(parts) for c in zip(*parts)] if parts else book[e] for e, parts in enumerate(held)]
    expected = {}
    for i, v in vectors.items():
        found = [nearest(v[2 * p : 2 * p + 2], book) for p, book in enumerate(books)]
        expected[i] = (bytes(e for _, e in found), sum(error for error, _ in found))
    coded, learnt = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=16, rounds=3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert learnt.tolist() == books


def test_codes_of_few_repeated_and_no_rows(spark):
    few = spark.createDataFrame([(1, [0.5], 1, "", "", 1), (1, [0.5], 1, "", "", 1), (2, [1e30], None, "", "", 1)], SCHEMA)
    coded, books = encode_vectors(few)
    assert coded.count() == 3 and coded.agg(F.sum("error")).first()[0] == 0 and books.shape == (4, 3, 1)
    assert encode_vectors(few.limit(0))[0].count() == 0
    assert encode_vectors(few.withColumn("embedding", F.lit(None).cast("array<float>")))[0].count() == 0


def test_far_apart_values_are_coded_exactly():
    rng = np.random.default_rng(2)
    part, book = rng.integers(-(1 << 27), 1 << 27, (50, 3)), rng.integers(-(1 << 27), 1 << 27, (7, 3))
    apart = ((part[:, None] - book) ** 2).sum(axis=2)
    nearest, error = nearest_entries(part.astype(np.int32), book)
    assert (nearest == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def brute_negatives(rows, anchors):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in usable(rows).items()}
    label = {i: row_label for i, _, row_label, *_ in rows if row_label is not None and i in vectors}
    out = set()
    for a in filter(anchors, label):
        scored = sorted((-sum(x * y for x, y in zip(vectors[a], vectors[i])), i) for i in label if i != a)
        for s, p in [(s, i) for s, i in scored if label[i] == label[a]][:5]:
            fit = [(n, i) for n, i in scored if label[i] != label[a] and 50 * -s <= 100 * -n <= 95 * -s]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("block", [8192, 20])
def test_hard_negatives_equal_brute_force(spark, block):
    rows = made_up_rows(900)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, block=block).collect()]
    expected = brute_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_hard_negatives_without_rows_or_anchors(spark):
    df = spark.createDataFrame(made_up_rows(40), SCHEMA)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(df.withColumn("label", F.lit(1)), F.lit(True)).count() == 0


def test_bounds_hold_for_every_score():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(400, 6)) * rng.choice([1, 50, 3000], (400, 1))).astype(np.int32)
    vectors[7] = 0
    directions = _spread_directions(vectors.astype(float))
    norms, angles = np.linalg.norm(vectors, axis=1), angles_between(vectors.astype(float), directions)
    narrower = 0
    for cell in np.split(np.lexsort((angles[:, 0],)), range(5, 400, 5)):
        least, most = score_bounds(norms, angles, norms[cell], angles[cell])
        scores = products(vectors, vectors[cell]).astype(float)
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()
        narrower += (most < norms * norms[cell].max() * 0.9).sum()
    assert narrower > 1000


@pytest.mark.parametrize("block", [8192, 20])
def test_nearest_rows_equal_brute_force(spark, block):
    rows = made_up_rows(1500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_rows(df, F.col("vec_id") % 20 == 0, block=block).collect()}
    vectors = {i: v for i, v in usable(rows).items() if v.any()}
    expected = {}
    for q in (i for i in vectors if i % 20 == 0):
        order = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(order[:20], 1)}
    assert got.keys() == expected.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(got[k][1], expected[k][1], rel_tol=1e-12) for k in got)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1, "", "", 1), (2, [0.5], 1, "", "", 1), (2, [0.5], 1, "", "", 1)], SCHEMA)
    got = [tuple(r) for r in nearest_rows(df, F.col("vec_id") == 1).collect()]
    assert sorted(got) == [(1, 1, 2, 0.5), (1, 2, 2, 0.5)]
    assert nearest_rows(df.limit(0), F.lit(True)).count() == 0


def test_a_larger_factor_skips_leaves_and_keeps_most_answers(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16)) * 3
    vectors = centres[np.arange(6000) % 40] + rng.normal(size=(6000, 16)) * 0.4
    df = spark.createDataFrame([(i, v.tolist(), 0, "", "", 1) for i, v in enumerate(vectors)], SCHEMA).coalesce(1)
    exact, loose = (
        {(r.query_id, r.vec_id) for r in nearest_rows(df, F.col("vec_id") % 20 == 0, factor=f).collect()} for f in (1.0, 1.3)
    )
    assert len(exact & loose) >= 0.9 * len(exact)
    tree = VantageTree(vectors)
    assert sorted(np.concatenate(tree.leaves)) == list(range(6000)) and max(map(len, tree.leaves)) <= LEAF
    least = tree.least_distances(vectors[:50] / np.linalg.norm(vectors[:50], axis=1)[:, None])
    assert (least > 0).mean() > 0.5
