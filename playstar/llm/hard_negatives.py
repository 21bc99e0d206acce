"""Hard negatives: rows of another label that score nearly as high as an anchor's nearest rows of its own.

Scores are inner products of integer vectors. Before scoring, angles tell which
rows can matter. The angle between two vectors is at least the difference of
their angles to any reference direction and at most their sum, which bounds its
cosine; times the norms, it bounds the score. The angles to a few references
are stored with the rows. Rows with like angles are put in cells, and a cell is
scored only against the anchors whose wanted scores overlap its bounds. The bounds
are widened by more than rounding can shift them, so nothing is missed.

Anchors are taken in blocks, and every task compares its rows with a whole block.
It passes on only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.vectors import Best, complete_rows, first_rows, packed, products, query_blocks, scaled, unpacked
from playstar.session import fresh_dir, stored

#: Reference directions, chosen among so many rows.
REFERENCES, CHOSEN_AMONG = 8, 1024
#: Rows of a cell.
CELL = 512
#: Anchors compared at once; a block takes a few megabytes.
BLOCK = 8192
#: Angles computed from doubles are off by less than this.
ROUNDING = 1e-6


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    block: int = BLOCK,
) -> DataFrame:
    """The hard negatives of each anchor and positive of ``rows`` (``vec_id, embedding, label``).

    Components are multiplied by ``scale`` and rounded down. Rows that score higher
    come first, ties by smaller id. An anchor's positives are its first ``positives`` other
    rows of the same label. For each, the first ``negatives`` rows of other labels are returned
    that score ``least`` to ``most`` percent of the positive's score: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without a label, or whose vector is NULL or holds a NULL, NaN or infinity,
    take no part. Shorter vectors end in zeros. A repeated row counts as often as it
    occurs, but a row with the anchor's id never belongs to its positives or negatives.
    No rows give no rows. Other columns are ignored.
    """
    stored_rows = _with_angles(rows.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))), scale)
    folder = fresh_dir(rows.sparkSession, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(folder)
    candidates = stored_rows.drop("is_anchor")
    for anchors in query_blocks(stored_rows.where("is_anchor").drop("is_anchor"), block):
        if not anchors.num_rows:
            continue
        anchors = _Rows(anchors.combine_chunks().to_batches()[0])
        near = first_rows(candidates.mapInArrow(_positives(anchors, positives), "query long, id long, score long"), positives)
        found = near.orderBy("query", "rank").toArrow()
        wanted = [found[c].to_numpy() for c in ("query", "id", "score")]
        windows = -(-wanted[2] * least // 100), wanted[2] * most // 100
        far = first_rows(candidates.mapInArrow(_negatives(anchors, wanted[0], *windows, negatives), "query long, id long, score long"), negatives)
        pairs = pa.table(
            {
                "query": np.arange(len(wanted[0])),
                "anchor_id": anchors.id[wanted[0]],
                "positive_id": wanted[1],
                "positive_score": wanted[2],
            }
        )
        (
            far.join(rows.sparkSession.createDataFrame(pairs), "query")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            .write.mode("append")
            .parquet(folder)
        )
    return rows.sparkSession.read.schema(schema).parquet(folder)


def _with_angles(rows: DataFrame, scale: int) -> DataFrame:
    """Integer vectors with their angles to the reference directions."""
    rows = rows.where("label is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "label", "_anchor", "embedding")
    labels = F.xxhash64("label") if rows.schema["label"].dataType.typeName() == "string" else F.col("label").cast("long")
    rows = rows.withColumn("label", labels)
    sample = rows.orderBy("vec_id", "embedding").limit(CHOSEN_AMONG).select("embedding").toArrow().column(0).combine_chunks()
    references = _spread_directions(scaled(complete_rows(sample)[1], scale).astype(float))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, matrix = complete_rows(batch.column("embedding"))
            vectors = scaled(matrix, scale)
            columns = [batch.column(c).take(pa.array(kept)) for c in ("vec_id", "label", "_anchor")]
            yield pa.record_batch(
                [*columns, packed(vectors), packed(angles_between(vectors.astype(float), references))],
                ["vec_id", "label", "is_anchor", "vector", "angles"],
            )

    return stored(rows.mapInArrow(measure, "vec_id long, label long, is_anchor boolean, vector binary, angles binary"), "angles")


def _spread_directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in directions far from each other, each time the one farthest from those chosen before."""
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    chosen: list[int] = []
    nearest = np.full(len(vectors), -np.inf)
    for _ in range(min(REFERENCES, len(vectors))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def angles_between(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit direction; that of a zero vector is 0, where its norm makes any bound 0."""
    width = min(vectors.shape[1], directions.shape[1])
    norms = np.linalg.norm(vectors, axis=1)[:, None]
    cosines = np.divide(vectors[:, :width] @ directions[:, :width].T, norms, out=np.ones((len(vectors), len(directions))), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


class _Rows:
    """Rows of the stored table as arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.id, self.label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        self.vector, self.angles = unpacked(batch.column("vector"), np.int32), unpacked(batch.column("angles"), np.float64)
        self.norm = np.sqrt((self.vector.astype(float) ** 2).sum(axis=1))

    def cells(self, by_label: bool) -> Iterator[np.ndarray]:
        """Rows with like angles (and one label, if asked), in groups of about ``CELL``."""
        near = self.angles.argmin(axis=1) if self.angles.shape[1] else np.zeros(len(self.id), np.int64)
        angle = self.angles[np.arange(len(near)), near] if self.angles.shape[1] else np.zeros(len(near))
        order = np.lexsort((angle, near, self.label) if by_label else (angle, near))
        edges = np.arange(CELL, len(order), CELL)
        if by_label:
            edges = np.union1d(edges, np.flatnonzero(np.diff(self.label[order])) + 1)
        return (cell for cell in np.split(order, edges) if len(cell))


def score_bounds(
    norm: np.ndarray, angles: np.ndarray, cell_norms: np.ndarray, cell_angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that vectors with these norms and angles can have with any row of a cell."""
    low, high = cell_angles.min(axis=0) - ROUNDING, cell_angles.max(axis=0) + ROUNDING
    none = np.zeros(len(norm))
    least_angle = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1, initial=0)
    most_angle = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1, initial=np.pi)
    bounds = []
    for angle, wider in ((most_angle, np.minimum), (least_angle, np.maximum)):
        cosine = np.cos(angle)
        bounds.append(wider(cosine * cell_norms.min(), cosine * cell_norms.max()) * norm + none)
    slack = 1 + ROUNDING * norm * cell_norms.max()
    return bounds[0] - slack, bounds[1] + slack


def _positives(anchors: _Rows, count: int):
    """Arrow function: the task's first rows of each anchor's own label."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.id), count, np.int64)
        for batch in batches:
            rows = _Rows(batch)
            for cell in rows.cells(by_label=True) if batch.num_rows else ():
                same = np.flatnonzero(anchors.label == rows.label[cell[0]])
                _, highest = score_bounds(anchors.norm[same], anchors.angles[same], rows.norm[cell], rows.angles[cell])
                same = same[highest >= best.bar[same]]
                scores = products(anchors.vector[same], rows.vector[cell])
                a, r = np.nonzero((scores >= best.bar[same].astype(scores.dtype)[:, None]) & (anchors.id[same][:, None] != rows.id[cell]))
                best.add(same[a], scores[a, r].astype(np.int64), rows.id[cell[r]])
        yield best.found()

    return find


def _negatives(anchors: _Rows, owner: np.ndarray, lowest: np.ndarray, highest: np.ndarray, count: int):
    """Arrow function: for each window of scores, the task's first rows of other labels than its owner's."""
    # Windows lie in the order of their anchors; some anchors have none.
    first = np.searchsorted(owner, np.arange(len(anchors.id) + 1))
    active = np.flatnonzero(np.diff(first))
    top = np.full(len(anchors.id), np.iinfo(np.int64).min)
    np.maximum.at(top, owner, highest)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(owner), count, np.int64, lowest)
        for batch in batches:
            rows = _Rows(batch)
            for cell in rows.cells(by_label=False) if batch.num_rows and len(active) else ():
                bar = np.minimum.reduceat(best.bar, first[active])
                least, most = score_bounds(anchors.norm[active], anchors.angles[active], rows.norm[cell], rows.angles[cell])
                overlap = (most >= bar) & (least <= top[active])
                some, bar = active[overlap], bar[overlap]
                scores = products(anchors.vector[some], rows.vector[cell])
                a, r = np.nonzero((scores >= bar.astype(scores.dtype)[:, None]) & (scores <= top[some].astype(scores.dtype)[:, None]))
                other = (anchors.label[some[a]] != rows.label[cell[r]]) & (anchors.id[some[a]] != rows.id[cell[r]])
                a, r = a[other], r[other]
                score = scores[a, r].astype(np.int64)
                # Each score is held against all windows of its anchor.
                windows = np.diff(first)[some[a]]
                pair = np.repeat(np.arange(len(a)), windows)
                window = first[some[a]][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(windows) - windows, windows)
                fits = (score[pair] >= best.bar[window]) & (score[pair] <= highest[window])
                if fits.any():
                    best.add(window[fits], score[pair][fits], rows.id[cell[r[pair[fits]]]])
        yield best.found()

    return find
