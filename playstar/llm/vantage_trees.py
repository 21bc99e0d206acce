"""Nearest neighbours by inner product, through vantage-point trees.

Every shard of rows, an Arrow batch, is cut into leaves: a row is chosen as vantage
point, the nearer half of the others goes to one side and the farther half to the other,
until few rows are left. A leaf knows how far its rows lie from the vantage points
above it, so by the triangle inequality a query knows how near a leaf can be. Each
query looks into its most promising leaf first and then into all that may still
hold something nearer than its current answers.

The triangle inequality needs distances. Rows get one more component, which
brings them all to the length of the longest; on that sphere the nearest row is the one
with the largest inner product.

Trees take a small part of the time that their search takes, so they aren't stored: a
task builds the tree of a shard when it reads the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.vectors import Best, complete_rows, first_rows, query_blocks
from playstar.session import fresh_dir

#: Rows of a leaf, at most.
LEAF = 512
#: Queries searched at once; a block takes a few megabytes.
BLOCK = 8192
#: Relative error of sums and roots of doubles, generously.
ROUNDING = 1e-9


def nearest_rows(rows: DataFrame, is_query: Column, count: int = 20, factor: float = 1.0, block: int = BLOCK) -> DataFrame:
    """For each query among ``rows`` (``vec_id, embedding``), the other rows with the largest inner products.

    Returns ``query_id, rank, vec_id, score``, at most ``count`` rows a query, ties by
    smaller id. A leaf is skipped when ``factor`` times its least distance exceeds the
    distance of the worst answer so far: 1 gives exact answers, more is faster and may miss some.

    Vectors that are NULL, all zeros, or hold a NULL, NaN or infinity take no part.
    Shorter vectors end in zeros. A repeated row counts as often as it occurs, but no row
    with the query's own id is an answer. No rows give no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("_query"))
    folder, schema = fresh_dir(spark, "nearest-rows"), "query_id long, rank int, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(folder)
    for queries in query_blocks(rows.where("_query").select("vec_id", "embedding"), block):
        ids, vectors = _usable(queries.column("vec_id").combine_chunks(), queries.column("embedding").combine_chunks())
        if len(ids):
            found = rows.select("vec_id", "embedding").mapInArrow(
                _searcher(ids, vectors, count, factor), "query long, query_id long, id long, score double"
            )
            found = first_rows(found, count).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
            found.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _usable(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    kept, matrix = complete_rows(vectors)
    some = matrix.any(axis=1)
    return ids.to_numpy(zero_copy_only=False)[kept[some]], matrix[some]


class VantageTree:
    """The leaves of one shard, with the range of distances from each leaf to the vantage points above it."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors**2).sum(axis=1)
        self.reach = float(np.sqrt(norms.max(initial=0)))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.reach**2 - norms, 0))])
        self.vantage: list[int] = []
        self.leaves: list[np.ndarray] = []
        self.ranges: list[list[tuple[int, float, float]]] = []
        self._split(np.arange(len(vectors)), [])

    def _split(self, rows: np.ndarray, above: list[tuple[int, float, float]]) -> None:
        if len(rows) <= LEAF:
            self.leaves.append(rows)
            self.ranges.append(above)
            return
        node = len(self.vantage)
        self.vantage.append(int(rows[0]))
        apart = np.sqrt(np.maximum(2 * self.reach**2 - 2 * self.points[rows] @ self.points[rows[0]], 0))
        order = np.argsort(apart, kind="stable")
        for half in np.array_split(order, 2):
            self._split(rows[half], [*above, (node, apart[half[0]], apart[half[-1]])])

    def least_distances(self, directions: np.ndarray) -> np.ndarray:
        """How near each leaf can be to each query, given as a unit vector and taken at the rows' own length."""
        vantage = self.points[self.vantage, : directions.shape[1]]
        apart = np.sqrt(np.maximum(2 * self.reach**2 - 2 * self.reach * directions[:, : vantage.shape[1]] @ vantage.T, 0))
        least = np.zeros((len(directions), len(self.leaves)))
        for leaf, ranges in enumerate(self.ranges):
            for node, low, high in ranges:
                np.maximum(least[:, leaf], low - apart[:, node], out=least[:, leaf])
                np.maximum(least[:, leaf], apart[:, node] - high, out=least[:, leaf])
        return least


def _searcher(query_ids: np.ndarray, queries: np.ndarray, count: int, factor: float):
    """Arrow function: the task's best rows for each query."""
    norms = np.linalg.norm(queries, axis=1)
    directions = queries / norms[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), count, np.float64)

        def look(asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray, fresh: bool) -> None:
            width = min(queries.shape[1], vectors.shape[1])
            scores = queries[asking, :width] @ vectors[:, :width].T
            bar = best.bar[asking]
            if fresh and len(ids) > count + 1:
                # One more than needed, as the query itself may be among them.
                bar = np.maximum(bar, np.partition(scores, -count - 1, axis=1)[:, -count - 1])
            slack = ROUNDING * norms[asking] * reach
            q, r = np.nonzero(scores >= (bar - slack)[:, None])
            other = query_ids[asking[q]] != ids[r]
            q, r = asking[q[other]], r[other]
            # Summed pair by pair, equal vectors get equal scores wherever they stand.
            best.add(q, (queries[q, :width] * vectors[r, :width]).sum(axis=1), ids[r])

        for batch in batches:
            ids, vectors = _usable(batch.column("vec_id"), batch.column("embedding"))
            if not len(ids):
                continue
            tree = VantageTree(vectors)
            reach = tree.reach
            least = tree.least_distances(directions)
            home = least.argmin(axis=1)
            for leaf, rows in enumerate(tree.leaves):
                look(np.flatnonzero(home == leaf), ids[rows], vectors[rows], fresh=True)
            for leaf, rows in enumerate(tree.leaves):
                worst = 2 * reach**2 - 2 * reach * best.bar / norms + ROUNDING * reach**2
                asking = np.flatnonzero((home != leaf) & ((factor * least[:, leaf]) ** 2 <= worst))
                look(asking, ids[rows], vectors[rows], fresh=False)
        found = best.found()
        yield found.append_column("query_id", pa.array(query_ids[found.column("query").to_numpy()])).select(
            ["query", "query_id", "id", "score"]
        )

    return search
