"""Vectors of whole Arrow batches as matrices, and the best rows per query over many batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import stored

#: Integers stay within this bound, so that sums of their squares fit a long.
LARGEST = 1 << 27


def complete_rows(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and matrix of the vectors that are neither NULL nor hold a NULL, NaN or infinity.

    Vectors shorter than ``width`` (by default the longest of the batch) end in zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    row = np.repeat(np.arange(len(vectors)), lengths)
    whole = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    whole[row[~np.isfinite(values)]] = False
    if (lengths == width).all():
        matrix = values.reshape(len(vectors), width)
    else:
        matrix = np.zeros((len(vectors), width))
        matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return np.flatnonzero(whole), matrix[whole]


def scaled(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down to an integer of at most ``LARGEST``."""
    return np.clip(np.floor(matrix * scale), -LARGEST, LARGEST).astype(np.int32)


def packed(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    size = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * size
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    """The matrix that ``packed`` turned into ``column``; shorter rows end in zeros."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    sizes = np.diff(offsets)
    if len(sizes) and (sizes == sizes[0]).all():
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        return data.view(dtype).reshape(len(column), sizes[0] // np.dtype(dtype).itemsize)
    matrix = np.zeros((len(column), sizes.max(initial=0) // np.dtype(dtype).itemsize), dtype)
    for row, value in zip(matrix, column.to_pylist()):
        row[: len(value) // row.itemsize] = np.frombuffer(value, dtype)
    return matrix


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in the fastest number type that holds every partial sum."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.abs(a).max(initial=0) * float(np.abs(b).sum(axis=1, dtype=np.int64).max(initial=0))
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class Best:
    """The first ``count`` rows of each query by falling score, ties by smaller id, over any number of batches."""

    def __init__(self, queries: int, count: int, dtype: type, lowest: np.ndarray | None = None):
        self.none = -np.inf if np.issubdtype(dtype, np.floating) else np.iinfo(dtype).min
        self.score = np.full((queries, count), self.none, dtype)
        self.id = np.zeros((queries, count), np.int64)
        #: No row below this score can be among the first.
        self.bar = np.full(queries, self.none, dtype) if lowest is None else lowest.astype(dtype)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        count = self.score.shape[1]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, count), query])
        score = np.concatenate([self.score[touched].ravel(), score.astype(self.score.dtype)])
        ids = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((-ids, score, query))[::-1]
        query = query[order][::-1]
        first = len(query) - np.searchsorted(query, touched, "right")
        chosen = order[first[:, None] + np.arange(count)]
        self.score[touched], self.id[touched] = score[chosen], ids[chosen]
        self.bar[touched] = np.maximum(self.bar[touched], self.score[touched, -1])

    def found(self) -> pa.RecordBatch:
        """All rows held: ``query, id, score``."""
        query, place = np.nonzero(self.score != self.none)
        return pa.record_batch({"query": query, "id": self.id[query, place], "score": self.score[query, place]})


def first_rows(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each query among those that all tasks found, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def query_blocks(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    """``queries`` in blocks of about ``size`` rows, each small enough to broadcast."""
    queries = stored(queries, "queries")
    blocks = -(-queries.count() // size)
    if blocks == 1:
        yield queries.toArrow()
    elif blocks:
        dealt = stored(
            queries.repartitionByRange(blocks, queries.columns[0]).withColumn("_block", F.spark_partition_id()), "query-blocks"
        )
        for block in range(blocks):
            yield dealt.where(F.col("_block") == block).drop("_block").toArrow()
