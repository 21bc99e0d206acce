"""Short codes for vectors, learnt and assigned in whole numbers.

A vector is cut into equal parts and each part is replaced by the number of the
nearest entry of that part's codebook. Components are integers, so a dimension
has few different values: their squared differences to all entries are tabulated
once per batch, and the distances of a part are sums of table rows, picked by
each component's place in the dictionary of values. Nothing is rounded, so the
codebooks are the same however the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.vectors import complete_rows, packed, scaled, unpacked
from playstar.session import stored

#: Rows whose distances to all entries are held at once.
ROWS = 1024


def encode_vectors(
    rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``rows`` (``vec_id, embedding, label``) and the codebooks, as [part, entry, position].

    Returns ``vec_id, label, code, error``: ``code`` has a byte per part, ``error`` is the
    squared distance to the entries. Components are first multiplied by ``scale`` and
    rounded down. A codebook starts from the rows with the smallest ids, and each round
    moves its entries to the mean of their rows, rounded down. Ties go to the first entry.

    Rows whose vector is NULL or holds a NULL, NaN or infinity are left out. Shorter
    vectors end in zeros. Repeated rows count each. With fewer rows than ``entries``,
    codebooks are shorter; no rows give no codes. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-max(longest, 1) // parts) * parts

    def to_integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, matrix = complete_rows(batch.column("vector"), width)
            kept = pa.array(kept)
            columns = [batch.column("vec_id").take(kept), batch.column("label").take(kept), packed(scaled(matrix, scale))]
            yield pa.record_batch(columns, ["vec_id", "label", "vector"])

    kind = rows.schema["label"].dataType.simpleString()
    integers = stored(rows.mapInArrow(to_integers, f"vec_id long, label {kind}, vector binary"), "integer-vectors")
    first = integers.orderBy("vec_id", "vector").limit(entries).toArrow().column("vector").combine_chunks()
    books = unpacked(first, np.int32).reshape(len(first), parts, width // parts).transpose(1, 0, 2).astype(np.int64)
    for _ in range(rounds if len(first) else 0):
        books = _moved(integers, books)
    coded = integers.mapInArrow(_coder(books), f"vec_id long, label {kind}, code binary, error long")
    return stored(coded, "vector-codes"), books


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``part``, and the squared distance to it."""
    widest = int(np.abs(part).max(initial=0)) + int(np.abs(book).max(initial=0))
    kind = np.int32 if widest**2 * part.shape[1] < 1 << 31 else np.int64
    tables, places = [], []
    for values, entry in zip(np.ascontiguousarray(part.T), book.T):
        known, place = _dictionary(values)
        tables.append(((known[:, None] - entry) ** 2).astype(kind))
        places.append(place)
    nearest, error = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    total, picked = (np.empty((ROWS, len(book)), kind) for _ in range(2))
    for at in range(0, len(part), ROWS):
        n = min(ROWS, len(part) - at)
        total[:n] = 0
        for table, place in zip(tables, places):
            np.take(table, place[at : at + n], axis=0, out=picked[:n], mode="clip")
            total[:n] += picked[:n]
        nearest[at : at + n] = total[:n].argmin(axis=1)
        error[at : at + n] = total[np.arange(n), nearest[at : at + n]]
    return nearest, error


def _dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place of each value among them."""
    low = int(values.min(initial=0))
    reach = int(values.max(initial=0)) - low + 1
    if reach > 8 * len(values):
        known, place = np.unique(values, return_inverse=True)
        return known.astype(np.int64), place
    seen = np.zeros(reach, bool)
    seen[values - low] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[values - low]


def _assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its integers, nearest entries and squared distances."""
    matrix = unpacked(batch.column("vector"), np.int32)
    for book, part in zip(books, np.split(matrix, len(books), axis=1)):
        yield part, *nearest_entries(part, book)


def _moved(integers: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round. Tasks send sums per entry, whose number is fixed."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the rows of an entry.
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for p, (part, nearest, _) in enumerate(_assigned(batch, books) if batch.num_rows else ()):
                total[p, :, width] += np.bincount(nearest, minlength=entries)
                for d in range(width):
                    # Sums of a batch are whole numbers below 2^53, which doubles hold exactly.
                    total[p, :, d] += np.bincount(nearest, part[:, d], entries).astype(np.int64)
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": slots, "total": total.ravel()[slots]})

    found = integers.mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((parts, entries, width + 1), np.int64)
    total.ravel()[found["slot"].to_numpy()] = found["total"].to_numpy()
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def _coder(books: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, error = zip(*_assigned(batch, books))
                columns = [packed(np.stack(nearest, axis=1).astype(np.uint8)), pa.array(sum(error))]
                yield pa.record_batch(
                    [batch.column("vec_id"), batch.column("label"), *columns], ["vec_id", "label", "code", "error"]
                )

    return code
