"""Documents that contain benchmark passages, found by greedy string tiling.

A leaked passage may be cut, interrupted or have its sentences in another order.
Greedy string tiling measures what is left of it: the longest run of words that
document and passage share is marked in both, then the longest among the words
that are still free, and so on while runs have a least length. The share of the
passage's words that end up marked is its coverage.

Shared runs are found as Karp-Rabin does, by comparing hashes of runs of the least
length. Only documents that share such a seed with a passage are tiled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playstar.llm.words import ALPHANUMERIC, Words, stretches

#: Passages are held in blocks of about so many bytes of text; each block is one pass over the documents.
BLOCK_BYTES = 32 << 20
_SIEVE_BITS = 20


@dataclass
class Passages:
    """Seeds of a block of passages, sorted by hash: which passage they are in, and where."""

    ids: list
    n_words: np.ndarray
    hash: np.ndarray
    passage: np.ndarray
    at: np.ndarray
    sieve: np.ndarray  # which leading bits occur among the hashes


def contaminated(docs: DataFrame, passages: DataFrame, run: int = 5, coverage: float = 0.5) -> DataFrame:
    """Which documents hold which passages: ``doc_id, item_id, covered_words, coverage``.

    ``docs`` needs ``doc_id`` and ``text``, ``passages`` needs ``item_id`` and
    ``text``. Words are runs of letters and digits (ASCII, or anything beyond
    it) in lower case, so punctuation, line breaks and capitals don't hide a leak. A row is
    returned where at least the share ``coverage`` of a passage's words lies in
    shared runs of ``run`` words or more.

    Passages of under ``run`` words can't be told from chance and match nothing;
    nor do NULL or empty texts. Repeated documents or passages each give their
    own rows. Without documents or passages there are no rows.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = dict(passages.dtypes)["item_id"]
    out = None
    for block in _blocks(passages, run):
        part = found.mapInArrow(
            _finder(found.sparkSession.sparkContext.broadcast(block), run, coverage, to_arrow_type(passages.schema["item_id"].dataType)),
            f"doc_id long, item_id {kind}, covered_words int, coverage double",
        )
        out = part if out is None else out.union(part)
    return out


def decontaminate(docs: DataFrame, passages: DataFrame, run: int = 5, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the rows that hold a passage (see ``contaminated``); all columns are kept.

    Rows stay where they are: nothing is shuffled.
    """
    for block in _blocks(passages, run):
        docs = docs.mapInArrow(_filter(docs.sparkSession.sparkContext.broadcast(block), run, coverage), docs.schema)
    return docs


def _blocks(passages: DataFrame, run: int) -> Iterator[Passages]:
    """The passages in blocks of bounded size; at least one block."""
    ids, texts, size, any_yet = [], [], 0, False
    for item, text in passages.select("item_id", F.col("text").cast("string")).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield _seeds(ids, texts, run)
            ids, texts, size, any_yet = [], [], 0, True
    if ids or not any_yet:
        yield _seeds(ids, texts, run)


def _seeds(ids: list, texts: list, run: int) -> Passages:
    hashes, passage, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    n_words = np.zeros(len(ids), np.int64)
    for row, stop, words in stretches(pc.utf8_lower(pa.array(texts, pa.large_string())), ALPHANUMERIC):
        grams, first = words.grams(run)
        n_words[row:stop] = np.diff(words.first)
        runs = np.diff(first)
        owner = np.repeat(np.arange(row, stop), runs)
        long_enough = n_words[owner] >= run
        hashes.append(grams[long_enough])
        passage.append(owner[long_enough])
        at.append((np.arange(len(grams)) - np.repeat(first[:-1], runs))[long_enough])
    hashes, passage, at = map(np.concatenate, (hashes, passage, at))
    order = np.argsort(hashes, kind="stable")
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
    return Passages(ids, n_words, hashes[order], passage[order], at[order], sieve)


def covered_words(text_at: np.ndarray, passage_at: np.ndarray, run: int) -> int:
    """Words of a passage that greedy tiling marks, given where runs of ``run`` words start in both.

    Runs that follow each other in both texts make one longer match. The longest
    free match is marked first; ties go to the earliest place in the passage,
    then in the text. A match that is partly marked keeps its free parts.
    """
    order = np.lexsort((passage_at, text_at - passage_at))
    t, p = text_at[order], passage_at[order]
    breaks = np.flatnonzero((np.diff(t - p) != 0) | (np.diff(p) != 1)) + 1
    begins, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(p)]])
    heap = [(-(int(e - b) + run - 1), int(p[b]), int(t[b])) for b, e in zip(begins, ends)]
    heapq.heapify(heap)
    in_text: set[int] = set()
    in_passage: set[int] = set()
    while heap:
        length, at, text = heapq.heappop(heap)
        free, begin = [], None
        for i in range(-length + 1):
            if i < -length and at + i not in in_passage and text + i not in in_text:
                begin = i if begin is None else begin
            elif begin is not None:
                if i - begin >= run:
                    free.append((begin, i))
                begin = None
        if free == [(0, -length)]:
            in_passage.update(range(at, at - length))
            in_text.update(range(text, text - length))
        else:
            for begin, end in free:
                heapq.heappush(heap, (begin - end, at + begin, text + begin))
    return len(in_passage)


def _matches(words: Words, passages: Passages, run: int, coverage: float) -> Iterator[tuple[int, int, int]]:
    """(text, passage, covered words) for each text of a stretch and passage with enough coverage."""
    grams, first = words.grams(run)
    hits = np.flatnonzero(passages.sieve[grams >> np.uint64(64 - _SIEVE_BITS)])
    low = np.searchsorted(passages.hash, grams[hits], "left")
    n = np.searchsorted(passages.hash, grams[hits], "right") - low
    if not n.sum():
        return
    seed = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    place = np.repeat(hits, n)
    text = np.searchsorted(first, place, "right") - 1
    item = passages.passage[seed]
    order = np.lexsort((item, text))
    text, item, place, seed = text[order], item[order], place[order], seed[order]
    breaks = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
    for b, e in zip([0, *breaks], [*breaks, len(text)]):
        size = passages.n_words[item[b]]
        at = passages.at[seed[b:e]]
        if len(np.unique(at)) * run < coverage * size:
            continue
        covered = covered_words(place[b:e] - first[text[b]], at, run)
        if covered >= coverage * size:
            yield int(text[b]), int(item[b]), covered


def _finder(block, run: int, coverage: float, id_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = block.value
        for batch in batches:
            rows, items, covered = [], [], []
            for row, _, words in stretches(pc.utf8_lower(batch.column("text")), ALPHANUMERIC):
                for text, item, n in _matches(words, passages, run, coverage):
                    rows.append(row + text)
                    items.append(item)
                    covered.append(n)
            if rows:
                share = [n / int(passages.n_words[i]) for n, i in zip(covered, items)]
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array([passages.ids[i] for i in items], id_type),
                        pa.array(covered, pa.int32()),
                        pa.array(share, pa.float64()),
                    ],
                    ["doc_id", "item_id", "covered_words", "coverage"],
                )

    return find


def _filter(block, run: int, coverage: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = block.value
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for row, _, words in stretches(pc.utf8_lower(batch.column("text")), ALPHANUMERIC):
                for text, _, _ in _matches(words, passages, run, coverage):
                    clean[row + text] = False
            yield batch.filter(pa.array(clean))

    return keep
