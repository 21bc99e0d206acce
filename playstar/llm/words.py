"""Words of whole Arrow batches at once, as positions and 64-bit hashes.

Every word class used here is delimited by ASCII bytes, so UTF-8 text can be cut
on its bytes. A batch is cut into stretches of about a megabyte that hold whole
texts, which keeps the working memory small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words that are anything but blank: every byte outside 0x09-0x0D and 0x20.
VISIBLE = ~(((_BYTES >= 0x09) & (_BYTES <= 0x0D)) | (_BYTES == 0x20))
#: Bytes of words that are ASCII digits, lower-case ASCII letters or beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

# A word's hash is a polynomial in an odd base over one random value per byte. The base has an inverse
# modulo 2^64, so running sums over a stretch give the hash of any span in it.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        size = max(n, 2 * STRETCH_BYTES)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size == 2 * STRETCH_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts. Text i has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, lower-cased where asked
    texts: np.ndarray  # byte offsets of the texts, one more than there are texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # uint64 hash of each word
    first: np.ndarray  # index of each text's first word, one more than there are texts
    sums: np.ndarray  # running hash sums over the bytes

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``start`` up to ``end``; equal bytes have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * _powers_of(_INVERSE, len(self.data) + 1)[start])

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words, and the index of each text's first one (with the end).

        A text with fewer than k words, but at least one, has its whole word
        sequence as its only run.
        """
        counts = np.diff(self.first)
        runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        last = np.repeat(self.first[1:], runs)
        total = np.zeros(first[-1], np.uint64)
        for j in range(k):
            # Missing words of short texts count as the hash 0.
            inside = at + j < last
            word = np.where(inside, self.hash[np.minimum(at + j, len(self.hash) - 1)], np.uint64(0)) if len(at) else total
            total = mix(total + word + np.uint64(j + 1))
        return total, first


def stretches(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """Cut a string array into words; yields (first row, row after the last, words) for each stretch of texts.

    NULL texts have no words. ``word_bytes`` says for each byte whether it
    belongs to words; ``lower`` folds A-Z first.
    """
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + STRETCH_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = data[offsets[row] : offsets[stop]]
        yield row, stop, _cut(LOWER[part] if lower else part, offsets[row : stop + 1] - offsets[row], word_bytes)
        row = stop


def _cut(data: np.ndarray, texts: np.ndarray, word_bytes: np.ndarray) -> Words:
    n = len(data)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[texts] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers_of(_BASE, n), out=sums[1:])
    words = Words(data, texts, start, end, start, np.searchsorted(start, texts), sums)
    words.hash = words.span_hash(start, end)
    return words
