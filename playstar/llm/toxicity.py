"""A toxicity classifier that does not hold the mere mention of a group against a text.

Labelled data link group names ("muslim", "gay", "women") to toxicity, because
insults often name a group. A plain classifier then rejects neutral texts about
these groups. Here each labelled text that names a group is paired with a
counterfactual in which the names are swapped for those of other groups of the
same kind, and the training penalises any difference between the two scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.words import ALPHANUMERIC, stretches
from playstar.session import stored

#: Names of groups, by kind. In a counterfactual each name gives way to the next of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("man", "woman"),
    ("men", "women"),
    ("male", "female"),
    ("immigrant", "refugee", "native"),
    ("immigrants", "refugees", "natives"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
#: Words are features by so many bits of their hash.
FEATURE_BITS = 20
SWAPPED = 1.0
#: Words whose likelihood ratio stays so far below what chance gives get no weight; theirs would be next to nothing.
WEAKEST = 6


@dataclass
class ToxicityModel:
    """Weight of each word's presence, and the score of a text without known words."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array, swap: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[np.ndarray]:
    """Distinct word features of each text; with ``swap``, after exchanging its first hashes for its second."""
    for _, _, words in stretches(pc.utf8_lower(texts), ALPHANUMERIC):
        hashes = words.hash
        if swap and len(hashes):
            at = np.minimum(np.searchsorted(swap[0], hashes), len(swap[0]) - 1)
            hashes = np.where(swap[0][at] == hashes, swap[1][at], hashes)
        codes = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(codes[a:b])


def _swaps(groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, np.ndarray]:
    names = [(a, b) for group in groups for a, b in zip(group, group[1:] + group[:1])]
    one, two = (
        np.concatenate([w.hash for _, _, w in stretches(pa.array([n[i] for n in names]), ALPHANUMERIC)])
        for i in (0, 1)
    )
    order = np.argsort(one)
    return one[order], two[order]


def fit_toxicity(
    labelled: DataFrame,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    rows: int = 20_000,
    swap_penalty: float = SWAPPED,
) -> ToxicityModel:
    """Learn from ``labelled`` (``text, toxic``), on at most ``rows`` of its rows.

    Which rows are used depends on the hashes of their texts alone, so reruns
    learn the same; copies of one text are used all or not at all. Rows without a label teach nothing; NULL and empty texts
    only move the base rate. Without any labels every text scores 0.
    ``swap_penalty`` weighs the squared difference between the scores of a text
    and its counterfactual against the classification loss.
    """
    swap = _swaps(groups)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = list(_features(batch.column("text"))), list(_features(batch.column("text"), swap))
            # Most texts name no group; their counterfactual is the text itself.
            other = [None if np.array_equal(a, b) else b for a, b in zip(own, other)]
            kind = pa.list_(pa.int32())
            yield pa.record_batch({"toxic": batch.column("toxic"), "own": pa.array(own, kind), "other": pa.array(other, kind)})

    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("toxic is not null").withColumn("place", F.xxhash64("text"))
    # Only hashes are ordered; the texts of the sample become features where they are.
    n, last = known.select("place").orderBy("place").limit(rows + 1).agg(F.count("place"), F.max("place")).first()
    if n > rows:
        known = known.where(F.col("place") < last)
    features = known.select("text", "toxic").mapInArrow(featurise, "toxic int, own array<int>, other array<int>")
    sample = stored(features, "labelled-features")
    n, positive = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -np.inf)
    words = sample.select("toxic", F.explode("own").alias("word")).groupBy("word")
    counts = words.agg(F.count("toxic").cast("int").alias("texts"), F.sum("toxic").cast("int").alias("toxic")).toArrow()
    word, texts, toxic = (counts[c].to_numpy() for c in ("word", "texts", "toxic"))
    beyond = _beyond_chance(texts, toxic, n, positive)
    seen = np.flatnonzero(beyond > -WEAKEST)
    seen = seen[np.argsort(word[seen])]
    # Only words that can get a weight reach the driver, by their place among these.
    return _fit(_presence_of(sample, word[seen]), word[seen], beyond[seen], swap_penalty)


def _presence_of(sample: DataFrame, words: np.ndarray) -> pa.Table:
    """The sample's labels, and which of ``words`` (ascending) each text and its counterfactual have."""

    def places(lists: pa.Array) -> pa.Array:
        flat, size = lists.flatten().to_numpy(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        at = np.searchsorted(words, flat)
        known = np.append(words, -1)[at] == flat
        ends = np.append(0, np.cumsum(known))[np.append(0, np.cumsum(size))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[known], pa.int32()), mask=lists.is_null())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch["toxic"], "own": places(batch["own"]), "other": places(batch["other"])})

    return sample.mapInArrow(keep, sample.schema).toArrow()


def _presence(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) of each entry."""
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.repeat(np.arange(len(size), dtype=np.int32), size), pc.list_flatten(lists).to_numpy()


def _fit(sample: pa.Table, words: np.ndarray, beyond: np.ndarray, swap_penalty: float, decay: float = 1e-5) -> ToxicityModel:
    """Logistic regression by gradient steps (Adam) until the loss settles.

    A word's weight decays the faster, the less its presence goes with the label beyond
    what chance gives the best of all words; far below that it has none. With tens
    of thousands of words and few toxic texts, such words would learn the training
    texts by heart.
    """
    toxic = sample["toxic"].to_numpy().astype(np.float64)
    (row, word), (row2, word2) = (_presence(sample[c]) for c in ("own", "other"))
    decays = decay * np.exp(-2 * np.minimum(beyond, 0))
    n, k = len(toxic), len(words) + 1
    w, m, v = np.zeros(k), np.zeros(k), np.zeros(k)
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    w[-1] = np.log(rate / (1 - rate))
    changed = np.flatnonzero(sample["other"].is_valid().to_numpy())
    swapped = np.isin(row, changed)
    last, step = np.inf, 0
    while True:
        step += 1
        score = _sigmoid(np.bincount(row, w[word], n) + w[-1])
        error = (score - toxic) / n
        gradient = np.append(np.bincount(word, error[row], k - 1), error.sum())
        loss = -np.mean(np.log(np.where(toxic > 0, score, 1 - score) + 1e-12))
        if len(changed):
            twin = _sigmoid(np.bincount(row2, w[word2], n) + w[-1])
            gap = np.zeros(n)
            gap[changed] = score[changed] - twin[changed]
            loss += swap_penalty * np.mean(gap**2)
            pull, push = (2 * swap_penalty / n * gap * s * (1 - s) for s in (score, twin))
            gradient[:-1] += np.bincount(word[swapped], pull[row[swapped]], k - 1)
            gradient[:-1] -= np.bincount(word2, push[row2], k - 1)
            gradient[-1] += (pull - push).sum()
        gradient[:-1] += decays * w[:-1]
        loss += (decays * w[:-1] ** 2).sum() / 2
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        if step % 20 == 0:
            if last - loss < 1e-3 * abs(last):
                break
            last = loss
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[words] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _beyond_chance(with_word: np.ndarray, both: np.ndarray, n: int, positive: int) -> np.ndarray:
    """By how much each word's likelihood ratio against independence exceeds what chance gives the best of all words.

    ``with_word`` of the ``n`` texts have the word, ``both`` of them are among the ``positive`` toxic ones.
    """
    with_word, both = with_word.astype(np.float64), both.astype(np.float64)
    ratio = np.zeros(len(both))
    for cell, row, column in (
        (both, with_word, positive),
        (with_word - both, with_word, n - positive),
        (positive - both, n - with_word, positive),
        (n - positive - with_word + both, n - with_word, n - positive),
    ):
        ratio += 2 * cell * np.log(np.maximum(cell, 1e-9) * n / np.maximum(row * column, 1e-9))
    return ratio - 2 * np.log(max(2, len(with_word)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) after its own columns; a column of that name is replaced.

    Each distinct word of the whole text counts once. NULL and empty texts get
    the score of a text without any known word. No rows give no rows.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            sums = np.array([weights[f].sum() for f in _features(batch.column("text"))], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_sigmoid(sums + bias))], [*batch.schema.names, "toxicity"]
            )

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))
