"""Quality rules for documents: fixed limits, then robust outliers among documents of the same kind.

What is normal differs by language and source. So each language and source has its
own centre and covariance of the statistics, estimated by the minimum covariance
determinant: only the three quarters of its documents that lie closest together
count, which keeps junk from making itself look normal. The fewer documents there
are, the more the covariance leans on that of the whole language. Documents far from
the centre in this metric (the Mahalanobis distance) are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.words import VISIBLE, Words, stretches
from playstar.session import stored

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Spread of each transformed statistic by which the first step tells what lies close to the median.
FIRST_SPREAD = (0.5, 0.1, 0.05, 0.1, 0.1)
#: Least standard deviation of each. Most groups have no symbols and repetitions at all in their closest documents;
#: one symbol or one repeated line of three words in a text of 150 words is still no reason to reject it.
LEAST_SPREAD = (0.01, 0.01, 0.02, 0.05, 0.075)
SIZE = len(LEAST_SPREAD)
#: Squared distance beyond which a document is rejected: one in 1,000 normal vectors of five statistics lies there.
FARTHEST = 20.5
#: A group's covariance counts by its rows, that of its language as much as so many rows.
PRIOR_ROWS = 30


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long) of the whole ``text``.

    Words are runs of anything but blanks. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words that lie in a run of
    three words which the text has at least twice. NULL and empty texts have zeros.
    Columns with these names are replaced; nothing is shuffled.
    """
    docs = docs.drop(*STATISTICS).withColumn("text", F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(words) for _, _, words in stretches(batch.column("text"), VISIBLE, lower=False)]
            values = np.concatenate([*parts, np.zeros((0, SIZE), np.int64)]).T
            columns = [pa.array(np.ascontiguousarray(v), pa.int64()) for v in values]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *STATISTICS])

    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, *(T.StructField(s, T.LongType()) for s in STATISTICS)]))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[bounds])


def _measure(words: Words) -> np.ndarray:
    """One row of statistics for each text."""
    texts, n = words.texts, len(words.texts) - 1
    # Each character has one byte that doesn't continue another; blanks are single bytes.
    chars = _sums((words.data & 0xC0) != 0x80, texts) - _sums(~VISIBLE[words.data], texts)

    # A line begins with its text or after a line break, and ends before the next break or with its text.
    breaks = np.flatnonzero(words.data == 10)
    owner = np.searchsorted(texts, breaks, "right") - 1
    begin = np.concatenate([texts[:-1], breaks + 1])
    owner = np.concatenate([np.arange(n), owner])
    order = np.lexsort((begin, owner))
    begin, owner = begin[order], owner[order]
    end = np.where(np.append(owner[1:] == owner[:-1], False), np.append(begin[1:], 0) - 1, texts[owner + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end, owner = begin[filled], end[filled], owner[filled]
    repeated = np.ones(len(begin), bool)
    repeated[np.unique(_within(owner, words.span_hash(begin, end)), return_index=True)[1]] = False
    dup_lines = np.bincount(owner[repeated], minlength=n)

    marked = np.zeros(len(words.start) + 2, bool)
    grams, first = words.grams(3)
    owner = np.repeat(np.arange(n), np.diff(first))
    at = np.arange(len(grams)) - first[owner] + words.first[owner]
    whole = np.diff(words.first)[owner] >= 3
    _, place, count = np.unique(_within(owner[whole], grams[whole]), return_inverse=True, return_counts=True)
    often = at[whole][count[place] > 1]
    for i in range(3):
        marked[often + i] = True
    return np.stack(
        [
            np.diff(words.first), chars, _sums(_SYMBOL[words.data], texts), dup_lines,
            _sums(marked[:-2], words.first),
        ],
        axis=1,
    )


def _within(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes that are only equal for equal values of the same text."""
    return value ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def judge_quality(measured: DataFrame, least_words: int = 50, most_repeated: int = 50, farthest: float = FARTHEST) -> DataFrame:
    """``measured`` with ``base_failed, distance, kept``; it comes from ``text_statistics`` and has ``lang`` and ``source``.

    ``base_failed`` is true for under ``least_words`` words or more than
    ``most_repeated`` percent repeated words. All others are compared with those
    of their language and source: ``distance`` is the squared Mahalanobis
    distance, and rows beyond ``farthest`` aren't kept. Each language and source
    has its own estimate, however few its rows. NULL is a language or source of its
    own. Repeated rows count each time. No rows give no rows.
    """
    n = F.greatest("n_words", F.lit(1))
    vector = [
        F.log(n),
        F.log(F.greatest("word_chars", F.lit(1)) / n),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / n),
        F.sqrt(F.col("n_repeat_words") / n),
    ]
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    own = measured.drop("base_failed", "distance", "kept")
    group = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    rows = stored(
        own.withColumns({"base_failed": failed, "_group": group} | {f"_x{i}": x for i, x in enumerate(vector)}), "quality"
    )
    estimates = _minimum_determinant(rows.where("not base_failed").select("_group", "lang", *(f"_x{i}" for i in range(SIZE))))
    return (
        rows.join(estimates, "_group", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest))
        .select(*own.columns, "base_failed", "distance", "kept")
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of _x0, _x1, ... from ``_centre`` under ``_inverse`` (row by row)."""
    gap = [F.col(f"_x{i}") - F.col("_centre")[i] for i in range(SIZE)]
    return sum(gap[i] * gap[j] * F.col("_inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def _minimum_determinant(rows: DataFrame, share: float = 0.75) -> DataFrame:
    """Centre and inverse covariance of each group: ``_group, _centre, _inverse``; ``rows`` also has the group's ``lang``.

    From the medians on, each step takes the ``share`` of a group's rows that
    lie closest to its last estimate and estimates anew from these alone. An
    estimate is replaced while that lowers the determinant of the covariance by
    more than a hundredth, so steps come to an end. A step is one aggregation:
    moments are summed up by group and distance class (a twentieth of a logarithm
    wide), so no group is sorted or gathered. The driver receives 21 sums a group.
    """
    middle = rows.groupBy("_group").agg(
        F.any_value("lang").alias("lang"),
        F.count(F.lit(1)).alias("n"),
        *(F.percentile_approx(f"_x{i}", 0.5, 1000).alias(f"m{i}") for i in range(SIZE)),
    )
    middle = middle.toPandas()
    names, sizes = middle["_group"].tolist(), middle["n"].to_numpy(float)
    languages = middle.groupby("lang", dropna=False).ngroup().to_numpy()
    centres = middle[[f"m{i}" for i in range(SIZE)]].to_numpy(float)
    inverses = np.tile(np.diag(1 / np.square(FIRST_SPREAD)), (len(names), 1, 1))
    log_dets = np.full(len(names), np.inf)
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    sums = [F.col(f"_x{i}") for i in range(SIZE)] + [F.col(f"_x{i}") * F.col(f"_x{j}") for i, j in pairs]
    columns = [f"s{k}" for k in range(len(sums))]
    by_group = Window.partitionBy("_group")
    nearer = by_group.orderBy("near").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        estimates = rows.sparkSession.createDataFrame(
            [(n, c.tolist(), v.ravel().tolist()) for n, c, v in zip(names, centres, inverses)],
            "_group string, _centre array<double>, _inverse array<double>",
        )
        if not names:
            return estimates
        moments = (
            rows.join(estimates, "_group")
            .withColumn("near", F.floor(20 * F.log(_distance() + 1e-3)))
            .groupBy("_group", "near")
            .agg(F.count(F.lit(1)).alias("n"), *(F.sum(x).alias(c) for x, c in zip(sums, columns)))
            .withColumn("taken", F.coalesce(F.sum("n").over(nearer), F.lit(0)) < share * F.sum("n").over(by_group))
            .where("taken")
            .groupBy("_group")
            .agg(*(F.sum(c).alias(c) for c in ["n", *columns]))
            .toPandas()
            .set_index("_group")
            .reindex(names)
            .to_numpy(float)
        )
        means = moments[:, 1:] / moments[:, :1]
        covariance = np.zeros_like(inverses)
        for k, (i, j) in enumerate(pairs):
            covariance[:, i, j] = covariance[:, j, i] = means[:, SIZE + k] - means[:, i] * means[:, j]
        # The closest three quarters of normal rows understate their spread; this makes up for it in five dimensions.
        covariance = _leaning(covariance * 1.45, sizes, languages) + np.diag(np.square(LEAST_SPREAD))
        now = np.linalg.slogdet(covariance)[1]
        fell = now < log_dets - 0.01
        if not fell.any():
            return estimates
        centres[fell], inverses[fell], log_dets[fell] = means[fell, :SIZE], np.linalg.inv(covariance[fell]), now[fell]


def _leaning(covariance: np.ndarray, sizes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Each group's covariance, drawn towards its language's, and that towards the one of all languages.

    A language's covariance is the mean within its groups by their ``sizes``, so what
    sets its sources apart doesn't widen it.
    """
    weighted = covariance * sizes[:, None, None]
    total = np.zeros((languages.max() + 1, SIZE, SIZE))
    np.add.at(total, languages, weighted)
    rows = np.bincount(languages, sizes)[:, None, None]
    language = (total + PRIOR_ROWS * weighted.sum(axis=0) / sizes.sum()) / (rows + PRIOR_ROWS)
    return (weighted + PRIOR_ROWS * language[languages]) / (sizes[:, None, None] + PRIOR_ROWS)
