"""Languages of documents, as mixtures fitted by expectation-maximisation.

A document is a mixture of languages: each word comes from one of them, and its
likelihood under a language is that of its letter runs. Expectation-maximisation
estimates the shares. More languages always fit better, so a set of languages is
kept only where its likelihood outweighs a penalty for each language added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.words import LOWER, Words, stretches

#: Letter runs are told apart by so many bits of their hash.
GRAM_BITS = 16
UNKNOWN = "und"
#: Bytes of words: ASCII letters and anything beyond ASCII.
LETTERS = np.array([97 <= LOWER[b] <= 122 or b >= 128 for b in range(256)])
_ASCII_LETTER = np.array([97 <= LOWER[b] <= 122 for b in range(256)])


@dataclass
class LanguageModel:
    """Log-likelihood of each letter run (columns) under each language (rows)."""

    languages: list[str]
    log_p: np.ndarray


def _gram_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of three bytes of all words, one word after the other, and each word's first.

    A word is padded with one blank on either side, so that it has as many runs as bytes.
    """
    size = words.end - words.start
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(words.start - first, size)
    data = words.data.astype(np.uint32)
    middle = data[at]
    before, after = np.zeros_like(middle), np.zeros_like(middle)
    before[1:], after[:-1] = middle[:-1], middle[1:]
    before[first] = 32
    after[first + size - 1] = 32
    code = (before << 16 | middle << 8 | after) * np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - GRAM_BITS), first


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Letter-run likelihoods per language over every row of ``labelled`` (``text, lang``).

    Rows without a language teach nothing. Tasks count their own rows and Spark
    adds the counts; what reaches the driver is at most 2^16 counts a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for row, stop, words in stretches(batch.column("text"), LETTERS):
                if not len(words.start):
                    continue
                codes, first = _gram_codes(words)
                size = np.diff(np.append(first, len(codes))[words.first])
                for lang in set(langs[row:stop]):
                    own = codes[np.repeat(langs[row:stop] == lang, size)]
                    counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=1 << GRAM_BITS)
        for lang, n in counts.items():
            code = np.flatnonzero(n)
            yield pa.record_batch(
                {"lang": pa.array([lang] * len(code), pa.string()), "code": code.astype(np.int32), "n": n[code]}
            )

    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = (
        known.where("lang is not null")
        .mapInArrow(count, "lang string, code int, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(languages)), smoothing)
    table[counts["code"], np.searchsorted(languages, counts["lang"].to_numpy(str))] += counts["n"]
    return LanguageModel(languages, np.ascontiguousarray(np.log(table / table.sum(axis=0)).T, np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 3.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``languages``, ``score`` and ``fit`` after its own columns.

    ``languages`` holds the document's languages by falling share of its words,
    ``lang_pred`` the first and ``score`` its share (0 to 1). A further language
    must raise the log-likelihood by ``penalty`` times the log of the number of
    words. Ties go to the language that sorts first. ``fit`` is the log-likelihood
    of a letter run under these languages, above that where all runs are equally
    likely: below 0, the text is in none of the languages learnt.

    NULL texts and texts without a letter are ``und`` with score and fit 0, as is
    everything if the model has learnt no language. Columns of ``docs`` named
    like the new ones are replaced. No rows give no rows.
    """
    added = ["lang_pred", "languages", "score", "fit"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            sets: list[list[str]] = []
            score: list[float] = []
            fit: list[float] = []
            for row, stop, words in stretches(texts, LETTERS):
                for i, (shares, likelihood) in enumerate(zip(*_mixtures(words, model, penalty))):
                    lettered = _has_letter(words.data[words.texts[i] : words.texts[i + 1]])
                    best = sorted(shares, key=lambda k: -shares[k]) if lettered else []
                    sets.append([model.languages[k] for k in best])
                    score.append(min(1.0, float(shares[best[0]])) if best else 0.0)
                    fit.append(float(likelihood) + GRAM_BITS * float(np.log(2)) if best else 0.0)
            columns = [
                pa.array([s[0] if s else UNKNOWN for s in sets], pa.string()),
                pa.array(sets, pa.list_(pa.string())),
                pa.array(score, pa.float64()),
                pa.array(fit, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    new = T.StructType().add("lang_pred", "string").add("languages", T.ArrayType(T.StringType())).add("score", "double")
    new = new.add("fit", "double")
    schema = T.StructType([*docs.schema.fields, *new.fields])
    return docs.mapInArrow(identify, schema)


def _has_letter(data: np.ndarray) -> bool:
    return bool(_ASCII_LETTER[data].any()) or any(c.isalpha() for c in data.tobytes().decode("utf-8", "ignore"))


def _mixtures(words: Words, model: LanguageModel, penalty: float) -> tuple[list[dict[int, float]], np.ndarray]:
    """Language shares of each text, empty for a text without words, and the mean log-likelihood of its letter runs."""
    n = np.diff(words.first)
    out: list[dict[int, float]] = [{} for _ in n]
    likelihood = np.zeros(len(n))
    filled = np.flatnonzero(n)
    if not len(filled) or not model.languages:
        return out, likelihood
    codes, first = _gram_codes(words)
    # One row a language, one column a word.
    log_p = np.stack([np.add.reduceat(column[codes], first) for column in model.log_p])
    begin, n = words.first[:-1][filled], n[filled]
    # A word's likelihoods count relative to its best language, so no mixture's log-likelihood is above 0.
    top = log_p.max(axis=0)
    log_p -= top
    p = np.exp(log_p)
    alone = np.add.reduceat(log_p, begin, axis=1)
    best = alone.argmax(axis=0)
    single = alone[best, np.arange(len(n))]
    runs = np.add.reduceat(np.diff(np.append(first, len(codes))), begin)
    top = np.add.reduceat(top.astype(float), begin)
    likelihood[filled] = (top + single) / runs
    cost = penalty * np.log(n + 1)
    for i, text in enumerate(filled):
        out[text] = {int(best[i]): 1.0}
    open_ = np.flatnonzero(-single > cost)
    if not len(open_):
        return out, likelihood
    some = np.repeat(begin[open_] - np.cumsum(n[open_]) + n[open_], n[open_]) + np.arange(n[open_].sum())
    shares, fit = _expectation_maximisation(p[:, some], n[open_])
    for j in np.flatnonzero(fit - single[open_] > cost[open_]):
        i = open_[j]
        # Sets of the k languages with the largest shares, for each k that can still pay.
        order = np.argsort(-shares[:, j], kind="stable")
        own = p[:, begin[i] : begin[i] + n[i]]
        value = single[i]
        for k in range(2, len(order) + 1):
            if fit[j] - (k - 1) * cost[i] <= value:
                break
            chosen = np.sort(order[:k])
            part, gain = _expectation_maximisation(own[chosen], n[i : i + 1])
            if gain[0] - (k - 1) * cost[i] > value:
                value = gain[0] - (k - 1) * cost[i]
                out[filled[i]] = dict(zip(map(int, chosen), map(float, part[:, 0])))
                likelihood[filled[i]] = (top[i] + gain[0]) / runs[i]
    return out, likelihood


def _expectation_maximisation(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each text's languages (a column a text) and its log-likelihood.

    ``p`` has a row for each language and the words of all texts one after the
    other, ``n`` their numbers. A text is done when none of its shares moves by
    more than a thousandth.
    """
    shares = np.full((len(p), len(n)), 1 / len(p), p.dtype)
    fit = np.zeros(len(n), p.dtype)
    going = np.arange(len(n))
    while len(going):
        size = n[going]
        begin = np.cumsum(size) - size
        joint = p * np.repeat(shares[:, going], size, axis=1)
        total = np.maximum(joint.sum(axis=0), 1e-30)
        moved = np.add.reduceat(joint / total, begin, axis=1) / size
        done = np.abs(moved - shares[:, going]).max(axis=0) < 1e-3
        shares[:, going] = moved
        if done.any():
            fit[going[done]] = np.add.reduceat(np.log(total), begin)[done]
            p, going = p[:, np.repeat(~done, size)], going[~done]
    return shares, fit
