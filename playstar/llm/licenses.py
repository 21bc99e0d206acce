"""Licence notices in documents, found through a positional index of rare words.

A notice is recognised by its template even where words were changed or lines
reflowed. For each template the rarest of its words that a file holds are looked
up in an index of (template, position). Every occurrence proposes where in the file
the template would begin; places that several words agree on are verified: enough
of the template's words must stand in place, the mandatory phrase among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.words import ALPHANUMERIC, Words, stretches

#: Phrases that name a licence, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Label, words of the notice, phrase that must be in place.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "free of charge to any person"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
)
#: So many words of a template must agree on a place.
AGREEING = 2
COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


@dataclass
class LicenceIndex:
    """Word hashes of phrases and templates, and per template its distinct words from the rarest on."""

    phrases: list[tuple[str, np.ndarray]]
    templates: list[tuple[str, np.ndarray, int, int]]  # label, words, span of the mandatory phrase
    vocabulary: np.ndarray  # sorted distinct words of all templates
    rarest: list[np.ndarray]  # per template, places in the vocabulary


def _hashes(text: str) -> np.ndarray:
    return next(stretches(pa.array([text]), ALPHANUMERIC))[2].hash


def build_index(docs: DataFrame) -> LicenceIndex:
    """Index of all templates; words are ranked by how many rows of ``docs`` (``text``) hold them."""
    templates = []
    for label, text, phrase in TEMPLATES:
        begin = text[: text.index(phrase)].count(" ")
        templates.append((label, _hashes(text), begin, begin + phrase.count(" ") + 1))
    vocabulary = np.unique(np.concatenate([t[1] for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, _, words in stretches(batch.column("text"), ALPHANUMERIC):
                at, word = _known(words, vocabulary)
                text = np.searchsorted(words.first, at, "right") - 1
                held += np.bincount(np.unique(text * len(vocabulary) + word) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": np.arange(len(held), dtype=np.int32), "n": held})

    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary), np.int64)
    held[counts["word"].to_numpy()] = counts["n"].to_numpy()
    own = [np.searchsorted(vocabulary, np.unique(t[1])) for t in templates]
    rarest = [words[np.argsort(held[words], kind="stable")] for words in own]
    return LicenceIndex([(label, _hashes(p)) for p, label in PHRASES], templates, vocabulary, rarest)


def _known(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words of the vocabulary, and which ones they are."""
    sieve = np.zeros(1 << 16, bool)
    sieve[vocabulary >> np.uint64(48)] = True
    at = np.flatnonzero(sieve[words.hash >> np.uint64(48)])
    word = np.minimum(np.searchsorted(vocabulary, words.hash[at]), len(vocabulary) - 1)
    same = vocabulary[word] == words.hash[at]
    return at[same], word[same]


def scan_licences(docs: DataFrame, index: LicenceIndex, in_place: float = 0.8) -> DataFrame:
    """``docs`` with ``n_words, n_base, first_word, last_word, base_labels, labels, score`` after its own columns.

    Words are runs of letters and digits (ASCII, or anything beyond it), A-Z
    folded. ``n_base`` counts the places of the phrases that name a licence,
    ``first_word`` and ``last_word`` are the words (from 0) where the first and
    last of them begin, ``base_labels`` their labels. ``labels`` adds those of
    the notices found: at least ``in_place`` of a template's words and its whole
    mandatory phrase stand in place. Labels are distinct, sorted and joined by
    commas. ``score`` is the largest share of a notice in place, at least 0.5 if
    a licence is named, else 0.

    NULL and empty texts have no words and no licence. Columns with these names
    are replaced. No rows give no rows; nothing is shuffled.
    """
    docs = docs.drop(*COLUMNS).withColumn("text", F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kinds = ["long"] * 4 + ["string"] * 2 + ["double"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [r for _, _, w in stretches(batch.column("text"), ALPHANUMERIC) for r in _scan(w, shared.value, in_place)]
            new = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *COLUMNS])

    schema = T.StructType([*docs.schema.fields])
    for name, kind in zip(COLUMNS, kinds):
        schema = schema.add(name, kind)
    return docs.mapInArrow(scan, schema)


def _scan(words: Words, index: LicenceIndex, in_place: float) -> Iterator[tuple]:
    n = len(words.first) - 1
    named: list[list[tuple[int, str]]] = [[] for _ in range(n)]
    for label, phrase in index.phrases:
        at = np.flatnonzero(words.hash[: len(words.hash) - len(phrase) + 1] == phrase[0])
        for i in range(1, len(phrase)):
            at = at[words.hash[at + i] == phrase[i]]
        for text, place in zip(np.searchsorted(words.first, at, "right") - 1, at):
            if place + len(phrase) <= words.first[text + 1]:
                named[text].append((int(place - words.first[text]), label))
    at, word = _known(words, index.vocabulary)
    ends = np.searchsorted(at, words.first)
    for text in range(n):
        low, high = words.first[text], words.first[text + 1]
        own = slice(ends[text], ends[text + 1])
        notices = _notices(words.hash[low:high], at[own] - low, word[own], index, in_place)
        places = [p for p, _ in named[text]]
        base = sorted({label for _, label in named[text]})
        yield (
            int(high - low), len(places), min(places, default=None), max(places, default=None), ",".join(base),
            ",".join(sorted({*base, *notices})), max([*notices.values(), 0.5 if base else 0.0]),
        )


def _notices(text: np.ndarray, at: np.ndarray, word: np.ndarray, index: LicenceIndex, in_place: float) -> dict[str, float]:
    """Labels of the notices in one text, with the share of the template in place."""
    found: dict[str, float] = {}
    present = np.zeros(len(index.vocabulary), bool)
    present[word] = True
    for (label, template, begin, end), rarest in zip(index.templates, index.rarest):
        held = rarest[present[rarest]]
        # Words that a notice may have out of place; with AGREEING more looked up, none is missed.
        spare = sum((len(template) - i) / len(template) >= in_place for i in range(1, len(template)))
        if len(held) < len(rarest) - spare:
            continue
        starts = []
        for w in held[: spare + AGREEING]:
            postings = np.flatnonzero(template == index.vocabulary[w])
            starts.append(np.unique(at[word == w][:, None] - postings[None, :]))
        start, votes = np.unique(np.concatenate(starts), return_counts=True)
        for s in start[votes >= min(AGREEING, len(held))]:
            places = np.arange(len(template)) + s
            inside = (places >= 0) & (places < len(text))
            same = np.zeros(len(template), bool)
            same[inside] = text[places[inside]] == template[inside]
            if same[begin:end].all() and same.mean() >= in_place:
                found[label] = max(found.get(label, 0.0), float(same.mean()))
    return found
