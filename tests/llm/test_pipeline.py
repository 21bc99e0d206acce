"""The corpus pipeline on whole tables, and stages that meet columns with clashing names. Texts are made up for the tests."""

import collections
import random

import corpus_pipeline
from playstar.llm import queries
from playstar.llm.quality import STATISTICS, judge_quality, text_statistics
from playstar.llm.source_mix import mix_sources, with_size
from playstar.llm import toxicity
from playstar.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import sf_dir


def sentences(rng, n):
    return " ".join(rng.choice("bcdfghj") + rng.choice("aeiou") + rng.choice("lmnprst") for _ in range(n))


def test_pipeline_returns_documents_as_they_were(spark):
    data_dir = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, data_dir)
    assert kept.columns == [*docs.columns, "copy"]
    whole = {tuple(r) for r in docs.collect()}
    rows = [tuple(r) for r in kept.collect()]
    assert len(rows) == len(set(rows)) > 50 and {r[:-1] for r in rows} <= whole
    # Copies are numbered from 1, and no document is taken more than three times.
    copies = collections.defaultdict(set)
    for r in rows:
        copies[r[0]].add(r[-1])
    assert all(c == set(range(1, len(c) + 1)) and len(c) <= 3 for c in copies.values())


def test_registered_folds_and_columns(spark):
    data_dir = sf_dir("sf0.001")
    for query, columns in (
        (queries.toxicity_scores, ["doc_id", "held_out", "score", "predicted"]),
        (queries.mixed_sources, ["doc_id", "size", "source_size", "target", "taken"]),
        (queries.quality_verdicts, ["doc_id", *STATISTICS, "base_failed", "kept"]),
    ):
        found = query(spark, data_dir)
        assert found.columns[: len(columns)] == columns
        assert found.select("doc_id").distinct().count() == found.count() == 200


def test_columns_with_clashing_names_come_back(spark):
    rng = random.Random(1)
    names = ["key", "slot", "place", "row", "n", "before", "rate", "_hidden", "centre", "inverse", "target"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names)
    rows = [(i, sentences(rng, rng.randrange(55, 90)), "en", rng.choice("ab"), *range(i, i + len(names))) for i in range(60)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mix_sources(with_size(docs))
    assert sorted(map(tuple, mixed.select("doc_id", *names[:-1]).collect())) == [(r[0], *r[4:-1]) for r in rows]
    taken = corpus_pipeline.mix(spark, docs, "")
    assert taken.columns == [*docs.columns, "copy"] and {tuple(r)[:-1] for r in taken.collect()} <= set(rows)
    judged = judge_quality(text_statistics(docs))
    assert sorted(map(tuple, judged.select("doc_id", *names).collect())) == [(r[0], *r[4:]) for r in rows]
    assert mix_sources(with_size(docs.limit(0))).count() == 0


def test_toxicity_from_few_labels(spark):
    rng = random.Random(3)
    marks = ["vexor", "grumik", "zabnot", "krelp"]
    text = lambda toxic: sentences(rng, 40) + (" " + " ".join(rng.sample(marks, 2)) if toxic else "")
    train = [(text(i % 7 == 0), int(i % 7 == 0)) for i in range(70)]
    model = fit_toxicity(spark.createDataFrame(train, "text string, toxic int"))
    test = [(text(i % 2), i % 2) for i in range(100)]
    scored = score_toxicity(spark.createDataFrame(test, "text string, toxic int"), model).collect()
    toxic, clean = ([r.toxicity for r in scored if r.toxic == t] for t in (1, 0))
    assert sum(a > b for a in toxic for b in clean) > 0.9 * len(toxic) * len(clean)


def test_only_words_that_can_get_a_weight_leave_the_executors(spark, monkeypatch):
    fitted, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda sample, *rest: fitted.append(sample) or fit(sample, *rest))
    # Made-up texts: each has fifty words of its own, and every fourth is marked as toxic by one word.
    rows = [(" ".join(f"w{i}x{j}" for j in range(50)) + (" grumblefoot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert sum(map(len, fitted[0]["own"].to_pylist())) < 100
    scored = score_toxicity(spark.createDataFrame([("you grumblefoot",), ("you",)], "text string"), model).collect()
    assert scored[0].toxicity > 0.5 > scored[1].toxicity
