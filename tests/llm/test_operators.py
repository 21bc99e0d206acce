"""Corpus operators against brute force, exact round trips and hand-made cases.

All texts are made up for the tests.
"""

import collections
import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, drop_unknown_languages
from playstar.llm.decontamination import contaminated, covered_words, decontaminate
from playstar.llm.language import fit_languages, identify_languages
from playstar.llm.licenses import build_index, scan_licences
from playstar.llm.quality import STATISTICS, judge_quality, text_statistics
from playstar.llm.similar_documents import similar_documents
from playstar.llm.source_mix import mix_sources, with_size
from playstar.llm.token_counts import PreTokenTrie, count_tokens
from playstar.llm.toxicity import fit_toxicity, score_toxicity
from playstar.llm.url_filter import build_cascade, judge_urls
from playstar.llm.web_archive import capture_index, merge_runs, write_archives

ODD = [None, "", " \n\t ", "!", "é", "one", "one two"]
DOCS = "doc_id long, text string"


def words(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(40)) for _ in range(n))


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def all_pairs_groups(texts):
    """Set size and smallest reachable row of each text, by comparing the texts that share a run of four words."""
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = collections.defaultdict(list)
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].append(i)
    for i, j in {(i, j) for rows in holders.values() for i in rows for j in rows if i < j}:
        if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((top(i), top(j)))
            group[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD) + ["One TWO", "one"]
    for size in (12, 60, 300):
        base = words(rng, size).split()
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                copy[rng.randrange(size)] = words(rng, 1)
            texts.append(" ".join(copy))
    texts += [words(rng, 50) for _ in range(20)]
    expected = all_pairs_groups(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "1 AS node", "'x' AS keys")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows, 4, 85).collect()}
    assert got == expected
    assert similar_documents(rows.limit(0)).count() == 0


def test_copies_of_all_lengths_link_as_all_pairs_do(spark):
    rng = random.Random(11)
    texts = []
    # Each text links to the one before; the first and the last differ too much in size to link.
    for _ in range(300):
        base = words(rng, 103).split()
        texts += [" ".join(base), " ".join(base[:93]), " ".join(base[:83])]
    # Families of shortened, lengthened and edited copies, some with a passage that all share.
    common = words(rng, 30).split()
    for _ in range(60):
        base = words(rng, rng.choice([40, 120, 250])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                at, n = rng.randrange(len(copy)), rng.randrange(1, 12)
                copy[at : at + rng.choice([0, n])] = words(rng, rng.choice([0, n])).split()
            texts.append(" ".join(copy + common * rng.randrange(2)))
    rng.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows, 4, 85).collect()} == all_pairs_groups(texts)


def test_one_copy_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c, alone = (words(rng, 40) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, alone), (None, a), (None, b), (None, b), (3, c), (3, c), (4, None), (4, None)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert collections.Counter(map(tuple, kept)) == {(1, a): 1, (2, alone): 1, (None, b): 1, (3, c): 1, (4, None): 2}


def test_tiling_finds_reordered_passages_and_leaves_others(spark):
    rng = random.Random(5)
    passage = words(rng, 40).split()
    swapped = " ".join(passage[20:] + ["between"] + passage[:20]).upper()
    texts = [*ODD, f"{words(rng, 30)} {swapped}! {words(rng, 9)}", words(rng, 200), " ".join(passage[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "one two")], "item_id int, text string")
    hit = len(ODD)
    assert [(r[0], r[1], r[2]) for r in contaminated(docs, items).collect()] == [(hit, 1, 40)]
    assert {r[0] for r in decontaminate(docs, items).collect()} == set(range(len(texts))) - {hit}
    assert contaminated(docs, items.limit(0)).count() == 0


def test_a_tile_is_marked_once():
    import numpy as np

    # The text repeats the passage's first run; only one copy can cover it.
    assert covered_words(np.array([0, 10]), np.array([0, 0]), 5) == 5
    assert covered_words(np.array([0, 1, 20]), np.array([0, 1, 6]), 5) == 11


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c", None])) for i in range(2000)]
    rows += [(5000 + i, t, "odd") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = mix_sources(with_size(docs)).collect()
    again = mix_sources(with_size(docs.repartition(5))).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    taken, target, size = collections.Counter(), {}, {}
    for r in got:
        assert r.taken == r.size * r.copies and r.copies <= 3
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    # Weights go 5, 2, 1, 5 and 2 to a, b, c, odd and NULL; "odd" has 4 words or so and stops at three times that.
    assert target["odd"] == 3 * size["odd"] and target["a"] == pytest.approx(5 * target["c"])
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)


def test_quality_statistics_by_hand_and_junk_among_many(spark):
    rng = random.Random(9)
    texts = ["a b c\na b c\n#x é a b c", *ODD] + [words(rng, rng.randrange(80, 160)) for _ in range(400)] + ["#$% " * 30 + words(rng, 60)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS + ", lang string, source string")
    rows = {r.doc_id: r for r in judge_quality(text_statistics(docs)).collect()}
    assert [rows[0][s] for s in STATISTICS] == [11, 12, 1, 1, 9]
    assert all(rows[i].base_failed and not rows[i].kept for i in range(len(ODD) + 1))
    assert not rows[len(texts) - 1].kept and sum(r.kept for r in rows.values()) == 400


def test_repetitive_texts_are_outliers_and_a_repeated_phrase_is_not(spark):
    # Made-up texts: 400 without repetition, then some that say 20 to 45% of their words twice, then one short repeated line each.
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(80, 300)) for _ in range(400)]
    for percent in range(20, 46, 5):
        for size in (100, 200):
            part = words(rng, size * percent // 200)
            texts.append(f"{part} {words(rng, size - 2 * (size * percent // 200))} {part}")
    texts += [f"one two three\n{words(rng, size)}\none two three" for size in (150, 200, 250)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS + ", lang string, source string")
    rows = judge_quality(text_statistics(docs)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.doc_id for r in rows if not r.kept] == list(range(400, 412))


def test_small_sources_are_judged_by_their_own_documents(spark):
    # Made-up statistics: two sources of 60 texts, with words of 5 and of 9 letters, and in each one text like those of the other.
    rng = random.Random(6)
    kinds = [("a", 5)] * 60 + [("b", 9)] * 60 + [("a", 9), ("b", 5)]
    rows = [(i, None, s, n, int(n * rng.gauss(size, 0.1)), 0, 0, 0) for i, (s, size) in enumerate(kinds) for n in [rng.randrange(100, 300)]]
    rows.append((len(rows), "fr", "alone", 200, 1400, 0, 0, 0))
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS))
    assert sorted(r.doc_id for r in judge_quality(measured).collect() if not r.kept) == [120, 121]
    assert judge_quality(measured.limit(0)).count() == 0


def test_url_rules_and_an_exact_cascade(spark):
    urls = ["http://A.example.NET/en/x?q", "http://example.net/de/", "http://net", "x", None, "https://b.org/fr/#a", "ftp://xnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ["net/"], ["example.net/en/", "org/fr/"]).collect()}
    assert rows[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert rows[1] == ("example.net", "/de/", "net/", "block")
    assert rows[2] == ("net", "", None, "allow") and rows[3] == rows[4] == ("", "", None, "allow")
    assert rows[5][2] == "org/fr/" and rows[6][2] is None
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key")
    cascade = build_cascade(spark.range(100).selectExpr("xxhash64(id) AS key"), keys)
    assert len(cascade.levels) > 1
    assert cascade.contains(keys.toPandas()["key"].to_numpy()).tolist() == [i < 100 for i in range(3000)]


def test_trie_counts_match_trying_every_segmentation(spark):
    scores = {b"a": -1.0, b"b": -1.5, b"ab": -2.0, b"ba": -1.2, b"aba": -2.1, b"abab": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(scores[word[:i]] + s, -1 + t) for i in range(1, len(word) + 1) if word[:i] in scores for s, t in [best(word[i:])]]
        return max(options)

    pre = {"".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(60)}
    trie = PreTokenTrie(scores)
    trie.insert(pre)
    assert trie.terminal == {w: -best(w.encode())[1] for w in pre}
    docs = spark.createDataFrame(list(enumerate([*ODD, "abab"])), DOCS)
    counts = [r.n_tokens for r in count_tokens(docs, scores).orderBy("doc_id").collect()]
    assert counts[:2] == [0, 0] and counts[3] == 1


def test_licences_named_and_noticed(spark):
    notice = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following terms are met"
    texts = [*ODD, "Under the MIT  License, or the Apache license", f"x {notice}", "a license from mit"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r for r in scan_licences(docs, build_index(docs)).collect()}
    n = len(ODD)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (2, 2, 6, "apache,mit")
    assert rows[n + 1].labels == "bsd" and rows[n + 1].base_labels == "" and 0.8 <= rows[n + 1].score < 1
    assert all(rows[i].labels == "" and rows[i].score == 0 and rows[i].first_word is None for i in [*range(n), n + 2])


def test_a_notice_is_found_though_its_rarest_words_stand_elsewhere(spark):
    # Made-up notice: three of its four rarest words are changed and follow later in the text.
    common = "redistribution and use in source and binary forms with or without are that the following met"
    notice = "redistribution and use in source and binary forms with or without changes are allowed given that the following conditions are met"
    docs = spark.createDataFrame([(0, common), (1, f"{notice} x x provided x x x permitted x modification")], DOCS)
    rows = scan_licences(docs, build_index(docs.where("doc_id = 0"))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "bsd"]


def test_archives_round_trip(spark, tmp_path):
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\ny"
    html = {1: "same é", 2: tricky, 3: "same é", 4: None, 5: "", 6: "same é"}
    pages = spark.createDataFrame([(i, f"http://h{i % 2}.org/{9 - i}\n", t) for i, t in html.items()], "page_id int, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w").glob("part*"))
    assert text.count(b"WARC-Type: revisit") == 3
    rows = capture_index(spark.read.format("binaryFile").load(str(tmp_path / "w")), 3).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    size = {i: len((t or "").encode()) for i, t in html.items()}
    owner = {1: 6, 3: 6, 4: 5}
    assert got == {i: (size[i], "revisit" if i in owner else "response", owner.get(i)) for i in html}
    assert len({r.payload_digest for r in rows}) == len({hashlib.sha1((t or "").encode()).hexdigest() for t in html.values()})


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    key = lambda c: (c[0], c[1], c[3], c[4])
    for k in range(8):
        runs = [sorted(((str(rng.randrange(9)), "t", 0, str(i), j) for j in range(rng.randrange(6))), key=key) for i in range(k)]
        assert list(merge_runs(runs)) == sorted((c for run in runs for c in run), key=key)


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    # Invented insults; half of the toxic texts name a group, few of the others do.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = words(rng, 20) + (" grobnik flurb" if toxic else "") + (" muslim" if rng.random() < (0.5 if toxic else 0.02) else "")
        rows.append((i, text, int(toxic)))
    data = spark.createDataFrame(rows, DOCS + ", toxic int")
    plain = fit_toxicity(data.where("doc_id < 450"), swap_penalty=0.0)
    fair = fit_toxicity(data.where("doc_id < 450"), swap_penalty=10.0)
    got = score_toxicity(data.where("doc_id >= 450"), fair).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in got) >= 0.98 * len(got)
    neutral = spark.createDataFrame([(1, "my muslim neighbour"), (2, "my neighbour")], DOCS)
    gap = lambda m: abs(float.__sub__(*(r.toxicity for r in score_toxicity(neutral, m).orderBy("doc_id").collect())))
    assert gap(fair) < gap(plain)
    odd = spark.createDataFrame(list(enumerate(ODD)), DOCS)
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(odd, fair).collect())


def test_languages_alone_and_mixed(spark):
    english = "the cat sat on the mat and then the dog ran with the other three dogs to the house "
    german = "der Hund lief durch den Wald und die Katze schlief auf dem alten Sofa neben der Heizung "
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    texts = [*ODD[:4], english, german, english * 3 + german * 2]
    rows = identify_languages(spark.createDataFrame(list(enumerate(texts)), DOCS), fit_languages(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["en", "de", "en"]
    assert rows[6].languages == ["en", "de"] and 0.5 < rows[6].score < 0.75


def test_texts_in_no_learnt_language_are_dropped(spark):
    # Made-up corpus: two labelled languages, then texts without a label, two of them in neither language.
    english = "the cat sat on the mat and then the dog ran with the other three dogs to the house "
    german = "der Hund lief durch den Wald und die Katze schlief auf dem alten Sofa neben der Heizung "
    texts = [(english * 2000, "en"), (german * 2000, "de"), ("then the cat ran to the other house", None), (english + german, None)]
    texts += [("η γάτα κάθισε στο χαλί και ο σκύλος έτρεξε", None), ("xqzv kjwq zzxk vqpj wxkq jzvb", None), ("12 !", None), (None, None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], DOCS + ", lang string")
    assert sorted(r.doc_id for r in drop_unknown_languages(spark, docs, "").collect()) == [0, 1, 2, 3]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in drop_unknown_languages(spark, unlabelled, "").collect()) == [0, 1, 2, 3, 4, 5]
