"""Quality, language, licence and vector operators on small made-up rows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import language_id, licenses, quality_classifier, quality_rules, vector_search

ODD = [None, "", " \n", "...", "word", "x" * 100_000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")


def _sentence(draw, words, n=40):
    return " ".join(draw.choice(words) for _ in range(n))


def test_quality_classifier_on_held_out_texts(spark):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("an", "el", "or")]
    good = [_sentence(draw, words) for _ in range(60)]
    bad = [" ".join(w + "$$$" for w in _sentence(draw, words).split()) for _ in range(60)]
    texts = good + bad + ODD
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(3, None)],
                                   "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_classifier.score(
        docs, quality_classifier.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(1, 120, 2))
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    none = quality_classifier.train(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, none).collect()} == {0.5}


def test_quality_rules_count_and_judge(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    good = [_sentence(draw, words) for _ in range(20)]
    texts = good + ["a b c d e f g h\na b c d e f g h\n#x $$ y", "q z " * 30] + ODD
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in quality_rules.judge(docs, docs.where("doc_id < 20")).collect()}
    assert all(rows[i].kept for i in range(20))
    r = rows[20]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (19, 21, 3, 1, 16)
    assert rows[21].base_failed and rows[21].n_repeat_words == 60
    assert not any(rows[i].kept for i in range(22, len(texts)))


def test_all_trusted_texts_are_counted(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('w', id % 7) AS text")
    assert set(quality_rules.slot_ratios(docs, docs)) == {0.0}


def test_language_of_held_out_and_odd_texts(spark):
    draw = random.Random(4)
    vocabularies = {"aa": ["the", "ing", "with", "tion"], "bb": ["que", "ción", "para", "los"]}
    rows = [(i, _sentence(draw, vocabularies[lang], 30), lang)
            for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows + [(99, "the", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    odd = language_id.predict(_docs(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)


def test_language_of_text_without_blanks(spark):
    draw = random.Random(5)
    letters = {"aa": "的一是不了人我在有他", "bb": "のにはをたがでてとし"}
    rows = [(i, "".join(draw.choice(letters[lang]) for _ in range(400)), lang)
            for i, lang in enumerate(["aa", "bb"] * 20)]
    schema = "doc_id long, text string, lang string"
    model = language_id.train(spark.createDataFrame(rows, schema))
    mixed = spark.createDataFrame([(0, rows[0][1][:40] + rows[1][1] + rows[0][1][:40], None)], schema)
    assert [r.lang_pred for r in language_id.predict(mixed, model).collect()] == ["bb"]


def test_forward_backward_equals_enumeration():
    import itertools

    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(4, 1, 2)), rng.normal(size=(2, 2))
    total, single, pairs = 0.0, np.zeros((4, 2)), np.zeros((2, 2))
    for path in itertools.product(range(2), repeat=4):
        weight = np.exp(sum(scores[t, 0, p] for t, p in enumerate(path))
                        + sum(change[a, b] for a, b in itertools.pairwise(path)))
        total += weight
        for t, p in enumerate(path):
            single[t, p] += weight
        for a, b in itertools.pairwise(path):
            pairs[a, b] += weight
    found, changes = language_id.marginals(scores, change, np.array([4]))
    assert np.allclose(found[:, 0], single / total) and np.allclose(changes, pairs / total)


def test_licenses(spark):
    grant = ("you can redistribute it and/or modify it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation").replace(" ", "\n * ")
    texts = [f"Hello.\n{grant}, either version 3 of the License, or later", "Released under the MIT "
             "License. All rights reserved.", "this is licensed text", *ODD]
    found = [(r.doc_id, r.license) for r in licenses.scan(_docs(spark, texts)).collect()]
    assert found == [(0, "GPL-3.0-or-later"), (1, "MIT"), (1, "All-rights-reserved")]


def test_nearest_vectors_equal_brute_force_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 6))
    points[50:120] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None] * 3), (903, [float("nan")] * 6),
           (904, [float("inf")] * 6), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, share=1.0)
    by_query = {}
    for r in got.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 300, 20):
        scores = (points * points[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != query]
        assert by_query[query] == order[:20]
    assert set(by_query) == set(range(0, 300, 20))
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def test_small_and_skewed_tables_give_full_answers(spark):
    rng = np.random.default_rng(1)
    rows = [(i, p.tolist()) for i, p in enumerate(rng.normal(size=(60, 6)))]
    for some, repeats in ((rows[:25], 0), (rows, 600)):
        vectors = spark.createDataFrame(some + rows[:1] * repeats, "vec_id long, embedding array<double>")
        found = vector_search.nearest(vectors, vectors).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {i: 20 for i, _ in some}


@pytest.mark.parametrize("spread", [0.1, 10])
def test_search_reaches_its_recall(spark, monkeypatch, spread):
    """With clusters and without, in blocks that are smaller than some cells."""
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 4000) // 2] + spread * rng.normal(size=(4000, 16))
    vectors = spark.createDataFrame([(i, p.tolist(), 0, 0) for i, p in enumerate(points)],
                                    "vec_id long, embedding array<double>, cell int, block int")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect():
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 4000, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
        assert len(found[query]) == 20
    assert hits >= 0.9 * 20 * 200


@pytest.mark.parametrize("notice, license_", [
    ("under the GNU General Public License, version 2 or (at your option) any later version", "GPL-2.0-or-later"),
    ("licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("Released under the GNU Lesser General Public License v2.1 or later", "LGPL-2.1-or-later"),
    ("SPDX-License-Identifier: AGPL-3.0-only", "AGPL-3.0-only"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("compatible with the GNU General Public License version 2", None)])
def test_license_notices(notice, license_):
    assert [f[0] for f in licenses.licenses(f"Some words. {notice} More words.")] == [license_][:bool(license_)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(sorted(licenses.SENTENCES.values())),
                          st.sampled_from(["or later", "version 2", "word", "License", "é"])), max_size=6))
def test_sentences_equal_a_search_for_each_of_them(parts):
    """One search per sentence, at every word; what lies in a longer one goes."""
    text = ", ".join(parts)
    words = licenses.normalised(text).split()
    known = {name: licenses.normalised(s).split() for name, s in licenses.SENTENCES.items()}
    found = [(at, at + len(own) - 1, name) for name, own in known.items()
             for at in range(len(words)) if words[at:at + len(own)] == own]
    want = {(a, b) for a, b, _ in found
            if not any(c <= a and b <= d and (a, b) != (c, d) for c, d, _ in found)}
    assert {(a, b) for a, b, _ in licenses.sentences(text)} == want


def test_scoring_leaves_other_columns_out_of_python(spark):
    docs = spark.createDataFrame([(1, "one two", "other"), (2, None, None)],
                                 "doc_id long, text string, kept string")
    weights = np.zeros(quality_classifier.SLOTS + 1)
    scored = quality_classifier.score(docs, weights, keep=docs.columns)
    assert "MapInArrow" not in scored._jdf.queryExecution().toString()
    assert [tuple(r) for r in scored.orderBy("doc_id").collect()] == [
        (1, "one two", "other", 0.5), (2, None, None, 0.5)]
