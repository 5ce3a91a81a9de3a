"""Trained models on held-out rows, and forward-backward against enumeration."""

import itertools
import random

import numpy as np

from persona_spark.llm import compression_quality, language


def prose(pick, words, n=60):
    return " ".join(pick.choice(words) for _ in range(n)) + "."


def test_quality_scores_separate_held_out_texts(spark, documents):
    pick = random.Random(1)
    words = "the river ran past old stone walls and quiet green fields while birds sang above them".split()
    good = [prose(pick, words) for _ in range(200)]
    texts = [t if i % 2 else t.replace(" ", "$$$ ## ") for i, t in enumerate(good)] + ["", None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = compression_quality.fit_quality(documents(texts), labels)
    rows = {r["doc_id"]: r for r in compression_quality.score_quality(documents(texts), model).collect()}
    assert len(rows) == 202 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert sum(rows[i]["predicted"] == i % 2 for i in range(200)) >= 190


def test_quality_without_labels_is_undecided(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(["some text", None])
    scores = compression_quality.score_quality(docs, compression_quality.fit_quality(docs, labels)).collect()
    assert [r["score"] for r in scores] == [0.5, 0.5]
    assert compression_quality.score_quality(documents([]), compression_quality.fit_quality(docs, labels)).count() == 0


def test_marginals_equal_enumeration():
    random_numbers = np.random.default_rng(3)
    scores, moves = random_numbers.normal(size=(4, 2, 3)), random_numbers.normal(size=(3, 3))
    lengths = np.array([4, 2])
    found, counts = language.forward_backward(scores, lengths, moves, count=True)
    expected = np.zeros((3, 3))
    for s, n in enumerate(lengths):
        paths = list(itertools.product(range(3), repeat=int(n)))
        p = np.exp([sum(scores[t, s, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])) for path in paths])
        p /= p.sum()
        for path, weight in zip(paths, p):
            for a, b in zip(path, path[1:]):
                expected[a, b] += weight
        for t, y in itertools.product(range(n), range(3)):
            assert np.isclose(found[t, s, y], sum(w for path, w in zip(paths, p) if path[t] == y))
    assert np.allclose(counts, expected) and not found[2:, 1].any()


def test_languages_of_held_out_and_mixed_texts(spark):
    pick = random.Random(2)
    words = {"de": "der die und nicht ein schöne straße kirche zwischen häuser".split(), "en": "the and with not a fine street church between houses".split()}
    rows = [(i, prose(pick, words[k]), k) for i, k in enumerate(["de", "en"] * 60)] + [(200, None, "en"), (201, "12 !", "de"), (202, "", None), (203, "½ ²", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, model).collect()}
    assert all(got[i][0] == k and got[i][1] > 0.8 for i, _, k in rows[:120])
    assert got[200] == got[201] == got[202] == got[203] == ("und", 0.0)
    assert [k for _, k in model.label_words("the fine street und die schöne kirche")] == ["en"] * 3 + ["de"] * 4
    assert language.keep_identified(docs, model).count() == 120
    assert language.fit_languages(docs.where("lang is null")) is None
    assert language.identify_languages(docs.limit(0), None).count() == 0
