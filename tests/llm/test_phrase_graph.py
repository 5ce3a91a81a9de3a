"""Collocations against counts of every phrase of plainly split texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from persona_spark.llm import phrase_graph


def plain_collocations(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    within = {(lang, p[i:i + k]) for (lang, p), n in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if n >= often[lang, p[i:i + k]]}
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in within:
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                 for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r, n))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, best in found.items()
                  for i, (s, a, p, l, r, n) in enumerate(sorted(best)[:top]))


def test_equal_to_counting_every_phrase(spark):
    pick = random.Random(3)
    words = ["Der", "the", "a", "of", "né", "É", "x\x00", "\x1c", "new", "york", "city", "½"] + [f"w{i}" for i in range(40)]
    phrase = "New York city of the\tYork New York"
    rows = []
    for i in range(600):
        text = " ".join(pick.choice(words[:pick.choice([3, 12, 52])]) + pick.choice(["", "", "", ",", "\n", ". ", "\r", "  "]) for _ in range(pick.randrange(40)))
        rows.append((pick.choice(["en", "en", "de", None, "und"]), text + " " + phrase * pick.randrange(2)))
    rows += [("en", "of of of of of of of of"), ("en", None), (None, ""), ("fr", "..."), ("fr", "one two one two")] + [rows[0]] * 30
    docs = spark.createDataFrame([(*r, 1, "extra", 2) for r in rows], "lang string, text string, n long, phrase string, words int").repartition(5)
    for longest, least, top in ((5, 12, 2000), (3, 5, 10), (2, 3, 7)):
        got = sorted(map(tuple, phrase_graph.collocations(docs, longest, least, top).collect()))
        assert got == plain_collocations(rows, longest, least, top) and got


def test_scores_are_exact_beyond_64_bits(spark):
    values = (987_654_321_987, 99_999_999_999_999, 1_234_567_890_123, 999_999_999_989)
    row = spark.range(1).select(phrase_graph.exact_score(*[F.lit(v).cast("long") for v in values])).first()
    assert row[0] == 1000 * values[0] * values[1] // (values[2] * values[3])


def test_empty_table(documents):
    assert phrase_graph.collocations(documents([])).count() == 0
