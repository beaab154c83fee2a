"""Spelling variants against plain Python comparisons of all words."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pairaudit.llm import queries
from pairaudit.llm.spelling import spelling_variants, word_runs


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes a out of b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(neighbours[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(neighbours[w]), counts.get(forms[w]))
    return out


def results(df) -> dict[str, tuple]:
    rows = df.collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(got) == len(rows)
    return got


COUNTS = {
    "colour": 40, "color": 90, "colors": 12, "colours": 12, "colouur": 3, "xolour": 5, "colou": 4, "olour": 4,
    "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aabaa": 3, "aaaba": 50, "école": 5, "ecole": 11, "écolé": 3,
    "àéîõü": 3, "àéîõÿ": 7, "k" * 700 + "z": 4, "k" * 350 + "m" + "k" * 350: 3, "k" * 701: 9, "k" * 699: 3,
    "abcdefgh": 3, "bcdefghi": 4, "abcdefgi": 6, "lonely": 8,
}


def test_awkward_words(spark):
    few = {"rare": 99, "seldom": 2, None: 50}
    runs = [(w, "clash") for w, n in {**COUNTS, **few}.items() for _ in range(n)]
    df = spark.createDataFrame(runs, "word string, near string").repartition(3)
    assert results(spelling_variants(df)) == expected(COUNTS)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Ça-va Ābc ÉCOLE"), (2, None), (3, "1 2")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in word_runs(docs).collect()] == [
        (1, w) for w in ["don", "t", "stop", "Ça", "va", "bc", "École"]
    ]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_words_of_the_small_tables(spark, data_root, data):
    runs = word_runs(queries.read(spark, os.path.join(data_root, data), "documents")).checkpoint()
    counts = {r["word"]: r["count"] for r in runs.groupBy("word").count().collect()}
    # Comparing all words with each other in Python allows a few thousand.
    kept = dict(sorted((w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3)[:3000])
    assert Counter(len(w) for w in kept)
    few = runs.where(runs["word"].isin(list(kept)))
    assert results(spelling_variants(few)) == expected(kept)
