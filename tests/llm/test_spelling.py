"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

from sunfleet.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {w: (out[w][0], roots[w], *out[w][1:]) for w in counts}


def test_variants_match_a_comparison_of_all_words(spark, monkeypatch):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(900)} | {"a" * 300, "a" * 301, "Straße", "Strasse"}
    counts = {w: draw.choice([1, 2, 3, 5, 8, 40]) for w in sorted(words)}
    monkeypatch.setattr(spelling, "LOOKED_UP", 50)
    df = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(df).collect()}
    assert got == expected(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Öl und ÖL, Zwölf's x-ray\tzwölf"), (2, None), (3, ""), (4, "ZWÖLF zwölf")],
                                 "doc_id long, text string")
    found = spelling.word_occurrences(docs)
    counts = {r.word: r.n for r in spelling.vocabulary(found, 5, 2).collect()}
    assert counts == {"zwölf": 3}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
