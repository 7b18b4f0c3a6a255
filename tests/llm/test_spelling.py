"""Spelling variants equal a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from relgraph.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def random_words(seed: int) -> list[str]:
    """Made-up words over few letters, so that many are one edit apart."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aehltnßéÿÀ", k=rng.randint(5, 7))) for _ in range(60)]
    words += [w[:k] + rng.choice("aeé") * rng.randint(0, 2) + w[k + 1:] for w in words for k in (0, 3, len(w) - 1)]
    return [w for w in words for _ in range(rng.choice([1, 3, 4, 8, 20]))]


@pytest.mark.parametrize("seed, block_words", [(1, 1000), (2, 3)])
def test_variants_equal_brute_force(spark, seed, block_words):
    words = random_words(seed)
    texts = [" ".join(words[k::7]) for k in range(7)] + [None, "", "12 _ ab", "x" * 30_000]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    counts = {w: n for w, n in Counter([*words, "x" * 30_000]).items() if len(w) >= 5 and n >= 3}
    got = {tuple(r) for r in spelling.spelling_variants(docs, block_words=block_words).collect()}
    assert got == variants(counts)


def test_only_ascii_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCOLES Écoles écoles " * 3,)], "text string")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {"École".lower() + "s": 3, "École" + "s": 6}


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
