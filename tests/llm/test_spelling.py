"""Spelling variants against a comparison of all words, on words made up for these tests."""

import random
from collections import Counter

import pytest

from encore.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants_plainly(counts):
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {word: (form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts}


@pytest.mark.parametrize("part_words", [4000, 3])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    order = random.Random(2)
    counts = {"".join(order.choices("abcé", k=order.randrange(5, 8))): order.choice([3, 4, 6, 8, 13, 30]) for _ in range(250)}
    counts |= {"x" * 5000: 3, "x" * 5001: 6}
    words = [word for word, n in counts.items() for _ in range(n)]
    order.shuffle(words)
    texts = [(" 1".join(words[i::20]), None, i) for i in range(20)] + [(None, 1, 1), ("", 1, 1), ("日本 12", 1, 1)]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "text string, word int, n int")).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == variants_plainly(counts)


def test_words_are_runs_of_latin_letters():
    assert spelling.letter_runs("It's ÉTÉ, naïve_Ÿ 😀x y×z ﬁn") == [w.encode("latin-1") for w in ("it", "s", "ÉtÉ", "naïve", "x", "y×z", "n")]


def test_texts_without_words_have_no_variants(spark):
    docs = spark.createDataFrame([("one two",), (None,)], "text string")
    assert spelling.word_counts(docs).count() == 2 and Counter(spelling.letter_runs(None)) == {}
    assert spelling.spelling_variants(docs).collect() == [] == spelling.spelling_variants(docs.limit(0)).collect()
