"""Spelling variants against a direct computation, on invented words."""

import random
import re
from collections import Counter

import pytest

from saleslake.llm import spelling
from tests.llm.rows import EMPTY, SCHEMA, documents

LETTERS = "abcdéñ"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:k] + b[k + 1 :] for k in range(len(b))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in cuts


def direct(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = {w: c for w, c in Counter(r.translate(lower) for r in runs).items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def found(spark, texts):
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA)
    return sorted(tuple(r) for r in spelling.variants(spelling.words(docs)).collect())


def test_variants_equal_a_direct_computation(spark):
    pick = random.Random(2)
    texts = []
    for _ in range(60):
        word = "".join(pick.choices(LETTERS, k=pick.randint(6, 9)))
        for count in (1300, 130, 15, 6):  # each one edit from the one before, so that forms make chains
            texts += [" ".join([word.upper() if pick.random() < 0.3 and word.isascii() else word] * count)]
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "e", "xe"]) + word[at + pick.randint(0, 1) :]
    texts += [None, "", "1234-x", "Éabcde éabcde " * 5, "abcdef1ghijkl " * 5]
    expected = direct(texts)
    assert any(row[1] != row[2] for row in expected if row[1])
    assert found(spark, texts) == expected


def test_odd_texts(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in spelling.variants(spelling.words(docs)).collect()) == direct([r[1] for r in rows])


def test_no_texts_give_no_rows(spark):
    assert spelling.variants(spelling.words(spark.createDataFrame([], EMPTY))).collect() == []


def test_words_too_short_for_both_ends_are_refused(spark):
    with pytest.raises(ValueError, match="at least 6"):
        spelling.variants(spark.createDataFrame([("abc",)], "word string"), min_length=3)
