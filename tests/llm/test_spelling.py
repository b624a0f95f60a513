"""Spelling variants against a comparison of all words with all. The words are
made up for the tests."""

import random
from collections import Counter

from ridelens.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    return out


def test_variants_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    # Few letters and lengths from 1 on, so that most words have near ones;
    # repeated letters, where one word can be dropped in several places.
    words = {"".join(rng.choices("aab\xe9", k=rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 11]))) for _ in range(1500)}
    counts = {word: rng.choice([1, 1, 2, 3, 4, 8, 16, 33]) for word in words}
    want = brute_force(counts)
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = {r.word: r for r in spelling.group_variants(df).collect()}
    assert {w: (r.form, r.n, r.n_near) for w, r in rows.items()} == want
    for word, row in rows.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word and row.form_n == (counts[row.form] if row.form else None)


def test_long_chains_of_forms(spark):
    # Each word is one letter from the next, which is twice as frequent.
    words = ["b" * i + "a" * (40 - i) for i in range(41)]
    df = spark.createDataFrame([(w, 2**i) for i, w in enumerate(words)], "word string, n long")
    assert {r.root for r in spelling.group_variants(df).collect()} == {words[-1]}


def test_counted_words(spark, monkeypatch):
    texts = ["Abcde ABCDE abcde x", None, "", "\xc9cole \xe9cole \xc9cole\xdf \xc9cole,\xc9cole", "abcd " * 9, "wordy-wordy_wordy0wordy"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r.n for r in spelling.count_words(df).collect()}
    assert got == {"abcde": 3, "\xc9cole": 3, "wordy": 4}
    assert spelling.group_variants(spelling.count_words(df.limit(0))).count() == 0


def test_long_texts_are_cut_between_words():
    text = "".join(random.Random(2).choices("ab  ", k=5000))
    parts = list(spelling.slices(text, spelling.NO_LETTER, 100))
    assert "".join(parts) == text and len(parts) > 20
    assert Counter(w for p in parts for w in p.split()) == Counter(text.split())
