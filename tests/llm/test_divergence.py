"""Divergence of sources against term by term arithmetic on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, item string"


def price(counts, terms):
    size = sum(counts[t] for t in terms) + 2 * len(terms)
    return {t: 1 + 10**9 * (counts[t] + 2) // size for t in terms}


def apart(p, q):
    return (p - q) ** 2 // (p + q)


def brute_force(rows, least, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, holders in docs.items():
        terms = [t for t, n in holders.items() if n >= least]
        sources = {s: c for (of, s), c in uses.items() if of == lang}
        whole = price(sum(sources.values(), Counter()), terms)
        prices = {s: price(c, terms) for s, c in sources.items()}
        for source, own in prices.items():
            pairs = [(-sum(apart(own[t], other[t]) for t in terms), s) for s, other in prices.items() if s != source]
            typical = [(-apart(own[t], whole[t]), t) for t in terms if sources[source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_divergence_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(4)
    words = ["stone", "Stone", "\xc9t\xe9", "river", "a1b", "lamp", "moor", "fen", "tarn", "beck", "gill", "rare" + "x" * 30]
    rows = [(i, " ".join(rng.choices(words[: rng.randrange(1, 13)], k=rng.randrange(40))), rng.choice(["en", "de"]), rng.choice("abcd"), 0, "x") for i in range(150)]
    rows += [(150, None, None, None, 0, "x"), (151, "", "en", "silent", 0, "x"), (152, "alone", "fr", "a", 0, "x"), rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=5, top=3)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5, 3)


def test_columns_multiplied_in_parts(monkeypatch):
    counts = np.random.default_rng(1).integers(0, 9, (50, 6))
    levels, level = zip(*(np.unique(c, return_inverse=True) for c in counts.T), strict=True)
    prices = [x * 1000 + 7 * i + 1 for i, x in enumerate(levels)]
    by_term = np.stack([p[c] for p, c in zip(prices, level, strict=True)], 1)
    want = apart(by_term[:, :, None], by_term[:, None, :]).sum(0)
    for columns in (2048, 20, 1):
        monkeypatch.setattr(divergence, "COLUMNS", columns)
        assert (divergence._joint_prices(levels, np.stack(level, 1), prices) == want).all()


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prices_of_very_frequent_terms_stay_exact(spark):
    n, size = 30_000_000_000, 10**12 + 7
    price = divergence._price("n", "size")
    assert spark.sql(f"SELECT {price} FROM VALUES ({n}L, {size}L) AS t(n, size)").first()[0] == 1 + 10**9 * (n + 2) // size
