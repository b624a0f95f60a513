"""Benchmark items found in documents, against a comparison of every pair."""

import random

import pytest

from ridelens.llm import leaks
from tests.llm.test_pipeline import CLASHING


@pytest.fixture(scope="module")
def corpus():
    """Made-up benchmark items, and texts of which some hold one of them, word for
    word or reworded."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(20, 40)))) for i in range(12)]
    items += [(12, " ".join(words[:5])), (13, None), (14, "")]
    texts = [None, "", "?!", " ".join(words[:5])]
    for n in range(60):
        text = rng.choices(words, k=rng.randint(0, 300))
        if n % 2:
            item = [w if rng.random() < 0.85 else rng.choice(words) for w in items[n % 12][1].split()]
            at = rng.randint(0, len(text))
            text[at:at] = item
        texts.append(" ".join(text))
    return items, list(enumerate(texts))


def test_every_group_size_finds_what_comparing_all_pairs_finds(spark, corpus, monkeypatch):
    items, texts = corpus
    expected = {(3, 12)}
    for doc_id, text in texts:
        for item_id, item in items[:12]:
            wanted, words = item.split(), (text or "").split()
            spans = (words[a : a + 2 * len(wanted)] for a in range(0, len(words), 5))
            if max((leaks.common_subsequence(wanted, s) for s in spans), default=0) >= 0.6 * len(wanted):
                expected.add((doc_id, item_id))
    assert len(expected) > 25
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for most in (2000, 4):
        monkeypatch.setattr(leaks, "MAX_ITEMS", most)
        assert {(r.doc_id, r.item_id) for r in leaks.leaked_pairs(docs, benchmark).collect()} == expected


def test_documents_go_whichever_group_their_item_is_in(spark, corpus, monkeypatch, tmp_path):
    items, texts = corpus
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(*row, *CLASHING) for row in texts], ["doc_id", "text", *CLASHING])
    held = {r.doc_id for r in leaks.leaked_pairs(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).collect()}
    monkeypatch.setattr(leaks, "MAX_ITEMS", 8)
    kept = leaks.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r.doc_id) == [r for r in docs.collect() if r.doc_id not in held]
