"""The corpus pipeline on a small made-up corpus, insults and benchmark included."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

#: Names that the operators use themselves, or once did.
CLASHING = ("keep", "n_lines", "n_dropped", "_id", "_key", "toxicity", "leaks", "rest", "_", "print", "kept", "n_chars")
INSULTS = ["grolk", "vexnard", "blitherd"]
ITEM = "which amber lantern did the northern harbour guild hang above its seventh gate? the guild hung the copper lantern of the old ferry"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder, and what becomes of its documents by id."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    texts, fate = {}, {}
    for i in range(600):
        toxic = i % 3 == 0
        texts[i] = prose(i, 60) + (" " + " ".join(rng.choices(INSULTS, k=4)) + " " + prose(-i - 1, 9) if toxic else "")
        fate[i] = "toxic" if toxic else "kept"
    clean = [i for i in texts if fate[i] == "kept"]
    for i in clean[:20]:
        texts[i] += "\nAll Rights Reserved"
    for i in clean[20:25]:
        texts[i] += " " + ITEM
        fate[i] = "leaked"
    for i in clean[25:30]:
        texts[1000 + i], fate[1000 + i] = texts[i].upper(), "copy"
    rows = [(i, text, *[f"{name} {i}" for name in CLASHING[:-1]], len(text)) for i, text in texts.items()]
    schema = "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in CLASHING[:-1]) + ", n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, fate


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_stages_return_the_callers_columns(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = stage[1](spark, docs, corpus[0])
    assert kept.dtypes == docs.dtypes
    for row in kept.collect():
        assert [row[name] for name in CLASHING[:-1]] == [f"{name} {row.doc_id}" for name in CLASHING[:-1]]
        assert row.n_chars == len(row.text)


def test_pipeline_keeps_what_is_fit(spark, corpus):
    folder, fate = corpus
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    for kind, least in (("kept", 0.99), ("toxic", 0.0), ("leaked", 0.0), ("copy", 0.0)):
        share = sum(i in found for i, f in fate.items() if f == kind) / list(fate.values()).count(kind)
        assert abs(share - round(least)) <= 0.01, kind
    assert all(len(r.ids) > 50 for r in found.values())
