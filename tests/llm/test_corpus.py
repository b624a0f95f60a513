"""Corpus operators against brute force, exact round trips and odd rows. All
texts, chat turns included, are made up for the tests."""

import hashlib
import os
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import bpe, chat, common, components, language, leaks, lines, neighbours, quality, repeats, simhash, toxicity

WORDS = "river stone amber quiet lantern harvest copper meadow signal winter garden velvet orbit timber crystal".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, NULLs, empty and repeated rows, and columns that clash with results."""
    long = prose(1, 400)
    texts = [long, long, "start " + long[50:900], None, "", "\n\n", "Menu\n" + prose(2, 30), " menu \n" + prose(3, 30), "MENU", "one two", prose(4, 3000)]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)] + [(0, long, "x", 1.0), (None, None, "x", 1.0), (None, "menu", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep string, score double")


def test_chat_turns_read_back(spark):
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\|im_sep|> <|im_sep|>"
    turns = [(1, 0, "user", odd), (1, 1, "user", None), (1, 2, "assistant", odd), (1, 3, "assistant", ""), (1, 3, "assistant", ""), (1, 4, None, "a%0Ab"), (1, 5, "a\nb%", "x"), (None, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(df).withColumn("back", chat.parse_formatted(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].back] == [(r or "", t or "") for _, _, r, t in turns[:-1]]
    assert got[1].formatted.count(chat.START) == 4
    assert "".join(p.text for p in got[1].pieces) == got[1].formatted
    digests = {r.conv_id: r for r in chat.formatted_digests(df).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(odd.encode()).hexdigest() and digests[1].loss_chars == len(odd)
    assert digests[None].n_turns == 1
    assert chat.formatted_digests(df.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_match_brute_force(spark, docs, keep_first):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    rows = docs.collect()
    names = {(r.doc_id, r.text) for r in rows}
    holders = Counter(k for _, t in names for k in {key(x) for x in (t or "").split("\n")} if k)
    seen, want = set(), Counter()
    kept = {}
    for doc_id, text in sorted(names, key=lambda n: (n[0] or 0, n[0] is None, n[1] or "")):
        out = []
        for line in (text or "").split("\n"):
            shared = holders[key(line)] >= 3
            if not shared or (keep_first and key(line) not in seen):
                out.append(line)
            seen.add(key(line))
        kept[doc_id, text] = "\n".join(out)
    want.update((r.doc_id, kept[r.doc_id, r.text]) for r in rows)
    got = lines.drop_shared_lines(docs, 3, keep_first).collect()
    if keep_first:  # which of the equal ids comes first is by hash; compare how much stays
        assert sum(len(r.text) for r in got) == sum(len(t) * n for (_, t), n in want.items())
    else:
        assert Counter((r.doc_id, r.text) for r in got) == want
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark, docs):
    tables = spark.catalog.listTables()
    rows = [((r.text or "").encode(), r) for r in docs.collect()]
    places = Counter(b[i : i + 200] for b, _ in rows for i in range(len(b) - 199))
    want = Counter()
    for b, r in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if places[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[r.doc_id, len(b), bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == want
    assert spark.catalog.listTables() == tables
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_covering_masks_miss_no_pair(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(2000):
        apart = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(apart & m == 0 for m in masks)


@pytest.mark.parametrize("radius", [2, 3])
def test_close_fingerprints_share_a_component(spark, radius):
    rng = np.random.default_rng(radius)
    centre = rng.integers(-(1 << 62), 1 << 62)
    near = {int(centre ^ (1 << int(a)) ^ (1 << int(b))) for a, b in rng.integers(0, 62, (300, 2))}
    prints = sorted(near | {int(x) for x in rng.integers(-(1 << 62), 1 << 62, 50)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), radius)
    got = {r.node: r.root for r in components.components(links).collect()}
    low = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            m = min(low[b] for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
            changed, low[a] = changed or m != low[a], m
    assert {p: got.get(p, p) for p in prints} == low


def test_near_duplicates_keep_one_of_each(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    assert {r.component_id for r in found if r.doc_id in (0, 1)} == {0}
    assert {r.component_id for r in found if r.print == 0} == {3}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 1 not in ids and 4 not in ids and 10 in ids
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_tokens_equal_those_of_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = tokenizers.Tokenizer.from_file(path)
    with open(path) as f:
        own = bpe.WordBpe(f.read())
    rng = random.Random(5)
    texts = [None, "", "ΟΔΟΣ İ ǅ I'LL x<|endoftext|>y 12½²³ \x1f\x85​ ﬁ 中文 é they're!!!'s", "th" * 300, "".join(rng.choices("acgt", k=5000))]
    texts += ["".join(rng.choices("aeinorsth'! E<|>éß1\n", k=200)) for _ in range(300)]
    texts += ["".join(f"a{chr(c)}b " for c in range(start, start + 256) if unicodedata.category(chr(c)) != "Cn") for start in range(0, 0x3100, 256)]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert ids.tolist() == exact.encode(text or "", add_special_tokens=False).ids, text
    definition = bpe.load_definition(spark)
    for row in bpe.encode_documents(docs, definition).withColumn("back", bpe.decode(F.col("ids"), definition)).collect():
        assert row.ids == exact.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == exact.decode(row.ids, skip_special_tokens=False)


def test_neighbours_keep_ranks_scores_and_ties(spark, monkeypatch):
    """Many rounds and batches; small whole numbers, so that scores tie."""
    for name, value in {"BLOCK": 16, "FIRST": 2, "FURTHER": 3, "SENT": 2000, "DEVIATIONS": 9.0}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (500, 24)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(7)
    want = []
    for q in range(0, 500, 10):
        if vectors[q].any():
            order = sorted((-float(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q and v.any())[:6]
            want += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, 6)
    rows = {tuple(r) for r in found.collect()}
    assert len(rows) == len(want) and len(rows & set(want)) >= 0.99 * len(want)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 24)).astype(np.float32).astype(float)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (720, []), (740, [0.0] * 24), (760, [None] + [1.0] * 23), (780, [float("nan")] * 24), (800, [float("inf")] * 24), (None, [1.0] * 24), (820, [1.0, 2.0]), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 600, 20))
    hits = 0
    for q, found in got.items():
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        hits += len({*np.lexsort((np.arange(600), -scores))[:10].tolist()} & set(found))
    assert hits >= 0.97 * 10 * len(got)


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = [(i, prose(100 + i, 30).replace(",", "")) for i in range(20)] + [(98, "too short"), (99, None), (None, prose(5, 30))]
    rng = random.Random(2)
    rare = ["".join(rng.choices("bcdfglmnprstaeiou", k=7)) for _ in range(4000)]
    items = [(i, " ".join(rng.choices(rare, k=30)) if t and i is not None and i < 90 else t) for i, t in items]

    def host(n):
        return " ".join(rng.choices(rare, k=n))

    def reworded(text):
        return " ".join(w if rng.random() > 0.15 else rng.choice(rare) for w in text.split())

    rows = [(i, f"{host(200)} {reworded(items[i][1])} {host(100)}") for i in range(20)] + [(100 + i, host(300)) for i in range(50)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(docs, leaks.prepare_benchmark(docs, benchmark)).select("doc_id", F.explode("leaks.item_id")).collect()
    assert all(a == b for a, b in found) and len(found) >= 18
    assert leaks.find_leaks(docs, leaks.prepare_benchmark(docs, benchmark.limit(0))).where("size(leaks) > 0").count() == 0


def test_leaks_reworded_with_unseen_words_are_found(spark):
    rng = random.Random(4)
    pool = ["".join(rng.choices("bcdfglmnprstaeiou", k=7)) for _ in range(400)]
    items = [(i, " ".join(rng.sample(pool, 40))) for i in range(10)]
    # One word in four is replaced by one that no other text holds.
    reworded = [(i, " ".join(f"new{i}x{j}" if j % 4 == 1 else w for j, w in enumerate(text.split()))) for i, text in items]
    others = [(100 + i, " ".join(rng.sample(pool, 60))) for i in range(2000)]
    docs = spark.createDataFrame(reworded + others, "doc_id long, text string")
    prepared = leaks.prepare_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = leaks.find_leaks(docs, prepared).select("doc_id", F.explode("leaks.item_id")).collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(10)]


def test_short_items_are_found_word_for_word(spark):
    texts = ["So: who wrote the Amber Orbit? Nobody.", "who wrote the amber orbits", "who once wrote the amber orbit", "the", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short = [(1, "Who wrote the amber orbit?"), (2, "?!"), (3, "amber orbit nobody")]
    for items in (short, [*short, (4, prose(8, 30))]):
        prepared = leaks.prepare_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
        found = leaks.find_leaks(docs, prepared).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.word")
        assert sorted(map(tuple, found.collect())) == [(0, 1, 1), (0, 3, 4)]


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.maximal_segments(-np.ones(3)) == []


def test_a_toxic_passage_counts_wherever_it_stands():
    rude = [f"grolk{i}" for i in range(8)]  # made-up insults
    scores = np.full(toxicity.BUCKETS, -toxicity.DRIFT, np.float32)
    scores[toxicity.token_buckets(" ".join(rude))] = 2
    model = toxicity.ToxicityModel(scores, 1.0)
    passages, n = model.passages(" ".join([*rude, prose(6, 3000), *rude]))
    assert [(a, b) for a, b, _ in passages] == [(0, 8), (n - 8, n)]
    assert passages[0][2] == pytest.approx(passages[1][2], abs=1e-2)
    assert model.passages(" ".join(rude[:1] * 3000))[0] == []  # one odd word over and over


def test_learned_models_on_held_out_rows(spark, docs):
    rude = ["grolk", "vexnard", "blitherd"]  # made-up insults
    rows = [(i, prose(i, 60) + (" " + " ".join(random.Random(i).sample(rude, 2)) + " " + prose(-i - 1, 9) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train, test = df.where("doc_id < 400"), df.where("doc_id >= 400")
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(test, model)
    assert scored.where((F.col("toxicity.score") >= 0.7).cast("int") != F.col("toxic")).count() <= 4
    assert toxicity.score_toxicity(docs, model).where("toxicity.score IS NULL").count() == 0

    graded = df.select("doc_id", F.when(F.col("toxic") == 1, F.upper("text")).otherwise(F.col("text")).alias("text"), F.col("toxic").alias("grade"))
    fitted = quality.fit_quality(graded, graded.select("doc_id", "grade").where("doc_id < 400"), steps=100)
    assert quality.grade_documents(graded.where("doc_id >= 400"), fitted, 1).where("keep != (grade = 1)").count() <= 4
    assert quality.grade_documents(docs, fitted, 1).where("expected_grade IS NULL").count() == 0
    assert quality.fit_quality(graded, graded.select("doc_id", "grade").limit(0)).grades.tolist() == [0]

    spoken = df.select("text", F.lit("a").alias("lang")).union(df.select(F.translate("text", "aeiou", "öüäyé"), F.lit("b")))
    known = language.fit_languages(spoken)
    assert language.identify_languages(spoken, known).where("lang != lang_pred").count() == 0
    odd = language.identify_languages(docs, known).where("text IS NULL OR trim(text) = ''").select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in odd] == [("und", 0.0)]
    signs = spark.createDataFrame([("\xbd \xb2 \u2167",), ("12 %",), ("a " * 150_000,), ("\xd6",)], "text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(signs, known).collect()] == [True, True, False, False]


def test_checkpoint_folder_is_the_sessions(spark):
    assert common.checkpoint(spark.range(3)).count() == 3
