"""Benchmark items that leaked into documents, paraphrases included.

Passages of the benchmark are TF-IDF vectors, weighted by how rare words are in
all documents. A randomised SVD gives them a small latent space. Windows of
every document are compared with them there by cosine, and what comes close is
checked word by word: the longest common subsequence with the whole item and
with its answer. Stretches of text that lack too many of an item's words for that
last check are not compared with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import checkpoint, packed, read, unpacked

WORD = re.compile(r"\w+")
#: Words of a passage, and how far apart windows of a document begin.
PASSAGE, STRIDE = 16, 4
#: Words of a document whose windows are searched together.
STRETCH = 128
#: Dimensions of the latent space.
RANK = 128
#: Items searched for in one pass over the documents.
MAX_ITEMS = 2_000
#: Items with fewer words can't be told from chance once reworded: only exact runs of all their words count.
LEAST_WORDS = 8


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def answer_of(text: str) -> int:
    """Where an item's answer begins, in words: after its last question mark
    if five words follow, else with the last sentences that have as many."""
    words, start = words_of(text), 0
    for end in re.finditer(r"[.!?\n]+", text):
        before = len(words_of(text[: end.start()]))
        if before <= len(words) - 5:
            start = before
    return start


def common_subsequence(item: list[str], text: list[str]) -> int:
    """Length of the longest common subsequence of words, the item's words
    side by side as the bits of one number."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for at in filter(None, map(places.get, text)):
        hit = open_ & at
        open_ = (open_ + hit | open_ - hit) & full
    return len(item) - open_.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None], 1e-12)


def _starts(n: int, stride: int) -> list[int]:
    """Window starts that cover n words, the last window ending with them."""
    return [*range(0, n - PASSAGE, stride), max(n - PASSAGE, 0)]


@dataclass
class Benchmark:
    """Items of one pass with what it takes to find them."""

    item_ids: list[int]
    items: list[list[str]]
    answers: list[int]
    vocabulary: dict[str, int]
    rarity: np.ndarray = field(default_factory=lambda: np.zeros(0))
    basis: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # the last row, all 0, is for other words
    passages: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    passage_item: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    short: dict[tuple[str, ...], list[int]] = field(default_factory=dict)  # ids of the short items by their words

    def vectors(self, at: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space for windows of word numbers (-1:
        not in the vocabulary)."""
        return _unit(self.basis[at].sum(1))

    def vectors_along(self, at: np.ndarray, n: int) -> np.ndarray:
        """The same for n windows, one every `STRIDE` of the word numbers. They
        overlap, so each step between them is added up once."""
        steps = self.basis[at[: (n - 1) * STRIDE + PASSAGE]].reshape(-1, STRIDE, self.basis.shape[1]).sum(1)
        return _unit(sum(steps[i : i + n] for i in range(PASSAGE // STRIDE)))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(words) for words in self.items])

    @cached_property
    def uses(self) -> np.ndarray:
        """How often each item (column) uses each word (row); the last row is
        for words not in the vocabulary."""
        uses = np.zeros((len(self.vocabulary) + 1, len(self.items)), np.float32)
        for i, words in enumerate(self.items):
            np.add.at(uses[:, i], [self.vocabulary[w] for w in words], 1)
        return uses

    def short_leaks(self, words: list[str]) -> list[dict]:
        """The short items that a text holds word for word."""
        found = []
        for n in sorted(set(map(len, self.short))):
            for run in sorted(self.short.keys() & set(zip(*(words[i:] for i in range(n)), strict=False))):
                place = next(i for i in range(len(words)) if tuple(words[i : i + n]) == run)
                found += [{"item_id": i, "cosine": 1.0, "shared": 1.0, "answer_shared": 1.0, "word": place} for i in self.short[run]]
        return found

    def leaks(self, text: str | None, least_cosine: float, least_shared: float) -> list[dict]:
        """The items that a text holds."""
        words = words_of(text)
        found = self.short_leaks(words)
        if not self.items:
            return found
        get = self.vocabulary.get
        known = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
        starts = np.array(_starts(len(known), STRIDE))
        if len(known) < PASSAGE:
            known = np.append(known, np.full(PASSAGE - len(known), -1))
        around, least = int(self.sizes.max()), least_shared * self.sizes - 1e-3
        best: dict[int, list[tuple[float, int]]] = {}
        for first in range(0, len(words), STRETCH):
            part = starts[slice(*np.searchsorted(starts, [first, first + STRETCH]))]
            # All that an item's words are looked for in, for any of these windows.
            near_by = np.zeros(len(self.uses), bool)
            near_by[known[max(first - around, 0) : first + STRETCH + PASSAGE + around]] = True
            possible = np.add.reduce(self.uses[np.flatnonzero(near_by)]) >= least
            if not len(part) or not possible.any():
                continue
            passages = np.flatnonzero(possible[self.passage_item])
            # The text's last window may be out of step with the others.
            ends = int(part[-1] == starts[-1])
            vectors = [self.vectors_along(known[first:], len(part) - ends)] if len(part) > ends else []
            vectors += [self.vectors(known[None, -PASSAGE:])] * ends
            cosines = np.concatenate(vectors) @ self.passages[passages].T
            for window, passage in zip(*np.nonzero(cosines >= least_cosine), strict=True):
                item = int(self.passage_item[passages[passage]])
                best.setdefault(item, []).append((float(cosines[window, passage]), int(part[window])))
        for item, near in best.items():
            wanted, answer = self.items[item], self.answers[item]
            checked: set[int] = set()
            hit = None
            for cosine, start in sorted(near, reverse=True):
                if start // PASSAGE in checked:
                    continue
                checked.add(start // PASSAGE)
                region = words[max(start - len(wanted), 0) : start + PASSAGE + len(wanted)]
                all_of = common_subsequence(wanted, region) / len(wanted)
                if all_of < least_shared or (hit and all_of <= hit["shared"]):
                    continue
                of_answer = common_subsequence(wanted[answer:], region) / (len(wanted) - answer)
                if of_answer >= 0.5:
                    hit = {"item_id": self.item_ids[item], "cosine": cosine, "shared": all_of, "answer_shared": of_answer, "word": start}
                if hit and hit["shared"] == 1:
                    break
            found += [hit] if hit else []
        return found


def _rarity(docs: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """Log of all documents to those that hold a word, for each word of the
    vocabulary."""
    wanted = vocabulary.keys()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                n[[vocabulary[w] for w in wanted & set(words_of(text))]] += 1
                n[-1] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(len(n)), pa.int32()), "n": n})

    totals = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 1)
    n[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return np.log((n[-1] + 1) / (n[:-1] + 0.5))


def _latent_basis(passages: DataFrame, rarity: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Right singular vectors of the TF-IDF matrix of `passages` (words:
    array<int>), by randomised subspace iteration.

    The matrix stays spread over Spark's tasks: each round they multiply their
    rows with the current basis and back, and only sums of the size of the
    basis, vocabulary by rank, come together.
    """

    def multiply(basis: np.ndarray):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(basis)
            for batch in batches:
                for words in batch["words"].to_pylist():
                    at, times = np.unique(words, return_counts=True)
                    row = times * rarity[at]
                    row /= max(np.linalg.norm(row), 1e-12)
                    out[at] += np.outer(row, row @ basis[at])
            used = np.flatnonzero(out.any(1))
            yield pa.RecordBatch.from_pydict({"word": pa.array(used, pa.int32()), "row": pa.array(list(out[used]), pa.list_(pa.float64()))})

        return rows

    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(rarity), min(RANK, len(rarity)))))[0]
    for _ in range(rounds):
        parts = passages.mapInArrow(multiply(basis), "word int, row array<double>").toArrow()
        product = np.zeros_like(basis)
        if len(parts):
            np.add.at(product, parts["word"].to_numpy(), np.stack(parts["row"].to_numpy()))
        basis = np.linalg.qr(product)[0]
    return basis


def prepare_benchmark(docs: DataFrame, benchmark: DataFrame) -> Iterator[Benchmark]:
    """Latent spaces for all items of `benchmark` (item_id, text), at most some
    `MAX_ITEMS` in each, one after the other; word statistics come from all of `docs`.

    Items without a word, NULL texts among them, and items without an id are left
    out. Repeated rows count once.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").dropna().distinct()
    groups = -(-items.count() // MAX_ITEMS)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        short: dict[tuple[str, ...], list[int]] = {}
        for row in rows:
            if 0 < len(words := words_of(row.text)) < LEAST_WORDS:
                short.setdefault(tuple(words), []).append(row.item_id)
        rows = [row for row in rows if len(words_of(row.text)) >= LEAST_WORDS]
        if not rows:
            if short:
                yield Benchmark([], [], [], {}, short=short)
            continue
        texts = [words_of(row.text) for row in rows]
        vocabulary = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
        it = Benchmark([row.item_id for row in rows], texts, [answer_of(row.text) for row in rows], vocabulary, short=short)
        it.rarity = _rarity(docs, vocabulary)
        numbers = [[vocabulary[w] for w in words] for words in texts]
        cut = [(i, n[a : a + PASSAGE]) for i, n in enumerate(numbers) for a in _starts(len(n), PASSAGE // 2)]
        passages = spark.createDataFrame([(words,) for _, words in cut], "words array<int>")
        it.basis = np.pad(_latent_basis(passages, it.rarity) * it.rarity[:, None], ((0, 1), (0, 0))).astype(np.float32)
        padded = np.array([words + [-1] * (PASSAGE - len(words)) for _, words in cut])
        it.passages, it.passage_item = it.vectors(padded), np.array([i for i, _ in cut])
        yield it


def find_leaks(docs: DataFrame, benchmarks: Iterable[Benchmark], least_cosine: float = 0.5, least_shared: float = 0.6) -> DataFrame:
    """`docs` with `leaks`, the benchmark items found anywhere in the whole
    `text`: item_id, cosine, the shares of the item's and of its answer's words
    found in order, and the word at which the match was seen.

    An item counts if `least_shared` of its words and half of its answer's are
    there; one of fewer than `LEAST_WORDS` words only if all of them are there in
    one run. NULL and empty texts hold none. An existing column is replaced. The
    tasks hold all of `benchmarks` at once; `leaked_pairs` and `drop_leaks` take them
    one by one.
    """
    benchmarks = list(benchmarks)

    @F.arrow_udf("array<struct<item_id: long, cosine: double, shared: double, answer_shared: double, word: int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("shared", pa.float64()), ("answer_shared", pa.float64()), ("word", pa.int32())]))
        return pa.array([[x for b in benchmarks for x in b.leaks(text, least_cosine, least_shared)] for text in texts.to_pylist()], kind)

    return docs.withColumn("leaks", leaks("text"))


def leaked_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id and what
    `find_leaks` says of the item. Each group of items has a pass of its own over
    `docs`, whose rows are kept before the next group is prepared, so a large
    benchmark needs more time but not more memory."""

    def pairs(docs: DataFrame, groups: list[Benchmark]) -> DataFrame:
        found = find_leaks(docs.select("doc_id", "text"), groups)
        return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

    passes = (checkpoint(pairs(docs, [group])) for group in prepare_benchmark(docs, benchmark))
    return reduce(DataFrame.unionAll, passes, pairs(docs.where(F.lit(False)), []))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, one row per pair."""
    return leaked_pairs(read(spark, root, "documents"), read(spark, root, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """`docs` without those that hold a benchmark item. Between two groups of items
    the documents left are written to the checkpoint folder."""
    kept = packed(docs)
    for number, group in enumerate(prepare_benchmark(docs, read(spark, root, "benchmark"))):
        kept = find_leaks(checkpoint(kept) if number else kept, [group]).where(F.size("leaks") == 0).drop("leaks")
    return kept.select(*unpacked(kept, docs.columns))
