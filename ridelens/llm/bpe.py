"""Byte-pair encoding by speculation: propose tokens greedily, check every
adjacent pair, and merge step by step only where a check fails.

A row of tokens is what merging gives exactly if each token is what merging
makes of its own characters and each adjacent pair comes out of merging the
pair's characters as that pair. Both facts are looked up once and kept, so most
words need no merging at all.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read

#: Words, contractions, single digits and runs of other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s+")
#: Control characters that Python takes for white space, unlike Unicode.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Characters of strings, and pairs of tokens, remembered per worker; the memory
#: starts afresh when full.
REMEMBERED, PAIRS = 6_000_000, 2_000_000
#: Bytes from which a word is merged by itself.
LONG = 200


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes: a byte's own where
    Latin-1 prints it, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """A lower-casing byte-pair tokenizer with word ends, read from the text of
    its JSON file (vocabulary, merges, special tokens). Characters that Unicode
    has assigned only lately may count as letters here and as signs elsewhere."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

        # Tokens by their bytes, those that end a word apart from the others.
        letters = byte_letters()
        self.ending: dict[bytes, int] = {}
        self.inner: dict[bytes, int] = {}
        self.spelled: dict[int, bytes] = {}
        for token, i in vocab.items():
            if set(body := token.removesuffix(end)) <= letters.keys():
                self.spelled[i] = bytes(letters[c] for c in body)
                (self.inner if body == token else self.ending)[self.spelled[i]] = i
        self.longest = max(map(len, self.ending))
        # Length of the longest token that begins with these three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.inner:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.letter_ids = np.array([[kind[bytes([b])] for b in range(256)] for kind in (self.inner, self.ending)])

        # Merges sorted by their pair of ids: rank and resulting token.
        merges = spec["model"]["merges"]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])[order]

        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0

    def merge(self, words: list[bytes], ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: in each step every word
        joins its earliest learned pair, the leftmost if it has several. Returns
        all tokens and where each word's begin, with the end of the last."""
        sizes = np.array([len(w) for w in words])
        ids = self.letter_ids[0][np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(sizes)[ended] - 1
        ids[ends] = self.letter_ids[1][np.frombuffer(b"".join(words), np.uint8)[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            pair = np.append((ids[:-1] << 32) | ids[1:], -1)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[at] == pair
            known[:-1] &= word[:-1] == word[1:]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            place = np.arange(len(ids))
            best = np.minimum.reduceat(np.where(known, (self.ranks[at] << 32) | place, 1 << 62), starts)
            more = best < 1 << 62
            chosen = best[more] & 0xFFFFFFFF
            ids[chosen] = self.merged[at[chosen]]
            active = np.repeat(more, np.diff(starts, append=len(ids)))
            done.append((word[~active], ids[~active]))
            active[chosen + 1] = False
            word, ids = word[active], ids[active]
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, ids)
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def merge_long(self, word: bytes) -> list[int]:
        """What `merge` makes of one word, in n log n steps: pairs wait in a heap,
        and those whose tokens have changed since are passed over."""
        ids: list[int | None] = self.letter_ids[0][np.frombuffer(word, np.uint8)].tolist()
        ids[-1] = int(self.letter_ids[1][word[-1]])
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids)))
        learned = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))
        waiting: list[tuple[int, int, int, int]] = []

        def add(left: int) -> None:
            pair = (ids[left] << 32) | ids[after[left]]
            if pair in learned:
                rank, token = learned[pair]
                heapq.heappush(waiting, (rank, left, pair, token))

        for left in range(len(ids) - 1):
            add(left)
        while waiting:
            _, left, pair, token = heapq.heappop(waiting)
            right = after[left]
            if ids[left] is None or right == len(ids) or ids[left] << 32 | ids[right] != pair:
                continue
            ids[left], ids[right] = token, None
            after[left] = stop = after[right]
            before[stop] = left
            if stop < len(ids):
                add(left)
            if before[left] >= 0:
                add(before[left])
        return [i for i in ids if i is not None]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from left to right."""
        ids, i, last = [], 0, len(word) - 1
        ending, inner, reach, longest = self.ending, self.inner, self.reach, self.longest
        while (whole := ending.get(word[i : i + longest + 1])) is None:
            stop = min(i + reach.get(word[i : i + 3], 2), last)
            while (found := inner.get(word[i:stop])) is None:
                stop -= 1
            ids.append(found)
            i = stop
        ids.append(whole)
        return ids

    def _check_pairs(self, pairs: list[int]) -> None:
        """Remember of each pair whether merging its bytes gives just the two."""
        sides = [(pair >> 32, pair & 0xFFFFFFFF) for pair in pairs]
        spelled = [self.spelled[a] + self.spelled[b] for a, b in sides]
        ended = np.array([self.ending.get(self.spelled[b]) == b for _, b in sides], bool)
        ids, starts = self.merge(spelled, ended)
        two = np.diff(starts) == 2
        first = np.where(two, starts[:-1], 0)
        same = two & (((ids[first] << 32) | ids[np.minimum(first + 1, len(ids) - 1)]) == np.array(pairs))
        self.fits.update(zip(pairs, same.tolist(), strict=True))

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before: propose, check all adjacent pairs at
        once, and merge the words that failed."""
        spelled = [w.encode("utf-8", "surrogatepass") for w in words]
        if long := [i for i, w in enumerate(spelled) if len(w) > LONG]:
            self.known.update((words[i], np.array(self.merge_long(spelled[i]), "<i4").tobytes()) for i in long)
            words, spelled = ([x[i] for i in range(len(x)) if len(spelled[i]) <= LONG] for x in (words, spelled))
            if not words:
                return
        tried = [self.propose(w) for w in spelled]
        sizes = np.array([len(t) for t in tried])
        flat = np.fromiter((i for t in tried for i in t), np.int64, sizes.sum())
        starts = np.cumsum(sizes) - sizes
        inside = np.ones(len(flat), bool)
        inside[starts + sizes - 1] = False  # a word's last token has no right neighbour
        left = np.flatnonzero(inside)
        kinds, kind = np.unique((flat[left] << 32) | flat[left + 1], return_inverse=True)
        if new := [pair for pair in kinds.tolist() if pair not in self.fits]:
            self._check_pairs(new)
        failed = sizes == 1  # no pair speaks for a single token
        bad = np.zeros(len(flat), bool)
        bad[left] = ~np.array([self.fits[pair] for pair in kinds.tolist()], bool)[kind]
        failed |= np.logical_or.reduceat(bad, starts)
        again = np.flatnonzero(failed)
        ids, cuts = self.merge([spelled[i] for i in again], np.ones(len(again), bool))
        proposed, merged = flat.astype("<i4").tobytes(), ids.astype("<i4").tobytes()
        ends = (4 * (starts + sizes)).tolist()
        self.known.update((w, proposed[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))
        cuts = (4 * cuts).tolist()
        self.known.update((words[i], merged[a:b]) for i, a, b in zip(again.tolist(), cuts, cuts[1:], strict=False))

    @staticmethod
    def normalise(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letter by letter, as a sigma at a word's end stays an ordinary one.
        return "".join(c.lower() for c in text) if "\u03a3" in text else text.lower()

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens. No word goes across white
        space, so what stands between it is looked up as a whole."""
        split = [SPACE.split(text) if any(c in text for c in NOT_SPACE) else text.split() for text in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        if len(self.fits) > PAIRS:
            self.fits.clear()
        known = self.known
        if new := {c for chunks in split for c in chunks if c not in known}:
            words = {c: WORDS.findall(self.normalise(c)) for c in new}
            if unknown := list({w for found in words.values() for w in found if w not in known}):
                self.learn(unknown)
                self.held += sum(map(len, unknown))
            self.held += sum(map(len, new))
            known.update([(c, b"".join([known[w] for w in found])) for c, found in words.items() if found != [c]])
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; NULL is an empty text."""
        parts, ids = [self.special_pattern.split(text or "") for text in texts], []
        plain = iter(self._plain([part for split in parts for part in split]))
        for text, split in zip(texts, parts, strict=True):
            out = next(plain)
            if len(split) > 1:
                for token in self.special_pattern.findall(text):
                    out += np.array([self.special[token]], "<i4").tobytes() + next(plain)
            ids.append(np.frombuffer(out, "<i4"))
        return ids

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        out = [ids for i in range(0, len(texts), 256) for ids in self.encode_batch(texts[i : i + 256].to_pylist())]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *out]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens as they stand in the vocabulary, parted by spaces."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values), mask=ids.is_null() if ids.null_count else None)
        return pc.binary_join(tokens, " ")


_loaded: dict[int, WordBpe] = {}


def _worker_copy(definition: str) -> WordBpe:
    """One tokenizer per worker process, with all it has learned so far."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def load_definition(spark: SparkSession, path: str | None = None) -> str:
    """A tokenizer file's text, from any file system that Spark reads; without
    a path, word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return spark.read.text(path, wholetext=True).first()[0]


def encode(text: Column, definition: str) -> Column:
    """Token ids of a text column under the tokenizer `definition`."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _worker_copy(definition).encode_array(texts)

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Text of a token id column; NULL gives NULL."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return _worker_copy(definition).decode(rows)

    return text(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of `ids` and the `text` that these decode to, in one pass. Two
    columns of which one is made from the other would encode each text twice."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _worker_copy(definition)
        ids = bpe.encode_array(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "text"])

    return both(text)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """`docs` with `ids`, the tokens of the whole `text`. NULL and empty texts
    have none. An existing column of that name is replaced."""
    return docs.withColumn("ids", encode(F.col("text"), definition))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens and what they decode to, as digests."""
    tokens = encode_and_decode(F.col("text"), load_definition(spark, tokenizer))
    return read(spark, root, "documents").select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.text").cast("binary"), 256).alias("decoded_sha256"),
    )
