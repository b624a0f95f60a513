"""Byte-level byte-pair encoding with a segment tree.

A piece of text starts as its bytes. Again and again the pair of neighbours with
the lowest rank is joined, the leftmost if several have it, until no pair is in
the vocabulary. A segment tree over the piece's byte positions holds the rank of
the pair that begins at each, and in every node the least below it. So the next
pair is read off the root, and a merge costs three updates along a path of the
tree: a piece of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read

#: Contractions, words, numbers and signs, each with one space before it, and
#: white space, of which the last character goes with what follows.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Unicode's white space.
SPACES = "".join(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))
#: Stretches that no piece crosses: what stands between white space, with one
#: space before it, and the white space itself.
CHUNKS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")
#: Characters of strings remembered per worker, and of the longest such string.
REMEMBERED, LONGEST = 8_000_000, 64
#: Above every rank.
NONE = 1 << 62


class ByteBpe(dict):
    """Tokens of a rank file (lines of a token in base64 and its rank), with the
    encoding of the strings met so far: `bpe[text]` is the bytes of the ids of a
    chunk or piece. They are forgotten once they exceed `REMEMBERED` characters."""

    def __init__(self, definition: str):
        super().__init__()
        rows = (line.split() for line in definition.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        spelled = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        self.held = 0

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        n = len(piece)
        leaves = n - 1
        # A pair's entry is its rank and place in one number, so the least of
        # two entries is the lower rank or else the one further left.
        pairs = [ranks.get(piece[i : i + 2], -1) for i in range(leaves)]
        tree = [NONE] * leaves + [rank * n + i if rank >= 0 else NONE for i, rank in enumerate(pairs)]
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b

        # Of the token that begins at a place: where it ends, and where the one
        # before it begins.
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        while (best := tree[1]) < NONE:
            left = best % n
            right = ends[left]
            ends[left] = stop = ends[right]
            before[stop] = left
            changed = []
            if right < leaves:
                changed.append((right, None))
            if left:
                first = before[left]
                changed.append((first, ranks.get(piece[first:stop])))
            changed.append((left, ranks.get(piece[left : ends[stop]]) if stop < n else None))
            for place, rank in changed:
                entry = NONE if rank is None else rank * n + place
                node = leaves + place
                tree[node] = entry
                while node > 1:
                    beside = tree[node ^ 1]
                    if beside < entry:
                        entry = beside
                    node >>= 1
                    if tree[node] == entry:
                        break
                    tree[node] = entry
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : ends[start]]])
            start = ends[start]
        return ids

    def __missing__(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        if len(pieces) > 1:
            ids = b"".join([self[piece] for piece in pieces])
        else:
            ids = np.array(self.merge(text.encode("utf-8", "surrogatepass")), "<i4").tobytes()
        if len(text) <= LONGEST:
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            self[text] = ids
            self.held += len(text)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; NULL is an empty text."""
        rows = [b"".join(map(self.__getitem__, CHUNKS.findall(text.as_py() or ""))) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(row) // 4 for row in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        known = pc.if_else(pc.less(pc.cast(ids.values, pa.uint32(), safe=False), len(self.tokens)), ids.values, None)
        spelled = pc.fill_null(self.tokens.take(known), b"")
        rows = pa.ListArray.from_arrays(ids.offsets, spelled, mask=ids.is_null() if ids.null_count else None)
        return pc.binary_join(rows, b"")


_loaded: dict[int, ByteBpe] = {}


def _worker_copy(definition: str) -> ByteBpe:
    """One tokenizer per worker process, with what it remembers."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def load_ranks(spark: SparkSession, path: str | None = None) -> str:
    """A rank file's text, from any file system that Spark reads; without a
    path, byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return spark.read.text(path, wholetext=True).first()[0]


def encode(text: Column, ranks: str) -> Column:
    """Token ids of a text column; NULL and empty texts have none. Special
    tokens are ordinary text. Characters that Unicode has assigned only lately
    may count as letters here and as signs elsewhere."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _worker_copy(ranks).encode(texts)

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes of a token id column. NULL gives NULL; ids that the vocabulary
    lacks, and NULL ids, stand for nothing."""

    @F.arrow_udf("binary")
    def content(rows: pa.Array) -> pa.Array:
        return _worker_copy(ranks).decode(rows)

    return content(ids)


def encode_and_decode(text: Column, ranks: str) -> Column:
    """Struct of `ids` and the `bytes` that these decode to, in one pass. Two
    columns of which one is made from the other would encode each text twice."""

    @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _worker_copy(ranks)
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "bytes"])

    return both(text)


def byte_token_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every document's tokens and the bytes they decode to, as digests."""
    tokens = encode_and_decode(F.col("text"), load_ranks(spark, path))
    docs = read(spark, root, "documents").select("doc_id", tokens.alias("tokens"))
    return docs.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("tokens.bytes", 256).alias("decoded_sha256"),
    )
