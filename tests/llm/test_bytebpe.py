"""Byte-level tokens against the library of the rank file's format. All texts are
made up for the tests."""

import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ridelens.llm import bytebpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    own = bytebpe.ByteBpe(ranks)
    return tiktoken.Encoding("own", pat_str=bytebpe.PIECES.pattern, mergeable_ranks=own.ranks, special_tokens={})


def test_tokens_equal_the_librarys(spark, ranks, library):
    rng = random.Random(3)
    signs = " \n\t'sabtree\xe91\xbd!.\x1c\xa0\xdf" + chr(0x3000) + chr(0x1F600)
    texts = ["", " ", "a  b", " 's don't WE'LL\r\n", "<|endoftext|>", "x" * 5001, " " * 3001 + "x", None]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts.append("".join(rng.choice("acgt") for _ in range(20_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    both = bytebpe.encode_and_decode(F.col("text"), ranks)
    for row in df.select("text", both.alias("both")).collect():
        assert row.both.ids == library.encode_ordinary(row.text or "")
        assert row.both.bytes == (row.text or "").encode()
    apart = df.limit(3).select(bytebpe.decode(bytebpe.encode(F.col("text"), ranks), ranks).alias("bytes"))
    assert [bytes(r.bytes) for r in apart.collect()] == [b"", b" ", b"a  b"]


def test_unknown_ids_and_forgetting(ranks, library, monkeypatch):
    monkeypatch.setattr(bytebpe, "REMEMBERED", 20)
    own = bytebpe.ByteBpe(ranks)
    assert own.decode(pa.array([[0, 60_000, -1, None, 1], [], None])).to_pylist() == [own.tokens[0].as_py() + own.tokens[1].as_py(), b"", None]
    texts = ["the quick brown fox jumps over the lazy dog"] * 3
    assert own.encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_very_long_word_takes_seconds(ranks):
    word = "".join(random.Random(1).choices("acgt", k=300_000)).encode()
    began = time.monotonic()
    ids = bytebpe.ByteBpe(ranks).merge(word)
    assert len(ids) < len(word) and time.monotonic() - began < 30
