"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import count
from typing import AnyStr

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import checkpoint_root
from ridelens.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of a data folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def checkpoint(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the session's checkpoint folder, which
    every executor can read again after another one is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`; a missing id counts as
    empty text. Splits documents into training and held-out rows."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def trigram_buckets(text: str, bits: int) -> np.ndarray:
    """Hash bucket of every run of three characters, spaces at both ends
    included, so any text gives at least one."""
    c = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(c) < 3:
        c = np.append(c, np.uint32(32))
    h = c[:-2] * np.uint32(0x9E3779B1)
    h += c[1:-1] * np.uint32(0x85EBCA6B)
    h += c[2:]
    h *= np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x27D4EB2F)
    return h >> np.uint32(32 - bits)


def slices(text: AnyStr, boundary: re.Pattern[AnyStr], size: int = 1_000_000) -> Iterator[AnyStr]:
    """A long text in slices of about `size` characters, each but the last ending
    just before a match of `boundary`."""
    start = 0
    while len(text) - start > size and (cut := boundary.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def with_reference(docs: DataFrame) -> DataFrame:
    """`docs` with _id and _key, never NULL, by which results find their rows
    again. Rows equal in doc_id and text share them: they are one document."""
    missing = F.col("doc_id").isNull()
    return docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "_key": F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull(), missing),
    })


def packed(docs: DataFrame) -> DataFrame:
    """`docs` as doc_id, text and `rest`, a struct of its other columns by number,
    so that none of them can clash with a name that an operator uses."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *rest).alias("rest"))


def unpacked(docs: DataFrame, columns: Iterable[str]) -> list[Column]:
    """The columns of a table that was `packed`, given all their names in order."""
    number = count()
    return [F.col(c) if c in ("doc_id", "text") else docs["rest"][f"c{next(number)}"].alias(c) for c in columns]
