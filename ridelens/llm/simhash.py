"""Near-duplicate documents by SimHash, found with covering bit masks.

Two fingerprints that differ in few bits agree on all bits of some mask, for
masks built so that any few bits are left out by one of them. Every pair within
the radius therefore meets in a table, with no chance of being missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.llm.common import checkpoint, packed, read, unpacked, with_reference
from ridelens.llm.components import components

BITS = 64
#: Groups up to this size are compared pair by pair, larger ones by their neighbours.
SMALL_GROUP = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if it is in over half of the hashes of
    its word shingles. Texts without words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    # Shingles as slices of the line: from the start of one word to the end of a later one.
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, stops, strict=False)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_in = np.zeros(BITS, np.int64)
    for i in range(0, len(rows), 4096):
        set_in += np.unpackbits(rows[i : i + 4096], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(rows)).tobytes(), "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks such that any `radius` bits lie outside one.

    Each bit gets a non-zero label of radius + 1 binary digits, and mask v holds
    the bits whose label has an odd number of ones in common with v. For any
    `radius` labels some v has an even number in common with each.
    """
    labels = [1 + i % ((2 << radius) - 1) for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2 << radius)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _meet(radius: int):
    """Within each group of (mask, masked) in sorted rows: link the pairs in
    reach, or, where a group is large or goes on in another batch, pass its
    fingerprints on with b NULL."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            table, masked, prints = (batch[c].to_numpy() for c in ("mask", "masked", "print"))
            cuts = np.flatnonzero((table[1:] != table[:-1]) | (masked[1:] != masked[:-1])) + 1
            cuts = np.concatenate([[0], cuts, [len(prints)]])
            sizes = np.diff(cuts)
            wide = sizes > SMALL_GROUP
            wide[0] = wide[-1] = True
            wide_prints = prints[np.repeat(wide, sizes)]
            left, right = [], []
            small = np.repeat(~wide, sizes)
            group = np.repeat(np.arange(len(sizes)), sizes)
            for apart in range(1, int(sizes[~wide].max(initial=0))):
                same = small[:-apart] & (group[:-apart] == group[apart:])
                a, b = prints[:-apart][same], prints[apart:][same]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
                left.append(a[near])
                right.append(b[near])
            a = np.concatenate([wide_prints, *left])
            b = np.concatenate([np.zeros_like(wide_prints), *right])
            yield pa.RecordBatch.from_pydict({"a": a, "b": pa.array(b, mask=np.arange(len(a)) < len(wide_prints))})

    return scan


def _neighbours(steps: int):
    """Each fingerprint under all values within `steps` bits of it."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.concatenate([[0], 1 << np.arange(BITS, dtype=np.uint64)]).astype(np.uint64)
        flips = np.zeros(1, np.uint64)
        for _ in range(steps):
            flips = np.unique(flips[:, None] ^ bits)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                prints = batch["print"][i : i + 1000].to_numpy()
                near = (prints.view(np.uint64)[:, None] ^ flips).view(np.int64)
                yield pa.RecordBatch.from_pydict({"near": near.ravel(), "print": np.repeat(prints, len(flips))})

    return spread


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `print` (long) within
    `radius` bits of each other, directly or through others in reach.

    Rows are range-partitioned by masked value and fingerprint, so a large group
    is dealt over many tasks. Its members are linked through common neighbours
    instead of pairwise: two fingerprints are within 2k bits exactly if some
    value is within k bits of both. An odd radius compares its large groups'
    neighbours once more. No group is capped.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(_signed(m)).alias("bits")) for i, m in enumerate(covering_masks(radius))]))
    keyed = prints.select("print", masks.alias("m")).select("m.mask", F.col("print").bitwiseAND(F.col("m.bits")).alias("masked"), "print")
    ordered = keyed.repartitionByRange("mask", "masked", "print").sortWithinPartitions("mask", "masked", "print")
    met = checkpoint(ordered.mapInArrow(_meet(radius), "a long, b long"))
    wide = met.where("b IS NULL").select(F.col("a").alias("print")).distinct()
    near = wide.mapInArrow(_neighbours(radius // 2), "near long, print long")
    if radius % 2:
        # One side goes a bit further than the other.
        far = wide.mapInArrow(_neighbours(radius // 2 + 1), "near long, print long")
        pairs = near.join(far.withColumnRenamed("print", "b"), "near").select(F.col("print").alias("a"), "b")
    else:
        least = near.groupBy("near").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
        pairs = least.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b"))
    return met.where("b IS NOT NULL").union(pairs.where("a != b")).distinct()


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, n) for t, n in zip(texts, words, strict=True)], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """For each row of `docs` (doc_id, text) its doc_id, print, the SimHash of
    the whole text, and component_id, the smallest doc_id that can be reached
    over fingerprints at most `radius` bits apart. doc_id may be of any type
    that has an order.

    Words are parted by ASCII white space and A-Z count as a-z. Texts with fewer
    words than a shingle are one shingle; texts without words, NULL among them,
    have fingerprint zero and link like any other. Documents with equal
    fingerprints are linked through it, so copies never multiply into pairs. A
    component whose documents have no id has none.
    """
    printed = checkpoint(docs.select("doc_id", _fingerprints("text", F.lit(shingle_words)).alias("print")))
    firsts = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(firsts.select("print"), radius))
    named = firsts.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return printed.join(named.select("print", "root").join(smallest, "root").drop("root"), "print")


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest
    doc_id. Documents without an id come last, and of repeated rows one stays."""
    docs_by_name = with_reference(packed(docs))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "_id", "_key")
    found = near_duplicates(docs_by_name.select(name.alias("doc_id"), "text"), shingle_words, radius)
    chosen = found.select("component_id._id", "component_id._key").distinct()
    kept = docs_by_name.join(chosen, ["_id", "_key"], "leftsemi").dropDuplicates(["_id", "_key"])
    return kept.select(*unpacked(kept, docs.columns))
