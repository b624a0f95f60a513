"""Removing long passages that occur more than once, to the byte.

Finds every string of a given length that starts at more than one place, as a
suffix array would by sorting all suffixes, but sorts only those that can match.

A difference cover is a set of places, one in eleven here, such that any two
places reach the set together within a fixed distance. So wherever two long
strings are equal, somewhere near their start both have a place of the cover
with an equal, shorter string. Those shorter strings are ranked first. A suffix
near none that is shared cannot repeat; the others are sorted by their whole
prefix. Both sorts go bucket by bucket, each holding a fixed amount of text.

The text itself is packed into blocks once and stays where it is: sorted
fingerprints travel to the buckets, and one bit for each comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import checkpoint, read
from ridelens.session import scratch_folder

#: A perfect difference set: every number below 133 is the difference of two of these, modulo 133.
PERIOD = 133
COVER = (0, 1, 8, 21, 39, 43, 48, 54, 73, 105, 117, 131)
#: Bytes of text in one block, and for each bucket.
BLOCK = 8 << 20
#: Bytes fingerprinted at a time.
STEP = 1 << 20


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    up = np.full(length, base, np.uint64)
    down = np.full(length, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64), np.cumprod(up), np.cumprod(down)


def fingerprints(data: np.ndarray, places: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Fingerprint of the `length` bytes from each of the sorted `places`, equal
    for equal strings wherever they stand."""
    random, up, down = _powers(STEP + length + 1)
    out = np.empty(len(places), np.uint64)
    for start in range(0, len(data), STEP):
        a, b = np.searchsorted(places, [start, start + STEP])
        if a == b:
            continue
        part = data[start : start + STEP + length]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(random[part] * up[: len(part)])])
        at = places[a:b] - start
        out[a:b] = (sums[at + length] - sums[at]) * down[at]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out >> np.uint64(64 - bits)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents in blocks of some 8 MB, compressed."""
    ids: list = []
    texts: list[bytes] = []
    task, number, size = TaskContext.get().partitionId(), 0, 0

    def block() -> pa.RecordBatch:
        data = b"".join(texts)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([task << 32 | number]),
            "doc_ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            "data": [pa.compress(data, "zstd", asbytes=True)],
        })

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BLOCK:
                yield block()
                ids, texts, number, size = [], [], number + 1, 0
    if ids:
        yield block()


class _Block:
    """One block's text and the places at which its strings may repeat."""

    def __init__(self, row: dict, length: int, bits: int):
        self.row, self.length = row, length
        sizes = np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(sizes)
        raw = pa.decompress(row["data"], int(sizes.sum()), "zstd", asbytes=True) if sizes.sum() else b""
        self.data = np.frombuffer(raw, np.uint8)
        short = length - PERIOD + 1
        places = (np.arange(-(-len(self.data) // PERIOD))[:, None] * PERIOD + np.array(COVER)).ravel()
        self.samples = self._inside(places[places < len(self.data)], short)
        self.sample_prints = fingerprints(self.data, self.samples, short, bits)

    def _inside(self, places: np.ndarray, length: int) -> np.ndarray:
        """Those places with `length` bytes left in their document."""
        return places[places + length <= self.ends[np.searchsorted(self.ends, places, "right")]] if len(places) else places

    def candidates(self, sample_bits: list | None) -> np.ndarray:
        """Places up to one period before a shared place of the cover."""
        shared = self.samples[_repeated(self.sample_prints, sample_bits)]
        near = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(near, np.maximum(shared - PERIOD + 1, 0), 1)
        np.subtract.at(near, shared + 1, 1)
        # At most as many samples overlap as the cover has members.
        return self._inside(np.flatnonzero(np.cumsum(near[:-1], dtype=np.int8)), self.length)


def _repeated(prints: np.ndarray, pieces: list | None) -> np.ndarray:
    """Which fingerprints occur twice in this block, or elsewhere by the bits
    that the buckets have sent back."""
    kinds, at, times = np.unique(prints, return_inverse=True, return_counts=True)
    shared = times > 1
    if pieces:
        sent = [np.unpackbits(np.frombuffer(p["bits"], np.uint8), count=p["n"]) for p in sorted(pieces, key=lambda p: p["bucket"])]
        shared |= np.concatenate(sent).astype(bool)
    return shared[at]


def _send(block: int, prints: np.ndarray, bits: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct fingerprints, sorted and cut into buckets. Equal bytes
    of neighbours stand together, which Spark's compression makes use of."""
    kinds = np.unique(prints)
    edges = np.array([-(-(i << bits) // buckets) for i in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(kinds, edges).tolist(), len(kinds)]
    full = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array(full, pa.int32()),
        "block": pa.array([block] * len(full), pa.int64()),
        "prints": pa.array([kinds[cuts[i] : cuts[i + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for i in full], pa.binary()),
    })


def _sort_bucket(table: pa.Table) -> pa.Table:
    """Sort one bucket and tell each block which of its fingerprints another
    block has too."""
    parts = [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in table["prints"].to_pylist()]
    prints = np.concatenate(parts)
    order = np.argsort(prints)
    ranked = prints[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(prints), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(shared[end - len(p) : end]).tobytes() for p, end in zip(parts, ends, strict=True)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "n": pa.array([len(p) for p in parts], pa.int32()), "bits": pa.array(bits, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """For each row of `docs` (doc_id: long, text) what is left when every byte
    goes that lies in a `length`-byte string found at another place too.

    Returns doc_id, n_bytes, spans (the maximal removed runs, start and end in
    bytes) and kept (binary: a run may cut a character). Strings may overlap and
    may repeat within one document, but never go across documents; they are
    judged on the texts as given. A NULL text is empty. Other columns are left
    out.

    Strings count as equal if their 63-bit fingerprints are. `length` is at
    least 165 bytes.
    """
    if length < PERIOD + 32:
        raise ValueError(f"length must be at least {PERIOD + 32}")
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BLOCK + 1
    bits = min(63, total.bit_length() + 16)

    # Bucketed by block, so that joins bring the small side to the text.
    name, path = f"blocks_{scratch_folder(spark, 'x').rsplit('-', 1)[1]}", scratch_folder(spark, "text-blocks")
    packed = docs.select("doc_id", "text").mapInArrow(_pack, "block long, doc_ids array<long>, sizes array<long>, data binary")
    packed.write.bucketBy(min(buckets, 50_000), "block").option("path", path).saveAsTable(name)
    blocks = spark.table(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1).to_pylist()[0]

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            yield from _send(row["block"], _Block(row, length, bits).sample_prints, bits, buckets)

    def send_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            block = _Block(row, length, bits)
            yield from _send(row["block"], fingerprints(block.data, block.candidates(row["samples"]), length, 63), 63, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            block = _Block(row, length, bits)
            places = block.candidates(row["samples"])
            places = places[_repeated(fingerprints(block.data, places, length, 63), row["strings"])]
            change = np.zeros(len(block.data) + 1, np.int32)
            change[places] += 1
            change[places + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans, kept = [], []
            for start, end in zip([0, *block.ends[:-1].tolist()], block.ends.tolist(), strict=True):
                edges = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(block.data[start:end][~gone[start:end]].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_bytes": pa.array(row["sizes"], pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
            })

    def shared(sent: DataFrame, column: str) -> DataFrame:
        found = sent.groupBy("bucket").applyInArrow(_sort_bucket, "block long, bucket int, n int, bits binary")
        return checkpoint(found.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(column)))

    sent = "bucket int, block long, prints binary"
    samples = shared(blocks.mapInArrow(send_samples, sent), "samples")
    strings = shared(blocks.join(samples, "block", "left").mapInArrow(send_candidates, sent), "strings")
    both = samples.join(strings, "block", "left")
    found = blocks.join(both, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    # The result reads the files, which stay; only their name leaves the catalog.
    spark.sql(f"DROP TABLE {name}")
    return found


def repeat_digests(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document."""
    found = remove_repeats(read(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
