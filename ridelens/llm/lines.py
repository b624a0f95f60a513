"""Removing lines that many documents share, such as menus and notices.

The hashes of all lines are range-partitioned and sorted by hash, document and
position. One pass over each sorted partition finds what to drop, and only
compressed bitmaps of the lines to keep travel back to the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.llm.common import checkpoint, packed, read, unpacked, with_reference

BLANK = b" \t\n\x0b\x0c\r"
#: A line: the two halves of its hash, its document, its position.
LINE = ("high", "low", "_id", "_key", "line")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every line that isn't blank; trimmed and lower-cased lines
    count as equal."""
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        docs: list[int] = []
        places: list[int] = []
        hashes: list[bytes] = []

        def lines(docs=docs, places=places, hashes=hashes, batch=batch) -> pa.RecordBatch:
            halves, at = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2), pa.array(docs, pa.int32())
            columns = (halves[:, 0], halves[:, 1], batch["_id"].take(at), batch["_key"].take(at), pa.array(places, pa.int32()))
            return pa.RecordBatch.from_pydict(dict(zip(LINE, columns, strict=True)))

        for doc, text in enumerate(batch["text"].to_pylist()):
            for place, line in enumerate((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")):
                if key := line.strip(BLANK):
                    docs.append(doc)
                    places.append(place)
                    hashes.append(digest(key))
            if len(docs) > 200_000:
                yield lines()
                docs.clear(), places.clear(), hashes.clear()
        if docs:
            yield lines()


def _find_shared(min_docs: int, keep_first: bool):
    """Scan of sorted lines that tells which to drop.

    Runs of one hash inside an Arrow batch are decided at once. The run at
    either edge may go on elsewhere: a slice of it that already has `min_docs`
    documents drops all rows but its first, and what is undecided leaves with
    `docs`, the number of documents that the slice adds to the run.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in LINE], 1)
            before = np.vstack([~rows[:1] if last is None else last, rows[:-1]])
            last = rows[-1:]
            new_doc = (rows[:, :4] != before[:, :4]).any(1)
            first = (rows[:, :2] != before[:, :2]).any(1)
            first[0] = True
            run = np.cumsum(first) - 1
            docs = np.add.reduceat(new_doc.astype(np.int64), np.flatnonzero(first))
            edge = (run == 0) | (run == run[-1])
            shared = docs[run] >= min_docs
            drop = shared & np.where(edge, ~first, ~(first & keep_first))
            out = drop | edge
            adds = pa.array((docs[run] * first)[out], mask=drop[out])
            columns = [pa.array(rows[out, i]) for i in range(4)] + [pa.array(rows[out, 4].astype(np.int32)), adds]
            yield pa.RecordBatch.from_arrays(columns, names=[*LINE, "docs"])

    return scan


@F.pandas_udf(T.BinaryType())
def _pack(lines: pd.Series) -> pd.Series:
    """Bitmap with a zero for each listed line, compressed; lines past its end stay."""

    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(pack)


def shared_line_bitmaps(docs: DataFrame, min_docs: int, keep_first: bool = False) -> DataFrame:
    """Bitmaps (_id, _key, keep) of the lines to keep, for the documents that
    hold a line found in `min_docs` or more documents.

    Lines are equal if they are so after trimming ASCII white space and
    lower-casing A-Z; blank lines are never shared. With `keep_first`, the first
    line of each kind stays, by document id and position. `docs` comes from
    `with_reference`; its repeated rows count as one document.
    """
    lines = docs.select("_id", "_key", "text").mapInArrow(
        _hash_lines, "high long, low long, _id long, _key long, line int"
    )
    ordered = lines.repartitionByRange("high", "low", "_id", "_key").sortWithinPartitions(*LINE)
    found = ordered.mapInArrow(
        _find_shared(min_docs, keep_first), "high long, low long, _id long, _key long, line int, docs long"
    )
    found = checkpoint(found)
    place = F.struct("_id", "_key", "line")
    undecided = found.where("docs IS NOT NULL")
    runs = undecided.groupBy("high", "low").agg(F.sum("docs").alias("in_docs"), F.min(place).alias("first"))
    late = undecided.join(runs.where(F.col("in_docs") >= min_docs), ["high", "low"])
    if keep_first:
        late = late.where(place != F.col("first"))
    dropped = found.where("docs IS NULL").select("_id", "_key", "line").union(late.select("_id", "_key", "line"))
    return dropped.groupBy("_id", "_key").agg(F.collect_set("line").alias("lines")).select("_id", "_key", _pack("lines").alias("keep"))


@F.pandas_udf(T.StructType().add("text", "string").add("n_dropped", "long"))
def _apply(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    out = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        if bitmap is None:
            out.append((text or "", 0))
            continue
        lines = (text or "").split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
        kept = [line for line, k in zip(lines, keep, strict=False) if k] + lines[len(keep) :]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """`docs` (doc_id, text and any others) without the lines that `min_docs`
    or more documents share, plus n_lines (before) and n_dropped, which replace
    columns of these names.

    A NULL or empty text is one blank line and comes back as empty text; so
    does a text that loses every line. See `shared_line_bitmaps`.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = with_reference(packed(docs.select(*[f"`{c}`" for c in columns])))
    both = docs.join(shared_line_bitmaps(docs, min_docs, keep_first), ["_id", "_key"], "left")
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))), F.lit(0)) + 1
    kept = both.select("doc_id", "rest", n_lines.cast("long").alias("n_lines"), _apply("text", "keep").alias("kept"))
    kept = kept.select("doc_id", "rest", "n_lines", "kept.*")
    return kept.select(*unpacked(kept, columns), "n_lines", "n_dropped")


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """What dropping shared lines leaves of every document: numbers of lines
    and the digest of the remaining text."""
    kept = drop_shared_lines(read(spark, root, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
