"""How far the sources of a corpus differ in their use of words.

Within each language, every source has a price per term that follows from the
term's count, and two sources are as far apart as their prices over all terms.
Most terms have one of few counts. So the terms of a block make an indicator
matrix with a column per source and count, and its product with its own transpose
says for all sources at once how many terms have which pair of counts. Each pair
of counts is then priced once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import checkpoint, read, slices

#: A term and what parts terms, in UTF-8: letters A-Z and all beyond ASCII.
TERM, NO_TERM = re.compile(rb"[A-Za-z\x80-\xff]+"), re.compile(rb"[^A-Za-z\x80-\xff]")
#: Distinct terms that a task counts before it passes them on.
COUNTED = 400_000
#: Terms per matrix, and columns multiplied at a time.
BLOCK, COLUMNS = 1024, 2048
#: A price is in billionths of a source's (smoothed) words.
UNIT = 1_000_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that hold it, by source. The empty
    term stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = pa.array([b"", *uses], pa.binary()).cast(pa.string())
            columns = [pa.array([value] * len(terms), pa.string()) for value in (lang, source)]
            numbers = [pa.array([0, *map(x.__getitem__, uses)], pa.int64()) for x in (uses, docs)]
            yield pa.RecordBatch.from_arrays([*columns, terms, *numbers], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            uses, docs = counts[lang, source]
            held -= len(uses)
            own: set[bytes] = set()
            for part in slices(text.as_py().lower(), NO_TERM):  # of bytes, A-Z only
                terms = TERM.findall(part)
                uses.update(terms)
                own.update(terms)
            docs.update(own)
            held += len(uses)
            if held > COUNTED:
                yield from counted()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, total, counts) for each language's terms in `least_docs` or more
    of its documents, `counts` being an array of (source, n). One row per language
    has the empty term and lists all its sources. NULL counts as empty text in
    every column."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # One exchange serves both groupings.
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return terms.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs")


def _price(n: str, size: str) -> str:
    """SQL for the price of a term used `n` times among `size` smoothed words."""
    return f"(1 + cast({n} + 2 AS decimal(20)) * {UNIT} div {size})"


def _joint_prices(levels: list[np.ndarray], level: np.ndarray, prices: list[np.ndarray]) -> np.ndarray:
    """Sum over terms of the distance between the prices of each two sources.
    `levels` are each source's distinct counts, `prices` theirs, and `level` says
    which of them each term (row) has in each source (column)."""
    width = np.array([len(x) for x in levels])
    begins = np.cumsum(width) - width
    ones = np.zeros((len(level), width.sum()), np.float32)  # exact up to 2^24 terms
    np.put_along_axis(ones, level + begins, 1, axis=1)
    price = np.concatenate(prices)
    slab = np.cumsum(width) // COLUMNS
    slabs = [np.flatnonzero(slab == k) for k in np.unique(slab)]
    out = np.zeros((len(levels), len(levels)), np.int64)
    for a in slabs:
        for b in slabs:
            rows, columns = (slice(begins[x[0]], begins[x[-1]] + width[x[-1]]) for x in (a, b))
            both = (ones[:, rows].T @ ones[:, columns]).astype(np.int64)
            p, q = price[rows, None], price[None, columns]
            both *= (p - q) ** 2 // (p + q)
            both = np.add.reduceat(both, begins[a] - begins[a[0]], axis=0)
            out[np.ix_(a, b)] = np.add.reduceat(both, begins[b] - begins[b[0]], axis=1)
    return out


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all sources of a language over one block of its terms."""
    names, sizes = sources["source"].combine_chunks(), sources["size"].to_pylist()
    values = np.zeros((len(names), len(names)), np.int64)
    if len(terms):
        counts = terms["counts"].combine_chunks()
        uses = counts.flatten()
        table = np.zeros((len(terms), len(names)), np.int64)
        table[pc.list_parent_indices(counts).to_numpy(), pc.index_in(uses.field("source"), names).to_numpy()] = uses.field("n").to_numpy()
        levels, level = zip(*(np.unique(column, return_inverse=True) for column in table.T), strict=True)
        prices = [np.array([1 + UNIT * (n + 2) // size for n in x.tolist()]) for x, size in zip(levels, sizes, strict=True)]
        values = _joint_prices(list(levels), np.stack(level, 1), prices)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": values[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How the sources of `docs` (lang, source, text) differ within each language.

    Terms are runs of letters, with A-Z lower-cased, in at least `least_docs` of a
    language's documents. Where a source uses n of its N terms' uses for a term,
    its price is 1 + floor(10^9 (n + 2) / (N + 2 V)), V being the number of terms;
    two prices p and q are floor((p - q)^2 / (p + q)) apart. All arithmetic is
    exact.

    Returns (lang, source, part, item, value, rank). In part `pair`, items are the
    language's other sources, with their distance over all terms. In part `term`,
    they are the `top` terms that the source uses and prices above the language
    as a whole, with the distance from it. The largest value ranks first, equal
    ones by item. A source alone in its language has no pairs; NULLs count as
    empty text. A language's sources are compared each with each, so the result
    grows with the square of their number, never with that of documents or terms.
    """
    terms = checkpoint(term_counts(docs, least_docs))
    used = terms.select("lang", "term", "total", F.inline("counts"))
    vocabulary = terms.groupBy("lang").agg(F.sum(F.when(F.col("term") != "", 1).otherwise(0)).alias("terms"), F.sum("total").alias("uses"))
    sources = used.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(vocabulary, "lang")
    sources = checkpoint(sources.selectExpr("lang", "source", "n + 2 * terms AS size", "uses + 2 * terms AS lang_size", "terms"))

    priced = used.where("n > 0").join(sources, ["lang", "source"])
    priced = priced.selectExpr("lang", "source", "term AS item", f"{_price('n', 'size')} AS p", f"{_price('total', 'lang_size')} AS q")
    typical = priced.where("p > q").selectExpr("lang", "source", "'term' AS part", "item", "(p - q) * (p - q) div (p + q) AS value")

    blocks = sources.select("lang", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)).cast("int").alias("blocks"), "source", "size")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    left = terms.where("term != ''").join(blocks.select("lang", "blocks").distinct(), "lang")
    left = left.select(F.col("lang").alias("lang"), block, "counts")  # Spark must tell the two sides apart
    right = blocks.select(F.col("lang").alias("lang"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", "size")
    pairs = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents differ, in each language."""
    return source_divergence(read(spark, root, "documents"))
