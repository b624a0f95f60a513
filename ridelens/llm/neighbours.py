"""Nearest neighbours by inner product over one-bit codes.

Vectors are turned by a random rotation and kept as the signs of their
coordinates, with two numbers that correct the estimate. An inner product with
a query then follows from the signs, within a known error, and only vectors that
may still be among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import read
from ridelens.session import scratch_folder

#: Vectors in one block of the index, and queries compared with it at a time.
BLOCK, QUERY_BLOCK = 4096, 1024
#: Blocks of the index in one file, which one task searches.
BLOCKS_IN_FILE = 4
#: Bytes of queries that are sent to the index together.
SENT = 16_000_000
#: Blocks searched first, and how many times as many each further round reaches.
FIRST, FURTHER = 64, 16
#: Width of the error bounds, in standard deviations of the estimate.
DEVIATIONS = 2.5

#: Queries by the size of their vectors: ids, vectors, and the score to beat.
Queries = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


@cache
def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors of this size; the same on every worker."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, their lengths, and the cosine
    between each vector and its code."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    fit = np.abs(turned).sum(1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, fit


def estimate(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (vector, query) and the error of each."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(size)).astype(np.float32)
    about = (signs @ turned.T) * (length / (fit * np.sqrt(size))).astype(np.float32)[:, None]
    spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / (fit * np.sqrt(max(size - 1, 1)))
    slack = 1e-5 * length  # for single precision
    return about, np.outer(DEVIATIONS * spread + slack, np.linalg.norm(queries, axis=1)).astype(np.float32)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of vectors of one size, with their codes."""
    for batch in batches:
        lists = batch["vector"]
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes[sizes > 0]).tolist():
            chosen = np.flatnonzero(sizes == size)
            for i in range(0, len(chosen), BLOCK):
                part = batch.take(pa.array(chosen[i : i + BLOCK]))
                vectors = part["vector"].flatten().to_numpy().reshape(-1, size)
                codes, length, fit = encode(vectors)
                blobs = (part["vec_id"].to_numpy(), vectors, codes, np.stack([length, fit]))
                yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32())} | {k: [x.tobytes()] for k, x in zip(("ids", "vectors", "codes", "scalars"), blobs, strict=True)})


def _search(k: int, queries: Queries):
    """The nearest vectors for each query within a task's part of the index, if
    they reach the score to beat. What is found raises the bar for later blocks,
    and a query's k best leave once, at the end."""

    def improve(row: dict, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        query_ids, wanted, least = queries[row["size"]]
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
        codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
        length, fit = np.frombuffer(row["scalars"], np.float64).reshape(2, -1)
        slack = 1e-9 * length.max()
        for i in range(0, len(wanted), QUERY_BLOCK):
            about, error = estimate(codes, length, fit, wanted[i : i + QUERY_BLOCK])
            high = (about + error).T.copy()
            for q, reach in enumerate(high, i):
                query, (found_ids, found) = wanted[q], best[q]
                reach[ids == query_ids[q]] = -np.inf
                bar = max(least[q], found[-1] if len(found) == k else -np.inf)
                if len(ids) > 2 * k:
                    # The best guesses of this block, compared exactly, may raise the bar.
                    guesses = np.argpartition(-reach, k)[:k]
                    bar = max(bar, (vectors[guesses] @ query).min() if np.isfinite(reach[guesses]).all() else -np.inf)
                near = np.flatnonzero((reach >= bar - slack * np.linalg.norm(query)) & (reach > -np.inf))
                names = np.concatenate([found_ids, ids[near]])
                scores = np.concatenate([found, (vectors[near] * query).sum(1)])
                order = np.lexsort((names, -scores))[:k]
                best[q] = names[order], scores[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: [(np.zeros(0, np.int64), np.zeros(0))] * len(ids) for size, (ids, _, _) in queries.items()}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["size"] in queries:
                    improve(row, best[row["size"]])
        for size, (ids, _, least) in queries.items():
            names, scores = (np.concatenate(x) for x in zip(*best[size], strict=True))
            at = np.repeat(np.arange(len(ids)), [len(x) for x, _ in best[size]])
            good = scores >= least[at] - 1e-9 * np.abs(least[at], where=np.isfinite(least[at]), out=np.zeros(len(at)))
            yield pa.RecordBatch.from_pydict({"query_id": ids[at][good], "vec_id": names[good], "score": scores[good]})

    return search


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The k best of what was found for each query, ranked."""
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _load(rows: DataFrame) -> Queries:
    """Some queries, few enough for the session and every task."""
    table, out = rows.select("vec_id", "vector").toArrow(), {}
    lists = table["vector"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    for size in np.unique(sizes).tolist():
        chosen = pa.array(np.flatnonzero(sizes == size))
        vectors = lists.take(chosen).flatten().to_numpy().reshape(-1, size)
        out[size] = table["vec_id"].take(chosen).to_numpy(), vectors, np.full(len(vectors), -np.inf)
    return out


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` rows of `vectors` (vec_id: long, embedding: array of numbers)
    with the largest inner product for each query row, as query_id, rank (from
    1), vec_id and score, the exact inner product in double precision.

    `is_query` picks the queries among the same rows; a vector is never its own
    neighbour. Ties go to the smaller vec_id. Rows without an id, and vectors
    that are NULL, empty, zero or hold a NULL or non-finite number, take no part.
    Repeated rows count once, and if an id has several vectors, each of them
    stands for it with its best score. Only vectors of equal length are compared.

    Every vector is indexed, and the index stays where it is written. Queries are
    sent to it in batches of bounded size (`SENT`), and each batch meets all of
    it, a small part first and then ever larger ones. The k-th best score so far
    goes along, so that a part returns only what may still count: some `FURTHER`
    times k rows for a query in each round, however large the index. An error
    bound can fail, so a neighbour is missed now and then (see `DEVIATIONS`).
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "neighbours")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("is_query"), F.size("vector") * 8)).alias("query_bytes")).first()
    batches, blocks = -(-(size.query_bytes or 0) // SENT), -(-size.rows // BLOCK)

    rows = rows.distinct()
    index = rows.select("vec_id", "vector").mapInArrow(_pack, "size int, ids binary, vectors binary, codes binary, scalars binary")
    # Blocks lie in an order of chance, so that any stretch of them is a fair sample.
    index = index.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(1 << 20)) / F.lit(float(1 << 20)))
    index.repartitionByRange(max(1, -(-blocks // BLOCKS_IN_FILE)), "place").write.parquet(f"{folder}/index")
    batch = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, batches)))
    rows.where("is_query").withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/queries")

    found = "query_id long, vec_id long, score double"
    spark.createDataFrame([], found).write.parquet(f"{folder}/found/batch=-1/round=0")
    index = spark.read.parquet(f"{folder}/index")
    for number in range(batches):
        queries = _load(spark.read.parquet(f"{folder}/queries").where(F.col("batch") == number))
        start, end, turn = 0.0, FIRST / blocks, 0
        while start < 1 and queries:
            part = index.where((F.col("place") >= start) & (F.col("place") < end))
            part.mapInArrow(_search(k, queries), found).write.parquet(f"{folder}/found/batch={number}/round={turn}")
            start, end, turn = end, end * FURTHER, turn + 1
            if start < 1:
                so_far = _nearest(spark.read.schema(found).parquet(f"{folder}/found/batch={number}"), k).where(F.col("rank") == k).toArrow()
                bars = dict(zip(so_far["query_id"].to_pylist(), so_far["score"].to_pylist(), strict=True))
                queries = {s: (ids, wanted, np.array([bars.get(i, -np.inf) for i in ids.tolist()])) for s, (ids, wanted, _) in queries.items()}
    return _nearest(spark.read.schema(found).parquet(f"{folder}/found"), k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
