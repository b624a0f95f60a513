"""Toxic passages: maximum-scoring segments over token log-odds.

Each token scores by how much likelier it is in toxic than in clean documents.
Every maximal segment of a text whose scores add up to more than chance would
give is a toxic passage; a document's evidence is the sum over its significant
passages, turned into a probability by a logistic curve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import packed, read, remainder, unpacked

BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
#: Taken off every token's score, so that a segment grows only while toxic tokens keep coming.
DRIFT = 0.25
#: Words within which a toxic token counts once.
ECHO = 50
THRESHOLD = 0.7


def token_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of each word of a text."""
    words = WORD.findall((text or "").lower())
    hashes = (crc32(w.encode("utf-8", "surrogatepass")) for w in words)
    return np.fromiter(hashes, np.uint32, len(words)) & np.uint32(BUCKETS - 1)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last + 1, sum), left to right, in
    linear time. Only positive scores can begin or end a segment, so the scan
    visits those alone and takes the sums between them from running totals."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, link
    for i in np.flatnonzero(scores > 0):
        first, end, before, after = int(i), int(i) + 1, totals[i], totals[i + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((first, end, before, after, k))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, float(z - y)) for a, b, y, z, _ in found]


def token_scores(buckets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Score of each word of a text. A toxic token counts once in `ECHO` words:
    saying one odd word a hundred times is junk, not more evidence. Further on
    it counts again, so that a later passage scores like the first."""
    found = scores[buckets]
    toxic = np.flatnonzero(found > 0)
    counted: dict[int, int] = {}
    for place, token in zip(toxic.tolist(), buckets[toxic].tolist(), strict=True):
        if place - counted.get(token, -ECHO) < ECHO:
            found[place] = -DRIFT
        else:
            counted[token] = place
    return found


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Score of each bucket from the numbers of toxic and clean documents that
    hold it: log-odds under a Dirichlet prior shaped like all documents, at the
    lower end of its 95% interval, so that rare tokens need more evidence.
    Tokens less than e times likelier in toxic documents count as neutral."""
    n_toxic, n_clean = max(toxic.sum(), 1), max(clean.sum(), 1)
    prior = n_toxic * (toxic + clean + 1e-3) / (n_toxic + n_clean)
    weight = prior.sum()
    odds = np.log((toxic + prior) / (n_toxic + weight)) - np.log((clean + prior) / (n_clean + weight))
    low = odds - 2 * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return (np.where(low > 1, low, 0) - DRIFT).astype(np.float32)


def decay(scores: np.ndarray, clean: np.ndarray) -> float:
    """The rate at which high segment scores become rare in clean text: the
    positive root of E[exp(rate * score)] = 1 over clean tokens."""
    levels, at = np.unique(np.round(scores, 2), return_inverse=True)
    share = np.bincount(at, clean)
    share[levels > 0] += 0.5
    share = share / share.sum()
    low, high = 0.0, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if (share * np.exp(np.clip(mid * levels, -700, 700))).sum() > 1 else (mid, high)
    return low


@dataclass
class ToxicityModel:
    """Token scores, the extreme-value law of clean text (rate, scale) and the
    curve that turns evidence into a probability."""

    scores: np.ndarray
    rate: float
    scale: float = 1.0
    bias: float = 0.0
    slope: float = 0.0

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Segments as (first word, last word + 1, evidence), evidence being
        minus the log of how many such segments clean text of this length would
        have, and the number of words. Only those with evidence are returned."""
        buckets = token_buckets(text)
        chance = np.log(max(self.scale * len(buckets), 1e-9))
        found = ((a, b, self.rate * s - chance) for a, b, s in maximal_segments(token_scores(buckets, self.scores)))
        return [x for x in found if x[2] > 0], len(buckets)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and non-negative slope of a ridge-penalised logistic fit."""
    features, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ w))
        slope = features.T @ (p - y) + 0.1 * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000) -> ToxicityModel:
    """Learn from the documents that `labels` (doc_id, toxic 0/1) marks.

    At most `max_labelled` labelled documents, chosen by a hash of the id, are
    learned from. A document labelled more than once is toxic if any row says
    so; rows without an id or label are skipped. Token counts are added up by
    Spark in a fixed number of buckets. The probability curve is fitted on each
    half of the documents with token scores from the other half.
    """
    chosen = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(max_labelled)
        .select("doc_id", "toxic", (F.pmod("_order", F.lit(2))).cast("int").alias("half"))
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for text, toxic, half in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "half")), strict=True):
                kind = 2 * half + (toxic > 0)
                counts.setdefault(kind, np.zeros(BUCKETS, np.int32))[np.unique(token_buckets(text))] += 1
        for kind, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(seen), pa.int32()), "bucket": pa.array(seen, pa.int32()), "n": pa.array(n[seen], pa.int64())})

    parts = rows.mapInArrow(count, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n"))
    table = parts.toArrow()
    seen = np.zeros((2, 2, BUCKETS), np.float64)  # half, toxic, bucket
    seen.reshape(4, BUCKETS)[table["kind"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()

    def model(counts: np.ndarray) -> ToxicityModel:
        scores = log_odds(counts[1], counts[0])
        return ToxicityModel(scores, decay(scores, counts[0]))

    halves = [model(seen[1]), model(seen[0])]  # for the documents of half 0 and of half 1

    @F.pandas_udf("words long, sums array<double>")
    def segments(texts: pd.Series, half: pd.Series) -> pd.DataFrame:
        out = []
        for text, k in zip(texts, half, strict=True):
            buckets = token_buckets(text)
            out.append((len(buckets), [halves[k].rate * s for _, _, s in maximal_segments(token_scores(buckets, halves[k].scores))]))
        return pd.DataFrame(out, columns=["words", "sums"])

    tried = rows.select("toxic", segments("text", "half").alias("s")).select("toxic", "s.words", "s.sums").toPandas()
    final = model(seen.sum(0))
    toxic = tried["toxic"].to_numpy() > 0
    if toxic.all() or not toxic.any():
        final.bias = 20.0 if len(toxic) and toxic.all() else -20.0
        return final
    clean = tried[~toxic]
    chance = np.concatenate([*clean["sums"], np.zeros(0)])
    level = np.median(chance) if len(chance) else 0.0
    final.scale = min(1.0, (0.5 + (chance >= level).sum()) * np.exp(min(level, 30.0)) / max(clean["words"].sum(), 1))
    evidence = np.array([sum(max(s - np.log(max(final.scale * n, 1e-9)), 0) for s in sums) for n, sums in zip(tried["words"], tried["sums"], strict=True)])
    final.bias, final.slope = _logistic(np.log1p(evidence), toxic.astype(float))
    return final


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with a struct `toxicity` for the whole `text`: score (0 to 1) and
    passages, the significant toxic ones as word positions [first, end) with
    their evidence. NULL and empty texts have no passages and the score of a
    text without evidence. An existing column of that name is replaced."""

    @F.pandas_udf("score double, passages array<struct<first: int, end: int, evidence: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [model.passages(text)[0] for text in texts]
        evidence = np.array([sum(x[2] for x in segments) for segments in found])
        passages = [[dict(zip(("first", "end", "evidence"), x, strict=True)) for x in segments] for segments in found]
        return pd.DataFrame({"score": model.probability(evidence), "passages": passages})

    return docs.withColumn("toxicity", score("text"))


def _fit(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """Learn from the labels of a data folder but for the held-out third."""
    return fit_toxicity(docs, read(spark, root, "labels").where(remainder(F.col("doc_id"), 3) != 1))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. One in three, by a hash of its id, is held
    out: its label is never learned from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _fit(spark, docs, root))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """`docs` without the toxic ones."""
    scored = score_toxicity(packed(docs), _fit(spark, docs, root)).where(F.col("toxicity.score") < THRESHOLD)
    return scored.select(*unpacked(scored, docs.columns))
