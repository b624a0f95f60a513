"""Language identification by naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read, remainder, trigram_buckets

BITS = 16
LETTER = regex.compile(r"\p{L}")
#: Trigrams of texts that are scored together.
TOGETHER = 200_000


def _trigrams(text: str) -> np.ndarray:
    return trigram_buckets(text.lower(), BITS)


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log-probability of every trigram bucket under each language of
    `labelled` (text, lang), from all of its rows.

    Tasks count trigrams per language; Spark adds the counts, so the session
    receives at most 65,536 numbers per language. Rows without a text or a
    language are skipped. Prior class sizes are left out: a language that is
    rare in the labelled rows isn't held back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                grams, n = np.unique(_trigrams(text), return_counts=True)
                counts[lang][grams] += n
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": pa.array(seen, pa.int32()), "n": n[seen]})

    rows = labelled.select("text", "lang").dropna()
    parts = rows.mapInArrow(count, "lang string, bucket int, n long")
    totals = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(totals["lang"].unique())
    counts = np.ones((1 << BITS, len(langs)))
    counts[totals["bucket"], np.searchsorted(langs, totals["lang"]) if langs else []] += totals["n"]
    return langs, np.log(counts / counts.sum(0)).astype(np.float32)


def _log_probabilities(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Log-probability of each text under each language. Texts are scored side by
    side as sparse rows of trigrams; a long one is counted by bucket first."""
    logs = np.zeros((len(texts), weights.shape[1]))
    grams: list[np.ndarray] = []
    rows: list[int] = []

    def score() -> None:
        if rows:
            starts = np.cumsum([0, *map(len, grams[:-1])])
            logs[rows] = np.add.reduceat(weights[np.concatenate(grams)], starts, dtype=np.float64)
        grams.clear(), rows.clear()

    held = 0
    for row, text in enumerate(texts):
        found = _trigrams(text)
        if len(found) > TOGETHER:
            logs[row] = np.bincount(found, minlength=len(weights)) @ weights.astype(np.float64)
            continue
        if held + len(found) > TOGETHER:
            score()
            held = 0
        grams.append(found)
        rows.append(row)
        held += len(found)
    score()
    return logs


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """`docs` with lang_pred, the likeliest of the model's languages for the
    whole `text`, and score, its probability among them.

    A NULL text, one without any letter, or a model without languages gives
    `und` and score 0. Existing columns of the two names are replaced.
    """
    langs, weights = model

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": "und", "score": 0.0}, index=range(len(texts)))
        known = [i for i, text in enumerate(texts) if langs and text is not None and LETTER.search(text)]
        if known:
            logs = _log_probabilities([texts.iloc[i] for i in known], weights)
            out.loc[known, "lang"] = np.array(langs, object)[logs.argmax(1)]
            out.loc[known, "score"] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        return out

    return (
        docs.withColumn("_guess", guess("text"))
        .withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")})
        .drop("_guess")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. One in four, by a hash of its id,
    is held out: its language is never learned from."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
