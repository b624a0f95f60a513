"""Prepares documents for training a language model.

Toxic documents go, lines that many documents share are cut, one document of
each group of near-duplicates stays, documents that hold benchmark items go, and
the rest is tokenised. Each stage's result is written before the next begins, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import bpe, leaks, lines, simhash, toxicity
from ridelens.llm.common import packed, read, unpacked
from ridelens.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labels of `sf_dir` don't teach us to call toxic."""
    return toxicity.drop_toxic(spark, docs, sf_dir)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share. n_chars
    follows the text."""
    kept = lines.drop_shared_lines(packed(docs))
    kept = kept.select(*unpacked(kept, docs.columns))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark in `sf_dir`."""
    return leaks.drop_leaks(spark, docs, sf_dir)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return bpe.encode_documents(docs, bpe.load_definition(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the documents of `sf_dir` that are fit for training. Results of
    the stages go to the session's checkpoint folder."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
