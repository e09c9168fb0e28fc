"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (alignment, language_model, leaks, licences, neighbours, packing, repeats, similar,
                         surrogates, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that no earlier 20-word window covers, as counts and a digest."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), digest=True)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024."""
    return packing.pack(_table(spark, data_dir, "documents"))


def _remainder(parts: int):
    """A fixed split of documents by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(_remainder(3) != 1)
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels))
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 % of their 3-word shingles, with the first of each component."""
    return similar.similar_documents(_table(spark, data_dir, "documents"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from the setting ``spark.pitwall.surrogateKey``.

    Where none is set, the session draws one, so nobody can compute the originals back.
    """
    if not spark.conf.get("spark.pitwall.surrogateKey", None):
        spark.conf.set("spark.pitwall.surrogateKey", secrets.token_hex(16))
    return spark.conf.get("spark.pitwall.surrogateKey")


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key(spark))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, by a model that never saw the held-out tenth."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(10) == 0
    model = language_model.fit(docs.filter(~held_out).select("text"))
    return language_model.score(docs, model).withColumn("held_out", held_out)


def label_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licences.licence_labels(_table(spark, data_dir, "documents"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens of two tokenizers lie over each other."""
    return alignment.align_tokens(_table(spark, data_dir, "documents"))
