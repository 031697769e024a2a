"""The corpus operators applied to stored tables, one function per result.

Every function takes the session and the folder that holds the tables as
Parquet (`documents`, `embeddings`, `labels`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import (
    bpe,
    collocations,
    divergence,
    mixing,
    ngrams,
    pseudonyms,
    sharding,
    simhash,
    toxicity,
    vectors,
)

TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and their groups."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return vectors.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weight takes from every document."""
    plan = mixing.mixing_plan(_table(spark, folder, "documents"))
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of about equal bytes."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), "wagelake", count_column="values_replaced")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: four-word shingles, at most four bits apart."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_texts(_table(spark, folder, "documents"), tokenizer_file(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity_column("text", model).alias("toxicity"))
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four of five folds."""
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    scored = ngrams.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language differ, and the terms each one favours."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
