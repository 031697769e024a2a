"""Turns a table of raw documents into token ids of a clean, mixed corpus.

Each stage is a function of the session, the documents that the stage before
has kept, and the folder of the stored tables. Its result is written as Parquet
and read again for the next stage. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import bpe, mixing, pseudonyms, simhash, toxicity
from wagelake.llm.queries import TOXIC_FROM, tokenizer_file
from wagelake.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit, learned from all labels."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity_column("text", model)["score"] < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pseudonyms for personal data and secrets; `n_chars` follows the text."""
    replaced = pseudonyms.pseudonymise(docs, "wagelake")
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets."""
    return mixing.mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_texts(docs, tokenizer_file(), decoded="decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the `documents` table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
