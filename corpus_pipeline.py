"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate class stays, personal
data becomes pseudonyms, sources are mixed to their target weights, and the
result is packed into token sequences. Every stage works on what the one
before kept, and each result is written as Parquet and read again, so a run
that loses machines repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.llm.near_duplicates import drop_near_duplicates
from linkstats.llm.packing import pack_documents
from linkstats.llm.pseudonyms import pseudonymize, session_key
from linkstats.llm.source_mix import mix_documents
from linkstats.llm.toxicity import drop_toxic, fit_on_tables
from linkstats.sources.workspace import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return drop_toxic(docs, fit_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonymize(docs, session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
